"""How far each source's vocabulary is from the rest of its language.

Every word occurrence of a corpus is counted by language and source.  Frequencies
are smoothed whole numbers, so results are exact and the same on every run.  Pairs of
sources are compared over all kept terms.  The terms that a source overuses most are
found by dominance: a term that others beat in count within the source, rarity in
the language and alphabetical order can't rank before them, whatever the totals are.
Partitions therefore keep only terms with fewer than k dominating ones (a skyband), and
a merge of these skybands holds every term of the exact top k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.llm.tables import written
from stancetide.operators.posts import top_n_per_group

# A term's frequency is 1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)).
SCALE = 1_000_000_000
SMOOTHING = 5
# Terms that a task counts before it passes them on, unless a single text has more.
COUNTED_TERMS = 1_000_000
# Terms compared with a skyband, or pairs of sources, at once.
BLOCK = 256
# ASCII letters in lower case; every other ASCII character ends a term.
_LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
GROUP = ["lang", "source"]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source.

    A batch is counted in parts, so a term can come more than once; memory depends on
    the size of a part and not on how many different terms a batch has.
    """
    for batch in batches:
        # Two terms have a space between them, so n bytes hold at most (n + 1) / 2 terms.
        most = np.cumsum((pc.binary_length(batch["text"]).to_numpy() + 1) // 2)
        cuts = np.flatnonzero(np.diff(most // COUNTED_TERMS)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            yield _counted(batch.slice(start, end - start))


def _counted(docs: pa.RecordBatch) -> pa.RecordBatch:
    """The same for a few documents, with one row for each term of a language and source."""
    plain = pa.array([text.translate(_LETTERS) for text in docs["text"].to_pylist()], pa.binary())
    split = pc.ascii_split_whitespace(plain.view(pa.string()))
    words = split.flatten().dictionary_encode()
    size = len(words.dictionary)
    lang, source = (docs[name].dictionary_encode() for name in GROUP)
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    # Each term of each document once, then each term of each group once.
    pairs, times = np.unique(pc.list_parent_indices(split).to_numpy() * size + words.indices.to_numpy(), return_counts=True)
    doc, word = np.divmod(pairs, size)
    _, first, place = np.unique(group[doc] * size + word, return_index=True, return_inverse=True)
    count = np.zeros(len(first), np.int64)
    np.add.at(count, place, times)
    groups, term = docs.select(GROUP).take(pa.array(doc[first])), words.dictionary.take(pa.array(word[first]))
    columns = [groups["lang"], groups["source"], term.cast(pa.binary()), pa.array(count), pa.array(np.bincount(place, minlength=len(first)), pa.int64())]
    found = pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "docs"])
    return found.filter(pc.not_equal(term, ""))  # Space at either end of a text leaves an empty word.


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms of each language in at least ``least_docs`` of its documents, with each source's count.

    One row per language and term: its ``count`` in the language and ``counts``, an
    array with one entry for each source that has it.
    """
    texts = docs.select(*GROUP, F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_count_terms, "lang string, source string, term binary, count long, docs long")
    by_source = found.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    entries = F.collect_list(F.struct("source", "count")).alias("counts")
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"), entries)
    return by_term.where(F.col("docs") >= least_docs).select("lang", F.col("term").cast("string").alias("term"), "count", "counts")


def frequency(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed frequency in whole billionths, exact at any size."""
    part = F.call_function("div", (count + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + terms * SMOOTHING).cast("decimal(38,0)"))
    return part + 1


def _frequencies(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays, by long division in steps of a thousand, which stay within 64 bits."""
    found, rest = np.divmod(counts + SMOOTHING, totals)
    for _ in range(3):
        part, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + part
    return found + 1


def skyband(count: np.ndarray, in_lang: np.ndarray, k: int) -> np.ndarray:
    """Positions of terms, given in UTF-8 order, that fewer than ``k`` earlier ones dominate.

    A term dominates a later one with no higher count and no lower count in the
    language.  It is enough to compare terms with those kept so far: whatever
    dominates a dropped term also dominates all that the term does.
    """
    kept = np.empty(0, np.int64)
    for start in range(0, len(count), BLOCK):
        new = np.arange(start, min(start + BLOCK, len(count)))
        above = np.concatenate([kept, new])
        beaten = (count[above, None] >= count[new]) & (in_lang[above, None] <= in_lang[new]) & (above[:, None] < new)
        kept = np.concatenate([kept, new[beaten.sum(axis=0) < k]])
    return kept


def _keep_skybands(k: int):
    """A step that keeps each group's skyband in a partition sorted by group and term."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            ends = np.flatnonzero(_group_changes(rows)) + 1
            bounds = [0, *ends.tolist(), len(rows)]
            for a, b in zip(bounds, bounds[1:]):
                part = rows.slice(a, b - a)
                part = part.take(pa.array(skyband(part["count"].to_numpy(), part["in_lang"].to_numpy(), k)))
                if b < len(rows):
                    yield from part.to_batches()
                else:
                    held = part  # The next batch may go on with this group.
        if held is not None:
            yield from held.to_batches()

    return run


def _group_changes(rows: pa.Table) -> np.ndarray:
    """Whether each row but the first starts another group than the one before it."""
    changes = np.zeros(max(0, len(rows) - 1), bool)
    for name in GROUP:
        column = rows[name].combine_chunks()
        changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return changes


def overused_terms(terms: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms of each group whose frequency is furthest above the language's."""
    entries = terms.select("lang", "term", F.col("count").alias("in_lang"), F.explode("counts").alias("own"))
    rows = entries.select("lang", "own.source", "term", "own.count", "in_lang")
    schema = "lang string, source string, term string, count long, in_lang long"
    local = rows.sortWithinPartitions(*GROUP, "term").mapInArrow(_keep_skybands(k), schema)
    merged = local.repartition(*GROUP).sortWithinPartitions(*GROUP, "term").mapInArrow(_keep_skybands(k), schema)
    own = frequency(F.col("count"), F.col("total"), F.col("terms"))
    excess = own - frequency(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    found = merged.join(totals, GROUP).select(*GROUP, F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    return top_n_per_group(found, GROUP, [F.desc("value"), F.asc("item")], k)


def _add_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences in frequency of all pairs of a language's sources, added up over a block of terms."""
    for batch in batches:
        for lang, blocks, groups, terms in zip(*(batch[name] for name in ("lang", "block", "groups", "terms"))):
            sources = groups.values.field("source")
            totals = groups.values.field("total").to_numpy() + SMOOTHING * terms.as_py()
            entries = blocks.values.flatten()
            counts = np.zeros((len(sources), len(blocks.values)), np.int64)
            term = np.repeat(np.arange(len(blocks.values)), blocks.values.value_lengths().to_numpy())
            counts[pc.index_in(entries.field("source"), value_set=sources).to_numpy(), term] = entries.field("count").to_numpy()
            shares = _frequencies(counts, totals[:, None])
            names = pa.array([lang.as_py()] * len(sources))
            for i, source in enumerate(sources.to_pylist()):
                apart = pa.array(np.abs(shares - shares[i]).sum(axis=1))
                yield pa.RecordBatch.from_arrays([names, pa.array([source] * len(sources)), sources, apart], names=["lang", "source", "item", "value"])


def source_distances(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """For each pair of a language's sources, the sum of their frequency differences over all terms.

    The result has a row for every pair, so it grows with the square of a language's
    sources.  Terms are compared in blocks, which spread over tasks.
    """
    groups = F.array_sort(F.collect_list(F.struct("source", "total"))).alias("groups")
    langs = totals.groupBy("lang").agg(F.max("terms").alias("terms"), groups)
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / BLOCK))
    blocks = terms.join(langs.select("lang", "terms"), "lang").groupBy("lang", block.alias("number")).agg(F.collect_list("counts").alias("block"))
    schema = "lang string, source string, item string, value long"
    partial = blocks.join(langs, "lang").select("lang", "block", "groups", "terms").mapInArrow(_add_distances, schema)
    # Sources of a language without kept terms have distance 0.
    pairs = langs.select("lang", F.explode("groups.source").alias("source"), "groups").select("lang", "source", F.explode("groups.source").alias("item"))
    both = partial.unionByName(pairs.withColumn("value", F.lit(0).cast("long"))).where("source != item")
    return both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, *, least_docs: int = 30, k: int = 50) -> DataFrame:
    """How each source's words differ from the other sources and the whole of its language.

    ``docs`` has ``lang``, ``source`` and ``text``; a null is read as empty, every row is a
    document, and other columns are ignored.  Terms are runs of ASCII letters, in
    lower case, and of other characters beyond ASCII.  A language keeps those in at
    least ``least_docs`` of its documents.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` ranks all other
    sources of the language by the sum of frequency differences, furthest first; part
    ``term`` ranks the up to ``k`` terms whose frequency is most above the
    language's.  Equal values are ranked by ``item`` in UTF-8 order.  An empty table
    gives no rows, a language's only source no pairs, and texts without words no terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")])
    terms = written(term_counts(docs, least_docs), "terms")
    own = terms.select("lang", F.explode("counts").alias("own")).groupBy("lang", "own.source").agg(F.sum("own.count").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    totals = docs.select(*GROUP).distinct().join(own, GROUP, "left").join(langs, "lang", "left").fillna(0)
    totals = written(totals, "totals")
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), F.asc("item"))
    pairs = source_distances(terms, totals).withColumn("rank", F.row_number().over(order))
    parts = [found.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, found in (("pair", pairs), ("term", overused_terms(terms, totals, k)))]
    return parts[0].unionByName(parts[1])
