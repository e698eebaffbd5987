"""Removing repeated passages: runs of words that stand earlier in the corpus.

A passage is found by every window of the least number of words it must have, so
it may begin and end anywhere.  Windows are compared by hashes.  To compare few of
them, each window names the run of a third of its words with the lowest hash; equal
windows name equal runs.  Runs named at one place only rule their windows out, and
about one run in eighteen is named at all when windows have 51 words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.tables import written

WORD = re.compile(r"\S+")
SLICE = 2**20
BASE = 0xD1342543DE82EF95
BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
ASCII_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES if ord(c) < 128])
SPACE_LEAD = np.isin(np.arange(256), [c.encode()[0] for c in SPACES if ord(c) > 127])
WIDE_SPACES = {n: [int.from_bytes(c.encode(), "little") for c in SPACES if len(c.encode()) == n] for n in (2, 3)}
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text are white space."""
    space = ASCII_SPACE[data]
    # Other white space starts with one of four bytes.
    lead = np.flatnonzero(SPACE_LEAD[data])
    padded = np.append(data[lead.min(initial=0) :], [0, 0]).astype(np.uint32) if len(lead) else data
    near = lead - lead.min(initial=0)
    for size in (2, 3):
        code = sum((padded[near + k] << np.uint32(8 * k) for k in range(size)), np.zeros(len(near), np.uint32))
        found = lead[np.isin(code, WIDE_SPACES[size])]
        for k in range(size):
            space[found + k] = True
    return space


class Words:
    """Hashes of all words of some texts end to end; ``text`` says where each is from and ``left`` how many follow there, itself included."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        # A space at either end, and a cut where one text meets the next.
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_spaces(data)
        start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = ends[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        start[cuts], end[cuts] = True, True
        start, end = np.flatnonzero(start), np.flatnonzero(end)
        up, down = _powers(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
        self.hashes = _paired((sums[end] - sums[start]) * down[start], (end - start).astype(np.uint64))
        counts = np.diff(np.searchsorted(start, ends))
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.left = self.first[self.text + 1] - np.arange(len(start))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every window of ``length`` words, and which of them lie in one text."""
        hashes = window_hashes(self.hashes, length)
        return hashes, self.left[: len(hashes)] >= length


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``SLICE`` bytes each, so that little is held at a time; a longer text is alone."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        after = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + SLICE, side="right")))
        yield at, after
        at = after


@lru_cache(maxsize=1)
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, f, dtype=np.uint64))) for f in (BASE, pow(BASE, -1, 2**64)))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, at least ``size`` + 1 of them."""
    return _powers_up_to(max(2 * SLICE, 1 << (size + 1).bit_length()))


def _paired(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    mixed = one * FACTORS[0] + other
    mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS[1]
    return mixed ^ (mixed >> np.uint64(32))


def sliding(values: np.ndarray, length: int, pair: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``pair`` folded over every window of ``length`` values, from windows of half the size."""
    if len(values) < length:
        return values[:0]
    size = 1
    while size < length:
        step = min(size, length - size)
        values = pair(values[:-step], values[step:])
        size += step
    return values


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` words."""
    return sliding(words, length, _paired)


def run_length(window: int) -> int:
    """How many words the runs have that windows of ``window`` words name."""
    return (window + 2) // 3


def named_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` words the lowest hash among its runs of a third as many.

    It is 0 for windows that reach into the next text.  Second, the places of the
    runs that have the lowest hash of some window.
    """
    short = run_length(length)
    runs = window_hashes(words.hashes, short)
    lowest = sliding(runs, length - short + 1, np.minimum)
    if not len(lowest):
        return lowest, np.empty(0, np.int64)
    lowest = np.where(words.left[: len(lowest)] >= length, lowest, np.uint64(0))
    around = np.pad(lowest, length - short)
    return lowest, np.flatnonzero((runs == sliding(around, length - short + 1, np.maximum)) & (runs > 0))


def _once(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each hash in every text that has it, and of those that a text has more than once."""
    _, first, times = np.unique(_paired(hashes, text.astype(np.uint64)), return_index=True, return_counts=True)
    return first, first[times > 1]


def _pairs(keys: np.ndarray, hashes: np.ndarray, marked: np.ndarray) -> pa.RecordBatch:
    """Keys of texts with their hashes, and the keys ``marked`` with a null."""
    hashes = pa.concat_arrays([pa.array(hashes.view(np.int64)), pa.nulls(len(marked), pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([keys, marked]), pa.int64()), hashes], names=["doc_id", "hash"])


def repeated_windows(docs: DataFrame, least_words: int) -> DataFrame:
    """``doc_id`` and ``hash`` of windows of ``least_words`` words that stand in a document with a smaller id.

    A document that has a window more than once itself also gets a row with a null ``hash``.
    """

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for a, b in slices(batch.column(1)):
                words = Words(batch.column(1)[a:b])
                at = named_runs(words, least_words)[1]
                text, hashes = words.text[at], window_hashes(words.hashes, run_length(least_words))[at]
                # A run that its text repeats counts twice, so it is common even if no other text has it.
                at = np.concatenate(_once(text, hashes))
                yield _pairs(keys[a:b][text[at]], hashes[at], keys[:0])

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for a, b in slices(batch.column(1)):
                words = Words(batch.column(1)[a:b])
                # A window's run is named in its own document, so it is in that document's list if it is in any.
                shared = np.unique(batch.column(2)[a:b].flatten().to_numpy().view(np.uint64))
                at = np.flatnonzero(_among(named_runs(words, least_words)[0], shared))
                text, hashes = words.text[at], words.windows(least_words)[0][at]
                at, again = _once(text, hashes)
                yield _pairs(keys[a:b][text[at]], hashes[at], keys[a:b][np.unique(text[again])])

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Tables are written before they are joined, so Spark can split the rows of a very common passage.
    named = written(known.mapInArrow(runs, "doc_id long, hash long"), "named_runs")
    common = written(named.groupBy("hash").count().where("count > 1").select("hash"), "common_runs")
    shared = written(named.join(common, "hash"), "shared_runs").groupBy("doc_id").agg(F.collect_list("hash").alias("shared"))
    candidates = written(known.join(shared, "doc_id").select("doc_id", "text", "shared").mapInArrow(windows, "doc_id long, hash long"), "windows")
    first = candidates.where("hash is not null").groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = candidates.join(written(first.drop("last"), "first_windows"), "hash").where("doc_id > first").select("doc_id", "hash")
    return later.union(candidates.where("hash is null"))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``ordered``, whose last bits rule out most others first."""
    ends = np.zeros(2**20, dtype=bool)
    ends[ordered & np.uint64(2**20 - 1)] = True
    found = ends[values & np.uint64(2**20 - 1)]
    likely = np.flatnonzero(found)
    if len(likely):
        place = np.minimum(np.searchsorted(ordered, values[likely]), len(ordered) - 1)
        found[likely] = ordered[place] == values[likely]
    return found


def repeated_words(words: Words, earlier: pa.Array, least_words: int) -> np.ndarray:
    """Which words stand in a window whose hash is in their text's list in ``earlier``, or that stands further up in the text.

    Windows that overlap their first copy do not count, so that copy stays whole.
    """
    hashes, whole = words.windows(least_words)
    gone = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    if not whole.any():
        return gone[:-1] > 0
    hashes = _paired(hashes, words.text[: len(hashes)].astype(np.uint64))
    lists = np.repeat(np.arange(len(earlier), dtype=np.uint64), pc.fill_null(pc.list_value_length(earlier), 0).to_numpy(zero_copy_only=False))
    found = _among(hashes, np.sort(_paired(earlier.flatten().to_numpy().view(np.uint64), lists)))
    ordered = np.sort(hashes[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = np.flatnonzero(whole & _among(hashes, twice))
        _, first, which = np.unique(hashes[at], return_index=True, return_inverse=True)
        found[at] |= at[first[which]] + least_words <= at
    starts = np.flatnonzero(found & whole)
    gone[starts] += 1
    np.subtract.at(gone, starts + least_words, 1)
    return np.cumsum(gone)[:-1] > 0


def without_runs(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without its words in ``runs``, given by start and length, and how many went.

    The white space after a run goes with it.  What is left stays on separate
    text lines if it was before.
    """
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = "", 0
    for start, length in sorted(runs):
        begin, end = places[start][0], places[start + length][0] if start + length < len(places) else len(text)
        kept += text[at:begin]
        if end == len(text):
            kept = kept.rstrip()
        elif "\n" in text[begin:end] and kept.strip() and "\n" not in kept[len(kept.rstrip()) :]:
            kept = kept.rstrip() + "\n"
        at = end
    return kept + text[at:], sum(length for _, length in runs)


def remove_repeated_lines(docs: DataFrame, least_words: int = 51) -> DataFrame:
    """All documents, without passages that stand earlier in the corpus.

    A passage is any run of at least ``least_words`` words; white space between
    them does not count.  Its first copy stays, by ``doc_id`` and then by place,
    and shorter repeats are left alone.  Every row stays, with all its columns; a
    copy of a whole document is left with an empty text.  ``words_removed`` says
    how many words went.  A null text stays null, a null ``doc_id`` keeps its
    text, and rows that share a ``doc_id`` lose nothing to each other.  A column
    named ``words_removed`` is replaced.
    """
    docs = docs.drop("words_removed")
    removed = "__earlier"
    repeats = repeated_windows(docs, least_words).groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_list("hash").alias(removed))
    # Written first, so that the files of its shuffles can go before the texts are shuffled.
    repeats = written(repeats, "repeats")
    columns = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text"), batch.column(removed)
            counts, changed = np.zeros(len(texts), dtype=np.int64), {}
            # Only texts with a list, be it empty, have repeats.
            listed = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False))
            read, lists = texts.take(pa.array(listed)), lists.take(pa.array(listed))
            for a, b in slices(read):
                words = Words(read[a:b])
                gone = repeated_words(words, lists[a:b], least_words)
                for k in np.unique(words.text[gone]).tolist():
                    edges = np.flatnonzero(np.diff(gone[words.first[k] : words.first[k + 1]], prepend=False, append=False)).tolist()
                    at = int(listed[a + k])
                    changed[at], counts[at] = without_runs(texts[at].as_py(), [(x, y - x) for x, y in zip(edges[::2], edges[1::2])])
            mask = np.zeros(len(texts), dtype=bool)
            mask[list(changed)] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array([changed[k] for k in sorted(changed)], texts.type))
            yield pa.RecordBatch.from_arrays([*(texts if c == "text" else batch.column(c) for c in columns), pa.array(counts)], names=[*columns, "words_removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    marked = docs.join(repeats, F.col("doc_id") == F.col("__doc"), "left").select(*columns, removed)
    return marked.mapInArrow(run, f"{schema}, words_removed long")
