"""Scoring documents with a masked language model over windows of words.

The network sees two words on each side of a gap and predicts the word in it.
The sum of these log-probabilities over all words of a document is its masked
pseudo-likelihood.  Words are ranked by their counts over the whole corpus; the
rarer ones fall into classes by their endings.  The output is factored: first a
group of 16 words or classes, then the word or class in the group, and for a rare
word its share of all words in its class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.tables import written

SIDE = 2
GROUP = 16
WORDS = 256
FREQUENT = 191
HIDDEN = 24
REMEMBERED = 50_000
TOGETHER = 1024
OFFSETS = (-2, -1, 1, 2)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """How many words each text has, cut at white space, the place of each word in a list, and that list.

    Only the words in the list are lower-cased, so two of them can be equal.
    """
    trimmed = pc.utf8_trim_whitespace(texts)
    words = pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    found = words.flatten().dictionary_encode()
    lengths = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
    return lengths, found.indices.to_numpy(), [w.lower() for w in found.dictionary.to_numpy(zero_copy_only=False)]


def end_to_end(lengths: np.ndarray, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The words of all texts as numbers, each text between ``SIDE`` zeros; ``numbers`` are those of the list."""
    found = np.zeros(len(places) + 2 * SIDE * len(lengths), np.uint8)
    zeros = np.repeat(np.arange(SIDE, 2 * SIDE * len(lengths), 2 * SIDE), lengths)
    found[np.arange(len(places)) + zeros] = numbers[places + SIDE]
    return found


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its ``count`` over all documents, added up within each partition first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for at in range(0, batch.num_rows, TOGETHER):
                _, places, words = split_words(batch.column(0)[at : at + TOGETHER])
                parts.append(pa.table({"word": pa.array(words, pa.string()), "count": pa.array(np.bincount(places, minlength=len(words)), pa.int64())}))
            if parts:
                whole = pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("count", "sum")])
                yield from whole.select(["word", "count_sum"]).rename_columns(["word", "count"]).to_batches()

    parts = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, count long")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


class Endings(dict[str, int]):
    """Classes of rare words by their last two letters; at most ``REMEMBERED`` are kept once looked up."""

    def __missing__(self, ending: str) -> int:
        classes = WORDS - FREQUENT - 1
        number = WORDS - classes + zlib.crc32(ending.encode("utf-8", "surrogatepass")) % classes
        if len(self) < REMEMBERED:
            self[ending] = number
        return number


class Vocabulary(dict[str, int]):
    """Numbers of words: 0 beyond the text's ends, then frequent words, then classes of endings."""

    def __init__(self, frequent: list[str]) -> None:
        super().__init__((w, k + 1) for k, w in enumerate(frequent))
        self.frequent, self.endings = frequent, Endings()

    def __missing__(self, word: str) -> int:
        return self.endings[word[-2:]]

    def __reduce__(self):
        return Vocabulary, (self.frequent,)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The words as numbers of one byte, with ``SIDE`` zeros at either end."""
        frequent, endings = self.get, self.endings
        found = bytes(SIDE) + bytes([frequent(w) or endings[w[-2:]] for w in words]) + bytes(SIDE)
        return np.frombuffer(found, np.uint8)


def class_sizes(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Log of how many words of the corpus fall into each class, by number; zero for frequent words.

    Every class has one word more, for those that the corpus lacks.
    """

    @F.pandas_udf("int")
    def number_of(endings: pd.Series) -> pd.Series:
        return pd.Series([vocabulary.endings[e] for e in endings], dtype=np.int32)

    sizes = np.ones(WORDS)
    # Added up by ending first, so that Python sees few rows.
    endings = counts.where(~F.col("word").isin(vocabulary.frequent)).groupBy(F.right("word", F.lit(2)).alias("ending")).agg(F.sum("count").alias("count"))
    for number, total in endings.groupBy(number_of("ending").alias("number")).agg(F.sum("count")).collect():
        sizes[number] += total
    return np.log(sizes)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix product by blocks of rows, so small that one thread does each; several would mostly wait."""
    if len(left) <= 512:
        return left @ right
    found = np.empty((len(left), right.shape[1]), np.float32)
    for at in range(0, len(left), 512):
        np.matmul(left[at : at + 512], right, out=found[at : at + 512])
    return found


def _missed(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
    """By how much the softmax of each row of ``scores`` misses a 1 at its ``right`` column; in place."""
    np.exp(scores, out=scores)
    scores /= -(scores @ np.ones(scores.shape[1], scores.dtype))[:, None]
    scores[np.arange(len(scores)), right] += 1
    return scores


class WindowNetwork:
    """Embeddings for each place in the window, one hidden layer, and a two-step softmax."""

    SHAPES = {
        "embed": (len(OFFSETS), WORDS, HIDDEN), "bias": (HIDDEN,),
        "group": (HIDDEN, WORDS // GROUP), "group_bias": (WORDS // GROUP,),
        "word": (WORDS // GROUP, HIDDEN, GROUP), "word_bias": (WORDS // GROUP, GROUP),
    }

    CUTS = np.cumsum([0, *(int(np.prod(s)) for s in SHAPES.values())]).tolist()

    def __init__(self, flat: np.ndarray | None = None) -> None:
        if flat is None:
            flat = np.random.default_rng(3).normal(0, 0.1, self.CUTS[-1])
        self.flat = np.asarray(flat, dtype=np.float32)
        for (name, shape), start, end in zip(self.SHAPES.items(), self.CUTS, self.CUTS[1:]):
            setattr(self, name, self.flat[start:end].reshape(shape))

    @staticmethod
    def _near(numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of the embeddings of the words around each place; one line for each of ``OFFSETS``."""
        return numbers[at + np.array(OFFSETS, at.dtype)[:, None]] + np.arange(0, len(OFFSETS) * WORDS, WORDS, np.uint16)[:, None]

    def _hidden(self, near: np.ndarray) -> np.ndarray:
        embed = self.embed.reshape(-1, HIDDEN)
        h = embed.take(near[0], axis=0)
        h += self.bias
        for line in near[1:]:
            h += embed.take(line, axis=0)
        return np.tanh(h, out=h)

    def _in_group(self, h: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """Scores of all words in the group of each target, and the rows of each group; targets come in order."""
        cuts = np.searchsorted(target, np.arange(0, WORDS + 1, GROUP)).tolist()
        groups = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        scores = self.word_bias.take(target // GROUP, axis=0)
        for g, rows in groups:
            scores[rows] += _product(h[rows], self.word[g])
        return scores, groups

    def log_probabilities(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the word at each place of ``at``, given those around it."""
        order = np.argsort(numbers[at], kind="stable")
        at = at[order]
        h, target = self._hidden(self._near(numbers, at)), numbers[at].astype(np.int64)
        out, each = np.empty(len(at), dtype=np.float32), np.arange(len(at))
        found = np.zeros(len(at), dtype=np.float32)
        for scores, right in ((_product(h, self.group) + self.group_bias, target // GROUP), (self._in_group(h, target)[0], target % GROUP)):
            found += scores[each, right]
            found -= np.log(_product(np.exp(scores, out=scores), np.ones((scores.shape[1], 1), np.float32))[:, 0])
        out[order] = found
        return out

    def gradient(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Gradient of the mean log-probability over the places of ``at``, as one flat array."""
        found = WindowNetwork(np.zeros_like(self.flat))
        # In order of their targets, the places of a group stand together.
        at = at[np.argsort(numbers[at], kind="stable")]
        near = self._near(numbers, at)
        h, target = self._hidden(near), numbers[at].astype(np.int64)
        miss = _missed(h @ self.group + self.group_bias, target // GROUP)
        found.group[:], found.group_bias[:] = h.T @ miss, miss.sum(axis=0)
        back = miss @ self.group.T
        scores, groups = self._in_group(h, target)
        miss = _missed(scores, target % GROUP)
        inner = np.empty_like(back)
        for g, rows in groups:
            own = miss[rows]
            np.matmul(h[rows].T, own, out=found.word[g])
            np.matmul(own, self.word[g].T, out=inner[rows])
        back += inner
        found.word_bias[[g for g, _ in groups]] = np.add.reduceat(miss, [rows.start for _, rows in groups], axis=0)
        back *= 1 - h * h
        found.bias[:] = back.sum(axis=0)
        # Rows of the same embedding stand together, so each is added up in one run.
        near = near.ravel()
        times = np.bincount(near)
        used = np.flatnonzero(times)
        rows = back.take(np.argsort(near, kind="stable") % len(at), axis=0)
        # Seen as complex numbers, two neighbours are added at a time.
        sums = np.add.reduceat(rows.view(np.complex64), (np.cumsum(times) - times)[used], axis=0)
        found.embed.reshape(-1, HIDDEN)[used] = sums.view(np.float32)
        found.flat /= len(at)
        return found.flat


def _windows(vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch], first: int, stride: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of each batch's texts end to end, and the places of every ``stride``-th word of each text from ``first`` on."""
    for batch in batches:
        sizes, texts = [], []
        for at in range(0, batch.num_rows, TOGETHER):
            lengths, found, words = split_words(batch.column(0)[at : at + TOGETHER])
            sizes += (lengths + 2 * SIDE).tolist()
            texts.append(end_to_end(lengths, found, vocabulary.numbers(words)))
        if texts:
            begin = SIDE + (first - SIDE) % stride
            # Half as wide as usual numbers, as a batch has millions of words.
            places = [np.arange(end - size + begin, end - SIDE, stride, dtype=np.int32) for size, end in zip(sizes, np.cumsum(sizes).tolist())]
            yield np.concatenate(texts), np.concatenate(places)


def train(docs: DataFrame, rounds: int = 2, stride: int = 2, batch: int = 512, rate: float = 0.01) -> tuple[Vocabulary, WindowNetwork, DataFrame, np.ndarray]:
    """Count all words, then train the network on every document.

    In each round every task trains a copy of the network on its own documents,
    one gap in ``stride``, and Spark averages the copies, weighted by their gaps.
    Each round starts one word further on, so ``stride`` rounds cover every word.
    The driver receives the frequent words and one network, whatever the
    corpus's size.  The counts of all words stay in a table; :func:`class_sizes` come last.
    """
    counts = written(word_counts(docs), "word_counts")
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
    vocabulary, network = Vocabulary([r[0] for r in top]), WindowNetwork()
    for turn in range(rounds):

        def run(batches: Iterable[pa.RecordBatch], start=network.flat, turn=turn) -> Iterator[pa.RecordBatch]:
            own, seen, step = WindowNetwork(start.copy()), 0, 0
            m, v, change = np.zeros_like(own.flat), np.zeros_like(own.flat), np.empty_like(own.flat)
            rng = np.random.default_rng(turn)
            for numbers, places in _windows(vocabulary, batches, turn, stride):
                places = rng.permutation(places)
                for at in range(0, len(places), batch):
                    step += 1
                    g = own.gradient(numbers, places[at : at + batch])
                    # In place, as new arrays take longer than the sums.
                    np.subtract(g, m, out=change)
                    change *= 0.1
                    m += change
                    g *= g
                    g -= v
                    g *= 0.01
                    v += g
                    np.sqrt(np.divide(v, 1 - 0.99**step, out=g), out=g)
                    g += 1e-6
                    np.multiply(m, rate / (1 - 0.9**step), out=change)
                    change /= g
                    own.flat += change
                seen += len(places)
            if seen:
                place = pa.array(np.arange(len(own.flat), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([place, pa.array(own.flat * np.float64(seen)), pa.array(np.full(len(own.flat), seen, dtype=np.float64))], names=["place", "value", "seen"])

        copies = docs.select(F.col("text").cast("string")).mapInArrow(run, "place int, value double, seen double")
        mean = copies.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas().sort_values("place")
        if len(mean):
            network = WindowNetwork(mean["value"].to_numpy())
    return vocabulary, network, counts, class_sizes(counts, vocabulary)


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, counts: DataFrame, sizes: np.ndarray, known: int = 500_000) -> DataFrame:
    """``doc_id``, its number of ``words``, their summed ``log_likelihood`` and the mean per word.

    A rare word's probability is that of its class times its part of the class's
    words.  Every task knows the counts of words that make up one in ``known`` of
    the corpus or more, so of ``known`` words at most.  Those of all others are
    looked up by a join, as their table grows with the corpus; a word that the
    corpus lacks counts as seen once.  A text without words has a sum of 0 and no mean.
    """
    flat = network.flat
    often = F.col("count") * known >= (counts.agg(F.sum("count")).first()[0] or 0)
    common = counts.where(often).toPandas()
    gain_of = dict(zip(common["word"], np.log(common["count"].to_numpy(np.float64)).tolist())) | dict.fromkeys(vocabulary.frequent, 0.0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WindowNetwork(flat)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                lengths, found, words = split_words(batch.column(1)[at : at + TOGETHER])
                numbers = end_to_end(lengths, found, vocabulary.numbers(words))
                places = np.flatnonzero(numbers)
                scores = np.concatenate([own.log_probabilities(numbers, places[k : k + 8192]) for k in range(0, len(places), 8192)] or [np.empty(0)])
                gains = np.array([gain_of.get(w, np.nan) for w in words], dtype=np.float64)
                rare = np.isnan(gains)[found]
                totals = np.concatenate([[0.0], np.cumsum(scores - sizes[numbers[places]] + np.nan_to_num(gains)[found])])
                ends = np.concatenate([[0], np.cumsum(lengths)])
                cuts = np.concatenate([[0], np.cumsum(rare)])[ends]
                left = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(words, pa.string()).take(pa.array(found[rare])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at : at + TOGETHER], pa.array(lengths, pa.int64()), pa.array(np.diff(totals[ends])), left],
                    names=["doc_id", "words", "least", "rare"],
                )

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, words long, least double, rare array<string>")
    # The row numbers are written, so that both sides of the last join read the same ones.
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    repeated = counts.where((F.col("count") > 1) & ~often).select("word", F.log("count").alias("gain"))
    gains = scored.select("row", F.explode("rare").alias("word")).join(repeated, "word").groupBy("row").agg(F.sum("gain").alias("gain"))
    whole = scored.drop("rare").join(gains, "row", "left").select("doc_id", "words", (F.col("least") + F.coalesce("gain", F.lit(0.0))).alias("log_likelihood"))
    return whole.withColumn("mean_log_likelihood", F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words")))
