"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree in at least
``agree`` of ``radius + agree`` equal slices.  Every choice of ``agree`` slices
deals the fingerprints into shards, so each close pair meets in some shard.  A
shard holds its fingerprints in a BK-tree and links each one to those in reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.llm.bktree import BKTree
from stancetide.llm.components import components
from stancetide.llm.tables import written

SHARD_TARGET = 16
TREE_LIMIT = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash: a bit is set if it is set in over half the shingle hashes.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a
    text of fewer words than ``shingle`` is one shingle.  Without words: zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = len(words) - shingle + 1
    if n <= 1:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, (ends[shingle - 1 :] - 1).tolist())], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and signed 64-bit ``bits`` of every document; a null text has no words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def _slices(count: int) -> list[tuple[int, int]]:
    """Start bit and width of ``count`` slices that cover 64 bits."""
    cuts = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _shards(nodes: DataFrame, radius: int, rows: int) -> DataFrame:
    """Each node once per choice of slices, with the shard's key.

    More slices must agree the more rows there are, so that a shard of evenly
    spread fingerprints stays near ``SHARD_TARGET``; any number finds every pair.
    """
    agree = 1
    while agree < 4 and rows / 2 ** (64 * agree // (radius + agree)) > SHARD_TARGET:
        agree += 1
    keys = []
    for k, chosen in enumerate(combinations(_slices(radius + agree), agree)):
        mask = sum(((1 << width) - 1) << start for start, width in chosen)
        signed = mask - 2**64 if mask >= 2**63 else mask
        keys.append(F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(F.lit(signed)).alias("key")))
    keyed = nodes.select("node", "bits", F.explode(F.array(*keys)).alias("s")).select("node", "bits", "s.choice", "s.key")
    # A shard above the limit is cut into blocks, and every two of its blocks meet in a tree of their own.
    large = keyed.groupBy("choice", "key").count().where(F.col("count") > TREE_LIMIT)
    large = large.select("choice", "key", F.ceil(F.col("count") / (TREE_LIMIT // 2)).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(own, j).alias("low"), F.greatest(own, j).alias("high")))
    dealt = keyed.join(large, ["choice", "key"], "left").withColumn("m", F.explode(meets))
    return dealt.select("choice", "key", F.col("m.low").alias("low"), F.col("m.high").alias("high"), "node", "bits")


def _tree_links(radius: int):
    """Links of each shard in a partition sorted by shard, one tree at a time.

    A fingerprint is linked to one value of each tree component it touches, not
    to every value in reach, so a dense shard gives no more links than it has rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, nodes, parent = None, BKTree(), [], []

        def root(k: int) -> int:
            while parent[k] != k:
                parent[k] = k = parent[parent[k]]
            return k

        for batch in batches:
            a, b = [], []
            *keys, node, bits = [c.to_pylist() for c in batch.columns]
            for key, n, value in zip(zip(*keys), node, bits):
                if key != shard:
                    shard, tree, nodes, parent = key, BKTree(), [], []
                value &= 2**64 - 1
                near = {root(k) for k in tree.within(value, radius)}
                own = tree.add(value)
                nodes.append(n)
                parent.append(own)
                for k in near:
                    a.append(n)
                    b.append(nodes[k])
                    parent[k] = own
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it is in.

    Returns ``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` that
    links of at most ``radius`` differing bits reach (its own if there are none).
    Equal fingerprints are compared once, whatever number of documents has
    them.  Repeated rows stay repeated; a null ``doc_id`` takes no part in links
    and gets the group of its fingerprint.
    """
    marked = written(fingerprints(docs, shingle), "fingerprints")
    nodes = written(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "nodes")
    usable = nodes.where("node is not null")
    shards = _shards(usable, radius, nodes.count())
    dealt = shards.repartition("choice", "key", "low", "high").sortWithinPartitions("choice", "key", "low", "high", "bits")
    links = dealt.mapInArrow(_tree_links(radius), "a long, b long")
    roots = components(links)
    grouped = nodes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return marked.join(grouped, "bits").select("doc_id", "bits", "component_id")
