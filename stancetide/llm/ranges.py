"""Dealing rows into ranges of a key, without gathering or sorting the whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWEST = -(2**63)


def map_with_next(docs: DataFrame, visit: Callable[[int | None, str, str], tuple], names: list[str], schema: str) -> DataFrame:
    """Call ``visit(doc_id, text, next_text)`` for every document, in descending ``doc_id``.

    The document after the last is the first.  Null texts count as empty; a null
    ``doc_id`` sorts last, and equal ids stand in the order of their texts.  Each
    text is shuffled once, to the partition of its range; only the first document
    of each range is sent to the range before it as well.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("key"))
    cuts = np.unique(np.array(ids.approxQuantile("key", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else [], dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series((len(cuts) - np.searchsorted(cuts, key.to_numpy(), side="right")).astype(np.int32))

    firsts = sorted(ids.groupBy(part_of("key").alias("part")).agg(F.max("key")).collect())
    # One entry per range: its first document's key, and the range that needs it as its last "next".
    wanted_by = {key: firsts[k - 1][0] for k, (_, key) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def places(key: pd.Series) -> pd.Series:
        own = len(cuts) - np.searchsorted(cuts, key.to_numpy(), side="right")
        return pd.Series([[2 * p, 2 * wanted_by[k] + 1] if k in wanted_by else [2 * p] for k, p in zip(key, own.tolist())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting = None, None
        for batch in batches:
            out = []
            for place, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py() or ""
                if waiting is not None and part == place // 2:
                    out.append(visit(*waiting, text))
                waiting = None if place % 2 else (key, text)
                part = place // 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(names), types)], names=names)

    types = [f.type for f in _arrow_schema(schema)]
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("key"))
    dealt = keyed.select(F.explode(places("key")).alias("place"), "doc_id", "text", "key")
    dealt = dealt.repartitionById(parts, F.floor(F.col("place") / 2).cast("int")).sortWithinPartitions("place", F.desc("key"), "text")
    return dealt.select("place", "doc_id", "text").mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
