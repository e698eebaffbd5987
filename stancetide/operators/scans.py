"""Ordered scans per key that stay parallel when one key holds most rows.

A window ``partitionBy(key).orderBy(o)`` puts every row of a key into one task.
When one file, topic partition or subject holds a third of all rows, that task
becomes the job.  These helpers split each key's sequence into blocks of a
bounded number of rows and compute in two levels:

1. inside each ``(key, block)`` with an ordinary window (bounded task size);
2. across blocks, from one summary row per ``(key, block)`` (a small table),
   joined back on ``(key, block)``.

The result equals the single window exactly.  ``block`` must be a column that
never decreases along the order within a key (for example ``line_no div n`` or
the hour of a timestamp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_scan_block"
_BEFORE = "_scan_before"
_SUMMARY = "_scan_summary"


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
    value: str,
    out: str,
    *,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` per key in ``order``.

    With ``inclusive=False`` the current row is left out (a sum then starts at
    0 and a max at null).
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    keys = list(keys)
    with_block = df.withColumn(_BLOCK, block)
    frame_end = Window.currentRow if inclusive else -1
    inner_w = Window.partitionBy(*keys, _BLOCK).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    summaries = with_block.groupBy(*keys, _BLOCK).agg(agg(value).alias(_SUMMARY))
    across_w = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = summaries.select(*keys, _BLOCK, agg(_SUMMARY).over(across_w).alias(_BEFORE))
    joined = with_block.join(before, on=[*keys, _BLOCK], how="left")
    inner = agg(value).over(inner_w)
    if how == "sum":
        combined = F.coalesce(F.col(_BEFORE), F.lit(0)) + F.coalesce(inner, F.lit(0))
    else:
        combined = F.greatest(F.col(_BEFORE), inner)
    return joined.withColumn(out, combined).drop(_BLOCK, _BEFORE)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    fields: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<field>`` for each field: the values of the previous row of the
    same key in ``order`` (null for the first row).

    ``order`` columns must make the order total within a key.
    """
    keys = list(keys)
    payload = F.struct(*[F.col(f) for f in fields])
    with_block = df.withColumn(_BLOCK, block)
    inner_w = Window.partitionBy(*keys, _BLOCK).orderBy(*_order_cols(order))
    tails = with_block.groupBy(*keys, _BLOCK).agg(
        F.max_by(payload, F.struct(*[F.col(o) for o in order])).alias(_SUMMARY)
    )
    across_w = Window.partitionBy(*keys).orderBy(_BLOCK)
    before = tails.select(*keys, _BLOCK, F.lag(_SUMMARY).over(across_w).alias(_BEFORE))
    lagged = with_block.withColumn("_scan_inner", F.lag(payload).over(inner_w))
    joined = lagged.join(before, on=[*keys, _BLOCK], how="left")
    prev = F.coalesce(F.col("_scan_inner"), F.col(_BEFORE))
    return joined.select(
        *[c for c in df.columns],
        *[prev[f].alias(prefix + f) for f in fields],
    )
