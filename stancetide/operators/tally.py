"""Counting labels into running totals and reading the snapshot log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.labels import NEGATIVE, POSITIVE


def count_by_label(scored: DataFrame, keys: Sequence[str] = ("subject",), label: str = "label") -> DataFrame:
    """Posts per key and label (partial, then final hash aggregate)."""
    return scored.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("posts"))


def polarity_totals(scored: DataFrame, keys: Sequence[str] = ("subject",), label: str = "label") -> DataFrame:
    """Support (Positive) and oppose (Negative) counts per key; any other label,
    Neutral included, adds nothing, and an unseen label counts 0."""
    lab = F.col(label)
    return scored.groupBy(*keys).agg(
        F.count_if(lab == POSITIVE).alias("positive"),
        F.count_if(lab == NEGATIVE).alias("negative"),
    )


def cumulate(bucketed: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix: str = "") -> DataFrame:
    """Running sums of per-bucket counts, per key in ``order``.

    Call this on counts already aggregated to buckets (an hour, a day, a
    micro-batch): the window then sees one row per key and bucket, never raw
    posts, so a few keys cannot pin the job to a few tasks.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bucketed.withColumns({prefix + c: F.sum(c).over(w) for c in cols})


def snapshot_rows(tally_log: DataFrame) -> DataFrame:
    """Snapshot log as typed rows ``(subject, doc_id, ts, positive, negative)``
    with an absent count read as 0."""
    return tally_log.select(
        F.col("collection").alias("subject"),
        "doc_id",
        "ts",
        F.coalesce(F.col("positive"), F.lit(0)).cast("long").alias("positive"),
        F.coalesce(F.col("negative"), F.lit(0)).cast("long").alias("negative"),
    )


def latest_snapshot(tally_log: DataFrame, as_of=None) -> DataFrame:
    """Each subject's newest snapshot: largest ``ts``, ties to the larger ``doc_id``.

    ``as_of`` (a timestamp literal or column) keeps only snapshots at or before
    it.  ``max_by`` is a partial aggregate, so each map task sends one row per
    subject to the final step.
    """
    log = tally_log if as_of is None else tally_log.where(F.col("ts") <= as_of)
    rows = snapshot_rows(log)
    best = F.max_by(F.struct("doc_id", "ts", "positive", "negative"), F.struct("ts", "doc_id"))
    return rows.groupBy("subject").agg(best.alias("s")).select(
        "subject", "s.doc_id", "s.ts", "s.positive", "s.negative"
    )


def as_snapshot_log(snapshots: DataFrame) -> DataFrame:
    """Stream snapshots ``(subject, batch_id, ts, positive, negative)`` in the
    snapshot-log layout the popularity jobs read:
    ``(doc_id, collection, ts, positive, negative)``.

    ``doc_id`` is 24 hex digits: the write second (8 digits) followed by 16
    digits of a hash of ``(subject, batch_id)``, so ids sort by write time and
    stay unique per subject and micro-batch (a replayed batch replaces its own
    rows in the snapshot table, ids included).
    """
    seconds = F.lpad(F.lower(F.hex(F.unix_seconds("ts"))), 8, "0")
    tail = F.substring(F.sha2(F.concat_ws(":", F.col("subject"), F.col("batch_id").cast("string")), 256), 1, 16)
    return snapshots.select(
        F.concat(seconds, tail).alias("doc_id"),
        F.col("subject").alias("collection"),
        "ts",
        F.col("positive").cast("long").alias("positive"),
        F.col("negative").cast("long").alias("negative"),
    )
