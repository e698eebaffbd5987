"""Post-level table operators: validation, tagging, ranking and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.messages import is_valid_post
from stancetide.functions.text import strip_ws


def split_valid(df: DataFrame, username: str = "username", tweet: str = "tweet") -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows: a row is accepted when both fields are
    non-null and non-empty, tested before stripping."""
    ok = is_valid_post(username, tweet)
    return df.where(ok), df.where(~ok)


def strip_fields(df: DataFrame, *cols: str) -> DataFrame:
    """Remove Unicode edge whitespace from the given string columns."""
    return df.withColumns({c: strip_ws(c) for c in cols})


def drop_null_posts(df: DataFrame, user: str = "user", tweet: str = "tweet") -> DataFrame:
    """Drop rows lacking a user or a text; empty strings stay."""
    return df.dropna(subset=[user, tweet])


def tag_posts(df: DataFrame, label: Column | str = "__label__neutral", user: str = "user", tag_col: str = "who") -> DataFrame:
    """Drop rows without user or text, strip the user and add the subject tag.

    Every other column passes through unchanged.
    """
    tag = F.lit(label) if isinstance(label, str) else label
    return drop_null_posts(df, user).withColumns({tag_col: tag, user: strip_ws(user)})


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark add a partial per-group limit before the
    shuffle, so each map task sends at most ``n`` rows per group: a group
    holding most of the data still ends up as a handful of rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def unique_posts(posts: DataFrame, key: Sequence[str] = ("subject", "username", "tweet")) -> DataFrame:
    """One row per distinct post with how often it was sent and its first copy.

    ``copies`` counts records; ``first_ts``, ``first_partition`` and
    ``first_offset`` come from the copy with the smallest
    ``(ts, partition, offset)``.  A partial aggregate runs before the shuffle,
    so a post repeated millions of times costs one row per map task.
    """
    first = F.min(F.struct("ts", "partition", "offset"))
    return posts.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), first.alias("_first")).select(
        *key,
        "copies",
        F.col("_first.ts").alias("first_ts"),
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )
