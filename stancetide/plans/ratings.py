"""Jobs over human-rated posts (``rated_posts``): polarity totals, classifier
agreement and cleaning audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, baseline_label, normalized_rating
from stancetide.functions.share import share_a
from stancetide.functions.text import clean_stages
from stancetide.models.sentiment import load_sentiment, save_sentiment, score_sentiment, train_sentiment
from stancetide.session import run_folder
from stancetide.sources.messages import read_messages, valid_posts
from stancetide.sources.tables import read_table

RATED_TABLE = "rated_posts"


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_table(spark, tables_dir, RATED_TABLE)
    return r.withColumn("rated", normalized_rating("rating"))


def rating_polarity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, Negative, Neutral, other and missing ratings per subject."""
    r = _rated(spark, tables_dir)
    lab = F.col("rated")
    return r.groupBy("subject").agg(
        F.count_if(lab == POSITIVE).alias("positive"),
        F.count_if(lab == NEGATIVE).alias("negative"),
        F.count_if(lab == NEUTRAL).alias("neutral"),
        F.count_if(lab == "other").alias("other"),
        F.count_if(lab.isNull()).alias("unrated"),
    )


def baseline_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the coin-flip baseline (keyed by rating id) matches human ratings."""
    r = _rated(spark, tables_dir).where(F.col("rated").isin(POSITIVE, NEGATIVE, NEUTRAL))
    r = r.withColumn("label", baseline_label("rating_id"))
    agg = r.groupBy("subject").agg(F.count(F.lit(1)).alias("rated"), F.count_if(F.col("label") == F.col("rated")).alias("agree"))
    return agg.withColumn("accuracy", F.col("agree") / F.col("rated"))


def rated_share_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contest: head-to-head share under human ratings, under the baseline
    on the same rows, and their gap."""
    r = _rated(spark, tables_dir).withColumn("label", baseline_label("rating_id"))
    per_subject = r.groupBy("subject").agg(
        F.count_if(F.col("rated") == POSITIVE).alias("rpos"),
        F.count_if(F.col("rated") == NEGATIVE).alias("rneg"),
        F.count_if(F.col("label") == POSITIVE).alias("bpos"),
        F.count_if(F.col("label") == NEGATIVE).alias("bneg"),
    )
    contests = read_table(spark, tables_dir, "contests").select("contest_id", "subject_a", "subject_b")
    a = per_subject.select(*[F.col(c).alias(f"{c}_a") for c in per_subject.columns])
    b = per_subject.select(*[F.col(c).alias(f"{c}_b") for c in per_subject.columns])
    j = contests.join(a, contests.subject_a == a.subject_a, "left").join(b, contests.subject_b == b.subject_b, "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("rpos_a", "rneg_a", "bpos_a", "bneg_a", "rpos_b", "rneg_b", "bpos_b", "bneg_b")}

    def share(prefix: str):
        fav = z[f"{prefix}pos_a"] + z[f"{prefix}neg_b"]
        tot = z[f"{prefix}pos_a"] + z[f"{prefix}neg_a"] + z[f"{prefix}pos_b"] + z[f"{prefix}neg_b"]
        return share_a(fav, tot)

    out = j.select("contest_id", share("r").alias("rated_share"), share("b").alias("baseline_share"))
    return out.withColumn("gap", F.col("baseline_share") - F.col("rated_share"))


def clean_text_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaning stage of each rated post's text, for auditing."""
    r = read_table(spark, tables_dir, RATED_TABLE)
    stages = clean_stages("tweet")
    return r.select("rating_id", *[c.alias(n) for n, c in stages.items()])


def _split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings with ``held_out``, which is the same for equal texts."""
    known = _rated(spark, tables_dir).where(F.col("rated").isin(POSITIVE, NEGATIVE, NEUTRAL))
    drawn = F.conv(F.substring(F.md5(F.concat(F.lit("42:"), "tweet")), 1, 8), 16, 10).cast("long")
    return known.withColumn("held_out", drawn % 5 == 0)


def train_sentiment_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train a sentiment model on rated posts, save it, and score the ratings that it never saw.

    The model is saved in ``model_dir``, from where :func:`sentiment_labels` applies it to message posts.
    """
    rated = _split_ratings(spark, tables_dir)
    path = model_dir or f"{run_folder(spark, 'sentiment_model')}/model"
    save_sentiment(train_sentiment(rated.where("not held_out")), path)
    unseen = rated.where("held_out").select("rating_id", "subject", F.col("rated").alias("rating"), "tweet")
    return score_sentiment(unseen, load_sentiment(path)).drop("tweet")


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Share of held-out ratings that the trained model and the coin flip get right, per subject."""
    right = [F.avg((x == F.col("rating")).cast("double")) for x in (F.col("label"), baseline_label("rating_id"))]
    return scored.groupBy("subject").agg(F.count("*").alias("rated"), right[0].alias("model"), right[1].alias("coin_flip"))


def sentiment_labels(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Every valid post of the message log, labelled by the model saved in ``model_dir``."""
    posts = valid_posts(read_messages(spark, tables_dir), ("tweet",))
    return score_sentiment(posts, load_sentiment(model_dir)).drop("tweet")


# --- reference SQL (DuckDB, tables registered as views under their names) -------------------

# Ratings read with edge whitespace removed and case ignored.
_RATINGS_CTE_SQL = """
WITH r AS (
    SELECT *, lower(regexp_replace(rating, '^[\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+|[\\t-\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+$', '', 'g')) AS rated,
           CASE WHEN substr(md5('42:' || rating_id), 8, 1) IN ('1', '3', '5', '7', '9', 'b', 'd', 'f')
                THEN 'positive' ELSE 'negative' END AS baseline
    FROM rated_posts
)
"""

RATING_COUNTS_SQL = _RATINGS_CTE_SQL + """
SELECT subject, count(*) FILTER (WHERE rated = 'positive') AS positive, count(*) FILTER (WHERE rated = 'negative') AS negative,
       count(*) FILTER (WHERE rated = 'neutral') AS neutral,
       count(*) FILTER (WHERE rated NOT IN ('positive', 'negative', 'neutral')) AS other,
       count(*) FILTER (WHERE rated IS NULL) AS unrated
FROM r GROUP BY subject
"""

BASELINE_AGREEMENT_SQL = _RATINGS_CTE_SQL + """
SELECT subject, count(*) AS rated, count(*) FILTER (WHERE rated = baseline) AS agree,
       count(*) FILTER (WHERE rated = baseline) / count(*) AS accuracy
FROM r WHERE rated IN ('positive', 'negative', 'neutral') GROUP BY subject
"""

RATED_VS_BASELINE_SHARES_SQL = _RATINGS_CTE_SQL + """
, s AS (
    SELECT subject, count(*) FILTER (WHERE rated = 'positive') AS rp, count(*) FILTER (WHERE rated = 'negative') AS rn,
           count(*) FILTER (WHERE baseline = 'positive') AS bp, count(*) FILTER (WHERE baseline = 'negative') AS bn
    FROM r GROUP BY subject
), j AS (
    SELECT c.contest_id,
           coalesce(a.rp, 0) AS rpa, coalesce(a.rn, 0) AS rna, coalesce(b.rp, 0) AS rpb, coalesce(b.rn, 0) AS rnb,
           coalesce(a.bp, 0) AS bpa, coalesce(a.bn, 0) AS bna, coalesce(b.bp, 0) AS bpb, coalesce(b.bn, 0) AS bnb
    FROM contests c LEFT JOIN s a ON a.subject = c.subject_a LEFT JOIN s b ON b.subject = c.subject_b
), shares AS (
    SELECT contest_id,
           CASE WHEN rpa + rna + rpb + rnb > 0 THEN CAST(floor(CAST(CAST(CAST(rpa + rnb AS FLOAT) / CAST(rpa + rna + rpb + rnb AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) END AS rated_share,
           CASE WHEN bpa + bna + bpb + bnb > 0 THEN CAST(floor(CAST(CAST(CAST(bpa + bnb AS FLOAT) / CAST(bpa + bna + bpb + bnb AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) END AS baseline_share
    FROM j
)
SELECT contest_id, rated_share, baseline_share, baseline_share - rated_share AS gap FROM shares
"""


def model_agreement(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    """How often a text model agrees with human ratings, per subject and rated
    class (the pretrained transformer via :func:`stancetide.models.onnx_text.onnx_text_model`)."""
    from stancetide.operators.classify import score_posts

    r = _rated(spark, tables_dir).where(F.col("rated").isin(POSITIVE, NEGATIVE, NEUTRAL))
    scored = score_posts(r.select("rating_id", "subject", "tweet", "rated"), model, "tweet")
    agg = scored.groupBy("subject", F.col("rated").alias("rating")).agg(
        F.count(F.lit(1)).alias("rated"), F.count_if(F.col("label") == F.col("rated")).alias("agree")
    )
    return agg.withColumn("accuracy", F.col("agree") / F.col("rated"))
