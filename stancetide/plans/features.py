"""Jobs over numeric feature rows (``feature_rows``): model scoring of
``(id, features array<float>)`` and three-class logit post-processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stancetide.functions.labels import LABELS, argmax_label, softmax
from stancetide.sources.tables import read_table

FEATURES_TABLE = "feature_rows"

# Weights and bias of the fixed linear model used to check feature scoring.
CHECK_WEIGHTS = (0.5, -0.25, 1.0, 0.0, 0.75, -0.5, 0.25, -1.0)
CHECK_BIAS = 0.1


def _usable(features: Column, n: int) -> Column:
    """Non-null, at least ``n`` values and no NaN among the first ``n``."""
    head = F.slice(features, 1, n)
    return features.isNotNull() & (F.size(features) >= n) & ~F.exists(head, lambda x: F.isnan(x))


def linear_score(features: Column, weights: Sequence[float], bias: float) -> Column:
    """``bias + sum(w_i * x_i)`` over the first ``len(weights)`` features widened
    to double, added in feature order; null when a feature is missing or NaN."""
    n = len(weights)
    w = F.array(*[F.lit(float(x)) for x in weights])
    terms = F.zip_with(F.transform(F.slice(features, 1, n), lambda x: x.cast("double")), w, lambda x, c: x * c)
    score = F.aggregate(terms, F.lit(float(bias)), lambda acc, t: acc + t)
    return F.when(_usable(features, n), score)


def predict_features(
    spark: SparkSession, tables_dir: str, weights: Sequence[float] = CHECK_WEIGHTS, bias: float = CHECK_BIAS
) -> DataFrame:
    """One prediction per feature row from a linear model: 1 when the score is
    positive, else 0; null for unusable rows.  Runs as a native expression."""
    rows = read_table(spark, tables_dir, FEATURES_TABLE)
    scored = rows.select("id", linear_score(F.col("features"), weights, bias).alias("score"))
    return scored.withColumn("prediction", F.when(F.col("score").isNotNull(), (F.col("score") > 0).cast("int")))


def _usable_rows_only(load: Callable[[], object]) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A loader of the same model that answers NaN for rows of NaNs without showing them to it."""

    def loaded() -> Callable[[np.ndarray], np.ndarray]:
        model = load()
        predict = getattr(model, "predict", model)

        def run(rows: np.ndarray) -> np.ndarray:
            usable = ~np.isnan(rows).any(axis=1)
            found = np.full(len(rows), np.nan)
            if usable.any():
                found[usable] = predict(rows[usable].tolist())
            return found

        return run

    return loaded


def predict_with_model(rows: DataFrame, load: Callable[[], object], n_features: int, *, batch_size: int = 1024) -> DataFrame:
    """Apply any trained model to ``(id, features)`` rows.

    ``load`` returns a model, or its ``predict`` function, that turns a list of
    feature vectors into as many predictions.  It is loaded once per Python
    worker and fed lists of up to ``batch_size`` rows.  The first ``n_features``
    values are used; rows that are null, shorter or hold a null or NaN among them
    get a null prediction, and the model never sees them.
    """
    from pyspark.ml.functions import predict_batch_udf

    from stancetide.session import ship_package

    ship_package(rows.sparkSession)
    udf = predict_batch_udf(_usable_rows_only(load), return_type=DoubleType(), batch_size=batch_size, input_tensor_shapes=[[n_features]])
    head = F.transform(F.slice("features", 1, n_features), lambda x: x.cast("double"))
    missing = F.array_repeat(F.lit(float("nan")), n_features)
    read = rows.select("id", F.when(_usable(F.col("features"), n_features), head).otherwise(missing).alias("_head"))
    scored = read.select("id", F.isnan(F.col("_head")[0]).alias("_missing"), udf("_head").alias("prediction"))
    return scored.select("id", F.when(~F.col("_missing"), F.col("prediction")).alias("prediction"))


class VotingTrees:
    """A small fixed forest for checking how models are applied: each tree compares two neighbouring features."""

    def predict(self, rows: list[list[float]]) -> list[int]:
        """1 for rows where most features are greater than the one after them, else 0."""
        return [int(2 * sum(a > b for a, b in zip(r, r[1:])) > len(r) - 1) for r in rows]


def predict_features_by_object(spark: SparkSession, tables_dir: str, load: Callable[[], object] = VotingTrees) -> DataFrame:
    """One prediction per feature row from any model object over the first 8 features."""
    found = predict_with_model(read_table(spark, tables_dir, FEATURES_TABLE), load, 8)
    return found.withColumn("prediction", F.col("prediction").cast("int"))


def softmax_argmax_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities and winning label from the first three feature values taken
    as Negative, Neutral and Positive logits."""
    rows = read_table(spark, tables_dir, FEATURES_TABLE)
    logits = F.transform(F.slice(F.col("features"), 1, 3), lambda x: x.cast("double"))
    p = F.when(_usable(F.col("features"), 3), softmax(logits))
    with_p = rows.select("id", p.alias("_p"))
    return with_p.select(
        "id",
        F.col("_p")[0].alias("p_negative"),
        F.col("_p")[1].alias("p_neutral"),
        F.col("_p")[2].alias("p_positive"),
        argmax_label(F.col("_p"), LABELS).alias("label"),
    )


# --- reference SQL (DuckDB, tables registered as views under their names) -------------------

LINEAR_PREDICTIONS_SQL = """
SELECT id, score, CASE WHEN score IS NULL THEN NULL WHEN score > 0 THEN 1 ELSE 0 END AS prediction FROM (
    SELECT id, CASE WHEN features IS NOT NULL AND len(features) >= 8
                         AND NOT list_bool_or([isnan(x) FOR x IN features[1:8]]) THEN
               0.1 + CAST(features[1] AS DOUBLE) * 0.5 + CAST(features[2] AS DOUBLE) * -0.25 + CAST(features[3] AS DOUBLE) * 1.0
                   + CAST(features[4] AS DOUBLE) * 0.0 + CAST(features[5] AS DOUBLE) * 0.75 + CAST(features[6] AS DOUBLE) * -0.5
                   + CAST(features[7] AS DOUBLE) * 0.25 + CAST(features[8] AS DOUBLE) * -1.0 END AS score
    FROM feature_rows)
"""

LOGIT_LABELS_SQL = """
WITH l AS (
    SELECT id, CAST(features[1] AS DOUBLE) AS a, CAST(features[2] AS DOUBLE) AS b, CAST(features[3] AS DOUBLE) AS c,
           features IS NOT NULL AND len(features) >= 3 AND NOT list_bool_or([isnan(x) FOR x IN features[1:3]]) AS ok
    FROM feature_rows
), e AS (
    SELECT id, ok, exp(a - greatest(a, b, c)) AS ea, exp(b - greatest(a, b, c)) AS eb, exp(c - greatest(a, b, c)) AS ec FROM l
), p AS (
    SELECT id, ok, ea / (ea + eb + ec) AS pn, eb / (ea + eb + ec) AS pu, ec / (ea + eb + ec) AS pp FROM e
)
SELECT id, CASE WHEN ok THEN pn END AS p_negative, CASE WHEN ok THEN pu END AS p_neutral, CASE WHEN ok THEN pp END AS p_positive,
       CASE WHEN NOT ok THEN NULL WHEN pn >= pu AND pn >= pp THEN 'Negative' WHEN pu >= pp THEN 'Neutral' ELSE 'Positive' END AS label
FROM p
"""

NEIGHBOUR_VOTES_SQL = """
SELECT id, CASE WHEN features IS NOT NULL AND len(features) >= 8
                     AND len([x FOR x IN features[1:8] IF x IS NOT NULL AND NOT isnan(x)]) = 8
                THEN CAST(len([k FOR k IN range(1, 8) IF features[k] > features[k + 1]]) >= 4 AS INTEGER) END AS prediction
FROM feature_rows
"""
