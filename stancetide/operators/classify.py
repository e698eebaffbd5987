"""Labelling posts: the deterministic baseline and pluggable text models.

One interface serves every classifier, in batch and on a stream: a text column
goes in, ``label`` comes out, and a model may add class probabilities.

A text model is described by :class:`TextModel`: a loader that returns a
function from a NumPy array of texts to an ``(n, 3)`` array of logits for
Negative, Neutral and Positive.  Spark's ``predict_batch_udf`` calls the
loader once per Python worker and feeds it Arrow batches of ``batch_size``
texts, so a heavy model is loaded once, not per post.  A text is cut only where
the model declares a limit of characters.  Softmax and argmax then run as native
column expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from stancetide.functions.labels import LABELS, argmax_label, baseline_label, softmax
from stancetide.functions.text import clean_text
from stancetide.session import ship_package


@dataclass(frozen=True)
class TextModel:
    """A three-class text model.

    ``load`` must be picklable (a module-level function or a ``functools.partial``);
    it runs on executors and returns ``predict(texts: np.ndarray) -> np.ndarray``.
    """

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    max_input_chars: int | None = None
    batch_size: int = 512
    preprocess: bool = True


def label_baseline(df: DataFrame, key: tuple[str, ...] = ("topic", "partition", "offset"), seed: int = 42) -> DataFrame:
    """Add ``label`` from the reproducible coin-flip classifier keyed by ``key``."""
    return df.withColumn("label", baseline_label(*key, seed=seed))


def model_logits(model: TextModel) -> Callable[[Column], Column]:
    """A column function mapping texts to an ``array<float>`` of logits."""
    from pyspark.ml.functions import predict_batch_udf

    udf = predict_batch_udf(model.load, return_type=ArrayType(FloatType()), batch_size=model.batch_size)

    def apply(text: Column) -> Column:
        whole = F.coalesce(text, F.lit(""))
        read = whole if model.max_input_chars is None else F.substring(whole, 1, model.max_input_chars)
        return F.when(text.isNotNull(), udf(read))

    return apply


def score_posts(df: DataFrame, model: TextModel, text: str = "tweet", *, keep_clean: bool = False) -> DataFrame:
    """Add ``p_negative``, ``p_neutral``, ``p_positive`` and ``label``.

    With ``model.preprocess`` the text is cleaned first (links, mentions,
    hashtags and non-letters removed); an empty cleaned text is still scored.
    A null text gives null scores and a null label.
    """
    ship_package(df.sparkSession)
    src = clean_text(text) if model.preprocess else F.col(text)
    staged = df.withColumn("clean", src)
    # Logits land in their own column first: a Python UDF cannot sit inside
    # the higher-order functions that compute softmax and argmax.
    with_logits = staged.withColumn("_logits", model_logits(model)(F.col("clean")))
    scored = with_logits.withColumn("_p", softmax("_logits")).drop("_logits")
    out = scored.withColumns(
        {
            "p_negative": F.col("_p")[0],
            "p_neutral": F.col("_p")[1],
            "p_positive": F.col("_p")[2],
            "label": argmax_label(F.col("_p"), LABELS),
        }
    ).drop("_p")
    return out if keep_clean else out.drop("clean")


# --- stand-in model -------------------------------------------------------------


def _digest_logits(texts: np.ndarray) -> np.ndarray:
    out = np.empty((len(texts), 3), dtype=np.float32)
    for i, t in enumerate(texts):
        d = hashlib.md5(str(t).encode("utf-8")).digest()
        out[i] = [(d[0] - 128) / 32.0, (d[1] - 128) / 32.0, (d[2] - 128) / 32.0]
    return out


def load_digest_model() -> Callable[[np.ndarray], np.ndarray]:
    """Loader of the stand-in model (nothing to load; returns the scoring function)."""
    return _digest_logits


# A fixed stand-in for a real sentiment model, for checking the inference path:
# logit k = (byte k of md5(text as UTF-8) - 128) / 32 for k = 0, 1, 2.  It is
# exact in float32 and reproducible anywhere; it says nothing about sentiment.
DIGEST_STANDIN = TextModel(load=load_digest_model, batch_size=1024, preprocess=True)


def digest_logits_column(text: Column) -> Column:
    """The stand-in model's logits as a native expression (for plan checks and
    cross-engine comparison; the job itself goes through the model UDF)."""
    h = F.md5(F.encode(text, "UTF-8"))
    return F.array(
        *[((F.conv(F.substring(h, 2 * k + 1, 2), 16, 10).cast("int") - 128) / F.lit(32.0)).cast("float") for k in range(3)]
    )
