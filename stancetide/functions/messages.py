"""Message payload expressions: JSON decoding, validity and quarantine reasons.

A message value is UTF-8 JSON ``{"username": ..., "tweet": ...}``.  Fields are
read as text (a number keeps its JSON text), absent fields are null, and a
value that is not a JSON object decodes to null fields.  Extra fields are
ignored and ``\\uXXXX`` escapes, surrogate pairs included, become characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_SCHEMA = "username STRING, tweet STRING"
# A number as the value of a field.  Inside a text the quotes around the name would be escaped.
_NUMBER_FIELD = r'("(?:username|tweet)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?=\s*[,}])'

# Quarantine reasons, in the order they are tested.
NO_VALUE = "no_value"
BAD_JSON = "bad_json"
NO_USERNAME = "no_username"
NO_TWEET = "no_tweet"


def value_text(value: Column | str = "value") -> Column:
    """The message value as a string (binary values are read as UTF-8)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _read_value(text: Column, written: Column) -> Column:
    """Parse ``written``, a form of the value ``text``, into ``post`` and a ``hash`` that proves it whole."""
    whole = F.concat(F.lit('{"post":'), written, F.lit(',"hash":'), F.xxhash64(text).cast("string"), F.lit("}"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(whole, f"post STRUCT<{POST_SCHEMA}>, hash BIGINT", strict)


def with_post(df: DataFrame, value: Column | str = "value") -> DataFrame:
    """Add ``_post``, a struct ``(username, tweet)`` that is null if the value is not one JSON object.

    A parser stops at the end of the first object and would accept any text after
    it.  So the value is read as a field of a larger object, which ends with the
    value's hash: only if that is found again was the whole value one JSON value.
    Values with numbers for texts are read again with the numbers quoted, which
    keeps them as written.  The parsed value comes from a generator with one row per
    message, as Spark copies plain columns into every filter on them, and so parses again.
    """
    text = value_text(value)
    read = F.col("_read")
    numbers = [F.substring(read["post"][field], 1, 1).isin(*"-0123456789") for field in ("username", "tweet")]
    quoted = F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"')
    post = F.when(numbers[0] | numbers[1], _read_value(text, quoted)["post"]).otherwise(read["post"])
    staged = df.select("*", F.inline_outer(F.array(F.struct(_read_value(text, text).alias("_read")))))
    return staged.withColumn("_post", F.when(read["hash"] == F.xxhash64(text), post)).drop("_read")


def is_json_object(decoded: Column) -> Column:
    """True when a value was a JSON object."""
    return decoded.isNotNull()


def non_empty(c: Column) -> Column:
    """True for a non-null, non-empty string (whitespace-only counts as non-empty)."""
    return F.coalesce(F.length(c) > 0, F.lit(False))


def is_valid_post(username: Column | str = "username", tweet: Column | str = "tweet") -> Column:
    """A post is valid when username and tweet are both non-null and non-empty,
    tested before any stripping."""
    u = F.col(username) if isinstance(username, str) else username
    t = F.col(tweet) if isinstance(tweet, str) else tweet
    return non_empty(u) & non_empty(t)


def quarantine_reason(value: Column, decoded: Column) -> Column:
    """First reason that applies, or null for a clean post."""
    return (
        F.when(value.isNull(), F.lit(NO_VALUE))
        .when(~is_json_object(decoded), F.lit(BAD_JSON))
        .when(~non_empty(decoded["username"]), F.lit(NO_USERNAME))
        .when(~non_empty(decoded["tweet"]), F.lit(NO_TWEET))
    )


def subject_of_topic(topic: Column | str = "topic", suffix: str = "_posts") -> Column:
    """Subject name carried by a topic: the topic without its suffix."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.regexp_replace(t, _quote_regex(suffix) + "$", "")


def topic_of_subject(subject: Column | str = "subject", suffix: str = "_posts") -> Column:
    """Topic that carries a subject's posts."""
    s = F.col(subject) if isinstance(subject, str) else subject
    return F.concat(s, F.lit(suffix))


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def encode_post(username: Column | str = "username", tweet: Column | str = "tweet") -> Column:
    """JSON text of a post with exactly the fields ``username`` and ``tweet``."""
    u = F.col(username) if isinstance(username, str) else username
    t = F.col(tweet) if isinstance(tweet, str) else tweet
    return F.to_json(F.struct(u.alias("username"), t.alias("tweet")), {"ignoreNullFields": "false"})


def post_digest(username: Column | str = "username", tweet: Column | str = "tweet") -> Column:
    """32 bytes that are equal only for posts with the same username and tweet (their SHA-256).

    They stand for long texts where a job compares posts but doesn't return them.
    The length in front keeps apart posts that differ in where the username ends.
    """
    return F.unhex(F.sha2(F.concat(F.length(username), F.lit(":"), username, tweet), 256))


SOURCE_HEADER, POSITION_HEADER = "source", "position"


def record_headers(source: Column | str, position: Column | str) -> Column:
    """Message headers that say where a record comes from, whatever offset the broker gives it."""
    named = ((SOURCE_HEADER, source), (POSITION_HEADER, position))
    cols = [(key, F.col(c) if isinstance(c, str) else c) for key, c in named]
    return F.array(*[F.struct(F.lit(key).alias("key"), c.cast("string").cast("binary").alias("value")) for key, c in cols])


def header(key: str, headers: Column | str = "headers") -> Column:
    """The text of the first header named ``key``, null without one."""
    found = F.filter(headers, lambda h: h["key"] == key)
    return F.get(found, F.lit(0))["value"].cast("string")
