from pyspark.sql import functions as F

from stancetide.functions.text import clean_stages, clean_text, strip_ws

# Cleaning cases made up for the test: input, expected model text.
CLEAN_CASES = [
    ("Great PLAN! https://example.com/a @sam #win", "great plan"),
    ("see https:// tail-of-link … now", "see tailoflink now"),
    ("don't pay $120,000", "dont pay"),
    ("@joséx café", "caf"),
    ("a b\tc\nd", "a b c d"),
    ("me@example.com", "mecom"),
    ("HTTPS://X.CO", "httpsxco"),
    ("http alone", "http alone"),
    ("⁦ @news ⁩ #only 123", ""),
    ("x y　z\u0085w", "x y z w"),
    (None, None),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "i int, t string")
    got = dict(df.select("i", clean_text("t").alias("c")).collect())
    for i, (_, want) in enumerate(CLEAN_CASES):
        assert got[i] == want, (CLEAN_CASES[i], got[i])


def test_cleaning_is_not_idempotent(spark):
    df = spark.createDataFrame([("HTTPS://X.CO",)], "t string")
    once = df.select(clean_text("t").alias("c"))
    twice = once.select(clean_text("c").alias("c")).first()[0]
    assert once.first()[0] == "httpsxco"
    assert twice == ""


def test_stages_are_cumulative(spark):
    df = spark.createDataFrame([("Hi @a #b http://x 9é  Z",)], "t string")
    s = df.select(*[c.alias(n) for n, c in clean_stages("t").items()]).first()
    assert s["no_urls"] == "Hi @a #b  9é  Z"
    assert s["no_mentions"] == "Hi  #b  9é  Z"
    assert s["no_hashtags"] == "Hi    9é  Z"
    assert s["letters"] == "Hi      Z"
    assert s["collapsed"] == "Hi Z"
    assert s["clean"] == "hi z"


def test_strip_matches_python(spark):
    samples = [" a ", " b ", "‍c", "\t\r\nd\x1c", "", "   ", "e\u0085", "﻿f"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_fragments_and_lines(spark):
    from stancetide.functions.text import flatten_lines, join_fragments

    df = spark.createDataFrame([(["a", "b\nc"],), ([],)], "f array<string>")
    got = [r[0] for r in df.select(flatten_lines(join_fragments("f"))).collect()]
    assert got == ["a b c ", ""]
    assert spark.range(1).select(flatten_lines(F.lit("x\r\ty"))).first()[0] == "x\r y"
