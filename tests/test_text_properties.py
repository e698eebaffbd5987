"""Properties of text cleaning over generated and real texts."""

from __future__ import annotations

import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stancetide.functions.text import clean_text, strip_ws
from walked_text import cleaned, stripped

# Characters the generated texts draw from: ASCII, Latin-1 and other letters,
# digits and numbers, separators, link and tag punctuation, emoji, controls.
ALPHABET = list(
    "abcXYZ019_@#:/.-'\" \t\n\r\x0b\x0c\x1c\x1f\x85"
    "       　‍⁦⁩﻿"
    "éñßøΩπжЖ中文٣²½\U0001f525\U0001f5f3"
) + ["http", "https://x.co/a", "@user_1", "#Tag9"]


texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join), min_size=50, max_size=50)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_clean_and_strip_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r["i"]: (r["c"], r["s"]) for r in df.select("i", clean_text("t").alias("c"), strip_ws("t").alias("s")).collect()}
    for i, t in enumerate(batch):
        assert got[i] == (cleaned(t), stripped(t)), repr(t)


def test_cleaned_table_holds_only_words(spark, data_dir):
    from stancetide.plans import messages

    shape = re.compile(r"^([a-z]+( [a-z]+)*)?$")
    for r in messages.cleaned_texts(spark, os.path.join(data_dir, "sf0.01")).collect():
        assert shape.match(r["clean"]), r["clean"]
