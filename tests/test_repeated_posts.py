"""Repeated posts: what counts as one post, and how little of the posts is shuffled."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import pytest

from stancetide.plans import messages

T = [dt.datetime(2026, 10, 1, h, tzinfo=dt.UTC) for h in range(6)]


def _value(username, tweet) -> bytes:
    return json.dumps({"username": username, "tweet": tweet}).encode()


# Messages made up for the test: topic, partition, offset, timestamp, value.
LANDED = [
    ("x_posts", 0, 0, T[3], _value("ann", "vote")),
    ("x_posts", 0, 0, T[3], _value("ann", "vote")),  # landed twice
    ("x_posts", 0, 1, T[1], _value("ann", "vote")),
    ("x_posts", 1, 0, T[1], _value("ann", "vote")),
    ("x_posts", 1, 1, T[2], _value("bob", "vote")),
    ("x_posts", 1, 2, T[2], _value("bob", "Vote")),
    ("x_posts", 1, 3, T[0], _value("a", "b:c")),
    ("x_posts", 1, 4, T[0], _value("a:b", "c")),
    ("x", 5, 9, T[4], _value("cem", "b:c")),  # the same subject without the suffix
    (None, 3, 0, T[0], _value("ann", "vote")),
    ("y_posts", 0, 0, None, _value("ann", "vote")),
    ("y_posts", 0, 1, T[5], _value("ann", " ")),
    ("y_posts", 0, 2, T[5], _value("ann", "")),
    ("y_posts", 0, 3, T[5], _value(None, "vote")),
    ("y_posts", 0, 4, T[5], None),
    ("y_posts", 0, 5, T[5], b"not json"),
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("landed"))
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    spark.createDataFrame(LANDED, schema).write.parquet(f"{folder}/post_messages.parquet")
    return folder


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]


def test_most_repeated_posts(spark, landed):
    x = [("x", 1, "vote", 4, 2), ("x", 2, "b:c", 2, 2), ("x", 3, "Vote", 1, 1)]
    others = [("y", 1, " ", 1, 1), ("y", 2, "vote", 1, 1), (None, 1, "vote", 1, 1)]
    assert {*map(tuple, messages.most_repeated_posts(spark, landed, k=3).collect())} == {*x, *others}


def test_ranking_and_counting_senders_share_one_shuffle_of_the_posts(spark, landed):
    assert "ReusedExchange" in _final_plan(messages.most_repeated_posts(spark, landed))


def test_unique_post_totals(spark, landed):
    def positive(key: str) -> bool:
        return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 2 == 1

    # All posts of a subject, and the earliest record of each distinct one.
    subjects = {
        "x": (8, ["x_posts:0:1", "x_posts:1:1", "x_posts:1:2", "x_posts:1:3", "x_posts:1:4", "x:5:9"]),
        "y": (2, ["y_posts:0:0", "y_posts:0:1"]),
        None: (1, ["3:0"]),
    }
    got = {r["subject"]: tuple(r)[1:] for r in messages.unique_post_totals(spark, landed).collect()}
    for subject, (posts, first) in subjects.items():
        up = sum(map(positive, first))
        assert got.pop(subject) == (up, len(first) - up, posts, len(first))
    assert not got


def test_totals_of_unique_posts_shuffle_no_texts(spark, landed):
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", _final_plan(messages.unique_post_totals(spark, landed)))
    assert shuffles and not any("tweet" in keys or "username" in keys for keys in shuffles)


def test_distinct_posts(spark, landed):
    def at(hour):
        return hour and hour.replace(tzinfo=None)

    want = {
        ("x", "ann", "vote", 3, at(T[1]), 0, 1),
        ("x", "bob", "vote", 1, at(T[2]), 1, 1),
        ("x", "bob", "Vote", 1, at(T[2]), 1, 2),
        ("x", "a", "b:c", 1, at(T[0]), 1, 3),
        ("x", "a:b", "c", 1, at(T[0]), 1, 4),
        ("x", "cem", "b:c", 1, at(T[4]), 5, 9),
        ("y", "ann", "vote", 1, None, 0, 0),
        ("y", "ann", " ", 1, at(T[5]), 0, 1),
        (None, "ann", "vote", 1, at(T[0]), 3, 0),
    }
    assert {*map(tuple, messages.distinct_posts(spark, landed).collect())} == want


def test_distinct_posts_shuffle_the_first_copy_once(spark, landed):
    # min_by would shuffle the first copy both as the value and as what it is ordered by.
    plan = _final_plan(messages.distinct_posts(spark, landed))
    assert "partial_min(" in plan and "min_by(" not in plan
