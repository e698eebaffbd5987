import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stancetide.operators.scans import previous_row, running


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"
        rows.append((key, i, rnd.randint(0, 5), rnd.choice([None, rnd.randint(0, 100)])))
    return spark.createDataFrame(rows, "k string, o long, v long, w long")


def test_running_sum_and_max_equal_plain_window(spark):
    df = _skewed(spark)
    blk = F.floor(F.col("o") / 37)
    w_inc = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    w_exc = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "o", F.sum("v").over(w_inc).alias("s"), F.max("w").over(w_exc).alias("m"))
    got = running(df, ["k"], blk, ["o"], "v", "s", how="sum")
    got = running(got, ["k"], blk, ["o"], "w", "m", how="max", inclusive=False).select("k", "o", "s", "m")
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_row_equals_lag(spark):
    df = _skewed(spark)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", F.lag("v").over(w).alias("prev_v"), F.lag("o").over(w).alias("prev_o"))
    got = previous_row(df, ["k"], F.floor(F.col("o") / 53), ["o"], ["v", "o"]).select("k", "o", "prev_v", "prev_o")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
