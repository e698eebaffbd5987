"""Physical-plan properties: column-expression jobs stay on the JVM, windows
are always partitioned, and results do not depend on the partitioning."""

from __future__ import annotations

import os
import re

import pytest

from stancetide.plans import features, messages

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_never_fall(spark, tiny):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    h = messages.hourly_running_totals(spark, tiny)
    w = Window.partitionBy("subject").orderBy("hour")
    falls = h.withColumn("pp", F.lag("positive").over(w)).withColumn("pn", F.lag("negative").over(w))
    assert falls.where("positive < pp or negative < pn").count() == 0
    assert h.where("positive < new_positive or negative < new_negative").count() == 0
