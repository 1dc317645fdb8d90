"""Summaries with exact medians, against Spark's own median and NumPy's."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.operators import stats


def test_exact_median_matches_the_built_in_one(spark):
    rng = np.random.default_rng(2)
    groups = {"normal": rng.normal(size=20_001), "heavy": rng.standard_cauchy(30_000) * 1e9, "ties": rng.integers(0, 3, 9_000) / 3,
              "two": [1.0, 2.0], "one": [7.5], "half": [0.0] * 500 + [1.0] * 500, None: [3.0, 1.0, 2.0]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("two", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in stats.summary(df, "v", ["g"]).collect()}
    assert set(got) == {*groups, "none"} and got["none"]["median"] is None and got["two"]["rows"] == 3
    for g, values in groups.items():
        assert (got[g]["min"], got[g]["max"]) == (min(values), max(values))
        assert got[g]["median"] == pytest.approx(np.median(values), abs=0, rel=1e-15)
    total = stats.summary(df, "v", []).first()
    assert total["median"] == df.agg(F.median("v")).first()[0] and total["rows"] == len(rows)


def test_whole_numbers_and_empty_tables(spark):
    df = spark.range(10).select((F.col("id") * 3).cast("int").alias("v"))
    assert tuple(stats.summary(df, "v", []).first()) == (10, 0, 27, 13.5, 13.5)
    empty = df.where("v < 0")
    assert tuple(stats.summary(empty, "v", []).first()) == (0, None, None, None, None)
    assert stats.summary(empty.withColumn("g", F.lit(1)), "v", ["g"]).collect() == []


def test_only_values_near_the_middle_are_ordered(spark):
    df = spark.range(200_000).select((F.hash("id") / 7).alias("v"), (F.col("id") % 2).alias("g"))
    out = stats.summary(df, "v", ["g"])
    assert out.count() == 2 and not any(math.isnan(r["median"]) for r in out.collect())
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile(" not in plan and "median(" not in plan
