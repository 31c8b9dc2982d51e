"""Gapless positions, exact quantiles and average ranks against plain Python."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pharmaspend.functions.ranking import average_ranks, exact_quantiles, with_positions


def test_positions_are_gapless_across_partitions(spark):
    # 100,001 rows over several partitions, ordered descending with a unique tie-break.
    df = spark.range(0, 100_001, numPartitions=7).withColumn("g", F.col("id") % 13)
    out = with_positions(df, [F.desc("g"), F.asc("id")], "pos", partitions=9)
    got = [(r["id"], r["pos"]) for r in out.collect()]
    expected = sorted(range(100_001), key=lambda i: (-(i % 13), i))
    assert sorted(p for _, p in got) == list(range(1, 100_002))
    assert {i: p for i, p in got} == {i: n for n, i in enumerate(expected, start=1)}


def test_exact_quantiles_match_numpy_with_mostly_equal_values(spark):
    few = [1.0, 2.0, 4.0, 10.0, 10.0, -3.5, 7.25]
    many = [5.0] * 9_000 + [float(i) for i in range(1_000)]
    rows = [(a, b) for a, b in zip(few + [None] * (len(many) - len(few)), many, strict=True)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(6)
    for q in (0.0, 0.25, 0.5, 0.9, 0.95, 1.0):
        got = exact_quantiles(df, {"x": F.col("a"), "y": F.col("b")}, q).first()
        assert tuple(got) == (float(np.quantile(few, q)), float(np.quantile(many, q)))


def test_exact_quantile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "v double, w double")
    assert tuple(exact_quantiles(df, {"v": F.col("v"), "w": F.col("w")}, 0.5).first()) == (None, 1.0)
    assert tuple(exact_quantiles(df.limit(0), {"v": F.col("v")}, 0.5).first()) == (None,)


def test_average_ranks_share_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0)], "k string, v double")
    got = {r["k"]: r["r"] for r in average_ranks(df, "v", "r").collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0}
