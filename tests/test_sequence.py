"""The parallel scan helpers equal a plain window, also with one very hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators.sequence import number_rows, rank_within, running_aggregates, running_total


def test_rank_and_running_total_match_window(spark):
    data = [(0 if i % 3 else i % 7, i, i % 5) for i in range(600)]
    df = spark.createDataFrame(data, "g bigint, o bigint, v bigint")
    w = Window.partitionBy("g").orderBy("o")
    expected = {(r["g"], r["o"]): (r["rn"], r["cum"]) for r in df.select(
        "g", "o", F.row_number().over(w).alias("rn"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum")).collect()}
    ranked = rank_within(df, ["g"], ["o"], "rn", chunks=6)
    summed = running_total(df, ["g"], ["o"], "v", "cum", chunks=6)
    got_rank = {(r["g"], r["o"]): r["rn"] for r in ranked.collect()}
    got_sum = {(r["g"], r["o"]): r["cum"] for r in summed.collect()}
    assert got_rank == {k: v[0] for k, v in expected.items()}
    assert got_sum == {k: v[1] for k, v in expected.items()}


def test_number_rows_is_dense(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(200)], "k bigint")
    out = number_rows(df, ["k"], "n", start=11, chunks=5)
    got = sorted((r["k"], r["n"]) for r in out.collect())
    assert got == [(i * 3, 11 + i) for i in range(200)]


def test_running_max_matches_window(spark):
    data = [(0 if i % 4 else i % 5, i, (i * 7) % 11 if i % 3 else None) for i in range(500)]
    df = spark.createDataFrame(data, "g bigint, o bigint, v bigint")
    w = Window.partitionBy("g").orderBy("o")
    value = F.when(F.col("v").isNotNull(), F.struct("v", "o"))
    expected = {(r["g"], r["o"]): (r["a"], r["b"]) for r in df.select(
        "g", "o", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("b")).collect()}
    got = running_aggregates(df, ["g"], ["o"], {"a": (value, "max", True), "b": (value, "max", False)},
                             chunks=7, chunk_by=(F.col("o"), True))
    assert {(r["g"], r["o"]): (r["a"], r["b"]) for r in got.collect()} == expected
