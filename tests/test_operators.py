"""General operators on small made-up frames."""

from skyway.operators import aggregate as AG
from skyway.operators.clean import cast_numeric, drop_null_keys, fill_defaults
from skyway.operators.quality import FATAL, WARNING, Rule, ValidationError, enforce

import pytest
from pyspark.sql import functions as F


def test_group_rate_and_min_support(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 0.0), ("a", 3.0, 0.0), ("b", 4.0, 1.0)],
                               "k string, fl_number double, flag double")
    out = {r["k"]: r for r in AG.group_rate(df, ["k"], "flag").collect()}
    assert out["a"]["rate_pct"] == 33.33 and out["b"]["rate_pct"] == 100.0
    assert [r["k"] for r in AG.min_support(AG.group_rate(df, ["k"], "flag"), "total_flights", 2).collect()] == ["a"]


def test_column_totals_keep_null_for_all_null(spark):
    df = spark.createDataFrame([(1.4, None), (2.2, None)], "x double, y double")
    row = AG.column_totals(df, ["x", "y"]).first()
    assert row["x"] == 4.0 and row["y"] is None


def test_unpivot_keeps_nulls_and_relabel(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    long = AG.unpivot_measures(df, [], ["a", "b"], "name", "value")
    rows = long.select(AG.relabel("name", {"a": "A"}).alias("name"), "value").collect()
    assert sorted((r["name"], r["value"]) for r in rows if r["value"] is not None) == [("A", 1.0)]
    assert len(rows) == 2


def test_top_k_and_preview(spark):
    df = spark.createDataFrame([(k, v) for k, v in zip("abcde", [3.0, None, 3.0, 1.0, 2.0])], "k string, v double")
    assert [r["k"] for r in AG.top_k(df, 3, AG.order_desc("v", "k")).collect()] == ["a", "c", "e"]
    assert AG.preview(df, 2).count() == 2


def test_cleaning_operators(spark):
    df = spark.createDataFrame([("1", None, "x"), ("bad", 1.0, None)], "n string, f double, key string")
    typed = cast_numeric(df, ["n", "missing"])
    assert [r["n"] for r in typed.collect()] == [1.0, None]
    assert drop_null_keys(df, ["key"]).count() == 1
    assert fill_defaults(df, {"f": 0.0}).filter(F.col("f").isNull()).count() == 0


def test_enforce_raises_on_fatal_only(spark):
    df = spark.createDataFrame([(-1.0, 1.0)], "d double, w double")
    assert enforce(df, [Rule("warn", WARNING, F.col("w") > 0)]) == {"warn": 1}
    with pytest.raises(ValidationError):
        enforce(df, [Rule("neg", FATAL, F.col("d") < 0)])


def test_group_means_round_and_count(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", 2.5)], "k string, v double")
    out = {r["k"]: r for r in AG.group_means(df, ["k"], {"m": "v"}, "n", count_of="*").collect()}
    assert out["a"]["m"] == 1.5 and out["a"]["n"] == 3 and out["b"]["m"] == 2.5


def test_percentages_multiply_before_they_divide(spark):
    row = spark.range(1).select(AG.pct(F.lit(23), F.lit(160)).alias("p"), AG.pct(F.lit(1), F.lit(0)).alias("none")).first()
    assert row["p"] == 14.38 and row["none"] is None
