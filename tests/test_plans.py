"""The physical plans are the ones intended for large inputs."""

import pytest

from skyway import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_dedups_map_side_with_one_shuffle(spark, sf0001):
    plan = _plan(Q.silver(spark, sf0001))
    assert plan.count("WindowGroupLimit") == 2  # partial before the exchange, final after it
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters" in plan


def test_top_k_is_not_a_full_sort(spark, sf0001):
    plan = _plan(Q.most_delayed_routes(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(Q.upload_lag_distribution(spark, sf0001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.count(":") == 4  # fl_date, year, month, day


@pytest.mark.parametrize("name", [
    "avg_delay_by_airline", "rolling_7day_delay_by_airline", "delay_percentiles_by_airline",
    "approx_distinct_routes_by_airline", "column_null_profile", "late_corrections_report",
    "check_upload_headers", "cleaning_report", "stratified_sample_by_airline",
])
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(getattr(Q, name)(spark, sf0001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_gold_reads_only_the_columns_it_needs(spark, sf0001, scratch_dir):
    import os

    from skyway.plans import gold as G
    from skyway.plans import pipeline as P
    from skyway.sources import lake as L
    from skyway.sources import tables as T

    silver_path = os.path.join(scratch_dir, "silver")
    P.bronze_to_silver(T.flight_records(spark, sf0001), T.uploads(spark, sf0001), silver_path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(G.gold_measures(L.read_silver(spark, silver_path)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    # airline, origin, dest, fl_number, two delays, cancelled, five causes; month comes from the folder names
    assert read_schema.count(":") == 12
    assert plan.count("Exchange") == 1 and "Expand" in plan
