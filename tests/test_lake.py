"""Writing, guarding, scanning and registering the lake's tables."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from skyway import queries as Q
from skyway.operators.quality import ValidationError
from skyway.plans import pipeline as P
from skyway.sources import lake as L
from skyway.sources import tables as T
from tests.helpers import flight, raw_rows, uploads_for

A = "raw/flights/year=2023/month=01/day=06/a.csv"


def test_silver_round_trip_and_pruning(spark, sf0001, scratch_dir):
    silver_path = os.path.join(scratch_dir, "silver")
    P.bronze_to_silver(T.flight_records(spark, sf0001), T.uploads(spark, sf0001), silver_path)
    stored = L.read_silver(spark, silver_path)
    built = Q.silver(spark, sf0001)
    assert stored.drop("ingestion_timestamp").exceptAll(built.drop("ingestion_timestamp").select(
        *stored.drop("ingestion_timestamp").columns)).count() == 0
    assert stored.count() == built.count()
    by_day = stored.groupBy("year", "month", "day").count().count()
    assert by_day == built.select("fl_date").distinct().count()
    one_day = stored.where(L.partition_filter({"year": 2023, "month": 1, "day": 1}))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert one_day.select("_metadata.file_path").distinct().count() == 1


def test_fatal_rule_keeps_previous_silver(spark, scratch_dir):
    silver_path = os.path.join(scratch_dir, "silver")
    ups = uploads_for(spark, {A: dt.datetime(2023, 1, 6)})
    P.bronze_to_silver(raw_rows(spark, [flight(source_file=A)]), ups, silver_path)
    bad = raw_rows(spark, [flight(source_file=A, fl_number="2", distance="-1")])
    with pytest.raises(ValidationError):
        P.bronze_to_silver(bad, ups, silver_path)
    assert [r["fl_number"] for r in L.read_silver(spark, silver_path).collect()] == [100.0]


def test_rewrite_drops_vanished_dates(spark, scratch_dir):
    silver_path = os.path.join(scratch_dir, "silver")
    ups = uploads_for(spark, {A: dt.datetime(2023, 1, 6)})
    P.bronze_to_silver(raw_rows(spark, [flight(source_file=A), flight(source_file=A, fl_date="2023-01-07")]),
                       ups, silver_path)
    P.bronze_to_silver(raw_rows(spark, [flight(source_file=A)]), ups, silver_path)
    assert L.read_silver(spark, silver_path).select("day").distinct().collect()[0]["day"] == 5
    assert L.read_silver(spark, silver_path).select("_metadata.file_path").distinct().count() == 1


def test_missing_and_empty_silver_refused(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        P.silver_to_gold(spark, os.path.join(scratch_dir, "nothing"), os.path.join(scratch_dir, "gold"))
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with pytest.raises(ValueError):
        P.silver_to_gold(spark, empty, os.path.join(scratch_dir, "gold"))


def test_gold_share_one_stamp_and_catalog(spark, sf0001, scratch_dir):
    silver_path = os.path.join(scratch_dir, "silver")
    gold = os.path.join(scratch_dir, "gold")
    P.bronze_to_silver(T.flight_records(spark, sf0001), T.uploads(spark, sf0001), silver_path)
    report = P.silver_to_gold(spark, silver_path, gold).collect()
    assert len({r["ingestion_timestamp"] for r in report}) == 1
    stamps = {spark.read.parquet(os.path.join(gold, r["table_name"])).first()["ingestion_timestamp"] for r in report}
    assert stamps == {report[0]["ingestion_timestamp"]}
    cat = {r["table_name"]: r for r in P.register_lake_catalog(
        spark, "lake_test", silver_path, gold, location=os.path.join(scratch_dir, "db")).collect()}
    silver_rows = L.read_silver(spark, silver_path).count()
    assert cat["silver_flights"]["row_count"] == silver_rows
    assert cat["silver_flights"]["partition_count"] == L.read_silver(spark, silver_path).select("fl_date").distinct().count()
    assert "fl_number" not in spark.table("lake_test.silver_flights").columns
    assert cat["delay_cause_breakdown"]["row_count"] == 5


def test_refresh_logs_success_and_failure(spark, scratch_dir):
    ups = uploads_for(spark, {A: dt.datetime(2023, 1, 6)})
    paths = P.LakePaths(raw="raw", silver=os.path.join(scratch_dir, "s"), gold=os.path.join(scratch_dir, "g"),
                        run_log=os.path.join(scratch_dir, "log"))
    ok = P.refresh_lake(spark, raw_rows(spark, [flight(source_file=A)]), ups, paths, "job").collect()
    assert [r["status"] for r in ok] == ["RUNNING", "SUCCEEDED"] and ok[0]["run_id"] == ok[1]["start_time"]
    gold_before = spark.read.parquet(os.path.join(paths.gold, "avg_delay_by_airline")).collect()
    with pytest.raises(ValidationError):
        P.refresh_lake(spark, raw_rows(spark, [flight(source_file=A, distance="-5")]), ups, paths, "job")
    log = spark.read.parquet(paths.run_log).collect()
    failed = [r for r in log if r["status"] == "FAILED"]
    assert len(failed) == 1 and "ValidationError" in failed[0]["error_message"]
    assert spark.read.parquet(os.path.join(paths.gold, "avg_delay_by_airline")).collect() == gold_before


def test_refresh_shows_new_dates_in_the_catalog(spark, scratch_dir):
    ups = uploads_for(spark, {A: dt.datetime(2023, 1, 6)})
    paths = P.LakePaths(raw="raw", silver=os.path.join(scratch_dir, "s"), gold=os.path.join(scratch_dir, "g"),
                        run_log=os.path.join(scratch_dir, "log"))
    P.refresh_lake(spark, raw_rows(spark, [flight(source_file=A)]), ups, paths, "job")
    P.register_lake_catalog(spark, "lake_refresh", paths.silver, paths.gold, location=os.path.join(scratch_dir, "db"))
    paths.silver_table = "lake_refresh.silver_flights"
    later = [flight(source_file=A, fl_date=f"2023-01-0{day}") for day in (3, 4)]
    P.refresh_lake(spark, raw_rows(spark, later), ups, paths, "job")
    assert sorted(r["day"] for r in spark.table(paths.silver_table).collect()) == [3, 4]
    assert spark.sql(f"SHOW PARTITIONS {paths.silver_table}").count() == 2


def test_business_questions_as_sql_on_the_catalog(spark, sf0001, scratch_dir):
    from skyway.plans.business_sql import BUSINESS_QUESTIONS, ONE_DAY_OF_SILVER

    silver_path = os.path.join(scratch_dir, "silver")
    gold = os.path.join(scratch_dir, "gold")
    P.bronze_to_silver(T.flight_records(spark, sf0001), T.uploads(spark, sf0001), silver_path)
    P.silver_to_gold(spark, silver_path, gold).collect()
    P.register_lake_catalog(spark, "lake_sql", silver_path, gold, location=os.path.join(scratch_dir, "db")).collect()
    for name, sql in BUSINESS_QUESTIONS.items():
        via_sql = [tuple(r) for r in spark.sql(sql.format(db="lake_sql")).collect()]
        via_df = [tuple(r) for r in getattr(Q, name)(spark, sf0001).collect()]
        assert via_sql == via_df, name
    day = spark.sql(ONE_DAY_OF_SILVER.format(db="lake_sql", year=2023, month=1, day=1))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert day.count() == L.read_silver(spark, silver_path).where("fl_date = DATE'2023-01-01'").count()


def test_compact_monthly_keeps_every_row(spark, odd, scratch_dir):
    silver_path = os.path.join(scratch_dir, "silver")
    P.bronze_to_silver(T.flight_records(spark, odd), T.uploads(spark, odd), silver_path)
    silver = L.read_silver(spark, silver_path)  # opened before, it still shows the daily files
    report = P.compact_silver(spark, silver_path).collect()
    exp = {(r["year"], r["month"]): (r["rows"], r["days"]) for r in silver.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("day").alias("days")).collect()}
    assert {(r["year"], r["month"]): (r["rows"], r["days"]) for r in report} == exp
    monthly = L.read_silver(spark, silver_path)
    assert monthly.select(*silver.columns).exceptAll(silver).count() == 0 and monthly.count() == silver.count()
    files = monthly.select("_metadata.file_path").distinct().count()
    assert files <= 2 * len(exp)


def test_preview_rows_are_silver_rows(spark, sf0001):
    preview = Q.preview_silver(spark, sf0001).drop("ingestion_timestamp")
    assert preview.count() == 10
    silver = Q.silver(spark, sf0001).drop("ingestion_timestamp")
    assert preview.exceptAll(silver).count() == 0


def test_scan_footprint(spark, odd):
    rows = {r["scan"]: r for r in Q.scan_footprint(spark, odd).collect()}
    silver = Q.silver(spark, odd)
    days = silver.select("fl_date").distinct().count()
    one_day = silver.filter("fl_date = DATE'2023-01-01'").count()
    assert rows["all"]["partitions"] == days and rows["all"]["rows"] == silver.count()
    assert rows["one_day"]["partitions"] == 1 and rows["one_day"]["rows"] == one_day
    assert rows["all"]["saved_pct"] == 0.0
    assert rows["one_day"]["saved_pct"] == round(100 * (1 - rows["one_day"]["bytes"] / rows["all"]["bytes"]), 2)


def test_dashboard_extract_agrees_with_gold(spark, sf0001):
    ext = {(r["panel"], r["label"]): r["value"] for r in Q.bi_dashboard_extract(spark, sf0001).collect()}
    assert ext[("overall", "flights")] == Q.silver(spark, sf0001).count()
    for r in Q.avg_delay_by_airline(spark, sf0001).collect():
        assert ext[("airline_avg_arr_delay", r["airline"])] == r["avg_arr_delay"]
    shares = [v for (p, _), v in ext.items() if p == "delay_cause_share_pct" and v is not None]
    assert len(shares) == 5 and abs(sum(shares) - 100) < 0.05


def test_a_failed_table_leaves_all_published_ones(spark, scratch_dir):
    root = os.path.join(scratch_dir, "gold")
    old = {name: spark.createDataFrame([(1,)], "v int") for name in "abcde"}
    L.publish_tables(old, root)
    new = {name: spark.createDataFrame([(2,)], "v int") for name in "abcde"}
    new["c"] = new["c"].select(F.raise_error(F.lit("fails on purpose")).alias("v"))
    with pytest.raises(Exception, match="fails on purpose"):
        L.publish_tables(new, root)
    assert [spark.read.parquet(f"{root}/{name}").first()["v"] for name in "abcde"] == [1] * 5


def test_local_session_without_a_checkpoint_folder(scratch_dir):
    code = (
        "from pyspark.sql import SparkSession\n"
        "from skyway.session import shared_dir\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert shared_dir(spark) == shared_dir(spark)\n"
        "assert spark.range(3).checkpoint().count() == 3\n"
    )
    env = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "TMPDIR": scratch_dir}
    subprocess.run([sys.executable, "-c", code], cwd=scratch_dir, env=env, check=True)
