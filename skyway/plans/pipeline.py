"""Lake jobs: raw to silver, silver to gold, the logged full refresh, the
catalog, compaction and the per-upload silver merge."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyway import schema as S
from skyway.operators.quality import ValidationError
from skyway.plans import gold as G
from skyway.plans import silver as SV
from skyway.plans.raw_reports import silver_rules
from skyway.plans.runs import RUN_LOG_SCHEMA, RunRecord, append_run_events, error_json, iso_utc
from skyway.sources import catalog as C
from skyway.session import shared_dir
from skyway.sources import lake as L
from skyway.sources import snapshots as SN

log = logging.getLogger(__name__)


@dataclass
class SilverResult:
    """What one silver build wrote."""

    path: str
    violations: dict[str, int]
    at: dt.datetime


def bronze_to_silver(raw: DataFrame, uploads: DataFrame, silver_path: str, at: dt.datetime | None = None,
                     quarantine_path: str | None = None) -> SilverResult:
    """Clean raw lines into silver, validate, and replace silver at `silver_path`.

    Silver is computed and written once, laid out by flight date; the rules are
    counted on the way. Readers see the new flights all at once after that, and a
    fatal rule raises before, leaving the previous silver intact. Warnings keep
    their rows.
    Rows dropped for a bad key go to `quarantine_path` when given.
    """
    shared_dir(raw.sparkSession)
    at = at or SV.run_stamp()
    violations = SN.replace_partitions(SV.silver_frame(raw, uploads, at), silver_path, S.SILVER_PARTITIONS, rules=silver_rules())
    if quarantine_path:
        SV.quarantined_rows(raw).write.mode("overwrite").parquet(quarantine_path)
    return SilverResult(silver_path, violations, at)


GOLD_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])


def silver_to_gold(spark: SparkSession, silver_path: str, gold_root: str, at: dt.datetime | None = None) -> DataFrame:
    """Build and publish the five gold tables with one shared timestamp.

    Refuses missing or empty silver before writing anything. Silver is read
    once (one GROUPING SETS aggregate); the small multi-grain result is
    checkpointed and split into the tables, each written as one Parquet file
    under `gold_root/<table>/`. Returns one row per table with its row count.
    """
    shared_dir(spark)
    silver = L.require_non_empty(spark, silver_path)
    at = at or SV.run_stamp()
    measures = G.gold_measures(silver).checkpoint()
    log.warning("silver rows: %d", measures.filter(F.col("_grain") == 15).first()["_flights"])
    tables = G.stamp_run({name: build(measures) for name, build in G.GOLD_BUILDERS.items()}, at)
    paths = L.publish_tables(tables, gold_root)
    counts = [(name, spark.read.parquet(p).count(), at) for name, p in paths.items()]
    return spark.createDataFrame(counts, GOLD_REPORT_SCHEMA)


@dataclass
class LakePaths:
    """Locations of one lake: raw input, silver, gold and the run log.

    `silver_table` names the catalog table over silver, if it is registered.
    """

    raw: str
    silver: str
    gold: str
    run_log: str
    quarantine: str | None = None
    silver_table: str | None = None


def _with_retry(stage: Callable[[], object], retries: int) -> object:
    """Run a stage, retrying on failure; a data-quality failure is final, as
    a rerun over the same data would fail the same way."""
    for attempt in range(retries + 1):
        try:
            return stage()
        except ValidationError:
            raise
        except Exception:
            if attempt == retries:
                raise
            log.warning("stage failed; retrying (%d of %d)", attempt + 1, retries)
    return None


def refresh_lake(spark: SparkSession, raw: DataFrame, uploads: DataFrame, paths: LakePaths,
                 pipeline_name: str, retries: int = 1) -> DataFrame:
    """Full rebuild, raw to silver to gold, recorded in the run log.

    Appends RUNNING before any work, then SUCCEEDED, or FAILED with the error
    as JSON. A stage may be retried `retries` times. When silver fails, gold is
    not touched and the error is raised after logging. A registered silver
    table shows the new flight dates afterwards. Returns the records this run
    appended.
    """
    start = dt.datetime.now(dt.timezone.utc)
    run_id = iso_utc(start)
    base = dict(pipeline_name=pipeline_name, run_id=run_id, start_time=run_id,
                input_path=paths.raw, output_path=paths.gold)
    records = [RunRecord(status="RUNNING", end_time=None, **base)]
    append_run_events(spark, records[-1:], paths.run_log)
    at = start
    try:
        _with_retry(lambda: bronze_to_silver(raw, uploads, paths.silver, at, paths.quarantine), retries)
        if paths.silver_table:
            C.recover_partitions(spark, paths.silver_table)
        _with_retry(lambda: silver_to_gold(spark, paths.silver, paths.gold, at).collect(), retries)
    except Exception as e:
        records.append(RunRecord(status="FAILED", end_time=iso_utc(dt.datetime.now(dt.timezone.utc)),
                                 error_message=error_json(e), **base))
        append_run_events(spark, records[-1:], paths.run_log)
        raise
    records.append(RunRecord(status="SUCCEEDED", end_time=iso_utc(dt.datetime.now(dt.timezone.utc)), **base))
    append_run_events(spark, records[-1:], paths.run_log)
    return spark.createDataFrame([r.as_row() for r in records], RUN_LOG_SCHEMA)


CATALOG_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("partition_count", T.LongType()),
])

GOLD_COLUMNS = {
    "avg_delay_by_airline": [("airline", "STRING"), ("avg_arr_delay", "DOUBLE"), ("avg_dep_delay", "DOUBLE"),
                             ("total_flights", "BIGINT")],
    "cancellation_by_airline": [("airline", "STRING"), ("total_flights", "BIGINT"), ("total_cancelled", "DOUBLE"),
                                ("cancellation_rate_pct", "DOUBLE")],
    "delay_cause_breakdown": [("delay_cause", "STRING"), ("total_delay_minutes", "DOUBLE")],
    "most_delayed_routes": [("origin", "STRING"), ("dest", "STRING"), ("avg_arr_delay", "DOUBLE"),
                            ("total_flights", "BIGINT")],
    "monthly_delay_trend": [("month", "INT"), ("avg_arr_delay", "DOUBLE"), ("avg_dep_delay", "DOUBLE"),
                            ("total_flights", "BIGINT")],
}


def register_lake_catalog(spark: SparkSession, database: str, silver_path: str, gold_root: str,
                          location: str | None = None) -> DataFrame:
    """Register the five gold tables and partitioned `silver_flights`, repair
    silver's partitions, and report rows and partitions each table shows."""
    C.create_database(spark, database, location)
    for name, cols in GOLD_COLUMNS.items():
        C.register_external_table(spark, f"{database}.{name}", cols + [("ingestion_timestamp", "TIMESTAMP")],
                                  f"{gold_root.rstrip('/')}/{name}")
    silver_name = f"{database}.silver_flights"
    C.register_external_table(spark, silver_name, S.CATALOG_SILVER_COLUMNS, silver_path,
                              partitioned_by=[("year", "INT"), ("month", "INT"), ("day", "INT")])
    C.recover_partitions(spark, silver_name)
    report = []
    for name in [*GOLD_COLUMNS, "silver_flights"]:
        full = f"{database}.{name}"
        report.append((name, spark.table(full).count(), C.partition_count(spark, full)))
    return spark.createDataFrame(report, CATALOG_REPORT_SCHEMA)


def compact_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Lay silver out by flight month instead of day, which makes fewer and larger files.

    The monthly files replace the daily ones once all of them are written; until
    then, and for readers at work, the daily ones stay. Later merges rewrite whole
    months. Returns one row per month partition.
    """
    daily = L.read_silver(spark, silver_path)
    SN.replace_partitions(daily, silver_path, ["year", "month"], label="monthly")
    return L.read_silver(spark, silver_path).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("day").alias("days"))
