"""Alerts for failed and for overdue runs, raised from the run log as its records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyway.functions.parsing import parse_iso_timestamp
from skyway.streaming.runner import read_parquet_or_none, run_available

ALERT_SCHEMA = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("error_message", T.StringType()),
])


def failed_runs(events: DataFrame) -> DataFrame:
    """One row per run with a FAILED record: the record with the greatest
    end time (NULLs last), as a streaming aggregation."""
    best = F.max(F.struct(F.col("end_time").isNotNull().alias("_has_end"), "end_time", "error_message"))
    return events.filter(F.col("status") == "FAILED").groupBy("pipeline_name", "run_id").agg(best.alias("_b")).select(
        "pipeline_name", "run_id", F.col("_b.end_time").alias("end_time"), F.col("_b.error_message").alias("error_message"))


def run_failure_alerts(spark: SparkSession, events_stream: DataFrame, current: str, delivered: str,
                       checkpoint: str) -> DataFrame:
    """Raise one alert per failed run into the `delivered` sink table.

    The streaming state keeps the best FAILED record of every failed run; each
    micro-batch refreshes `current` and appends alerts only for runs not yet
    delivered, so repeated records and restarts never alert twice. Returns
    the current alert table.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        batch.write.mode("overwrite").parquet(current)
        sent = read_parquet_or_none(spark, delivered)
        new = batch if sent is None else batch.join(sent.select("pipeline_name", "run_id"),
                                                      on=["pipeline_name", "run_id"], how="left_anti")
        new.withColumn("alert_batch", F.lit(batch_id)).coalesce(1).write.mode("append").parquet(delivered)

    run_available(failed_runs(events_stream), process, checkpoint, output_mode="complete")
    out = read_parquet_or_none(spark, current, ALERT_SCHEMA)
    return out if out is not None else spark.createDataFrame([], ALERT_SCHEMA)


OVERDUE_SCHEMA = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("due_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
])


def run_times(events: DataFrame, limit: str) -> DataFrame:
    """When each run is due and when it ended, as a streaming aggregation; `_latest` is the last time its records name."""
    start, end = parse_iso_timestamp("start_time"), parse_iso_timestamp("end_time")
    terminal = F.col("status").isin("SUCCEEDED", "FAILED")
    return events.groupBy("pipeline_name", "run_id").agg(
        (F.min(start) + F.expr(f"INTERVAL {limit}")).alias("due_at"), F.min(F.when(terminal, end)).alias("closed_at"),
        F.max(terminal).alias("_ended"), F.max(F.greatest(start, end)).alias("_latest"))


def overdue_runs(times: DataFrame) -> DataFrame:
    """Runs that had not ended when they were due, once the log has got that far.

    The log's clock is the last time that a record of any run names, so a run that
    fell silent is found without a further record of its own. A run with a terminal
    record but no valid end is left out.
    """
    clock = times.agg(F.max("_latest").alias("_clock"))
    late = (F.col("_clock") >= F.col("due_at")) & F.coalesce(F.col("closed_at") > F.col("due_at"), ~F.col("_ended"))
    return times.crossJoin(F.broadcast(clock)).where(late).select(*OVERDUE_SCHEMA.names)  # one row on the right


def run_overdue_alerts(spark: SparkSession, events_stream: DataFrame, current: str, delivered: str, checkpoint: str,
                       limit: str = "30 MINUTES") -> DataFrame:
    """Raise one alert in the `delivered` table for each run that goes on longer than `limit`.

    `current` holds all such runs with the time at which they ended after all, NULL
    while they go on. Repeated records and restarts never alert twice. Returns `current`.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        late = overdue_runs(batch.checkpoint()).checkpoint()
        late.write.mode("overwrite").parquet(current)
        sent = read_parquet_or_none(spark, delivered)
        keys = ["pipeline_name", "run_id"]
        new = late if sent is None else late.join(sent.select(keys), on=keys, how="left_anti")
        new.select(*keys, "due_at").withColumn("alert_batch", F.lit(batch_id)).coalesce(1).write.mode("append").parquet(delivered)

    run_available(run_times(events_stream, limit), process, checkpoint, output_mode="complete")
    out = read_parquet_or_none(spark, current, OVERDUE_SCHEMA)
    return out if out is not None else spark.createDataFrame([], OVERDUE_SCHEMA)
