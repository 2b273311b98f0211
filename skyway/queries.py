"""Ready-to-run queries over a folder of lake tables.

Every function takes a SparkSession and the folder holding the input tables
(`flight_records`, `uploads`, `run_events` as Parquet) and returns a lazy
DataFrame. Queries over silver derive it from the raw tables with the same
plan the silver job writes, so each result grows with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyway import schema as S

from skyway.plans import analytics as A
from skyway.plans import connections as CN
from skyway.plans import feed as FD
from skyway.plans import gold as G
from skyway.plans import models as M
from skyway.plans import network as N
from skyway.plans import pipeline as P
from skyway.plans import raw_reports as R
from skyway.plans import silver as SV
from skyway.session import new_run_dir
from skyway.sources import lake as L
from skyway.streaming import alerts as SAL
from skyway.sources import tables as T


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver flights derived from the raw tables in `folder`."""
    return SV.silver_frame(T.flight_records(spark, folder), T.uploads(spark, folder))


def _gold(spark: SparkSession, folder: str, name: str) -> DataFrame:
    measures = G.gold_measures(silver(spark, folder))
    return G.stamp_run({name: G.GOLD_BUILDERS[name](measures)}, SV.run_stamp())[name]


def avg_delay_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: mean delays and flights per airline, worst arrival delay first."""
    return _gold(spark, folder, "avg_delay_by_airline")


def cancellation_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: flights, cancellations and cancellation rate per airline."""
    return _gold(spark, folder, "cancellation_by_airline")


def delay_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: total delay minutes per cause, largest first."""
    return _gold(spark, folder, "delay_cause_breakdown")


def most_delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: the 20 worst routes by mean arrival delay (at least 10 flights)."""
    return _gold(spark, folder, "most_delayed_routes")


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: mean delays and flights per calendar month."""
    return _gold(spark, folder, "monthly_delay_trend")


def top_delayed_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """The five airlines with the highest mean arrival delay."""
    return G.top_delayed_airlines(G.avg_delay_by_airline(G.gold_measures(silver(spark, folder))))


def top_cancelling_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """The five airlines with the highest cancellation rate."""
    return G.top_cancelling_airlines(G.cancellation_by_airline(G.gold_measures(silver(spark, folder))))


def ranked_delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    """All delay causes ranked by delay minutes."""
    return G.ranked_delay_causes(G.delay_cause_breakdown(G.gold_measures(silver(spark, folder))))


def worst_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The five worst of the stored most-delayed routes."""
    return G.worst_routes(G.most_delayed_routes(G.gold_measures(silver(spark, folder))))


def worst_months(spark: SparkSession, folder: str) -> DataFrame:
    """All months ranked by mean arrival delay."""
    return G.worst_months(G.monthly_delay_trend(G.gold_measures(silver(spark, folder))))


def delay_cause_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each delay cause's percentage of all delay minutes."""
    return G.delay_cause_share(G.delay_cause_breakdown(G.gold_measures(silver(spark, folder))))


def overall_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Overall mean delays and minutes recovered in the air."""
    return G.overall_delay_summary(silver(spark, folder))


# Analytics, network and models over silver.

def on_time_rate_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Share of arrived flights per airline less than 15 minutes late."""
    return A.on_time_rate_by_airline(silver(spark, folder))

def airport_departure_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure delay and taxi-out per origin with at least 10 departures."""
    return A.airport_departure_delay(silver(spark, folder))

def airline_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, cancellations and mean delays per airline and month."""
    return A.airline_monthly_trend(silver(spark, folder))

def daily_delay_series(spark: SparkSession, folder: str) -> DataFrame:
    """National daily flights, cancellations and mean delays."""
    return A.daily_delay_series(silver(spark, folder))

def rolling_7day_delay_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day mean arrival delay per airline and day."""
    return A.rolling_7day_delay_by_airline(silver(spark, folder))

def route_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate per route with at least 10 flights."""
    return A.route_cancellation_rates(silver(spark, folder))

def delay_cause_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Delay minutes and shares by cause for each airline."""
    return A.delay_cause_by_airline(silver(spark, folder))

def cancellation_code_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per airline and reason code."""
    return A.cancellation_code_breakdown(silver(spark, folder))

def diverted_rate_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Diversion rate per airline."""
    return A.diverted_rate_by_airline(silver(spark, folder))

def air_recovery_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure delay recovered in the air per airline."""
    return A.air_recovery_by_airline(silver(spark, folder))

def worst_day_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's worst day by mean arrival delay."""
    return A.worst_day_per_airline(silver(spark, folder))

def top_routes_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's three worst routes by mean arrival delay."""
    return A.top_routes_per_airline(silver(spark, folder))

def busiest_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 airports with the most departures plus arrivals."""
    return A.busiest_airports(silver(spark, folder))

def weekday_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean arrival delay by weekday."""
    return A.weekday_delay_profile(silver(spark, folder))

def hourly_departure_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure delay by scheduled departure hour."""
    return A.hourly_departure_delay(silver(spark, folder))

def taxi_out_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum taxi-out per origin airport."""
    return A.taxi_out_by_airport(silver(spark, folder))

def arrival_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays in 15-minute buckets."""
    return A.arrival_delay_histogram(silver(spark, folder))

def airline_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of airlines within each month by mean arrival delay."""
    return A.airline_rank_by_month(silver(spark, folder))

def cumulative_delay_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of arrival-delay minutes per airline."""
    return A.cumulative_delay_by_airline(silver(spark, folder))

def delay_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Airline days more than three standard deviations above normal."""
    return A.delay_anomaly_days(silver(spark, folder))

def approx_distinct_routes_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct routes per airline."""
    return A.approx_distinct_routes_by_airline(silver(spark, folder))

def delay_percentiles_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay percentiles per airline."""
    return A.delay_percentiles_by_airline(silver(spark, folder))

def stratified_sample_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable one-percent per-row sample of silver."""
    return A.stratified_sample_by_airline(silver(spark, folder))

def airline_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes used with more than one carrier name."""
    return A.airline_code_conflicts(silver(spark, folder))

def route_distance_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Routes whose flights report more than one distance."""
    return A.route_distance_conflicts(silver(spark, folder))

def airport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Flight-weighted PageRank of airports."""
    return N.airport_rank(silver(spark, folder))

def airport_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the route network."""
    return N.airport_components(silver(spark, folder))

def hub_reachability_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest legs from the busiest departure airport."""
    return N.hub_reachability_hops(silver(spark, folder))

def arrival_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay predictions for later months."""
    return M.arrival_delay_model(silver(spark, folder))

def cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation probabilities for later months."""
    return M.cancellation_model(silver(spark, folder))

def silver_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Silver's data-quality rules with violation counts."""
    return R.silver_validation(silver(spark, folder))


# Reports over the raw lines and upload headers.

def parse_flight_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flight-date texts and their parsed dates."""
    return R.parse_flight_dates(T.flight_records(spark, folder))

def numeric_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric raw column: present, parsed, failed and absent values."""
    return R.numeric_parse_report(T.flight_records(spark, folder))

def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank and distinct counts of every raw column."""
    return R.column_null_profile(T.flight_records(spark, folder))

def upload_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows by days between flight date and upload date."""
    return R.upload_lag_distribution(T.flight_records(spark, folder))

def late_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights reported by more than one upload."""
    return R.late_corrections_report(T.flight_records(spark, folder))

def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload file: lines and exactly repeated lines."""
    return R.duplicate_lines_report(T.flight_records(spark, folder))

def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised header names of every upload and whether two collide."""
    return R.normalize_column_names(T.uploads(spark, folder))


def check_upload_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload header compared with the expected flight columns."""
    return R.check_upload_headers(T.uploads(spark, folder))


def malformed_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records that would be misread, with their file, text and reason."""
    return FD.malformed_records(T.feed_lines(spark, folder))


def first_reports_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean flights from raw CSV lines, each as its first record has it."""
    return FD.first_reports(T.feed_lines(spark, folder))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines silver drops for a missing or malformed key, with the reason."""
    return SV.quarantined_rows(T.flight_records(spark, folder))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounting of every raw line in one silver build."""
    return R.cleaning_report(T.flight_records(spark, folder), T.uploads(spark, folder))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned flights keyed on the carrier code, earliest report kept."""
    return SV.dedup_keep_first(T.flight_records(spark, folder), T.uploads(spark, folder))


# How delays travel.

def delay_propagation_by_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Late legs that pass their delay on to the aircraft's next legs."""
    return CN.delay_chains(T.aircraft_legs(spark, folder))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport: same-airline connections offered, and those that break."""
    return CN.missed_connections(silver(spark, folder))


def restore_missing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Silver's times, with gaps filled where a flight's other times determine them."""
    return CN.restore_missing_times(silver(spark, folder))


# The run log.


# Lake jobs. Each call works in a fresh folder under the cluster's shared
# checkpoint folder and returns what it wrote, read back.

def _built_silver(spark: SparkSession, folder: str, run: str) -> str:
    silver_path = f"{run}/silver/flights"
    P.bronze_to_silver(T.flight_records(spark, folder), T.uploads(spark, folder), silver_path,
                       quarantine_path=f"{run}/silver/quarantine")
    return silver_path


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and write partitioned silver; returns it as stored."""
    run = new_run_dir(spark, "bronze_to_silver")
    return L.read_silver(spark, _built_silver(spark, folder, run)).select(*S.SILVER_COLUMNS)


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, then publish the five gold tables; one row per table."""
    run = new_run_dir(spark, "silver_to_gold")
    return P.silver_to_gold(spark, _built_silver(spark, folder, run), f"{run}/gold")


def refresh_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Logged full rebuild; returns the run-log records of the run."""
    run = new_run_dir(spark, "refresh_lake")
    paths = P.LakePaths(raw=T.table_path(folder, "flight_records"), silver=f"{run}/silver/flights",
                        gold=f"{run}/gold", run_log=f"{run}/run_log", quarantine=f"{run}/silver/quarantine")
    return P.refresh_lake(spark, T.flight_records(spark, folder), T.uploads(spark, folder), paths,
                          pipeline_name="flight-lake-refresh")


def register_lake_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register silver and gold in the catalog; rows and partitions per table."""
    run = new_run_dir(spark, "catalog")
    silver_path = _built_silver(spark, folder, run)
    P.silver_to_gold(spark, silver_path, f"{run}/gold").collect()
    return P.register_lake_catalog(spark, "flight_lake", silver_path, f"{run}/gold", location=f"{run}/catalog")


def write_silver_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per flight-date partition of silver as written and read back."""
    run = new_run_dir(spark, "silver_write")
    stored = L.read_silver(spark, _built_silver(spark, folder, run))
    return stored.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def compact_silver_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Silver laid out by month instead of day; rows and days per month."""
    run = new_run_dir(spark, "compact")
    return P.compact_silver(spark, _built_silver(spark, folder, run))


def scan_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of 2023-01-01, read through the partition columns only."""
    run = new_run_dir(spark, "scan")
    stored = L.read_silver(spark, _built_silver(spark, folder, run))
    return stored.where(L.partition_filter({"year": 2023, "month": 1, "day": 1})).select(*S.SILVER_COLUMNS)


def scan_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions, files and bytes of a whole scan against a one-day scan."""
    run = new_run_dir(spark, "footprint")
    stored = L.read_silver(spark, _built_silver(spark, folder, run))
    parts = S.SILVER_PARTITIONS
    whole = L.scan_footprint(stored, "all", parts)
    one = L.scan_footprint(stored.where(L.partition_filter({"year": 2023, "month": 1, "day": 1})), "one_day", parts)
    both = whole.unionByName(one)
    all_bytes = F.max(F.when(F.col("scan") == "all", F.col("bytes"))).over(Window.partitionBy())
    return both.withColumn("saved_pct", F.coalesce(
        F.round((1 - F.col("bytes") / all_bytes) * 100, 2), F.lit(0.0)))


def preview_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten stored silver rows."""
    run = new_run_dir(spark, "preview")
    return L.read_silver(spark, _built_silver(spark, folder, run)).select(*S.SILVER_COLUMNS).limit(10)


# Streams. Each reads the given table as a file stream, processes all that
# is available, and returns its sink table.


def bi_dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The business dashboard's measures as one long table."""
    return G.bi_dashboard_extract(silver(spark, folder))


def partition_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight date: rows, contributing uploads, latest arrival and largest lag."""
    return A.partition_freshness(SV.silver_frame(T.flight_records(spark, folder), T.uploads(spark, folder),
                                                 keep_arrival=True))
