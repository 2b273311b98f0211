"""Gold summary tables and the business questions answered from them.

All five gold tables come from one scan of silver: a GROUPING SETS aggregate
computes the per-airline, per-route, per-month and whole-table measures in a
single partial-plus-final hash aggregation, so silver is read once and only
the 13 columns gold needs leave the Parquet scan. The small multi-grain
result is then split into the five tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway import schema as S
from skyway.operators.aggregate import order_desc, rate, relabel, rounded, share_of_group, top_k
from skyway.session import shared_dir

GOLD_TABLES = [
    "avg_delay_by_airline",
    "cancellation_by_airline",
    "delay_cause_breakdown",
    "most_delayed_routes",
    "monthly_delay_trend",
]

GRAIN_COLUMNS = ["airline", "origin", "dest", "month"]
# grouping_id() bit patterns (1 = column rolled up) of each grain.
BY_AIRLINE, BY_ROUTE, BY_MONTH, ALL = 0b0111, 0b1001, 0b1110, 0b1111


def gold_measures(silver: DataFrame) -> DataFrame:
    """Measures of every gold grain from one aggregate over silver.

    One row per airline, per directional route, per month number, and one
    for the whole table, told apart by `_grain`.
    """
    causes = [c for c, _ in S.DELAY_CAUSES]
    narrow = silver.select(*GRAIN_COLUMNS, "fl_number", "arr_delay", "dep_delay", "cancelled", *causes)
    return narrow.groupingSets(
        [["airline"], ["origin", "dest"], ["month"], []], *GRAIN_COLUMNS
    ).agg(
        F.grouping_id().alias("_grain"),
        F.avg("arr_delay").alias("_avg_arr"),
        F.avg("dep_delay").alias("_avg_dep"),
        F.count("fl_number").alias("_flights"),
        F.sum("cancelled").cast("double").alias("_cancelled"),
        *[F.sum(c).cast("double").alias(c) for c in causes],
    )


def _grain(measures: DataFrame, grain: int) -> DataFrame:
    return measures.filter(F.col("_grain") == grain)


def avg_delay_by_airline(measures: DataFrame) -> DataFrame:
    """Mean arrival and departure delay and flight count per airline, worst first."""
    return _grain(measures, BY_AIRLINE).select(
        "airline",
        rounded(F.col("_avg_arr")).alias("avg_arr_delay"),
        rounded(F.col("_avg_dep")).alias("avg_dep_delay"),
        F.col("_flights").alias("total_flights"),
    ).orderBy(*order_desc("avg_arr_delay", "airline"))


def cancellation_by_airline(measures: DataFrame) -> DataFrame:
    """Flights, cancellations and cancellation rate in percent per airline."""
    return _grain(measures, BY_AIRLINE).select(
        "airline",
        F.col("_flights").alias("total_flights"),
        F.col("_cancelled").alias("total_cancelled"),
        rate(F.col("_cancelled"), F.col("_flights")).alias("cancellation_rate_pct"),
    ).orderBy(*order_desc("cancellation_rate_pct", "airline"))


def delay_cause_breakdown(measures: DataFrame) -> DataFrame:
    """Total delay minutes per cause over all flights; always five rows."""
    causes = [c for c, _ in S.DELAY_CAUSES]
    # Grouping sets give no row for an empty table; an aggregate without groups does.
    totals = _grain(measures, ALL).agg(*[rounded(F.max(c), 0).alias(c) for c in causes])
    long = totals.unpivot([], causes, "delay_cause", "total_delay_minutes")
    return long.withColumn("delay_cause", relabel("delay_cause", dict(S.DELAY_CAUSES))).orderBy(
        *order_desc("total_delay_minutes", "delay_cause")
    )


def route_delays(measures: DataFrame, min_flights: int = 10) -> DataFrame:
    """Mean arrival delay and flights of every directional route with at least `min_flights` flights."""
    return _grain(measures, BY_ROUTE).select(
        "origin", "dest",
        rounded(F.col("_avg_arr")).alias("avg_arr_delay"),
        F.col("_flights").alias("total_flights"),
    ).filter(F.col("total_flights") >= min_flights)


def most_delayed_routes(measures: DataFrame, min_flights: int = 10, k: int = 20) -> DataFrame:
    """The `k` directional routes with the worst mean arrival delay among
    routes with at least `min_flights` flights."""
    return top_k(route_delays(measures, min_flights), k, order_desc("avg_arr_delay", "origin", "dest"))


def monthly_delay_trend(measures: DataFrame) -> DataFrame:
    """Mean delays and flight count per calendar month number (years merge)."""
    return _grain(measures, BY_MONTH).select(
        "month",
        rounded(F.col("_avg_arr")).alias("avg_arr_delay"),
        rounded(F.col("_avg_dep")).alias("avg_dep_delay"),
        F.col("_flights").alias("total_flights"),
    ).orderBy("month")


GOLD_BUILDERS = {
    "avg_delay_by_airline": avg_delay_by_airline,
    "cancellation_by_airline": cancellation_by_airline,
    "delay_cause_breakdown": delay_cause_breakdown,
    "most_delayed_routes": most_delayed_routes,
    "monthly_delay_trend": monthly_delay_trend,
}


def stamp_run(tables: dict[str, DataFrame], at: dt.datetime) -> dict[str, DataFrame]:
    """Append one shared `ingestion_timestamp` as the last column of every table."""
    return {name: df.withColumn("ingestion_timestamp", F.lit(at)) for name, df in tables.items()}


def gold_tables(silver: DataFrame, at: dt.datetime) -> dict[str, DataFrame]:
    """The five gold tables over silver, all stamped with `at`."""
    measures = gold_measures(silver)
    return stamp_run({name: build(measures) for name, build in GOLD_BUILDERS.items()}, at)


# Business questions, answered from the gold tables.

def top_delayed_airlines(avg_delay: DataFrame, k: int = 5) -> DataFrame:
    """The `k` airlines with the highest mean arrival delay."""
    return top_k(avg_delay, k, order_desc("avg_arr_delay", "airline")).select(
        "airline", "avg_arr_delay", "total_flights")


def top_cancelling_airlines(cancellation: DataFrame, k: int = 5) -> DataFrame:
    """The `k` airlines with the highest cancellation rate."""
    return top_k(cancellation, k, order_desc("cancellation_rate_pct", "airline")).select(
        "airline", "cancellation_rate_pct", "total_flights")


def ranked_delay_causes(breakdown: DataFrame) -> DataFrame:
    """All delay causes, most delay minutes first."""
    return breakdown.select("delay_cause", "total_delay_minutes").orderBy(
        *order_desc("total_delay_minutes", "delay_cause"))


def worst_routes(routes: DataFrame, k: int = 5) -> DataFrame:
    """The `k` stored routes with the worst mean arrival delay."""
    return top_k(routes, k, order_desc("avg_arr_delay", "origin", "dest")).select(
        "origin", "dest", "avg_arr_delay", "total_flights")


def worst_months(monthly: DataFrame) -> DataFrame:
    """All months, highest mean arrival delay first."""
    return monthly.select("month", "avg_arr_delay", "avg_dep_delay", "total_flights").orderBy(
        *order_desc("avg_arr_delay", "month"))


def delay_cause_share(breakdown: DataFrame) -> DataFrame:
    """Each cause's percentage of all delay minutes."""
    return breakdown.select(
        "delay_cause", "total_delay_minutes",
        share_of_group("total_delay_minutes", []).alias("share_pct"),
    ).orderBy(*order_desc("share_pct", "delay_cause"))


def overall_delay_summary(silver: DataFrame) -> DataFrame:
    """Flights, overall mean departure and arrival delay, and minutes recovered in the air."""
    agg = silver.agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("_dep"),
        F.avg("arr_delay").alias("_arr"),
    )
    return agg.select(
        "flights",
        rounded(F.col("_dep")).alias("avg_dep_delay"),
        rounded(F.col("_arr")).alias("avg_arr_delay"),
        rounded(F.col("_dep") - F.col("_arr")).alias("recovered_min"),
    )


def bi_dashboard_extract(silver: DataFrame) -> DataFrame:
    """Long-format feed of the dashboard's measures: `panel, label, value`.

    Panels: overall flights, mean delays and cancellation rate; mean arrival
    delay and cancellation rate per airline; each cause's share of delay
    minutes; mean arrival delay per month; the 20 worst routes. Everything
    comes from one GROUPING SETS pass over silver, checkpointed once (it is
    small) so the six panels do not recompute it.
    """
    shared_dir(silver.sparkSession)
    m = gold_measures(silver).checkpoint()
    whole = _grain(m, ALL)
    overall = whole.select(F.inline(F.array(
        F.struct(F.lit("flights").alias("label"), F.col("_flights").cast("double").alias("value")),
        F.struct(F.lit("avg_dep_delay").alias("label"), rounded(F.col("_avg_dep")).alias("value")),
        F.struct(F.lit("avg_arr_delay").alias("label"), rounded(F.col("_avg_arr")).alias("value")),
        F.struct(F.lit("cancellation_rate_pct").alias("label"),
                 rate(F.col("_cancelled"), F.col("_flights")).alias("value")),
    ))).withColumn("panel", F.lit("overall"))
    airlines = avg_delay_by_airline(m).select(
        F.lit("airline_avg_arr_delay").alias("panel"), F.col("airline").alias("label"),
        F.col("avg_arr_delay").alias("value"))
    cancels = cancellation_by_airline(m).select(
        F.lit("airline_cancellation_rate_pct").alias("panel"), F.col("airline").alias("label"),
        F.col("cancellation_rate_pct").alias("value"))
    causes = delay_cause_share(delay_cause_breakdown(m)).select(
        F.lit("delay_cause_share_pct").alias("panel"), F.col("delay_cause").alias("label"),
        F.col("share_pct").alias("value"))
    months = monthly_delay_trend(m).select(
        F.lit("month_avg_arr_delay").alias("panel"), F.col("month").cast("string").alias("label"),
        F.col("avg_arr_delay").alias("value"))
    routes = most_delayed_routes(m).select(
        F.lit("route_avg_arr_delay").alias("panel"), F.concat_ws("-", "origin", "dest").alias("label"),
        F.col("avg_arr_delay").alias("value"))
    parts = [overall.select("panel", "label", "value"), airlines, cancels, causes, months, routes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
