"""Delay, cancellation and traffic analytics over silver flights.

Each function takes silver and returns a lazy DataFrame. Texts compare
exactly, so padded or upper-cased carrier names are groups of their own.
Grouped measures aggregate map-side before the shuffle; windowed measures run
over pre-aggregated daily rows, so a carrier holding a large share of flights
costs one row per day in the window, not one per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyway import schema as S
from skyway.operators.aggregate import order_desc, pct, relabel, rounded, top_k, top_k_per_group


def on_time_rate_by_airline(silver: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Share of arrived flights per airline that arrived less than `threshold` minutes late."""
    agg = silver.groupBy("airline").agg(
        F.count("arr_delay").alias("arrived"),
        F.count_if(F.col("arr_delay") < threshold).alias("on_time"),
    )
    return agg.withColumn("on_time_pct", pct(F.col("on_time"), F.col("arrived")))


def airport_departure_delay(silver: DataFrame, min_departures: int = 10) -> DataFrame:
    """Mean departure delay and taxi-out per origin airport with enough departures."""
    return silver.groupBy("origin").agg(
        F.count(F.lit(1)).alias("departures"),
        rounded(F.avg("dep_delay")).alias("avg_dep_delay"),
        rounded(F.avg("taxi_out")).alias("avg_taxi_out"),
    ).filter(F.col("departures") >= min_departures)


def airline_monthly_trend(silver: DataFrame) -> DataFrame:
    """Flights, cancellations and mean delays per airline and calendar month."""
    return silver.groupBy("airline", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("double").alias("cancelled"),
        rounded(F.avg("arr_delay")).alias("avg_arr_delay"),
        rounded(F.avg("dep_delay")).alias("avg_dep_delay"),
    )


def daily_delay_series(silver: DataFrame) -> DataFrame:
    """National daily series of flights, cancellations and mean delays."""
    return silver.groupBy("fl_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("double").alias("cancelled"),
        rounded(F.avg("arr_delay")).alias("avg_arr_delay"),
        rounded(F.avg("dep_delay")).alias("avg_dep_delay"),
    )


def _airline_days(silver: DataFrame) -> DataFrame:
    """Per (airline, fl_date): flights, arrival-delay sum and count."""
    return silver.groupBy("airline", "fl_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("arr_delay").cast("double").alias("_arr_sum"),
        F.count("arr_delay").alias("_arr_n"),
    )


def rolling_7day_delay_by_airline(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per airline and day, the flight-weighted mean arrival delay of the
    trailing `days` calendar days (gaps included)."""
    daily = _airline_days(silver).withColumn("_day", F.unix_date("fl_date"))
    w = Window.partitionBy("airline").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "airline", "fl_date", "flights",
        F.sum("flights").over(w).alias("window_flights"),
        rounded(F.try_divide(F.sum("_arr_sum").over(w), F.sum("_arr_n").over(w))).alias("rolling_avg_arr_delay"),
    )


def route_cancellation_rates(silver: DataFrame, min_flights: int = 10) -> DataFrame:
    """Cancellation rate per directional route with at least `min_flights` flights."""
    agg = silver.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("double").alias("cancelled"),
    ).filter(F.col("flights") >= min_flights)
    return agg.withColumn("cancellation_rate_pct", pct(F.col("cancelled"), F.col("flights")))


def delay_cause_by_airline(silver: DataFrame) -> DataFrame:
    """Delay minutes per cause for each airline and each cause's share of them."""
    causes = [c for c, _ in S.DELAY_CAUSES]
    sums = silver.groupBy("airline").agg(*[F.sum(c).cast("double").alias(c) for c in causes])
    long = sums.unpivot(["airline"], causes, "delay_cause", "_total")
    long = long.withColumn("total_delay_minutes", rounded(F.col("_total"), 0))
    airline_total = F.sum("total_delay_minutes").over(Window.partitionBy("airline"))
    return long.select(
        "airline",
        relabel("delay_cause", dict(S.DELAY_CAUSES)).alias("delay_cause"),
        "total_delay_minutes",
        pct(F.col("total_delay_minutes"), F.when(airline_total != 0, airline_total)).alias("share_pct"),
    )


def cancellation_code_breakdown(silver: DataFrame) -> DataFrame:
    """Cancelled flights per airline and reason code, with each code's share."""
    agg = silver.filter(F.col("cancelled") == 1).groupBy("airline", "cancellation_code").agg(
        F.count(F.lit(1)).alias("cancelled_flights"))
    total = F.sum("cancelled_flights").over(Window.partitionBy("airline"))
    return agg.withColumn("share_pct", pct(F.col("cancelled_flights"), total))


def diverted_rate_by_airline(silver: DataFrame) -> DataFrame:
    """Diversion rate per airline."""
    agg = silver.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("diverted").cast("double").alias("diverted"),
    )
    return agg.withColumn("diverted_rate_pct", pct(F.col("diverted"), F.col("flights")))


def air_recovery_by_airline(silver: DataFrame) -> DataFrame:
    """Mean minutes of departure delay made up in the air, per airline."""
    both = silver.filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    return both.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        rounded(F.avg(F.col("dep_delay").cast("double") - F.col("arr_delay").cast("double"))).alias("avg_recovered_min"),
    )


def worst_day_per_airline(silver: DataFrame, min_flights: int = 5) -> DataFrame:
    """For each airline, its day with the worst mean arrival delay among days
    with at least `min_flights` flights; ties go to the earliest day."""
    days = _airline_days(silver).filter(F.col("flights") >= min_flights).select(
        "airline", "fl_date", "flights",
        rounded(F.try_divide(F.col("_arr_sum"), F.col("_arr_n"))).alias("avg_arr_delay"),
    ).filter(F.col("avg_arr_delay").isNotNull())
    best = top_k_per_group(days, ["airline"], 1, [F.col("avg_arr_delay").desc(), F.col("fl_date").asc()], "_rank")
    return best.drop("_rank")


def top_routes_per_airline(silver: DataFrame, min_flights: int = 10, k: int = 3) -> DataFrame:
    """Each airline's `k` routes with the worst mean arrival delay among routes
    it flew at least `min_flights` times."""
    routes = silver.groupBy("airline", "origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        rounded(F.avg("arr_delay")).alias("avg_arr_delay"),
    ).filter(F.col("flights") >= min_flights)
    ranked = top_k_per_group(routes, ["airline"], k, order_desc("avg_arr_delay", "origin", "dest"))
    return ranked.select("airline", F.col("rank").cast("int"), "origin", "dest", "flights", "avg_arr_delay")


def airport_movements(silver: DataFrame) -> DataFrame:
    """Departures, arrivals and movements of every airport."""
    deps = silver.groupBy(F.col("origin").alias("airport")).agg(F.count(F.lit(1)).alias("departures"))
    arrs = silver.groupBy(F.col("dest").alias("airport")).agg(F.count(F.lit(1)).alias("arrivals"))
    both = deps.join(arrs, on="airport", how="full_outer").na.fill(0, ["departures", "arrivals"])
    return both.withColumn("movements", F.col("departures") + F.col("arrivals"))


def busiest_airports(silver: DataFrame, k: int = 20) -> DataFrame:
    """The `k` airports with the most departures plus arrivals."""
    return top_k(airport_movements(silver), k, order_desc("movements", "airport"))


def weekday_delay_profile(silver: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per weekday (1 = Monday .. 7 = Sunday)."""
    weekday = (F.pmod(F.dayofweek("fl_date") + 5, 7) + 1).cast("int")
    return silver.groupBy(weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("flights"),
        rounded(F.avg("arr_delay")).alias("avg_arr_delay"),
    )


def hourly_departure_delay(silver: DataFrame) -> DataFrame:
    """Mean departure delay per scheduled departure hour."""
    hour = F.pmod(F.floor(F.col("crs_dep_time") / 100), 24).cast("int")
    return silver.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        rounded(F.avg("dep_delay")).alias("avg_dep_delay"),
    )


def taxi_out_by_airport(silver: DataFrame, min_observed: int = 10) -> DataFrame:
    """Mean and maximum taxi-out per origin with enough observed taxi-outs."""
    return silver.groupBy("origin").agg(
        F.count("taxi_out").alias("observed"),
        rounded(F.avg("taxi_out")).alias("avg_taxi_out"),
        F.max("taxi_out").cast("double").alias("max_taxi_out"),
    ).filter(F.col("observed") >= min_observed)


def arrival_delay_histogram(silver: DataFrame, width: int = 15) -> DataFrame:
    """Arrival delays in `width`-minute buckets with each bucket's share."""
    bucket = (F.floor(F.col("arr_delay") / width) * width).cast("int")
    agg = silver.filter(F.col("arr_delay").isNotNull()).groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("flights"))
    return agg.withColumn("share_pct", pct(F.col("flights"), F.sum("flights").over(Window.partitionBy())))


def airline_rank_by_month(silver: DataFrame) -> DataFrame:
    """Dense rank of airlines within each month by mean arrival delay, worst first."""
    agg = silver.groupBy("year", "month", "airline").agg(rounded(F.avg("arr_delay")).alias("avg_arr_delay"))
    w = Window.partitionBy("year", "month").orderBy(F.col("avg_arr_delay").desc_nulls_last())
    return agg.withColumn("rank", F.dense_rank().over(w).cast("int"))


def cumulative_delay_by_airline(silver: DataFrame) -> DataFrame:
    """Running total of arrival-delay minutes per airline through its flight dates."""
    daily = silver.groupBy("airline", "fl_date").agg(F.sum("arr_delay").cast("double").alias("day_minutes"))
    w = Window.partitionBy("airline").orderBy("fl_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_minutes", F.sum("day_minutes").over(w))


def delay_anomaly_days(silver: DataFrame, min_flights: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Days whose mean arrival delay for an airline lies more than `z_limit`
    population standard deviations above that airline's mean day."""
    days = _airline_days(silver).filter((F.col("flights") >= min_flights) & (F.col("_arr_n") > 0))
    days = days.select("airline", "fl_date", (F.col("_arr_sum") / F.col("_arr_n")).alias("day_avg"))
    w = Window.partitionBy("airline")
    scored = days.withColumns({
        "_mu": F.avg("day_avg").over(w),
        "_sigma": F.stddev_pop("day_avg").over(w),
    })
    scored = scored.withColumn("z", (F.col("day_avg") - F.col("_mu")) / F.col("_sigma"))
    return scored.filter((F.col("_sigma") > 0) & (F.col("z") > z_limit)).select("airline", "fl_date", "day_avg", "z")


def approx_distinct_routes_by_airline(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact flights and a mergeable HyperLogLog estimate of distinct routes per airline.

    The sketch keeps exact coupons while a group is small, and its relative
    error at `lg_k` = 14 is under 1% for large groups; per-day sketches could be
    stored and unioned instead of rescanning.
    """
    route = F.concat_ws("\u0001", "origin", "dest")
    return silver.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.hll_sketch_estimate(F.hll_sketch_agg(route, lg_k)).cast("double").alias("routes_est"),
    )


def delay_percentiles_by_airline(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival delay per airline.

    `percentile_approx` merges quantile summaries map-side, so a large carrier
    is not gathered into one task; rank error is at most n / `accuracy`.
    """
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    agg = silver.filter(F.col("arr_delay").isNotNull()).groupBy("airline").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "airline", "n",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def stratified_sample_by_airline(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of silver rows, kept independently per row.

    The keep decision hashes the row's flight key with the seed, so the same
    seed and input give the same rows under any partitioning, and every
    airline is represented in proportion to its rows.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in S.FLIGHT_KEY]), F.lit(scale))
    return silver.filter(h < F.lit(int(fraction * scale)))


def airline_code_conflicts(silver: DataFrame) -> DataFrame:
    """Carrier codes used with two or more distinct carrier-name texts."""
    per_name = silver.filter(F.col("airline_code").isNotNull()).groupBy("airline_code", "airline").agg(
        F.count(F.lit(1)).alias("_rows"))
    agg = per_name.groupBy("airline_code").agg(
        F.array_sort(F.collect_list("airline")).alias("names"),
        F.sum("_rows").alias("rows"),
    )
    return agg.filter(F.size("names") >= 2)


def route_distance_conflicts(silver: DataFrame) -> DataFrame:
    """Directional routes whose flights report more than one distance."""
    per_distance = silver.groupBy("origin", "dest", "distance").agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_distance.groupBy("origin", "dest").agg(
        F.array_sort(F.collect_list("distance")).alias("distances"),
        F.sum("_rows").alias("rows"),
    )
    return agg.filter(F.size("distances") >= 2)


def _utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def partition_freshness(silver_with_arrival: DataFrame) -> DataFrame:
    """Per flight date of silver: rows, how many uploads its surviving rows
    came from, the latest of those arrivals and the largest lag in days.

    A date whose latest arrival is after the last refresh is one an
    incremental merge rewrites; a long lag shows dates still receiving late
    corrections. Takes silver built with `keep_arrival=True`.
    """
    return silver_with_arrival.groupBy("fl_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("uploads"),
        F.max("_upload_ts").alias("latest_upload_ts"),
        F.max(F.datediff(_utc_date("_upload_ts"), F.col("fl_date"))).cast("int").alias("max_lag_days"),
    )
