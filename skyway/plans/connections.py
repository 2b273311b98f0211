"""How delays travel: along one aircraft's day, and between connecting flights.

Also restores the clock times that some uploads lack from those they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyway.operators.aggregate import pct

# A layover passengers can be sold, and what must remain of it to change planes, in minutes.
SHORTEST_LAYOVER, LONGEST_LAYOVER, TIME_TO_CHANGE = 45, 180, 30

# The times that `restore_missing_times` can fill, in output order.
FLOWN_TIMES = ["dep_time", "taxi_out", "wheels_off", "wheels_on", "taxi_in", "arr_time", "elapsed_time", "air_time"]


def clock_minutes(clock: str) -> Column:
    """Minutes since midnight of an `hhmm` clock time, as DOUBLE."""
    t = F.col(clock).cast("double")
    return F.floor(t / 100) * 60 + F.pmod(t, F.lit(100.0))


def as_clock(minutes: Column) -> Column:
    """The `hhmm` clock time of minutes since midnight, wrapping at 24 hours."""
    m = F.pmod(minutes, F.lit(1440.0))
    return F.floor(m / 60) * 100 + F.pmod(m, F.lit(60.0))


def delay_chains(legs: DataFrame) -> DataFrame:
    """Chains of delay along each aircraft's day, one row per chain.

    A chain is a leg that inherits no delay and the legs right after it that
    do, at least one. The latest report of a leg counts; cancelled legs are
    left out. An aircraft's day holds few legs, so the windows stay small.
    """
    day = ["tail_number", "fl_date"]
    known = legs.withColumn("tail_number", F.upper("tail_number")).dropna(subset=[*day, "sched_dep"])
    details = ["leg_id", "origin", "dest", "arr_delay", "late_aircraft_delay", "cancelled"]
    latest = known.groupBy(*day, "sched_dep").agg(F.max_by(F.struct(*details), "leg_id").alias("leg"))
    flown = latest.select(*day, "sched_dep", "leg.*").filter(~F.coalesce("cancelled", F.lit(False)))

    in_order = Window.partitionBy(*day).orderBy("sched_dep")
    late = F.nanvl("late_aircraft_delay", F.lit(0.0)) > 0
    legs_of_day = flown.withColumn("inherits", F.coalesce(late, F.lit(False)) & (F.row_number().over(in_order) > 1))
    chained = legs_of_day.withColumn("chain", F.count_if(~F.col("inherits")).over(in_order))
    first = F.min_by(F.struct("leg_id", "origin", "arr_delay"), "sched_dep")
    return chained.groupBy(*day, "chain").agg(
        first.alias("root"),
        F.count_if("inherits").alias("legs_hit"),
        F.sum(F.when(F.col("inherits"), F.col("late_aircraft_delay"))).alias("inherited_minutes"),
        F.max_by("dest", "sched_dep").alias("last_dest"),
    ).filter(F.col("legs_hit") > 0).select(
        F.col("root.leg_id").alias("root_leg_id"), *day, F.col("root.origin").alias("root_origin"),
        F.col("root.arr_delay").alias("root_arr_delay"), "legs_hit", "inherited_minutes", "last_dest")


def missed_connections(silver: DataFrame) -> DataFrame:
    """Connections each airport's schedule offers within an airline, and how many break.

    Flights that agree in all that matters are counted together first. Arrivals
    then meet only departures of the same day, airline, airport and time slot;
    a slot is as long as the span of layovers, so each arrival looks into two.
    """
    place = ["fl_date", "airline", "airport"]
    slot = float(LONGEST_LAYOVER - SHORTEST_LAYOVER)
    delay = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    same_day = F.coalesce(F.col("crs_arr_time") >= F.col("crs_dep_time"), F.lit(True))
    arrivals = silver.filter(F.col("crs_arr_time").isNotNull() & same_day).groupBy(
        "fl_date", "airline", F.col("dest").alias("airport"), clock_minutes("crs_arr_time").alias("lands"),
        delay("arr_delay").alias("late_in"), ((F.col("cancelled") == 1) | (F.col("diverted") == 1)).alias("lost_in"),
    ).agg(F.count(F.lit(1)).alias("n_in"))
    slots = F.sequence(F.floor((F.col("lands") + SHORTEST_LAYOVER) / slot), F.floor((F.col("lands") + LONGEST_LAYOVER) / slot))
    departures = silver.filter(F.col("crs_dep_time").isNotNull()).groupBy(
        "fl_date", "airline", F.col("origin").alias("airport"), clock_minutes("crs_dep_time").alias("leaves"),
        delay("dep_delay").alias("late_out"), (F.col("cancelled") == 1).alias("lost_out"),
    ).agg(F.count(F.lit(1)).alias("n_out"))

    layover = F.col("leaves") - F.col("lands")
    pairs = arrivals.withColumn("slot", F.explode(slots)).join(
        departures.withColumn("slot", F.floor(F.col("leaves") / slot)), on=[*place, "slot"],
    ).filter(layover.between(SHORTEST_LAYOVER, LONGEST_LAYOVER))
    missed = F.col("lost_in") | F.col("lost_out") | (layover - F.col("late_in") + F.col("late_out") < TIME_TO_CHANGE)
    n = F.col("n_in") * F.col("n_out")
    return pairs.groupBy("airport").agg(
        F.sum(n).alias("connections"), F.sum(F.when(missed, n).otherwise(0)).alias("broken"),
    ).withColumn("broken_pct", pct(F.col("broken"), F.col("connections")))


def _fill(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Fill NULLs of flown flights from an equation solved for each of its columns.

    A solution is NULL while another term is missing, so only a lone gap is filled.
    """
    flown = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.when(flown & (v >= 0), v.cast("float"))) for c, v in values.items()})


def restore_missing_times(silver: DataFrame) -> DataFrame:
    """Silver's times with gaps filled wherever a flight's other times determine them.

    Taxi times link the clock times at the gate and on the runway, and with the
    air time they add up to the elapsed time. The sum can yield a taxi time that
    the clock equations lack, so these are solved again after it; nothing can
    change beyond that. `filled` names the columns filled.
    """
    minutes = clock_minutes
    span = lambda start, end: F.pmod(minutes(end) - minutes(start), F.lit(1440.0))
    departure = {
        "dep_time": as_clock(minutes("wheels_off") - F.col("taxi_out")),
        "taxi_out": span("dep_time", "wheels_off"),
        "wheels_off": as_clock(minutes("dep_time") + F.col("taxi_out")),
    }
    arrival = {
        "wheels_on": as_clock(minutes("arr_time") - F.col("taxi_in")),
        "taxi_in": span("wheels_on", "arr_time"),
        "arr_time": as_clock(minutes("wheels_on") + F.col("taxi_in")),
    }
    parts = ["taxi_out", "air_time", "taxi_in"]
    total = {"elapsed_time": F.col("taxi_out") + F.col("air_time") + F.col("taxi_in")}
    for part in parts:
        first, second = (F.col(c) for c in parts if c != part)
        total[part] = F.col("elapsed_time") - first - second

    df = silver.withColumn("_given", F.struct(*FLOWN_TIMES))
    for equation in (departure, arrival, total, departure, arrival):
        df = _fill(df, equation)
    filled = [F.when(F.col(f"_given.{c}").isNull() & F.col(c).isNotNull(), F.lit(c)) for c in FLOWN_TIMES]
    return df.select("fl_date", "airline", "fl_number", "origin", "dest", *FLOWN_TIMES,
                     F.array_compact(F.array(*filled)).alias("filled"))
