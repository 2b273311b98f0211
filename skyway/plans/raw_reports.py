"""Profiles and checks of the raw flight lines and upload headers.

These reports explain what silver cleaning will do before it runs: which
headers a position-bound reader would misread, which values fail to parse,
how late flights arrive and which lines repeat. Each is one or two
aggregates over the raw table, with map-side combining before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyway import schema as S
from skyway.functions.parsing import is_number_text, parse_iso_date, parse_number
from skyway.operators.quality import FATAL, WARNING, Rule, rule_report
from skyway.plans.silver import silver_frame, with_raw_columns

_WS_EDGES = r"^\s+|\s+$"


def header_names(header: Column) -> Column:
    """A header line split on commas, each name trimmed of white space and lower-cased."""
    return F.transform(F.split(header, ",", -1), lambda n: F.lower(F.regexp_replace(n, _WS_EDGES, "")))


def normalize_column_names(uploads: DataFrame) -> DataFrame:
    """Normalised column names of every upload header and whether two collide."""
    named = uploads.filter(F.col("header").isNotNull()).select(
        "source_file", header_names(F.col("header")).alias("columns"))
    return named.withColumn("collides", F.size(F.array_distinct("columns")) < F.size("columns"))


def check_upload_headers(uploads: DataFrame, expected: list[str] = S.FLIGHT_COLUMNS) -> DataFrame:
    """Compare each upload header with the expected column list.

    `missing` and `extra` list names absent and unexpected; `reordered` tells
    whether shared names appear in another relative order, which a reader
    binding columns by position would silently misread.
    """
    exp = F.array(*[F.lit(c) for c in expected])
    cols = header_names(F.col("header"))
    df = uploads.filter(F.col("header").isNotNull()).select("source_file", cols.alias("_cols"))
    shared_header = F.filter("_cols", lambda x: F.array_contains(exp, x))
    shared_expected = F.filter(exp, lambda x: F.array_contains(F.col("_cols"), x))
    df = df.select(
        "source_file",
        F.array_except(exp, "_cols").alias("missing"),
        F.filter("_cols", lambda x: ~F.array_contains(exp, x)).alias("extra"),
        (shared_header != shared_expected).alias("reordered"),
    )
    return df.withColumn("matches", (F.size("missing") == 0) & (F.size("extra") == 0) & ~F.col("reordered"))


def parse_flight_dates(raw: DataFrame) -> DataFrame:
    """Each distinct flight-date text, its parsed date and how many rows carry it."""
    return raw.filter(F.col("fl_date").isNotNull()).groupBy("fl_date").agg(
        F.count(F.lit(1)).alias("rows")
    ).select("fl_date", parse_iso_date("fl_date").alias("fl_date_parsed"), "rows")


def numeric_parse_report(raw: DataFrame, cols: list[str] = S.NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: values present, parsed as numbers, failed, and absent."""
    df = with_raw_columns(raw)
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__present"),
            F.count_if(is_number_text(c)).alias(f"{c}__parsed"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__absent"),
        ]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__present").alias("present"),
                 F.col(f"{c}__parsed").alias("parsed"), F.col(f"{c}__absent").alias("absent"))
        for c in cols
    ])
    return counts.select(F.inline(rows)).select(
        "column_name", "present", "parsed", (F.col("present") - F.col("parsed")).alias("failed"), "absent")


def column_null_profile(raw: DataFrame, cols: list[str] = S.RAW_COLUMNS) -> DataFrame:
    """Per raw column: rows, NULLs, blank texts and distinct non-NULL texts.

    Distinct values are counted from (column, value) pairs deduplicated
    map-side, so no column's values are gathered in one place.
    """
    df = with_raw_columns(raw)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.col(c).rlike(r"^\s*$")).alias(f"{c}__blanks"),
        ]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__blanks").alias("blanks"))
        for c in cols
    ])
    base = counts.select("rows", F.inline(rows))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("p")).select("p.column_name", "p.value").filter(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return base.join(distinct, on="column_name", how="left").select(
        "column_name", "rows", "nulls", "blanks", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))


def upload_lag_distribution(raw: DataFrame) -> DataFrame:
    """Raw rows by days between the flight date and the upload date."""
    flown = parse_iso_date("fl_date")
    uploaded = F.make_date("year", "month", "day")
    lag = F.datediff(uploaded, flown).cast("int")
    return raw.filter(flown.isNotNull()).groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def late_corrections_report(raw: DataFrame) -> DataFrame:
    """Flights reported by more than one upload, with reports and distinct arrival delays."""
    df = with_raw_columns(raw).select(
        "source_file",
        parse_iso_date("fl_date").alias("fl_date"), "airline",
        parse_number("fl_number").alias("fl_number"), "origin", "dest",
        parse_number("arr_delay").alias("arr_delay"),
    ).dropna(subset=S.FLIGHT_KEY)
    agg = df.groupBy(*S.FLIGHT_KEY).agg(
        F.count_distinct("source_file").alias("uploads"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("arr_delay").alias("arr_delay_values"),
    )
    return agg.filter(F.col("uploads") >= 2)


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Per upload file: lines, distinct lines and exactly repeated lines.

    Lines are first grouped on all columns (spread by their hash), then
    counted per file with map-side combining, so one huge file does not
    become one hot task.
    """
    distinct_lines = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = distinct_lines.groupBy("source_file").agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    return per_file.withColumn("repeated", F.col("lines") - F.col("distinct_lines"))


def silver_rules() -> list[Rule]:
    """Silver's data-quality rules: negative distance is fatal, a cancelled
    flight with air time is a warning."""
    return [
        Rule("negative_distance", FATAL, F.col("distance") < 0),
        Rule("cancelled_with_air_time", WARNING, (F.col("cancelled") == 1) & (F.col("air_time") > 0)),
    ]


def silver_validation(silver: DataFrame) -> DataFrame:
    """One row per silver rule with its violation count and whether it passed."""
    return rule_report(silver, silver_rules())


def cleaning_report(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Account for every raw row: loaded, dropped for a NULL key, dropped as a
    duplicate, kept, and the kept rows' rule violations.

    Two skew-safe aggregates, combined into one row: a narrow pass over the
    raw lines counts loaded and keyless rows; silver (whose dedup drops
    repeats map-side) gives the kept rows and their violations.
    """
    typed = with_raw_columns(raw).select(
        parse_iso_date("fl_date").alias("fl_date"), "airline",
        parse_number("fl_number").alias("fl_number"), "origin", "dest")
    null_key = F.lit(False)
    for k in S.FLIGHT_KEY:
        null_key = null_key | F.col(k).isNull()
    loaded = typed.agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(null_key).alias("dropped_null_key"),
        F.lit(0).cast("long").alias("kept"), F.lit(0).cast("long").alias("warnings"),
        F.lit(0).cast("long").alias("negative_distance"))
    kept = silver_frame(raw, uploads).agg(
        F.lit(0).cast("long").alias("loaded"), F.lit(0).cast("long").alias("dropped_null_key"),
        F.count(F.lit(1)).alias("kept"),
        F.count_if((F.col("cancelled") == 1) & (F.col("air_time") > 0)).alias("warnings"),
        F.count_if(F.col("distance") < 0).alias("negative_distance"))
    both = loaded.unionByName(kept).agg(*[F.sum(c).cast("long").alias(c) for c in loaded.columns])
    return both.select(
        "loaded", "dropped_null_key",
        (F.col("loaded") - F.col("dropped_null_key") - F.col("kept")).alias("dropped_duplicate"),
        "kept", "warnings", "negative_distance")
