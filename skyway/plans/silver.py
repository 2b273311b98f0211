"""Bronze to silver: typing, cleaning and deduplication of raw flight lines.

Silver holds one row per flight key `(fl_date, airline, fl_number, origin,
dest)`. Raw text is typed (dates by one pattern, 23 numeric columns as FLOAT),
rows with a missing or malformed key are dropped, missing flags become 0, and
of several reports of one flight the one from the latest upload survives. Ties
inside one upload go to the least row by the typed non-key values in column
order, NULLs last, so the survivor is the same under any partitioning.

The plan shuffles once, on the flight key. Upload arrival times are joined by
file path; Spark broadcasts that side only when its measured size is under the
broadcast threshold and otherwise joins by shuffle, with adaptive execution
splitting a hot file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyway import schema as S
from skyway.functions.parsing import parse_iso_date, parse_number
from skyway.operators.clean import cast_numeric, drop_null_keys, fill_defaults, keep_one_per_key

ARRIVAL_COL = "_upload_ts"


def with_raw_columns(raw: DataFrame) -> DataFrame:
    """Add every raw flight column the input lacks, as NULL text."""
    missing = {c: F.lit(None).cast("string") for c in S.RAW_COLUMNS if c not in raw.columns}
    return raw.withColumns(missing) if missing else raw


def typed_flights(raw: DataFrame) -> DataFrame:
    """Type the raw text: `fl_date` as DATE, the numeric columns as FLOAT.

    Other columns pass through unchanged.
    """
    # Keys are parsed on their own, as Spark repeats their expressions in filters before this step.
    keys = {"fl_date": parse_iso_date("fl_date"), "fl_number": parse_number("fl_number", "float")}
    return cast_numeric(with_raw_columns(raw).withColumns(keys), [c for c in S.NUMERIC_COLUMNS if c not in keys])


def with_arrival(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Attach each line's upload time, joined on `source_file`."""
    arrivals = uploads.select("source_file", F.col("upload_ts").alias(ARRIVAL_COL))
    return raw.join(arrivals, on="source_file", how="left")


def survivor_order(latest: bool, non_key: Sequence[str]) -> list[Column]:
    """Total order that puts the surviving report of a flight first.

    `latest` prefers the most recent upload, otherwise the earliest. Inside
    one upload the least typed non-key values win, NULLs last.
    """
    if latest:
        arrival = [F.col(ARRIVAL_COL).desc_nulls_last(), F.col("source_file").desc_nulls_last()]
    else:
        arrival = [F.col(ARRIVAL_COL).asc_nulls_last(), F.col("source_file").asc_nulls_last()]
    return arrival + [F.col(c).asc_nulls_last() for c in non_key]


def cleaned_flights(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Typed raw lines with a complete key and default flags, with arrival time.

    Parsing happens in the scan stage, before any shuffle, so the dedup
    window that follows can drop duplicate reports map-side (Spark plans a
    partial group limit before the exchange): a flight key repeated across a
    large share of the input then reaches the shuffle at most once per task.
    """
    df = typed_flights(with_arrival(raw, uploads))
    df = drop_null_keys(df, S.FLIGHT_KEY)
    return fill_defaults(df, S.FLAG_DEFAULTS)


def extra_columns(df: DataFrame) -> list[str]:
    """Raw text columns outside the known flight schema; they pass through."""
    skip = set(S.RAW_COLUMNS) | set(S.UPLOAD_PARTS) | {"source_file", ARRIVAL_COL}
    return [c for c in df.columns if c not in skip]


def add_lineage(df: DataFrame, at: dt.datetime, source: str = S.DATA_SOURCE) -> DataFrame:
    """Add the run's ingestion time and the data-source label."""
    return df.withColumns({"ingestion_timestamp": F.lit(at), "data_source": F.lit(source)})


def add_date_parts(df: DataFrame, col: str = "fl_date") -> DataFrame:
    """Add INT `year`, `month`, `day` of a DATE column, replacing existing ones."""
    return df.withColumns({
        "year": F.year(col).cast("int"),
        "month": F.month(col).cast("int"),
        "day": F.dayofmonth(col).cast("int"),
    })


def run_stamp() -> dt.datetime:
    """One timestamp for a whole run, fixed on the driver, as an aware UTC
    instant so it means the same moment in any session time zone."""
    return dt.datetime.now(dt.timezone.utc)


def dedup_flights(clean: DataFrame, keys: Sequence[str], latest: bool) -> DataFrame:
    """One row per key; see `survivor_order` for which report survives."""
    non_key = [c for c in S.RAW_COLUMNS if c not in keys]
    return keep_one_per_key(clean, keys, survivor_order(latest, non_key))


def silver_frame(raw: DataFrame, uploads: DataFrame, at: dt.datetime | None = None,
                 keep_arrival: bool = False) -> DataFrame:
    """Silver flights as a lazy DataFrame, columns in silver table order.

    With `keep_arrival`, the surviving report's `source_file` and upload time
    (`_upload_ts`) are kept as extra columns.
    """
    at = at or run_stamp()
    clean = cleaned_flights(raw, uploads)
    extras = extra_columns(clean)
    kept = dedup_flights(clean, S.FLIGHT_KEY, latest=True)
    kept = add_date_parts(add_lineage(kept, at))
    arrival = ["source_file", ARRIVAL_COL] if keep_arrival else []
    return kept.select(*S.RAW_COLUMNS, *extras, "ingestion_timestamp", "data_source", *S.SILVER_PARTITIONS, *arrival)


def dedup_keep_first(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Cleaned flights keyed on the carrier code, keeping the earliest report.

    NULL carrier codes compare equal, and two carrier names sharing a code
    collapse into one row.
    """
    clean = cleaned_flights(raw, uploads)
    kept = dedup_flights(clean, S.CODE_KEY, latest=False)
    return add_date_parts(kept).select(*S.RAW_COLUMNS, *S.SILVER_PARTITIONS)


def _first_bad_key(raw_typed: DataFrame) -> Column:
    """Reason a line fails the key rule, naming the first failing key column."""
    branches = None
    for k in S.FLIGHT_KEY:
        raw_k, typed_k = F.col(f"_raw_{k}"), F.col(k)
        null_case = (raw_k.isNull(), F.lit(f"null_{k}"))
        bad_case = (typed_k.isNull(), F.lit(f"bad_{k}"))
        for cond, value in (null_case, bad_case):
            branches = F.when(cond, value) if branches is None else branches.when(cond, value)
    return branches


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw lines whose key is missing or malformed, unchanged, with a reason."""
    df = with_raw_columns(raw)
    keep = ["source_file", *S.RAW_COLUMNS]
    staged = df.select(*keep, *[F.col(k).alias(f"_raw_{k}") for k in S.FLIGHT_KEY])
    typed = staged.withColumns({
        "fl_date": parse_iso_date("fl_date"),
        "fl_number": parse_number("fl_number", "float"),
    })
    flagged = typed.withColumn("reason", _first_bad_key(typed))
    return flagged.filter(F.col("reason").isNotNull()).select(
        "source_file", *[F.col(f"_raw_{k}").alias(k) if k in S.FLIGHT_KEY else F.col(k) for k in S.RAW_COLUMNS],
        "reason",
    )
