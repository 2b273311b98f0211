"""Small builders shared by the tests; the flight lines they make are made up."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from skyway import schema as S

RAW_COLS = ["source_file", "year", "month", "day", *S.RAW_COLUMNS]


def raw_rows(spark, rows: list[dict]):
    """A raw flight table from dicts; missing columns are NULL text."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), *[T.StructField(p, T.IntegerType()) for p in S.UPLOAD_PARTS]]
        + [T.StructField(c, T.StringType()) for c in S.RAW_COLUMNS])
    data = []
    for r in rows:
        base = {"source_file": "raw/flights/year=2023/month=01/day=05/a.csv", "year": 2023, "month": 1, "day": 5}
        base.update(r)
        data.append(tuple(base.get(c) for c in RAW_COLS))
    return spark.createDataFrame(data, schema)


def uploads_for(spark, files: dict[str, dt.datetime]):
    """An uploads table with the given files and arrival times."""
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("source_file", T.StringType()), T.StructField("upload_ts", T.TimestampType()),
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("header", T.StringType()),
        T.StructField("byte_size", T.LongType())])
    return spark.createDataFrame(
        [(f, ts, ts.year, ts.month, ts.day, ",".join(S.FLIGHT_COLUMNS), 100) for f, ts in files.items()], schema)


def flight(**kw) -> dict:
    """A valid raw flight line; keyword arguments override fields."""
    base = {"fl_date": "2023-01-05", "airline": "Test Air", "airline_code": "T1", "fl_number": "100",
            "origin": "AAA", "dest": "BBB", "dep_delay": "0.0", "arr_delay": "0.0", "cancelled": "0.0",
            "diverted": "0.0", "distance": "500.0", "air_time": "60.0"}
    base.update(kw)
    return base


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the lake tables of `folder` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["flight_records", "uploads", "run_events", "aircraft_legs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows, cols) -> list:
    out = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_rel_df, cols=None):
    """Compare a Spark result with a pandas frame from DuckDB as multisets."""
    cols = cols or [c for c in spark_df.columns if c != "ingestion_timestamp"]
    got = as_multiset([r.asDict() for r in spark_df.collect()], cols)
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    exp_records = duck_rel_df.to_dict("records")
    for r in exp_records:
        for k, v in r.items():
            if v is not None and not hasattr(v, "tolist") and not isinstance(v, (list, tuple)) and pd.isna(v):
                r[k] = None
                continue
            if hasattr(v, "tolist"):
                r[k] = v = v.tolist()
            elif hasattr(v, "item"):
                r[k] = v = v.item()
            if isinstance(v, float) and math.isnan(v):
                r[k] = None
            if hasattr(v, "to_pydatetime"):
                r[k] = v.to_pydatetime().date() if k in date_cols else v.to_pydatetime()
    exp = as_multiset(exp_records, cols)
    assert len(got) == len(exp)
    assert got == exp
