"""Independent SQL (DuckDB dialect) for silver and the gold tables.

The tests run these over the same Parquet tables, registered as views under
their names, and compare the results with the Spark queries. Rounding goes
through decimal text so halves round away from zero as Spark's `round` does.
"""

from __future__ import annotations

from skyway import schema as S

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite(TRY_CAST({t} AS FLOAT)) "
            f"THEN TRY_CAST({t} AS FLOAT) END")


def round2(x: str, places: int = 2) -> str:
    """DuckDB rounding that matches Spark's half-away-from-zero on doubles."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


def _typed_select() -> str:
    cols = []
    for c in S.RAW_COLUMNS:
        if c == "fl_date":
            cols.append("CASE WHEN regexp_full_match(r.fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                        "THEN CAST(try_strptime(r.fl_date, '%Y-%m-%d') AS DATE) END AS fl_date")
        elif c in ("cancelled", "diverted"):
            cols.append(f"coalesce({_num('r.' + c)}, CAST(0 AS FLOAT)) AS {c}")
        elif c in S.NUMERIC_COLUMNS:
            cols.append(f"{_num('r.' + c)} AS {c}")
        else:
            cols.append(f"r.{c} AS {c}")
    return ",\n    ".join(cols)


def _survivor_order(keys: list[str], latest: bool) -> str:
    direction = "DESC" if latest else "ASC"
    parts = [f"_upload_ts {direction} NULLS LAST", f"_source_file {direction} NULLS LAST"]
    non_key = [c for c in S.RAW_COLUMNS if c not in keys]
    return ", ".join(parts + [f"{c} ASC NULLS LAST" for c in non_key])


def _typed_sql() -> str:
    return f"""SELECT {_typed_select()}, u.upload_ts AS _upload_ts, r.source_file AS _source_file
    FROM flight_records r LEFT JOIN uploads u ON r.source_file = u.source_file"""


def dedup_sql(keys: list[str], latest: bool, keep_arrival: bool = False) -> str:
    """Typed flights with one row per key; the survivor as silver picks it."""
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in S.FLIGHT_KEY)
    dropped = "_rank" if keep_arrival else "_rank, _upload_ts, _source_file"
    return f"""
SELECT * EXCLUDE ({dropped}) FROM (
  SELECT t.*, row_number() OVER (PARTITION BY {key_list} ORDER BY {_survivor_order(keys, latest)}) AS _rank
  FROM ({_typed_sql()}) t
  WHERE {not_null}
) WHERE _rank = 1"""


def _with_parts(body: str, lineage: bool) -> str:
    extra = "TIMESTAMP '2000-01-01 00:00:00' AS ingestion_timestamp, 'flights_2023_csv' AS data_source, " if lineage else ""
    cols = ", ".join(S.RAW_COLUMNS)
    return (f"SELECT {cols}, {extra}CAST(year(fl_date) AS INTEGER) AS year, "
            f"CAST(month(fl_date) AS INTEGER) AS month, CAST(day(fl_date) AS INTEGER) AS day FROM ({body})")


# Silver flights: typed, NULL keys dropped, flags defaulted, latest report per key.
# The ingestion time is a fixed placeholder; tests compare every other column.
SILVER_FLIGHTS_SQL = _with_parts(dedup_sql(S.FLIGHT_KEY, latest=True), lineage=True)

# Cleaned flights keyed on the carrier code, earliest report per key.
DEDUP_KEEP_FIRST_SQL = _with_parts(dedup_sql(S.CODE_KEY, latest=False), lineage=False)


def over_silver(select: str) -> str:
    """Wrap a query over a `silver` relation with the silver definition."""
    return f"WITH silver AS ({SILVER_FLIGHTS_SQL})\n{select}"


AVG_DELAY_BY_AIRLINE_SQL = over_silver(f"""
SELECT airline, {round2('avg(arr_delay)')} AS avg_arr_delay, {round2('avg(dep_delay)')} AS avg_dep_delay,
       CAST(count(fl_number) AS BIGINT) AS total_flights
FROM silver GROUP BY airline""")

CANCELLATION_BY_AIRLINE_SQL = over_silver(f"""
SELECT airline, CAST(count(fl_number) AS BIGINT) AS total_flights, CAST(sum(cancelled) AS DOUBLE) AS total_cancelled,
       {round2('CAST(sum(cancelled) AS DOUBLE) / count(fl_number) * 100')} AS cancellation_rate_pct
FROM silver GROUP BY airline""")

DELAY_CAUSE_BREAKDOWN_SQL = over_silver("\nUNION ALL\n".join(
    f"SELECT '{label}' AS delay_cause, {round2(f'CAST(sum({col}) AS DOUBLE)', 0)} AS total_delay_minutes FROM silver"
    for col, label in S.DELAY_CAUSES))

MOST_DELAYED_ROUTES_SQL = over_silver(f"""
SELECT origin, dest, {round2('avg(arr_delay)')} AS avg_arr_delay, CAST(count(fl_number) AS BIGINT) AS total_flights
FROM silver GROUP BY origin, dest HAVING count(fl_number) >= 10
ORDER BY avg_arr_delay DESC NULLS LAST, origin, dest LIMIT 20""")

MONTHLY_DELAY_TREND_SQL = over_silver(f"""
SELECT CAST(month AS INTEGER) AS month, {round2('avg(arr_delay)')} AS avg_arr_delay,
       {round2('avg(dep_delay)')} AS avg_dep_delay, CAST(count(fl_number) AS BIGINT) AS total_flights
FROM silver GROUP BY month""")
