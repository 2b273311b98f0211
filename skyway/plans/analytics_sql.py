"""Independent SQL (DuckDB dialect) for the analytics, raw reports and run-log
queries. Tests run these over the same Parquet tables and compare results."""

from __future__ import annotations

from skyway import schema as S
from skyway.plans.silver_sql import DEDUP_KEEP_FIRST_SQL, dedup_sql, over_silver, round2

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _pct(part: str, whole: str) -> str:
    return round2(f"100.0 * CAST({part} AS DOUBLE) / NULLIF(CAST({whole} AS DOUBLE), 0)")


ON_TIME_RATE_BY_AIRLINE_SQL = over_silver(f"""
SELECT airline, CAST(count(arr_delay) AS BIGINT) AS arrived,
       CAST(count(*) FILTER (WHERE arr_delay < 15) AS BIGINT) AS on_time,
       {_pct('count(*) FILTER (WHERE arr_delay < 15)', 'count(arr_delay)')} AS on_time_pct
FROM silver GROUP BY airline""")

AIRPORT_DEPARTURE_DELAY_SQL = over_silver(f"""
SELECT origin, CAST(count(*) AS BIGINT) AS departures, {round2('avg(dep_delay)')} AS avg_dep_delay,
       {round2('avg(taxi_out)')} AS avg_taxi_out
FROM silver GROUP BY origin HAVING count(*) >= 10""")

AIRLINE_MONTHLY_TREND_SQL = over_silver(f"""
SELECT airline, year, month, CAST(count(*) AS BIGINT) AS flights, CAST(sum(cancelled) AS DOUBLE) AS cancelled,
       {round2('avg(arr_delay)')} AS avg_arr_delay, {round2('avg(dep_delay)')} AS avg_dep_delay
FROM silver GROUP BY airline, year, month""")

DAILY_DELAY_SERIES_SQL = over_silver(f"""
SELECT fl_date, CAST(count(*) AS BIGINT) AS flights, CAST(sum(cancelled) AS DOUBLE) AS cancelled,
       {round2('avg(arr_delay)')} AS avg_arr_delay, {round2('avg(dep_delay)')} AS avg_dep_delay
FROM silver GROUP BY fl_date""")

ROLLING_7DAY_DELAY_BY_AIRLINE_SQL = over_silver(f"""
, days AS (
  SELECT airline, fl_date, count(*) AS flights, sum(arr_delay) AS s, count(arr_delay) AS n
  FROM silver GROUP BY airline, fl_date)
SELECT d.airline, d.fl_date, CAST(d.flights AS BIGINT) AS flights, CAST(sum(w.flights) AS BIGINT) AS window_flights,
       {round2('sum(w.s) / NULLIF(sum(w.n), 0)')} AS rolling_avg_arr_delay
FROM days d JOIN days w ON w.airline = d.airline AND w.fl_date BETWEEN d.fl_date - INTERVAL 6 DAY AND d.fl_date
GROUP BY d.airline, d.fl_date, d.flights""")

ROUTE_CANCELLATION_RATES_SQL = over_silver(f"""
SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights, CAST(sum(cancelled) AS DOUBLE) AS cancelled,
       {_pct('sum(cancelled)', 'count(*)')} AS cancellation_rate_pct
FROM silver GROUP BY origin, dest HAVING count(*) >= 10""")

DELAY_CAUSE_BY_AIRLINE_SQL = over_silver(", per AS (\n" + "\nUNION ALL\n".join(
    f"SELECT airline, '{label}' AS delay_cause, {round2(f'CAST(sum({col}) AS DOUBLE)', 0)} AS total_delay_minutes "
    f"FROM silver GROUP BY airline" for col, label in S.DELAY_CAUSES) + f""")
SELECT airline, delay_cause, total_delay_minutes,
       {_pct('total_delay_minutes', 'sum(total_delay_minutes) OVER (PARTITION BY airline)')} AS share_pct
FROM per""")

CANCELLATION_CODE_BREAKDOWN_SQL = over_silver(f"""
, c AS (SELECT airline, cancellation_code, count(*) AS n FROM silver WHERE cancelled = 1
        GROUP BY airline, cancellation_code)
SELECT airline, cancellation_code, CAST(n AS BIGINT) AS cancelled_flights,
       {_pct('n', 'sum(n) OVER (PARTITION BY airline)')} AS share_pct
FROM c""")

DIVERTED_RATE_BY_AIRLINE_SQL = over_silver(f"""
SELECT airline, CAST(count(*) AS BIGINT) AS flights, CAST(sum(diverted) AS DOUBLE) AS diverted,
       {_pct('sum(diverted)', 'count(*)')} AS diverted_rate_pct
FROM silver GROUP BY airline""")

AIR_RECOVERY_BY_AIRLINE_SQL = over_silver(f"""
SELECT airline, CAST(count(*) AS BIGINT) AS flights,
       {round2('avg(CAST(dep_delay AS DOUBLE) - CAST(arr_delay AS DOUBLE))')} AS avg_recovered_min
FROM silver WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY airline""")

WORST_DAY_PER_AIRLINE_SQL = over_silver(f"""
, d AS (SELECT airline, fl_date, CAST(count(*) AS BIGINT) AS flights, {round2('avg(arr_delay)')} AS avg_arr_delay
        FROM silver GROUP BY airline, fl_date HAVING count(*) >= 5)
SELECT airline, fl_date, flights, avg_arr_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY avg_arr_delay DESC, fl_date) AS r
  FROM d WHERE avg_arr_delay IS NOT NULL) WHERE r = 1""")

TOP_ROUTES_PER_AIRLINE_SQL = over_silver(f"""
, r AS (SELECT airline, origin, dest, CAST(count(*) AS BIGINT) AS flights, {round2('avg(arr_delay)')} AS avg_arr_delay
        FROM silver GROUP BY airline, origin, dest HAVING count(*) >= 10)
SELECT airline, CAST(rank AS INTEGER) AS rank, origin, dest, flights, avg_arr_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY avg_arr_delay DESC NULLS LAST, origin, dest) AS rank
  FROM r) WHERE rank <= 3""")

BUSIEST_AIRPORTS_SQL = over_silver("""
, m AS (SELECT origin AS airport, 1 AS dep, 0 AS arr FROM silver UNION ALL SELECT dest, 0, 1 FROM silver)
SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS movements
FROM m GROUP BY airport ORDER BY movements DESC, airport LIMIT 20""")

WEEKDAY_DELAY_PROFILE_SQL = over_silver(f"""
SELECT CAST(isodow(fl_date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS flights,
       {round2('avg(arr_delay)')} AS avg_arr_delay
FROM silver GROUP BY 1""")

HOURLY_DEPARTURE_DELAY_SQL = over_silver(f"""
SELECT CAST(((floor(crs_dep_time / 100) % 24) + 24) % 24 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS flights,
       {round2('avg(dep_delay)')} AS avg_dep_delay
FROM silver GROUP BY 1""")

TAXI_OUT_BY_AIRPORT_SQL = over_silver(f"""
SELECT origin, CAST(count(taxi_out) AS BIGINT) AS observed, {round2('avg(taxi_out)')} AS avg_taxi_out,
       CAST(max(taxi_out) AS DOUBLE) AS max_taxi_out
FROM silver GROUP BY origin HAVING count(taxi_out) >= 10""")

ARRIVAL_DELAY_HISTOGRAM_SQL = over_silver(f"""
, b AS (SELECT CAST(floor(arr_delay / 15) * 15 AS INTEGER) AS bucket_start, count(*) AS n
        FROM silver WHERE arr_delay IS NOT NULL GROUP BY 1)
SELECT bucket_start, CAST(n AS BIGINT) AS flights, {_pct('n', 'sum(n) OVER ()')} AS share_pct FROM b""")

AIRLINE_RANK_BY_MONTH_SQL = over_silver(f"""
, a AS (SELECT year, month, airline, {round2('avg(arr_delay)')} AS avg_arr_delay FROM silver
        GROUP BY year, month, airline)
SELECT year, month, airline, avg_arr_delay,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY avg_arr_delay DESC NULLS LAST) AS INTEGER) AS rank
FROM a""")

CUMULATIVE_DELAY_BY_AIRLINE_SQL = over_silver("""
, d AS (SELECT airline, fl_date, CAST(sum(arr_delay) AS DOUBLE) AS day_minutes FROM silver GROUP BY airline, fl_date)
SELECT airline, fl_date, day_minutes,
       sum(day_minutes) OVER (PARTITION BY airline ORDER BY fl_date ROWS UNBOUNDED PRECEDING) AS cumulative_minutes
FROM d""")

AIRLINE_CODE_CONFLICTS_SQL = over_silver("""
SELECT airline_code, list_sort(list(DISTINCT airline)) AS names, CAST(count(*) AS BIGINT) AS rows
FROM silver WHERE airline_code IS NOT NULL GROUP BY airline_code HAVING count(DISTINCT airline) >= 2""")

ROUTE_DISTANCE_CONFLICTS_SQL = over_silver("""
SELECT origin, dest, list_sort(list(DISTINCT distance) FILTER (WHERE distance IS NOT NULL)) AS distances,
       CAST(count(*) AS BIGINT) AS rows
FROM silver GROUP BY origin, dest HAVING count(DISTINCT distance) >= 2""")

OVERALL_DELAY_SUMMARY_SQL = over_silver(f"""
SELECT CAST(count(*) AS BIGINT) AS flights, {round2('avg(dep_delay)')} AS avg_dep_delay,
       {round2('avg(arr_delay)')} AS avg_arr_delay, {round2('avg(dep_delay) - avg(arr_delay)')} AS recovered_min
FROM silver""")

TOP_DELAYED_AIRLINES_SQL = over_silver(f"""
SELECT airline, {round2('avg(arr_delay)')} AS avg_arr_delay, CAST(count(fl_number) AS BIGINT) AS total_flights
FROM silver GROUP BY airline ORDER BY avg_arr_delay DESC NULLS LAST, airline LIMIT 5""")

TOP_CANCELLING_AIRLINES_SQL = over_silver(f"""
SELECT airline, {round2('CAST(sum(cancelled) AS DOUBLE) / count(fl_number) * 100')} AS cancellation_rate_pct,
       CAST(count(fl_number) AS BIGINT) AS total_flights
FROM silver GROUP BY airline ORDER BY cancellation_rate_pct DESC NULLS LAST, airline LIMIT 5""")

WORST_MONTHS_SQL = over_silver(f"""
SELECT month, {round2('avg(arr_delay)')} AS avg_arr_delay, {round2('avg(dep_delay)')} AS avg_dep_delay,
       CAST(count(fl_number) AS BIGINT) AS total_flights
FROM silver GROUP BY month""")

DEDUP_KEEP_FIRST_CHECK_SQL = DEDUP_KEEP_FIRST_SQL

# Reports over the raw lines.

PARSE_FLIGHT_DATES_SQL = """
SELECT fl_date,
       CASE WHEN regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(fl_date, '%Y-%m-%d') AS DATE) END AS fl_date_parsed,
       CAST(count(*) AS BIGINT) AS rows
FROM flight_records WHERE fl_date IS NOT NULL GROUP BY fl_date"""

NUMERIC_PARSE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS present, "
    f"CAST(count(*) FILTER (WHERE regexp_full_match(trim({c}), '{_NUM}')) AS BIGINT) AS parsed, "
    f"CAST(count({c}) - count(*) FILTER (WHERE regexp_full_match(trim({c}), '{_NUM}')) AS BIGINT) AS failed, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS absent FROM flight_records"
    for c in S.NUMERIC_COLUMNS)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS BIGINT) AS blanks, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM flight_records"
    for c in S.RAW_COLUMNS)

UPLOAD_LAG_DISTRIBUTION_SQL = """
SELECT CAST(make_date(year, month, day) - CAST(try_strptime(fl_date, '%Y-%m-%d') AS DATE) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS rows
FROM flight_records
WHERE regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(fl_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1"""

LATE_CORRECTIONS_REPORT_SQL = f"""
WITH t AS (
  SELECT source_file,
         CASE WHEN regexp_full_match(fl_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(fl_date, '%Y-%m-%d') AS DATE) END AS fl_date,
         airline,
         CASE WHEN regexp_full_match(trim(fl_number), '{_NUM}') THEN TRY_CAST(trim(fl_number) AS FLOAT) END AS fl_number,
         origin, dest,
         CASE WHEN regexp_full_match(trim(arr_delay), '{_NUM}') THEN TRY_CAST(trim(arr_delay) AS FLOAT) END AS arr_delay
  FROM flight_records)
SELECT fl_date, airline, fl_number, origin, dest, CAST(count(DISTINCT source_file) AS BIGINT) AS uploads,
       CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT arr_delay) AS BIGINT) AS arr_delay_values
FROM t WHERE fl_date IS NOT NULL AND airline IS NOT NULL AND fl_number IS NOT NULL AND origin IS NOT NULL
  AND dest IS NOT NULL
GROUP BY fl_date, airline, fl_number, origin, dest HAVING count(DISTINCT source_file) >= 2"""

_ALL_RAW = ", ".join(["source_file", "year", "month", "day", *S.RAW_COLUMNS])

DUPLICATE_LINES_REPORT_SQL = f"""
SELECT source_file, CAST(sum(n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS distinct_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT source_file, count(*) AS n FROM flight_records GROUP BY {_ALL_RAW}) GROUP BY source_file"""

# The run log.

CURRENT_RUNS_SQL = """
SELECT pipeline_name, run_id, status, start_time, end_time, input_path, output_path, error_message,
       CAST(epoch_us(try_cast(end_time AS TIMESTAMPTZ)) - epoch_us(try_cast(start_time AS TIMESTAMPTZ)) AS DOUBLE)
         / 1e6 AS duration_s
FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_name, run_id ORDER BY
    status IN ('SUCCEEDED', 'FAILED') DESC, end_time DESC NULLS LAST, status = 'FAILED' DESC,
    status, start_time, input_path, output_path, error_message) AS r
  FROM run_events) WHERE r = 1"""

RUN_HEALTH_SQL = f"""
WITH c AS ({CURRENT_RUNS_SQL})
SELECT pipeline_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS running,
       avg(duration_s) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED')) AS avg_duration_s,
       max(duration_s) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED')) AS max_duration_s,
       count(*) FILTER (WHERE status = 'FAILED') > 0 AS any_failed, max(start_time) AS last_start
FROM c GROUP BY pipeline_name"""

STUCK_RUNS_SQL = f"SELECT pipeline_name, run_id, start_time FROM ({CURRENT_RUNS_SQL}) WHERE status = 'RUNNING'"

FAILURE_REASONS_SQL = f"""
SELECT pipeline_name, json_extract_string(error_message, '$.Error') AS error,
       trim(split_part(json_extract_string(json_extract_string(error_message, '$.Cause'), '$.ErrorMessage'), ':', 1))
         AS cause_kind,
       CAST(count(*) AS BIGINT) AS failures
FROM ({CURRENT_RUNS_SQL}) WHERE status = 'FAILED' GROUP BY ALL"""

STREAMING_UPLOAD_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, upload_ts AT TIME ZONE 'UTC') AS window_start,
       CAST(count(*) FILTER (WHERE source_file LIKE '%.csv') AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE source_file LIKE '%/') AS BIGINT) AS folders,
       CAST(sum(byte_size) AS BIGINT) AS bytes
FROM uploads GROUP BY 1"""


# Freshness needs the surviving report's upload, so silver's dedup is
# re-stated keeping the arrival columns.
PARTITION_FRESHNESS_SQL = f"""
SELECT fl_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT _source_file) AS BIGINT) AS uploads,
       max(_upload_ts) AT TIME ZONE 'UTC' AS latest_upload_ts,
       CAST(max(CAST(_upload_ts AT TIME ZONE 'UTC' AS DATE) - fl_date) AS INTEGER) AS max_lag_days
FROM ({dedup_sql(S.FLIGHT_KEY, latest=True, keep_arrival=True)}) GROUP BY fl_date"""

DELAY_PROPAGATION_BY_TAIL_SQL = """
WITH latest AS (
  SELECT *, upper(tail_number) AS tail,
         row_number() OVER (PARTITION BY upper(tail_number), fl_date, sched_dep ORDER BY leg_id DESC) AS k
  FROM aircraft_legs WHERE tail_number IS NOT NULL AND fl_date IS NOT NULL AND sched_dep IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY tail, fl_date ORDER BY sched_dep) AS n
  FROM latest WHERE k = 1 AND cancelled IS DISTINCT FROM true),
marked AS (
  SELECT *, n > 1 AND coalesce(late_aircraft_delay > 0 AND NOT isnan(late_aircraft_delay), false) AS inherits
  FROM ordered),
roots AS (
  SELECT *, max(CASE WHEN NOT inherits THEN n END) OVER (PARTITION BY tail, fl_date ORDER BY n) AS root FROM marked)
SELECT r.leg_id AS root_leg_id, r.tail AS tail_number, r.fl_date, r.origin AS root_origin, r.arr_delay AS root_arr_delay,
       count(*) AS legs_hit, sum(h.late_aircraft_delay) AS inherited_minutes, arg_max(h.dest, h.n) AS last_dest
FROM roots r JOIN roots h ON r.tail = h.tail AND r.fl_date = h.fl_date AND r.n = h.root AND h.inherits
WHERE NOT r.inherits GROUP BY ALL"""

MISSED_CONNECTIONS_SQL = over_silver(f"""
, f AS (
  SELECT *, floor(crs_arr_time / 100) * 60 + crs_arr_time % 100 AS lands,
         floor(crs_dep_time / 100) * 60 + crs_dep_time % 100 AS leaves
  FROM silver),
pairs AS (
  SELECT a.dest AS airport,
         a.cancelled = 1 OR b.cancelled = 1 OR a.diverted = 1
           OR b.leaves - a.lands - coalesce(a.arr_delay, 0) + coalesce(b.dep_delay, 0) < 30 AS missed
  FROM f a JOIN f b ON a.fl_date = b.fl_date AND a.airline = b.airline AND a.dest = b.origin
  WHERE b.leaves - a.lands BETWEEN 45 AND 180 AND coalesce(a.crs_arr_time >= a.crs_dep_time, true))
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE missed) AS broken,
       {_pct('count(*) FILTER (WHERE missed)', 'count(*)')} AS broken_pct
FROM pairs GROUP BY airport""")

_KEY = ", ".join(S.FLIGHT_KEY)
_REPORTS = f"""SELECT * FROM ({dedup_sql([*S.FLIGHT_KEY, '_source_file'], latest=True, keep_arrival=True)})
  WHERE _upload_ts IS NOT NULL"""
_VALUES = f"row({', '.join(c for c in S.RAW_COLUMNS if c not in S.FLIGHT_KEY)})"

SILVER_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, {_VALUES} IS DISTINCT FROM lag({_VALUES}) OVER (PARTITION BY {_KEY} ORDER BY _upload_ts, _source_file) AS changed
  FROM ({_REPORTS}))
SELECT {', '.join(S.RAW_COLUMNS)}, row_number() OVER w AS version, _source_file AS source_file,
       _upload_ts AT TIME ZONE 'UTC' AS valid_from, lead(_upload_ts) OVER w AT TIME ZONE 'UTC' AS valid_to
FROM marked WHERE changed WINDOW w AS (PARTITION BY {_KEY} ORDER BY _upload_ts, _source_file)"""


def _impact_rows(table: str, entity: str, measure: str, figure: str, having: str = "") -> str:
    """Figures over silver before each upload and with its corrections; `figure` uses {0} as the suffix of its columns."""
    return f"""SELECT f AS source_file, ts AT TIME ZONE 'UTC' AS upload_ts, '{table}' AS gold_table, {entity} AS entity,
  '{measure}' AS measure, {figure.replace('@', '')} AS figure_before, {figure.replace('@', '_after')} AS figure_after
FROM silver_at GROUP BY f, ts, {entity} HAVING bool_or(fixed) {having}"""


_IMPACT_COLUMNS = ["arr_delay", "dep_delay", "cancelled", *[c for c, _ in S.DELAY_CAUSES]]
_IMPACT = [
    *[_impact_rows(table, entity, f"avg_{c}", round2(f"avg({c}@)"))
      for table, entity in (("avg_delay_by_airline", "airline"), ("monthly_delay_trend", "CAST(month(fl_date) AS VARCHAR)"))
      for c in ("arr_delay", "dep_delay")],
    _impact_rows("cancellation_by_airline", "airline", "total_cancelled", "CAST(sum(cancelled@) AS DOUBLE)"),
    _impact_rows("cancellation_by_airline", "airline", "cancellation_rate_pct",
                 round2("CAST(sum(cancelled@) AS DOUBLE) / count(*) * 100")),
    _impact_rows("most_delayed_routes", "origin || '>' || dest", "avg_arr_delay", round2("avg(arr_delay@)"),
                 "AND count(*) >= 10"),
    *[_impact_rows("delay_cause_breakdown", f"'{label}'", "total_delay_minutes", round2(f"CAST(sum({c}@) AS DOUBLE)", 0))
      for c, label in S.DELAY_CAUSES],
]
# Silver is rebuilt as it stood before every upload, which only small tables allow.
LATE_CORRECTION_IMPACT_SQL = f"""
WITH reports AS ({_REPORTS}),
arrivals AS (SELECT DISTINCT _source_file AS f, _upload_ts AS ts FROM reports),
before AS (
  SELECT a.f, a.ts, r.*, row_number() OVER (PARTITION BY a.f, {_KEY} ORDER BY _upload_ts DESC, _source_file DESC) AS k
  FROM arrivals a JOIN reports r ON r._upload_ts < a.ts OR (r._upload_ts = a.ts AND r._source_file < a.f)),
silver_at AS (
  SELECT b.*, n._source_file IS NOT NULL AS fixed,
         {', '.join(f'CASE WHEN n._source_file IS NULL THEN b.{c} ELSE n.{c} END AS {c}_after' for c in _IMPACT_COLUMNS)}
  FROM before b LEFT JOIN reports n ON n._source_file = b.f AND {' AND '.join(f'n.{k} = b.{k}' for k in S.FLIGHT_KEY)}
  WHERE b.k = 1)
SELECT *, {round2('figure_after - figure_before')} AS moved FROM ({' UNION ALL '.join(_IMPACT)})"""

UPLOAD_TO_GOLD_LATENCY_SQL = f"""
WITH runs AS (
  SELECT pipeline_name, run_id, TRY_CAST(start_time AS TIMESTAMPTZ) AS s, TRY_CAST(end_time AS TIMESTAMPTZ) AS e
  FROM ({CURRENT_RUNS_SQL}) WHERE status = 'SUCCEEDED'),
carried AS (
  SELECT u.source_file, u.upload_ts, r.*,
         row_number() OVER (PARTITION BY u.source_file ORDER BY r.e NULLS LAST, r.pipeline_name, r.run_id) AS k
  FROM uploads u LEFT JOIN runs r ON r.s >= u.upload_ts AND r.e >= r.s
  WHERE u.source_file LIKE '%.csv' AND u.source_file IN (SELECT source_file FROM flight_records))
SELECT source_file, upload_ts AT TIME ZONE 'UTC' AS upload_ts, pipeline_name, run_id,
       (epoch_us(e) - epoch_us(upload_ts)) / 60000000.0 AS minutes_to_gold
FROM carried WHERE k = 1"""


def _figure(table: str, entity: str, measure: str, figure: str, having: str = "") -> str:
    """One figure of every entity after each upload."""
    return (f"SELECT n, f, ts, '{table}' AS gold_table, {entity} AS entity, '{measure}' AS measure, CAST({figure} AS DOUBLE) AS figure "
            f"FROM silver_at WHERE k = 1 GROUP BY n, f, ts, {entity} {having}")


_MONTH = "CAST(month(fl_date) AS VARCHAR)"
_ROUTE = "origin || '>' || dest"
_FIGURES = [
    *[_figure(table, entity, f"avg_{c}", round2(f"avg({c})"))
      for table, entity in (("avg_delay_by_airline", "airline"), ("monthly_delay_trend", _MONTH)) for c in ("arr_delay", "dep_delay")],
    *[_figure(table, entity, "total_flights", "count(*)") for table, entity in (
        ("avg_delay_by_airline", "airline"), ("cancellation_by_airline", "airline"), ("monthly_delay_trend", _MONTH))],
    _figure("cancellation_by_airline", "airline", "total_cancelled", "sum(cancelled)"),
    _figure("cancellation_by_airline", "airline", "cancellation_rate_pct", round2("CAST(sum(cancelled) AS DOUBLE) / count(*) * 100")),
    _figure("most_delayed_routes", _ROUTE, "avg_arr_delay", round2("avg(arr_delay)"), "HAVING count(*) >= 10"),
    _figure("most_delayed_routes", _ROUTE, "total_flights", "count(*)", "HAVING count(*) >= 10"),
    *[_figure("delay_cause_breakdown", f"'{label}'", "total_delay_minutes", round2(f"CAST(sum({c}) AS DOUBLE)", 0)) for c, label in S.DELAY_CAUSES],
]

# Silver as it stands after each upload, and every gold figure that differs from the one before.
INCREMENTAL_GOLD_SQL = f"""
WITH reports AS ({_REPORTS}),
arrivals AS (SELECT *, row_number() OVER (ORDER BY ts, f) AS n FROM (SELECT DISTINCT _source_file AS f, _upload_ts AS ts FROM reports)),
silver_at AS (
  SELECT a.*, r.*, row_number() OVER (PARTITION BY a.n, {_KEY} ORDER BY _upload_ts DESC, _source_file DESC) AS k
  FROM arrivals a JOIN reports r ON r._upload_ts < a.ts OR (r._upload_ts = a.ts AND r._source_file <= a.f)),
figures AS ({' UNION ALL '.join(_FIGURES)}),
moves AS (SELECT *, lag(figure) OVER (PARTITION BY gold_table, entity, measure ORDER BY n) AS earlier FROM figures)
SELECT f AS source_file, ts AT TIME ZONE 'UTC' AS upload_ts, gold_table, entity, measure, earlier AS figure_before, figure AS figure_after
FROM moves WHERE earlier IS DISTINCT FROM figure"""

# Rows and arrival-delay minutes of silver after the uploads of each month, and after those of the month before.
READ_SILVER_DURING_MERGES_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', upload_ts AT TIME ZONE 'UTC') AS m FROM uploads),
silver_at AS (
  SELECT m, arr_delay, row_number() OVER (PARTITION BY m, {_KEY} ORDER BY _upload_ts DESC, _source_file DESC) AS k
  FROM months JOIN ({_REPORTS}) ON date_trunc('month', _upload_ts AT TIME ZONE 'UTC') <= m),
sums AS (SELECT m, count(k) AS n, CAST(sum(arr_delay) AS DOUBLE) AS minutes FROM months LEFT JOIN silver_at USING (m) WHERE coalesce(k, 1) = 1 GROUP BY m)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, coalesce(lag(n) OVER w, 0) AS old_rows,
       lag(minutes) OVER w AS old_arr_minutes, n AS new_rows, minutes AS new_arr_minutes
FROM sums WINDOW w AS (ORDER BY m)"""

OVERDUE_RUN_ALERTS_SQL = """
WITH times AS (
  SELECT *, TRY_CAST(start_time AS TIMESTAMPTZ) AS s, TRY_CAST(end_time AS TIMESTAMPTZ) AS e, status IN ('SUCCEEDED', 'FAILED') AS final FROM run_events),
runs AS (
  SELECT pipeline_name, run_id, min(s) + INTERVAL 30 MINUTE AS due, min(e) FILTER (WHERE final) AS ended, bool_or(final) AS final
  FROM times GROUP BY ALL)
SELECT pipeline_name, run_id, due AT TIME ZONE 'UTC' AS due_at, ended AT TIME ZONE 'UTC' AS closed_at
FROM runs WHERE due <= (SELECT greatest(max(s), max(e)) FROM times) AND (ended > due OR NOT final)"""
