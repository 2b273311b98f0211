"""Silver cleaning on hand-made raw lines."""

import datetime as dt
import re

import pytest

from skyway.operators.clean import normalize_column_names
from skyway.plans import raw_reports as R
from skyway.plans import silver as SV
from tests.helpers import flight, raw_rows, uploads_for

T0 = dt.datetime(2023, 1, 6, 10, 0)
T1 = dt.datetime(2023, 1, 9, 10, 0)
A = "raw/flights/year=2023/month=01/day=06/a.csv"
B = "raw/flights/year=2023/month=01/day=09/b.csv"


def silver_of(spark, rows, files=None):
    files = files or {A: T0, B: T1}
    return SV.silver_frame(raw_rows(spark, rows), uploads_for(spark, files))


def test_normalize_names_and_collision(spark):
    df = spark.createDataFrame([("x", "y")], "` FL_DATE ` string, `Dest City` string")
    assert normalize_column_names(df).columns == ["fl_date", "dest city"]
    clash = spark.createDataFrame([("x", "y")], "`FL_DATE` string, ` fl_date` string")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_bad_keys_dropped_and_flags_defaulted(spark):
    rows = [
        flight(source_file=A, fl_number="1"),
        flight(source_file=A, fl_number="2", fl_date="2023-02-30"),
        flight(source_file=A, fl_number="3", fl_date="01/05/2023"),
        flight(source_file=A, fl_number="x"),
        flight(source_file=A, fl_number="5", airline=None),
        flight(source_file=A, fl_number="6", cancelled=None, arr_delay="bad"),
    ]
    got = {r["fl_number"]: r for r in silver_of(spark, rows).collect()}
    assert sorted(got) == [1.0, 6.0]
    assert got[6.0]["cancelled"] == 0.0 and got[6.0]["arr_delay"] is None
    assert got[1.0]["data_source"] == "flights_2023_csv"
    assert (got[1.0]["year"], got[1.0]["month"], got[1.0]["day"]) == (2023, 1, 5)


def test_flight_number_compares_by_value_and_latest_upload_wins(spark):
    rows = [
        flight(source_file=A, fl_number="7", arr_delay="10.0"),
        flight(source_file=B, fl_number="7.0", arr_delay="20.0"),
    ]
    out = silver_of(spark, rows).collect()
    assert len(out) == 1 and out[0]["arr_delay"] == 20.0


def test_same_upload_tie_takes_least_values(spark):
    rows = [
        flight(source_file=A, dep_delay="27.0"),
        flight(source_file=A, dep_delay="9.0"),
    ]
    out = silver_of(spark, rows).collect()
    assert len(out) == 1 and out[0]["dep_delay"] == 9.0


def test_survivor_independent_of_partitioning(spark):
    rows = [flight(source_file=A, dep_delay=str(d)) for d in range(30)] + \
           [flight(source_file=B, dep_delay=str(d), fl_number="200") for d in range(30)]
    raw = raw_rows(spark, rows)
    ups = uploads_for(spark, {A: T0, B: T1})
    one = SV.silver_frame(raw.repartition(1), ups).drop("ingestion_timestamp").collect()
    many = SV.silver_frame(raw.repartition(7), ups).drop("ingestion_timestamp").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_text_keys_compare_exactly(spark):
    rows = [flight(source_file=A, airline="Test Air"), flight(source_file=A, airline=" Test Air  ")]
    assert silver_of(spark, rows).count() == 2


def test_code_key_collapses_names_sharing_a_code(spark):
    rows = [flight(source_file=B, airline="Test Air", arr_delay="1.0"),
            flight(source_file=A, airline="TEST AIR", arr_delay="2.0")]
    assert silver_of(spark, rows).count() == 2
    out = SV.dedup_keep_first(raw_rows(spark, rows), uploads_for(spark, {A: T0, B: T1})).collect()
    assert len(out) == 1 and out[0]["airline"] == "TEST AIR"


def test_quarantine_reasons_and_accounting(spark):
    rows = [
        flight(source_file=A, fl_date=None),
        flight(source_file=A, fl_date="2023-1-5"),
        flight(source_file=A, fl_number="x", airline=None),
        flight(source_file=A, dest=None),
        flight(source_file=A),
        flight(source_file=A),
        flight(source_file=B, cancelled="1.0", air_time="30"),
    ]
    raw = raw_rows(spark, rows)
    reasons = sorted(r["reason"] for r in SV.quarantined_rows(raw).collect())
    assert reasons == ["bad_fl_date", "null_airline", "null_dest", "null_fl_date"]
    rep = R.cleaning_report(raw, uploads_for(spark, {A: T0, B: T1})).first()
    assert rep["loaded"] == 7 and rep["dropped_null_key"] == 4
    assert rep["dropped_duplicate"] == 2 and rep["kept"] == 1
    assert rep["loaded"] == rep["dropped_null_key"] + rep["dropped_duplicate"] + rep["kept"]
    assert rep["warnings"] == 1 and rep["negative_distance"] == 0


def test_validation_rules(spark):
    rows = [flight(source_file=A, fl_number="1", distance="-1"), flight(source_file=A, fl_number="2", distance="0"),
            flight(source_file=A, fl_number="3", distance=None),
            flight(source_file=A, fl_number="4", cancelled="1.0", air_time="30")]
    rep = {r["rule"]: r for r in R.silver_validation(silver_of(spark, rows)).collect()}
    assert rep["negative_distance"]["violations"] == 1 and not rep["negative_distance"]["passed"]
    assert rep["negative_distance"]["severity"] == "fatal"
    assert rep["cancelled_with_air_time"]["violations"] == 1


def test_silver_matches_independent_sql(spark, sf001):
    from skyway import queries as Q
    from skyway.plans.silver_sql import SILVER_FLIGHTS_SQL
    from tests.helpers import assert_same_rows, duck

    exp = duck(sf001).execute(SILVER_FLIGHTS_SQL).df()
    assert_same_rows(Q.silver(spark, sf001), exp,
                     ["fl_date", "airline", "fl_number", "origin", "dest", "arr_delay", "dep_delay", "cancelled",
                      "note", "airline_code", "distance", "year", "month", "day"])


def test_typing_code_is_short_enough_to_be_compiled(spark, capsys):
    SV.typed_flights(raw_rows(spark, [flight(source_file=A)])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods
