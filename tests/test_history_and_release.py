"""Flight history, lake releases and restored times over small made-up flights."""

import datetime as dt

import pytest

from skyway import schema as S
from skyway.operators.quality import ValidationError
from skyway.plans import connections as CN
from skyway.plans import release as R
from skyway.plans import silver as SV
from tests.helpers import flight, raw_rows, uploads_for

FILES = {f"raw/flights/year=2023/month=01/day=0{d}/f.csv": dt.datetime(2023, 1, d, 12) for d in (6, 7, 8)}
FIRST, SECOND, THIRD = FILES


def _spans(history):
    return sorted((r["version"], r["arr_delay"], r["source_file"], r["valid_to"]) for r in history.collect())


def test_release_switches_all_tables_and_survives_a_bad_rebuild(spark, scratch_dir):
    uploads, database = uploads_for(spark, FILES), "release_test"
    good = [flight(source_file=FIRST), flight(source_file=FIRST, fl_date="2023-01-04")]
    counts = lambda: {r["table_name"]: (r["row_count"], r["partition_count"]) for r in R.visible_tables(spark, database).collect()}

    with pytest.raises(ValueError):
        R.publish_release(spark, raw_rows(spark, []), uploads, database, scratch_dir)
    assert set(counts().values()) == {(None, None)}
    first = R.publish_release(spark, raw_rows(spark, good[:1]), uploads, database, scratch_dir)
    with pytest.raises(ValidationError):
        R.publish_release(spark, raw_rows(spark, [*good, flight(fl_number="7", distance="-1")]), uploads, database, scratch_dir)
    assert R.current_release(spark, database) == first and counts()["silver_flights"] == (1, 1)
    R.publish_release(spark, raw_rows(spark, good), uploads, database, scratch_dir)
    assert counts()["silver_flights"] == (2, 2) and counts()["delay_cause_breakdown"] == (5, 0)
    assert spark.sql(f"SHOW PARTITIONS {database}.silver_flights_releases").count() == 2


TIMES = dict(dep_time="2350", taxi_out="20", wheels_off="10", wheels_on="100", taxi_in="5", arr_time="105",
             elapsed_time="75", air_time="50")


@pytest.mark.parametrize("missing, filled", [
    (["taxi_out", "wheels_off"], ["taxi_out", "wheels_off"]),  # the sum gives the taxi time, that the clock time
    (["dep_time"], ["dep_time"]),
    (["taxi_in", "elapsed_time"], ["taxi_in", "elapsed_time"]),
    (["taxi_out", "wheels_off", "air_time"], []),
    ([], []),
])
def test_restored_times(spark, missing, filled):
    line = flight(**{k: None if k in missing else v for k, v in TIMES.items()})
    silver = SV.silver_frame(raw_rows(spark, [line]), uploads_for(spark, FILES))
    row = CN.restore_missing_times(silver).first()
    assert row["filled"] == filled
    assert all(row[c] == (float(v) if c in filled or c not in missing else None) for c, v in TIMES.items())


def test_times_of_cancelled_flights_stay_missing(spark):
    line = flight(**{**TIMES, "taxi_out": None, "cancelled": "1"})
    silver = SV.silver_frame(raw_rows(spark, [line]), uploads_for(spark, FILES))
    assert CN.restore_missing_times(silver).first()["filled"] == []
