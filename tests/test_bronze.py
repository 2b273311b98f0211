"""The CSV reader on a hand-made upload tree (all values are made up)."""

import os

import pytest

from skyway.plans import raw_reports as R
from skyway.sources.bronze import read_bronze


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_binds_by_header_name(spark, scratch_dir):
    root = scratch_dir
    _write(root, "raw/flights/year=2023/month=01/day=03/a.csv",
           " FL_DATE ,AIRLINE,FL_NUMBER,ORIGIN,DEST,ARR_DELAY\n"
           "2023-01-02,Test Air,7,AAA,BBB,\"\"\n"
           "2023-01-02,Test Air,7,AAA,BBB,\"\"\n"
           "2023-01-02,\"Comma, Air\",8,AAA,BBB,\n")
    _write(root, "raw/flights/year=2023/month=01/day=04/b.csv",
           "dest,origin,fl_number,airline,fl_date,note\n"
           "CCC,DDD,9,Other Air,2023-01-03,\"said \"\"hi\"\" ✓\"\n")
    _write(root, "raw/flights/year=2023/month=01/day=05/empty.csv", "FL_DATE,AIRLINE\n")
    os.makedirs(os.path.join(root, "raw/flights/year=2023/month=01/day=06/"), exist_ok=True)
    rows = read_bronze(spark, root).collect()
    assert len(rows) == 4
    by_num = sorted(rows, key=lambda r: r["fl_number"])
    assert by_num[0]["source_file"] == "raw/flights/year=2023/month=01/day=03/a.csv"
    assert (by_num[0]["year"], by_num[0]["month"], by_num[0]["day"]) == (2023, 1, 3)
    assert by_num[0]["arr_delay"] == "" and by_num[2]["arr_delay"] is None
    assert by_num[2]["airline"] == "Comma, Air"
    b = by_num[3]
    assert (b["dest"], b["origin"], b["airline"], b["fl_date"]) == ("CCC", "DDD", "Other Air", "2023-01-03")
    assert b["note"] == 'said "hi" ✓' and b["taxi_in"] is None


def test_header_checks(spark):
    ups = spark.createDataFrame([
        ("a", "FL_DATE,AIRLINE"), ("b", " fl_date , Fl_Date"), ("c", None),
    ], "source_file string, header string")
    names = {r["source_file"]: r for r in R.normalize_column_names(ups).collect()}
    assert names["a"]["columns"] == ["fl_date", "airline"] and not names["a"]["collides"]
    assert names["b"]["collides"] and "c" not in names
    full = ",".join(["AIRLINE", "FL_DATE"] + [c.upper() for c in R.S.FLIGHT_COLUMNS[2:]] + ["NOTE"])
    chk = R.check_upload_headers(spark.createDataFrame([("x", full)], "source_file string, header string")).first()
    assert chk["missing"] == [] and chk["extra"] == ["note"] and chk["reordered"] and not chk["matches"]


def test_read_keeps_every_column_and_file(spark, scratch_dir):
    day = "raw/flights/year=2023/month=01/day=03"
    filler = ",".join(f"x{i}" for i in range(70))
    _write(scratch_dir, f"{day}/a+b c.csv", f"TAIL,FL_DATE,{filler},DEST\nN1,2023-01-02,{',' * 69},ZZZ\n")
    _write(scratch_dir, f"{day}/plain.csv", "FL_DATE,DEST\n2023-01-03,YYY\n2023-01-03,YYY\n")
    rows = {r["source_file"]: r for r in read_bronze(spark, scratch_dir).collect()}
    wide = rows[f"{day}/a+b c.csv"]
    assert (wide["tail"], wide["fl_date"], wide["dest"], wide["x0"]) == ("N1", "2023-01-02", "ZZZ", None)
    assert rows[f"{day}/plain.csv"]["tail"] is None and read_bronze(spark, scratch_dir).count() == 3


def test_read_refuses_colliding_names(spark, scratch_dir):
    _write(scratch_dir, "raw/flights/year=2023/month=01/day=03/a.csv", "FL_DATE, fl_date \n2023-01-02,2023-01-03\n")
    with pytest.raises(ValueError, match="collides"):
        read_bronze(spark, scratch_dir)
