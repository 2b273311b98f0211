"""Text parsing never throws and turns bad input into NULL."""

import datetime as dt

from pyspark.sql import functions as F

from skyway.functions.parsing import is_number_text, parse_iso_date, parse_number


def test_parse_number(spark):
    values = ["-7.0", " 12 ", "1e3", "+5", ".5", "5.", "NaN", "bad", "n/a", "--", "", "1f", "1d", "Infinity", None, "1e999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: (r["n"], r["ok"]) for r in df.select("v", parse_number("v").alias("n"),
                                                        is_number_text("v").alias("ok")).collect()}
    assert got["-7.0"] == (-7.0, True)
    assert got[" 12 "] == (12.0, True)
    assert got["1e3"] == (1000.0, True)
    assert got["+5"][0] == 5.0 and got[".5"][0] == 0.5 and got["5."][0] == 5.0
    for bad in ["NaN", "bad", "n/a", "--", "", "1f", "1d", "Infinity"]:
        assert got[bad][0] is None and got[bad][1] is False
    assert got[None] == (None, None)
    assert got["1e999"][0] is None


def test_parse_iso_date(spark):
    values = ["2023-01-05", "2023-02-30", "01/05/2023", "2023-1-5", " ", " 2023-01-05", "not-a-date", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", parse_iso_date("v").alias("d")).collect()}
    assert got["2023-01-05"] == dt.date(2023, 1, 5)
    for bad in values[1:]:
        assert got[bad] is None


def test_parsing_stays_in_codegen(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("v"))
    plan = df.select(parse_number("v"), parse_iso_date("v"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_a_line_break_is_no_part_of_a_value(spark):
    from pyspark.sql import functions as F

    from skyway.functions.parsing import is_number_text, parse_iso_date, parse_number

    row = spark.range(1).select(parse_number(F.lit("12\n")), is_number_text(F.lit("12\n")), parse_iso_date(F.lit("2023-01-05\n"))).first()
    assert tuple(row) == (None, False, None)
