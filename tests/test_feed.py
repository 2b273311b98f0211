"""Records of raw CSV lines, against a parser that reads character by character. The deliberately broken lines are made up."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from skyway import queries as Q
from skyway.plans import feed as FD

SCHEMA = "line_id long, source_file string, text string"


def plain_records(lines: list[tuple[int, str]]) -> list[tuple]:
    """First line, text, values and reason of each record of one file, read character by character."""
    found, i = [], 0
    while i < len(lines):
        line_id, text = lines[i]
        i += 1
        if not text:
            continue
        values, value, state, after, at = [], "", "start", False, 0
        while True:
            if at == len(text):
                if state == "quoted" and i < len(lines):
                    text += "\n" + lines[i][1]
                    i += 1
                    continue
                break
            c = text[at]
            if state == "quoted":
                if text[at : at + 2] == '""':
                    value, at = value + '"', at + 1
                elif c == '"':
                    state = "closed"
                else:
                    value += c
            elif c == ",":
                values.append(value if value or state == "closed" else None)
                value, state = "", "start"
            elif c == '"' and state == "start":
                state = "quoted"
            else:
                after = after or state == "closed"
                value, state = value + c, state if state == "closed" else "plain"
            at += 1
        values.append(value if value or state in ("closed", "quoted") else None)
        found.append((line_id, text, values, "open_quote" if state == "quoted" else "after_quote" if after else None))
    return found


def expected_malformed(lines) -> set[tuple]:
    files = defaultdict(list)
    for line_id, source_file, text in sorted(lines):
        files[source_file].append((line_id, text or ""))
    found = set()
    for source_file, held in files.items():
        header, *rest = plain_records(held) or [None]
        for line_id, record, values, reason in rest:
            reason = reason or ("field_count" if len(values) != len(header[2]) else None)
            if reason:
                found.add((line_id, source_file, record, reason, len(header[2]), len(values)))
    return found


def test_malformed_records_of_random_lines(spark):
    rng = random.Random(6)
    lines = [(n, f"f{n // 25}", "a,b,c" if n % 25 == 0 else "".join(rng.choices(['"', '""', ",", "x", ',"', '",', " "], k=rng.randint(0, 7)))) for n in range(3000)]
    got = {tuple(r) for r in FD.malformed_records(spark.createDataFrame(lines, SCHEMA).repartition(5)).collect()}
    assert got == expected_malformed(lines) and len({r[3] for r in got}) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_records_of_the_feed(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    lines = [tuple(r) for r in spark.read.parquet(f"{path}/feed_lines.parquet").select("line_id", "source_file", "text").collect()]
    got = {tuple(r) for r in Q.malformed_csv_records(spark, path).collect()}
    assert got == expected_malformed(lines) and got


def test_first_reports_bind_by_name_and_keep_the_first(spark):
    texts = [
        " Origin,DEST,fl_number,Airline,FL_DATE,arr_delay,NOTE", "", 'AAA,BBB,7,"Air, One",2023-01-05,5,"two', "",
        'lines ""quoted"""', 'AAA,BBB,7.0,"Air, One",2023-01-05,6,', ',BBB,7,"Air, One",2023-01-05,6,', 'AAA,BBB,8,X,2023-01-05,NaN,""', "AAA,BBB,9",
    ]
    lines = [(i, "f", t) for i, t in enumerate(texts)] + [(20, "g", "origin, ORIGIN "), (21, "g", "AAA,BBB")]
    feed = spark.createDataFrame(lines, SCHEMA)
    rows = {r["line_id"]: r for r in FD.first_reports(feed).collect()}
    assert rows.keys() == {2, 7}
    assert (rows[2]["airline"], rows[2]["arr_delay"], rows[2]["note"], rows[2]["reports"]) == ("Air, One", 5.0, 'two\n\nlines "quoted"', 2)
    assert (rows[7]["arr_delay"], rows[7]["note"], rows[7]["distance"], rows[7]["cancelled"]) == (None, "", None, 0.0)
    assert [r["source_file"] for r in FD.colliding_headers(feed).collect()] == ["g"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_reports_of_the_feed(spark, data_root, folder):
    """First line and number of reports of every flight, by plain Python."""
    files, flights = defaultdict(list), defaultdict(list)
    for r in spark.read.parquet(f"{data_root}/{folder}/feed_lines.parquet").orderBy("line_id").collect():
        files[r["source_file"]].append((r["line_id"], r["text"] or ""))
    for held in files.values():
        header, *rest = plain_records(held)
        names = [(n or "").strip().lower() for n in header[2]]
        for line_id, _, values, reason in rest if len(set(names)) == len(names) else []:
            if reason or len(values) != len(names):
                continue
            row = dict(zip(names, values))
            number = re.fullmatch(r" *([0-9]+(?:\.[0-9]*)?) *", row.get("fl_number") or "")
            try:
                date = dt.date.fromisoformat(row["fl_date"]) if re.fullmatch(r"\d{4}-\d\d-\d\d", row["fl_date"] or "") else None
            except ValueError:
                date = None
            if number and date and None not in (row["airline"], row["origin"], row["dest"]):
                flights[date, row.get("airline_code"), float(number[1]), row["origin"], row["dest"]].append(line_id)
    got = {(r["line_id"], r["reports"]) for r in Q.first_reports_from_lines(spark, f"{data_root}/{folder}").collect()}
    assert got == {(min(ids), len(ids)) for ids in flights.values()} and got
