"""Silver and gold that change while they are read. All flights here are made up for the tests."""

import datetime as dt

import pytest
from skyway.plans import gold as G
from skyway.plans import silver as SV
from tests.helpers import flight, raw_rows, uploads_for

FILES = {f"raw/flights/year=2023/month=0{m}/day=05/{n}.csv": dt.datetime(2023, m, 5, n) for m, n in ((1, 1), (1, 2), (2, 1), (3, 1))}
A, B, C, D = FILES


@pytest.fixture(scope="module")
def raw(spark):
    """New flights, corrections, a delay that a correction takes back, and a route that reaches ten flights."""
    lines = [flight(source_file=A, fl_number=str(n), arr_delay=str(n)) for n in range(1, 10)]
    lines += [flight(source_file=B, fl_number="10", arr_delay="30.5", delay_due_nas="30"), flight(source_file=B, fl_number="3", arr_delay="99")]
    lines += [flight(source_file=C, fl_date="2023-02-01", airline="Other", arr_delay="7", cancelled="1")]
    lines += [flight(source_file=D, fl_date="2023-02-01", airline="Other", arr_delay=None, cancelled="1")]
    lines += [flight(source_file="not/known.csv", fl_number="77")]
    return raw_rows(spark, lines)


def test_causes_of_an_empty_table(spark):
    silver = SV.silver_frame(raw_rows(spark, []), uploads_for(spark, FILES))
    causes = G.delay_cause_breakdown(G.gold_measures(silver)).collect()
    assert len(causes) == 5 and {r["total_delay_minutes"] for r in causes} == {None}
