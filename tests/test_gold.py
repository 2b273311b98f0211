"""Gold tables: hand-made cases and comparison with independent SQL."""

import datetime as dt

import pytest

from skyway import queries as Q
from skyway.plans import gold as G
from skyway.plans import silver as SV
from skyway.plans import silver_sql as SQ
from tests.helpers import assert_same_rows, duck, flight, raw_rows, uploads_for

A = "raw/flights/year=2023/month=01/day=06/a.csv"
AT = dt.datetime(2024, 1, 1)


def gold_of(spark, rows):
    silver = SV.silver_frame(raw_rows(spark, rows), uploads_for(spark, {A: dt.datetime(2023, 1, 6)}))
    return G.gold_tables(silver, AT)


def test_means_skip_nulls_and_count_flights(spark):
    rows = [flight(source_file=A, fl_number=str(i), arr_delay=d) for i, d in enumerate(["10", "-4", None])]
    row = gold_of(spark, rows)["avg_delay_by_airline"].first()
    assert row["avg_arr_delay"] == 3.0 and row["total_flights"] == 3
    assert row["ingestion_timestamp"] == AT


def test_rounding_half_away_from_zero(spark):
    rows = [flight(source_file=A, fl_number=str(i), arr_delay="2" if i == 0 else "1") for i in range(200)]
    assert gold_of(spark, rows)["avg_delay_by_airline"].first()["avg_arr_delay"] == 1.01


def test_cancellation_rate(spark):
    rows = [flight(source_file=A, fl_number=str(i), cancelled="1.0" if i == 0 else "0.0") for i in range(3)]
    row = gold_of(spark, rows)["cancellation_by_airline"].first()
    assert row["cancellation_rate_pct"] == 33.33 and row["total_cancelled"] == 1.0


def test_all_null_cause_is_null_and_last(spark):
    rows = [flight(source_file=A, fl_number=str(i), delay_due_carrier="5", delay_due_nas="7") for i in range(3)]
    out = gold_of(spark, rows)["delay_cause_breakdown"].collect()
    assert [r["delay_cause"] for r in out] == ["NAS", "Carrier", "Late Aircraft", "Security", "Weather"]
    assert out[0]["total_delay_minutes"] == 21.0 and out[-1]["total_delay_minutes"] is None


def test_route_support_direction_and_ties(spark):
    rows = []
    for i in range(10):
        rows.append(flight(source_file=A, fl_number=str(i), origin="AAA", dest="BBB", arr_delay="5"))
    for i in range(9):
        rows.append(flight(source_file=A, fl_number=str(100 + i), origin="BBB", dest="AAA", arr_delay="50"))
    for r in range(21):
        for i in range(10):
            rows.append(flight(source_file=A, fl_number=str(1000 + 10 * r + i), origin=f"R{r:02d}", dest="ZZZ",
                               arr_delay="5"))
    out = gold_of(spark, rows)["most_delayed_routes"].collect()
    assert len(out) == 20
    assert ("BBB", "AAA") not in {(r["origin"], r["dest"]) for r in out}
    assert [r["origin"] for r in out] == ["AAA"] + [f"R{r:02d}" for r in range(19)]


def test_months_of_different_years_merge(spark):
    rows = [flight(source_file=A, fl_number="1", fl_date="2022-01-10"), flight(source_file=A, fl_number="2")]
    out = gold_of(spark, rows)["monthly_delay_trend"].collect()
    assert len(out) == 1 and out[0]["month"] == 1 and out[0]["total_flights"] == 2


def test_flight_totals_balance(spark, sf001):
    silver = Q.silver(spark, sf001)
    n = silver.count()
    tables = G.gold_tables(silver, AT)
    for name in ["avg_delay_by_airline", "cancellation_by_airline", "monthly_delay_trend"]:
        assert tables[name].agg({"total_flights": "sum"}).first()[0] == n


@pytest.mark.parametrize("name,sql", [
    ("avg_delay_by_airline", SQ.AVG_DELAY_BY_AIRLINE_SQL),
    ("cancellation_by_airline", SQ.CANCELLATION_BY_AIRLINE_SQL),
    ("delay_cause_breakdown", SQ.DELAY_CAUSE_BREAKDOWN_SQL),
    ("most_delayed_routes", SQ.MOST_DELAYED_ROUTES_SQL),
    ("monthly_delay_trend", SQ.MONTHLY_DELAY_TREND_SQL),
])
def test_gold_matches_independent_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(Q, name)(spark, sf001), duck(sf001).execute(sql).df())


def test_business_questions_order(spark, sf001):
    top = Q.top_delayed_airlines(spark, sf001).collect()
    full = Q.avg_delay_by_airline(spark, sf001).collect()
    assert [r["airline"] for r in top] == [r["airline"] for r in full[:5]]
    causes = Q.ranked_delay_causes(spark, sf001).collect()
    assert len(causes) == 5
    share = Q.delay_cause_share(spark, sf001).collect()
    assert abs(sum(r["share_pct"] for r in share if r["share_pct"] is not None) - 100) < 0.05


def test_gold_reads_silver_once(spark, sf001):
    plan = G.gold_measures(Q.silver(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" in plan and plan.count("FileScan parquet") == 2  # flight_records and uploads
