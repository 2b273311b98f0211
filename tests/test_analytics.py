"""Analytics over silver, checked against brute force on the collected rows."""

import collections
import datetime as dt
import math

import pytest

from skyway import queries as Q
from skyway.plans import analytics as A


@pytest.fixture(scope="module")
def silver_rows(spark, sf001):
    return [r.asDict() for r in Q.silver(spark, sf001).collect()]


def test_rolling_window(spark, sf001, silver_rows):
    got = {(r["airline"], r["fl_date"]): r for r in Q.rolling_7day_delay_by_airline(spark, sf001).collect()}
    by = collections.defaultdict(list)
    for r in silver_rows:
        by[r["airline"]].append(r)
    for (airline, day), g in list(got.items())[:200]:
        window = [r for r in by[airline] if day - dt.timedelta(days=6) <= r["fl_date"] <= day]
        vals = [r["arr_delay"] for r in window if r["arr_delay"] is not None]
        assert g["window_flights"] == len(window)
        if vals:
            assert abs(g["rolling_avg_arr_delay"] - sum(vals) / len(vals)) <= 0.005 + 1e-9
        else:
            assert g["rolling_avg_arr_delay"] is None


def test_weekday_and_busiest(spark, sf001, silver_rows):
    wd = {r["weekday"]: r["flights"] for r in Q.weekday_delay_profile(spark, sf001).collect()}
    exp = collections.Counter(r["fl_date"].isoweekday() for r in silver_rows)
    assert wd == dict(exp)
    moves = collections.Counter()
    for r in silver_rows:
        moves[r["origin"]] += 1
        moves[r["dest"]] += 1
    top = sorted(moves.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["airport"], r["movements"]) for r in Q.busiest_airports(spark, sf001).collect()]
    assert got == top


def test_percentiles_within_rank_error(spark, sf001, silver_rows):
    vals = collections.defaultdict(list)
    for r in silver_rows:
        if r["arr_delay"] is not None:
            vals[r["airline"]].append(r["arr_delay"])
    for row in Q.delay_percentiles_by_airline(spark, sf001).collect():
        xs = sorted(vals[row["airline"]])
        n = len(xs)
        assert row["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol + 1


def test_distinct_routes_estimate(spark, sf001, silver_rows):
    routes = collections.defaultdict(set)
    for r in silver_rows:
        routes[r["airline"]].add((r["origin"], r["dest"]))
    for row in Q.approx_distinct_routes_by_airline(spark, sf001).collect():
        exact = len(routes[row["airline"]])
        if exact < 100:
            assert row["routes_est"] == exact
        else:
            assert abs(row["routes_est"] - exact) <= 0.05 * exact


def test_sample_repeatable_and_proportional(spark, sf001, silver_rows):
    silver = Q.silver(spark, sf001)
    one = sorted(map(tuple, A.stratified_sample_by_airline(silver).drop("ingestion_timestamp").collect()))
    two = sorted(map(tuple, A.stratified_sample_by_airline(silver.repartition(5)).drop("ingestion_timestamp").collect()))
    assert one == two
    counts = collections.Counter(r["airline"] for r in silver_rows)
    got = collections.Counter(t[1] for t in one)
    for airline, n in counts.items():
        assert abs(got.get(airline, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_anomaly_days_brute_force(spark, sf001, silver_rows):
    days = collections.defaultdict(list)
    for r in silver_rows:
        days[(r["airline"], r["fl_date"])].append(r["arr_delay"])
    per_airline = collections.defaultdict(list)
    for (a, d), xs in days.items():
        vals = [x for x in xs if x is not None]
        if len(xs) >= 5 and vals:
            per_airline[a].append((d, sum(vals) / len(vals)))
    exp = set()
    for a, items in per_airline.items():
        mu = sum(v for _, v in items) / len(items)
        sigma = math.sqrt(sum((v - mu) ** 2 for _, v in items) / len(items))
        for d, v in items:
            if sigma > 0 and (v - mu) / sigma > 3:
                exp.add((a, d))
    got = {(r["airline"], r["fl_date"]) for r in Q.delay_anomaly_days(spark, sf001).collect()}
    assert got == exp


def test_models_meet_their_bars(spark, sf001):
    pred = Q.arrival_delay_model(spark, sf001)
    silver = Q.silver(spark, sf001)
    from pyspark.sql import functions as F
    train = silver.filter(F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull() &
                          (F.col("fl_date") < F.lit(dt.date(2023, 7, 1))))
    means = train.groupBy("airline").agg(F.avg("arr_delay").alias("m"))
    scored = pred.join(means, on="airline", how="left")
    r = scored.agg(F.sqrt(F.avg((F.col("arr_delay") - F.col("predicted_arr_delay")) ** 2)).alias("model"),
                   F.sqrt(F.avg((F.col("arr_delay") - F.coalesce("m", F.lit(0.0))) ** 2)).alias("base")).first()
    assert r["model"] <= 0.8 * r["base"]
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    probs = Q.cancellation_model(spark, sf001).cache()
    assert probs.filter((F.col("p_cancelled") < 0) | (F.col("p_cancelled") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancelled", labelCol="cancelled").evaluate(probs)
    mean_p, rate = probs.agg(F.avg("p_cancelled"), F.avg("cancelled")).first()
    assert auc >= 0.55 and abs(mean_p - rate) <= 0.5 * rate
