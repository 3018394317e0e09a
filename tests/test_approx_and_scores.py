"""Approximate reports stay within their error bounds; churn scores are well formed."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import logistic
from cartwheel.plans import clicks, orders, propensity, users
from tests.conftest import tables


@pytest.fixture(scope="module")
def root():
    return tables("sf0.01")


def test_approx_daily_active_users_within_five_percent(spark, root):
    exact = {r.activity_date: (r.active_users, r.events)
             for r in clicks.daily_active_users(spark, root).collect()}
    approx = {r.activity_date: (r.active_users_est, r.events)
              for r in clicks.approx_daily_active_users(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for day, (users_exact, events) in exact.items():
        est, est_events = approx[day]
        assert abs(est - users_exact) <= 0.05 * users_exact
        assert est_events == events


def test_approx_quantiles_rank_within_one_percent(spark, root):
    fact = orders.fact_orders_build(spark, root).where(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    values = {}
    for r in fact.select(F.trunc(F.to_date("order_date"), "month").alias("m"),
                         F.col("total_amount").cast("double").alias("v")).collect():
        values.setdefault(r.m, []).append(r.v)
    for r in orders.approx_order_amount_quantiles(spark, root).collect():
        vs = sorted(values[r.month])
        assert r.orders == len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(vs), 1)


def test_approx_top_products_bounds(spark, root):
    views = (clicks.events_dedupe(spark, root)
             .where((F.col("event_type") == "view") & F.col("event_time").isNotNull()
                    & F.col("product_id").isNotNull())
             .groupBy(F.to_date("event_time").alias("d"), "product_id").count().collect())
    per_day: dict = {}
    for r in views:
        per_day.setdefault(r.d, {})[r.product_id] = r["count"]
    got = {(r.view_date, r.product_id): r.est_views
           for r in clicks.approx_top_products(spark, root).collect()}
    for day, counts in per_day.items():
        total = sum(counts.values())
        for product, n in counts.items():
            if n >= 0.01 * total:
                assert (day, product) in got
            if n < 0.005 * total:
                assert (day, product) not in got
            if (day, product) in got:
                assert abs(got[(day, product)] - n) <= 0.005 * total


def test_churn_scores_cover_current_users(spark, root):
    scores, auc = propensity.churn_scores(spark, root)
    rows = scores.collect()
    current = {r.user_id for r in users.current_users(spark, root).collect()}
    assert {r.user_id for r in rows} == current
    assert all(0.0 <= r.churn_score <= 1.0 for r in rows)
    assert auc > 0.6


def test_logistic_fit_finds_the_least_loss(spark):
    # Made-up rows: the label follows two features, a third never varies.
    pick = random.Random(4)
    rows = []
    for _ in range(400):
        a, b = pick.gauss(5, 2), pick.gauss(0, 30)
        rows.append((a, b, 1.0, float(pick.random() < 1 / (1 + math.exp(4 - a - b / 20)))))
    data = spark.createDataFrame(rows, "a double, b double, same double, y double").cache()
    model = logistic.fit(data, ("a", "b", "same"), "y", penalty=0.01)
    spreads = [np.std([r[i] for r in rows]) for i in (0, 1)]

    def loss(constant, a, b):
        z = [constant + a * r[0] + b * r[1] for r in rows]
        fit = sum(math.log1p(math.exp(v)) - r[3] * v for v, r in zip(z, rows)) / len(rows)
        return fit + 0.005 * ((a * spreads[0]) ** 2 + (b * spreads[1]) ** 2)

    constant, a, b, same = model.weights
    assert same == 0 and a > 0 and b > 0
    for moved in ((0.01, 0, 0), (-0.01, 0, 0), (0, 0.002, 0), (0, -0.002, 0), (0, 0, 0.0002), (0, 0, -0.0002)):
        assert loss(constant, a, b) < loss(constant + moved[0], a + moved[1], b + moved[2])
    scores = [(r.p, r.y) for r in data.select(model.probability().alias("p"), "y").collect()]
    ones, zeros = [p for p, y in scores if y], [p for p, y in scores if not y]
    want = sum((p > q) + (p == q) / 2 for p in ones for q in zeros) / len(ones) / len(zeros)
    assert abs(logistic.area_under_curve(data, model.probability(), "y") - want) < 1e-3
    assert logistic.area_under_curve(data.where("y = 1"), model.probability(), "y") is None
