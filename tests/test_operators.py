"""Operators on small hand-built rows: golden cases and brute-force comparisons."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from cartwheel.functions.parsing import LOAD_TS, parse_event_time, parse_money
from cartwheel.operators import clicks, facts, quality
from cartwheel.operators.asof import asof_join
from cartwheel.operators.dml import diff_snapshots
from cartwheel.operators.visits import visit_starts
from cartwheel.plans.base import Curated
from cartwheel.schemas import CLICK_EVENT, ORDER_SNAPSHOT, USER_SNAPSHOT

UTC = timezone.utc


def test_parse_money(spark):
    # Money text as exported, including malformed values made up for the test.
    values = ["30.005", "12.5", " 923.52 ", "", "N/A", "12,50", "123456789.00", None, "-2.345"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    assert [None if g is None else str(g) for g in got] == [
        "30.01", "12.50", "923.52", None, None, None, None, None, "-2.35"]


def test_parse_event_time(spark):
    values = ["2026-06-03T10:05:12.345678", "2026-06-03 10:05:12", "2026-02-30T10:00:00",
              "06/14/2026 09:15", "1750000000", "", None, "2026-06-03T10:05:12.1234567"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got[0] == datetime(2026, 6, 3, 10, 5, 12, 345678)
    assert got[1] == datetime(2026, 6, 3, 10, 5, 12)
    assert got[2:] == [None] * 6


def event(eid, ts, etype, device="mobile", arrival=None, user="u1", session="s1"):
    arrival = arrival or datetime(2026, 6, 3, 12, tzinfo=UTC)
    return (eid, user, etype, "prod_1", ts, session, device, "google", arrival)


def test_sessions_golden(spark):
    later = datetime(2026, 6, 3, 13, tzinfo=UTC)
    rows = [event("e1", "2026-06-03T10:05:00", "view"),
            event("e1", "2026-06-03T10:05:00", "view", arrival=later),  # sent twice
            event("e2", "2026-06-03T10:59:59.999999", "click"),
            event("e3", "2026-06-03T11:00:00", "purchase"),
            event("e4", "2026-06-03T11:10:00", "scroll"),
            event("e5", "2026-06-03T11:20:00", "add_to_cart", device="tablet"),
            event("e6", "2026-06-03T11:30:00", "View"),
            event(None, "2026-06-03T11:30:00", "view"),
            event("e7", "not a time", "view")]
    raw = spark.createDataFrame(rows, CLICK_EVENT)
    deduped = clicks.dedupe_events(raw)
    s = clicks.sessionize(clicks.timed_events(deduped))
    got = sorted((r.session_hour.hour, r.device, r.event_count, r.clicks, r.add_to_carts,
                  r.purchases, r.views) for r in s.collect())
    assert got == [(10, "mobile", 2, 1, 0, 0, 1), (11, "mobile", 3, 0, 0, 1, 0),
                   (11, "tablet", 1, 0, 1, 0, 0)]
    rejects = sorted(r.reason for r in clicks.event_rejects(raw, deduped).collect())
    assert rejects == ["bad_time", "null_event_id"]


def test_dedupe_keeps_first_arrival_then_smallest_columns(spark):
    t = datetime(2026, 6, 3, 12, tzinfo=UTC)
    rows = [event("e1", "2026-06-03T10:00:00", "view", arrival=t + timedelta(minutes=1)),
            event("e1", "2026-06-03T10:00:00", "click", arrival=t),
            event("e1", "2026-06-03T10:00:00", None, arrival=t),
            event("e2", "2026-06-03T10:00:00", "view", user=None, arrival=t),
            event("e2", "2026-06-03T10:00:00", "view", user="a", arrival=t)]
    got = {r.event_id: (r.user_id, r.event_type)
           for r in clicks.dedupe_events(spark.createDataFrame(rows, CLICK_EVENT)).collect()}
    assert got == {"e1": ("u1", None), "e2": (None, "view")}


def test_quality_rules_example(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    rules = [quality.completeness("k"), quality.uniqueness("k"), quality.row_count(1)]
    got = [(r.rule, r.observed, r.passed) for r in quality.check_quality(df, rules).collect()]
    assert got[0] == ("completeness", 0.75, False)
    assert got[1][0] == "uniqueness" and abs(got[1][1] - 1 / 3) < 1e-12 and not got[1][2]
    assert got[2] == ("row_count", 4.0, True)
    empty = quality.check_quality(df.where("false"), rules).collect()
    assert [r.passed for r in empty] == [False, False, False]


def test_diff_snapshots_law(spark):
    old = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("c", None, 3)], "k string, v string, n int")
    new = spark.createDataFrame([("a", "x", 1), ("b", "z", 2), ("c", None, 3), ("d", "w", 4)],
                                "k string, v string, n int")
    diff = diff_snapshots(old, new, "k")
    ops = sorted((r.op, r.k) for r in diff.collect())
    assert ops == [("I", "d"), ("U", "b")]
    gone = diff_snapshots(new, old, "k")
    assert sorted((r.op, r.k, r.v) for r in gone.collect()) == [("D", "d", None), ("U", "b", "y")]
    # Applying the records to the old state gives the new state.
    state = {r.k: (r.v, r.n) for r in old.collect()}
    for r in diff.collect():
        if r.op == "D":
            state.pop(r.k)
        else:
            state[r.k] = (r.v, r.n)
    assert state == {r.k: (r.v, r.n) for r in new.collect()}


def test_order_facts_golden(spark):
    t1 = LOAD_TS + timedelta(days=1)
    users = spark.createDataFrame([("a", "A", None, "addr", LOAD_TS, "active"),
                                   ("b", "B", None, "addr", LOAD_TS, "active")], USER_SNAPSHOT)
    user_changes = spark.createDataFrame(
        [(1, t1, "U", "a", "A", None, "addr", LOAD_TS, "premium"),
         (2, t1, "D", "b", None, None, None, None, None)],
        "change_seq long, change_ts timestamp, op string, user_id string, name string, "
        "email string, address string, created_at timestamp, status string")
    orders = spark.createDataFrame([("o1", "a", LOAD_TS, "10.00", "pending"),
                                    ("o2", "a", LOAD_TS, "20.00", "cancelled"),
                                    ("o3", "b", LOAD_TS, "30.005", "completed")], ORDER_SNAPSHOT)
    order_changes = spark.createDataFrame(
        [(3, t1, "U", "o1", "a", LOAD_TS, "10.00", "completed"),
         (4, t1, "D", "o2", None, None, None, None),
         (5, t1, "I", "o4", "z", t1, "40.00", "pending"),
         (5, t1, "I", "o4", "z", t1, "40.00", "pending")],
        "change_seq long, change_ts timestamp, op string, order_id string, user_id string, "
        "order_date timestamp, total_amount string, order_status string")
    c = Curated(spark, None, user_snapshot=users, user_changes=user_changes,
                order_snapshot=orders, order_changes=order_changes)
    got = {r.order_id: (r.order_status, str(r.total_amount), r.user_status) for r in c.fact.collect()}
    assert got == {"o1": ("completed", "10.00", "premium"), "o3": ("completed", "30.01", None),
                   "o4": ("pending", "40.00", None)}
    kept = {r.order_id for r in c.fact_orders(deletes="ignore").collect()}
    assert kept == {"o1", "o2", "o3", "o4"}
    assert facts.FACT_COLUMNS == tuple(c.fact.columns)


def brute_asof(left: pd.DataFrame, right: pd.DataFrame) -> dict:
    out = {}
    for _, row in left.iterrows():
        cands = right[(right.k == row.k) & (right.t <= row.t)]
        if row.k is None or pd.isna(row.t) or cands.empty:
            out[row.id] = None
        else:
            out[row.id] = cands.sort_values(["t", "o"]).iloc[-1].v
    return out


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2026, 6, 1, tzinfo=UTC)
    keys = ["hot"] * 6 + ["k1", "k2", None]
    right = [(rnd.choice(keys[:-1]), base + timedelta(hours=rnd.randrange(0, 96)), i, f"v{i}")
             for i in range(60)]
    left = [(i, rnd.choice(keys), base + timedelta(hours=rnd.randrange(-5, 100)))
            for i in range(80)] + [(1000, "hot", None)]
    rdf = spark.createDataFrame(right, "k string, t timestamp, o int, v string")
    ldf = spark.createDataFrame(left, "id int, k string, t timestamp")
    # Hour buckets, so that most matches come from an earlier bucket.
    got = asof_join(ldf, rdf, "k", "t", "t", ["o"], ["v"], out="m",
                    bucket_micros=3_600_000_000)
    got = {r.id: (r.m.v if r.m else None) for r in got.collect()}
    lp = pd.DataFrame(left, columns=["id", "k", "t"])
    rp = pd.DataFrame(right, columns=["k", "t", "o", "v"])
    assert got == brute_asof(lp, rp)


def test_visits_match_brute_force(spark):
    rnd = random.Random(11)
    base = datetime(2026, 6, 1, tzinfo=UTC)
    rows = []
    for user in ["hot", "u2", "u3"]:
        t = base
        for i in range(40 if user == "hot" else 8):
            t = t + timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 90, 600]))
            rows.append((user, t, f"{user}-{i}"))
    df = spark.createDataFrame(rows, "user_id string, t timestamp, id string")
    got = {r.id: r.vs for r in visit_starts(df, "user_id", "t", 1800,
                                             bucket_micros=3_600_000_000, out="vs").collect()}
    want = {}
    for user in ["hot", "u2", "u3"]:
        evs = sorted((t, i) for u, t, i in rows if u == user)
        start, prev = None, None
        for t, i in evs:
            if prev is None or (t - prev).total_seconds() > 1800:
                start = t
            want[i] = start.astimezone(UTC).replace(tzinfo=None)
            prev = t
    assert got == want
