"""Order merges that stop between their writes, deletes in two tables, and jobs from files."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import scd2
from cartwheel.operators.facts import enrich
from cartwheel.plans import orders
from cartwheel.plans.base import Curated
from cartwheel.plans.incremental import fact_table, order_state, order_state_table, upsert_order_batch
from cartwheel.sinks.tables import with_day
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import tables

MIDDLE = datetime(2026, 6, 1, tzinfo=timezone.utc)


def of_few_days(c):
    """The orders of three weeks, so that the tables have few days."""
    ids = (c.raw.order_snapshot.select("order_id", "order_date").unionByName(c.raw.order_changes.select("order_id", "order_date"))
           .where("order_date >= '2026-04-20' and order_date < '2026-05-10'").select("order_id").distinct())
    return {"order_snapshot": c.raw.order_snapshot.join(ids, "order_id", "left_semi"),
            "order_changes": c.raw.order_changes.join(ids, "order_id", "left_semi")}


@pytest.mark.parametrize("stop_before", [1, 2, 3])
def test_a_merge_stopped_between_writes_runs_again(spark, scratch, monkeypatch, stop_before):
    root = tables("sf0.01")
    c = Curated(spark, root)
    c = Curated(spark, root, **of_few_days(c))
    before = F.col("change_ts") < F.lit(MIDDLE)
    old = Curated(spark, root, order_snapshot=c.raw.order_snapshot, order_changes=c.raw.order_changes.where(before),
                  user_changes=c.raw.user_changes.where(before))
    state, facts = order_state_table(spark, os.path.join(scratch, "state")), fact_table(spark, os.path.join(scratch, "facts"))
    state.publish(order_state(old.order_log))
    facts.publish(with_day(old.fact, "order_date"))
    current = scd2.current_rows(c.users_scd2).select(*scd2.CURRENT_COLUMNS)
    batch, users = c.raw.order_changes.where(~before), c.raw.user_changes.where(~before).select("user_id").distinct()
    # Stop before a day of the facts, before a later one, and before the state changes over.
    sql, seen = spark.sql, []

    def stopping(text, *args, **kwargs):
        if " SET LOCATION " in text:
            seen.append(text)
            if len(seen) == stop_before or (stop_before == 3 and "`state`" in text):
                raise RuntimeError("stopped")
        return sql(text, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", stopping)
    with pytest.raises(RuntimeError):
        upsert_order_batch(state, facts, batch, current, users)
    monkeypatch.undo()
    for _ in range(2):
        upsert_order_batch(state, facts, batch, current, users)
        assert_same_bag(spark_rows(facts.read().drop("day")), spark_rows(c.fact))


def test_a_merge_holds_no_cached_rows_when_partitions_change_over(spark, scratch, monkeypatch):
    # Made-up orders: 1 moves to another day, 2 is deleted, 3 is delivered again, 4 is new, 5 has a changed user.
    columns = "op string, order_id string, user_id string, order_date timestamp, total_amount string, order_status string, change_seq long, change_ts timestamp"
    at = [datetime(2026, 5, day, 12, tzinfo=timezone.utc) for day in range(1, 8)]
    old = [("I", str(i), "b" if i == 5 else "a", at[i], "1.50", "pending", i, at[0]) for i in (1, 2, 3, 5)]
    new = [("U", "1", "a", at[6], "2.50", "completed", 11, at[5]), ("D", "2", "a", at[2], "1.50", "pending", 12, at[5]),
           old[2], ("I", "4", "c", at[4], "4.50", "pending", 14, at[5]), ("U", "4", "a", at[4], "5.50", "pending", 15, at[5])]
    users = spark.createDataFrame([("a", "Ann", "a@x.test", "active"), ("b", "Bo", "b@x.test", "premium")],
                                  "user_id string, name string, email string, status string")
    state, facts = order_state_table(spark, os.path.join(scratch, "state")), fact_table(spark, os.path.join(scratch, "facts"))
    log = order_state(spark.createDataFrame(old, columns))
    state.publish(log)
    facts.publish(with_day(enrich(log, users.withColumn("status", F.lit("active"))), "order_date"))
    sql, cached = spark.sql, spark.sparkContext._jsc.getPersistentRDDs
    before, during = cached().size(), []

    def watched(text, *args, **kwargs):
        if " SET LOCATION " in text:
            during.append(cached().size())
        return sql(text, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", watched)
    days = upsert_order_batch(state, facts, spark.createDataFrame(new, columns), users, users.where("user_id = 'b'").select("user_id"))
    assert days == [at[i].date() for i in (1, 2, 4, 5, 6)]
    assert during and set(during) == {before}
    rows = {(r.order_id, r.day, str(r.total_amount), r.user_status) for r in facts.read().collect()}
    assert rows == {("1", at[6].date(), "2.50", "active"), ("3", at[3].date(), "1.50", "active"),
                    ("4", at[4].date(), "5.50", "active"), ("5", at[5].date(), "1.50", "premium")}
    merged = [("1", "U", 11), ("2", "D", 12), ("3", "I", 3), ("4", "U", 15), ("5", "I", 5)]
    assert sorted((r.order_id, r.op, r.change_seq) for r in state.read().collect()) == merged
    # A merge that stopped can leave the old row of an order that moved to another month.
    left = [("I", "1", "a", datetime(2026, 4, 1, tzinfo=timezone.utc), "1.50", "pending", 1, at[0])]
    state.append(order_state(spark.createDataFrame(left, columns)))
    upsert_order_batch(state, facts, spark.createDataFrame(new, columns), users, users.where("false").select("user_id"))
    assert sorted((r.order_id, r.op, r.change_seq) for r in state.read().collect()) == merged
    assert {(r.order_id, r.day, str(r.total_amount), r.user_status) for r in facts.read().collect()} == rows


def test_deleted_orders_leave_both_tables(spark, scratch):
    c = Curated(spark, tables("odd"))
    kept, items = orders.without_deleted_orders(c, scratch)
    gone = {r[0] for r in orders.deleted_orders(c).collect()}
    assert gone
    for got, raw in ((kept, c.raw.order_snapshot), (items, c.raw.order_items)):
        assert_same_bag(spark_rows(got), [r for r in spark_rows(raw) if r[raw.columns.index("order_id")] not in gone])
    assert sorted(os.listdir(scratch)) == ["order_items", "orders"]


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def exports(scratch, user_change):
    # Made-up export files: two users, one order, and a click.
    files = {
        "users/load.csv": "u1,Ann,a@x.test,St,2026-04-01 00:00:00,active\nu2,Bo,b@x.test,St,2026-04-01 00:00:00,active\n",
        "user_changes/20260502-080000000.csv": user_change,
        "orders/load.csv": "o1,u1,2026-04-03 10:00:00,12.5,pending\n",
        "order_changes/20260503-090000000.csv": "U,o1,u1,2026-04-03 10:00:00,12.5,completed\nI,o2,,2026-05-03 09:00:00,N/A,odd\n",
        "clicks/2026/06/a.json": '{"event_id":"e1","user_id":"u1","timestamp":"2026-06-01T10:05:00","event_type":"view"}\n',
    }
    for name, text in files.items():
        write(os.path.join(scratch, name), text)
    return [os.path.join(scratch, name) for name in ("users", "user_changes", "orders", "order_changes", "clicks")]
