"""Replayed days against full builds over the loads and the changes until that day."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import replay
from cartwheel.plans.base import Curated
from cartwheel.sources.tables import Tables
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import tables

LAST = date(2026, 5, 3)


def built_until(spark, root, day):
    """Curated tables from the loads and the changes before the end of a day."""
    raw = Tables(spark, root)
    early = F.col("change_ts") < F.lit(datetime(day.year, day.month, day.day + 1, tzinfo=timezone.utc))
    return Curated(spark, root, user_changes=raw.user_changes.where(early),
                   order_changes=raw.order_changes.where(early))


def stop_after(monkeypatch, writes):
    """Let the given number of day folders be written, then fail before their figures are logged."""
    write = replay.DayTable.write
    left = [writes]

    def failing(self, rows, folder):
        written = write(self, rows, folder)
        left[0] -= 1
        if left[0] == 0:
            raise RuntimeError("stopped")
        return written

    monkeypatch.setattr(replay.DayTable, "write", failing)


def test_user_history_after_a_stop_equals_the_build(spark, scratch, monkeypatch):
    root = tables("sf0.01")
    with monkeypatch.context() as patch:
        stop_after(patch, 3)
        with pytest.raises(RuntimeError, match="stopped"):
            replay.replay_user_history(spark, root, scratch, last=LAST)
    rows = {r.batch_date: r for r in replay.replay_user_history(spark, root, scratch, last=LAST).collect()}
    assert len(rows) == 3
    for day in (date(2026, 5, 2), LAST):
        want = built_until(spark, root, day).users_scd2
        assert_same_bag(spark_rows(replay.user_history_after(spark, scratch, day)), spark_rows(want))
        assert tuple(rows[day])[1:] == tuple(want.agg(
            F.count("*"), F.count_if("is_current"), F.count_distinct("user_id")).first())


@pytest.mark.parametrize("writes", [3, 4])
def test_order_facts_after_a_stop_equal_the_build(spark, scratch, monkeypatch, writes):
    root = tables("sf0.01")
    with monkeypatch.context() as patch:
        stop_after(patch, writes)
        with pytest.raises(RuntimeError, match="stopped"):
            replay.replay_order_facts(spark, root, scratch, last=LAST)
    rows = {r.batch_date: r for r in replay.replay_order_facts(spark, root, scratch, last=LAST).collect()}
    assert len(rows) == 3
    for day in (date(2026, 5, 2), LAST):
        want = built_until(spark, root, day).fact
        assert_same_bag(spark_rows(replay.order_facts_after(spark, scratch, day)), spark_rows(want))
        done = F.when(F.col("order_status") == "completed", F.col("total_amount"))
        assert tuple(rows[day])[1:] == tuple(want.agg(F.count("*"), F.sum(done)).first())


def test_a_day_leaves_stored_rows_where_they_are(spark):
    raw = Tables(spark, tables("sf0.01"))
    stored = spark.createDataFrame([], replay.VERSION_ROWS)
    day = raw.user_changes.where(F.to_date("change_ts") == F.lit(LAST))
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # stored tables are larger than what Spark sends by itself
    try:
        plan = replay.rows_of(stored.union(stored), day, "user_id")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(size, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
