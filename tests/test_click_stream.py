"""The click stream neither loses nor repeats events when it stops or gets a new checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import clicks
from cartwheel.schemas import CLICK_EVENT
from cartwheel.streaming.clicks import ClickTables, new_events, start_click_stream
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import tables


def run(spark, state, files, checkpoint):
    stream = spark.readStream.schema(CLICK_EVENT).parquet(files)
    for query in start_click_stream(stream, state, checkpoint, {"availableNow": True}):
        query.awaitTermination()
    return query


def raw_clicks(spark):
    return spark.read.parquet(f"{tables('sf0.001')}/click_events.parquet").select(*CLICK_EVENT.fieldNames())


def assert_complete(state, raw):
    events = clicks.dedupe_events(raw)
    assert_same_bag(spark_rows(state.events()), spark_rows(events))
    assert_same_bag(spark_rows(state.sessions()), spark_rows(clicks.sessionize(clicks.timed_events(events))))


def test_restarts_and_new_checkpoints(spark, scratch):
    raw = raw_clicks(spark)
    files, state = os.path.join(scratch, "files"), ClickTables(spark, os.path.join(scratch, "t"))
    day = F.dayofmonth("arrival_ts")
    for days, checkpoint in ((day < 10, "one"), (day.between(10, 19), "one"), (day > 19, "two")):
        raw.where(days).coalesce(1).write.mode("append").parquet(files)
        run(spark, state, files, os.path.join(scratch, checkpoint))
    assert_complete(state, raw)


def test_rejects_are_set_aside(spark, scratch):
    raw = raw_clicks(spark)
    files, state = os.path.join(scratch, "files"), ClickTables(spark, os.path.join(scratch, "t"))
    raw.write.parquet(files)
    run(spark, state, files, os.path.join(scratch, "one"))
    assert_same_bag(spark_rows(state.rejects()), spark_rows(clicks.event_rejects(raw, clicks.dedupe_events(raw))))


def test_a_late_batch_reads_no_earlier_events(spark, scratch, monkeypatch):
    raw = raw_clicks(spark)
    files, state = os.path.join(scratch, "files"), ClickTables(spark, os.path.join(scratch, "t"))
    read, seen = state.event_parts.read, []
    monkeypatch.setattr(state.event_parts, "read", lambda: seen.append(read()) or seen[-1])
    for days in (F.dayofmonth("arrival_ts") < 10, F.dayofmonth("arrival_ts") >= 10):
        raw.where(days).coalesce(1).write.mode("append").parquet(files)
        run(spark, state, files, os.path.join(scratch, "one"))
    assert len(seen) == 2  # once per batch: the rows it has just written
    monkeypatch.undo()
    assert_complete(state, raw)


def test_a_batch_stopped_between_its_writes_runs_again(spark, scratch, monkeypatch):
    raw = raw_clicks(spark)
    state = ClickTables(spark, os.path.join(scratch, "t"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after the events were stored")

    monkeypatch.setattr(state.session_parts, "publish", stop)
    with pytest.raises(RuntimeError):
        state.take(new_events(raw), 0, "a")
    again = ClickTables(spark, os.path.join(scratch, "t"))
    again.take(new_events(raw), 0, "a")
    again.take(new_events(raw), 0, "a")
    assert_complete(again, raw)
