"""Readers of CSV exports and JSON event files, and day-partitioned tables."""

from __future__ import annotations

import gzip
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwheel.schemas import CLICK_EVENT, USER_CHANGE_FILE, USER_SNAPSHOT
from cartwheel.sinks.tables import StoredTable, append_table, ensure_table, read_partitioned
from cartwheel.sources.csv_files import read_changes, read_log, read_snapshot
from cartwheel.sources.json_events import read_concatenated_events, read_events


def write(path: str, text: str, zipped: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if zipped:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_snapshot_keeps_quoted_text_intact(spark, scratch):
    # Made-up export rows: a multi-line address with a comma and doubled quotes.
    write(os.path.join(scratch, "load", "part-1.csv"),
          'u1,Ann, a@x.test ,"1 Main St\nUnit ""2"", rear",2026-05-01 00:00:00.000000,active\n'
          'u2,,,,,premium\n'
          'u3,"",b@x.test,"  edge  ",2026-05-01 10:00:00.5,active\n')
    rows = {r.user_id: r for r in read_snapshot(spark, os.path.join(scratch, "load"),
                                                USER_SNAPSHOT).collect()}
    assert rows["u1"].address == '1 Main St\nUnit "2", rear'
    assert rows["u1"].email == " a@x.test "
    assert rows["u2"].name is None and rows["u2"].created_at is None
    assert rows["u3"].name is None and rows["u3"].address == "  edge  "
    assert rows["u3"].created_at == datetime(2026, 5, 1, 10, 0, 0, 500000)


@pytest.mark.parametrize("line", [
    "u1,Ann,a@x.test,addr,2026-05-01 00:00:00,active,extra\n",
    "u1,Ann,a@x.test,addr,not a time,active\n",
])
def test_snapshot_rejects_malformed_records(spark, scratch, line):
    write(os.path.join(scratch, "bad", "part-1.csv"), line)
    with pytest.raises(Exception):
        read_snapshot(spark, os.path.join(scratch, "bad"), USER_SNAPSHOT).collect()


def test_change_files_keep_log_order(spark, scratch):
    folder = os.path.join(scratch, "changes")
    write(os.path.join(folder, "20260502-000000000.csv"),
          'U,u1,A,,x,,inactive\nD,u2,,,,,\n')
    write(os.path.join(folder, "20260501-120000000.csv"),
          'I,u1,A,,"multi\nline",,active\nU,u1,A,,x,,premium\nU,u1,A,,x,,premium\n')
    rows = read_changes(spark, folder, USER_CHANGE_FILE, glob="*.csv").orderBy("change_rank").collect()
    assert [(r.change_rank, r.op, r.status) for r in rows] == [
        (1, "I", "active"), (2, "U", "premium"), (3, "U", "premium"),
        (4, "U", "inactive"), (5, "D", None)]
    assert rows[0].address == "multi\nline"
    assert rows[3].file_name == "20260502-000000000.csv"


def test_missing_change_files_mean_no_changes(spark, scratch):
    write(os.path.join(scratch, "load", "part-1.csv"), "o1,u1,2026-04-01 00:00:00,12.50,pending\n")
    os.makedirs(os.path.join(scratch, "changes"))
    from cartwheel.schemas import ORDER_CHANGE_FILE, ORDER_SNAPSHOT
    log = read_log(spark, os.path.join(scratch, "load"), os.path.join(scratch, "changes"),
                   "2026*.csv", ORDER_SNAPSHOT, ORDER_CHANGE_FILE).collect()
    assert [(r.op, r.order_id, r.total_amount, r.change_seq) for r in log] == [
        ("I", "o1", "12.50", 0)]
    write(os.path.join(scratch, "changes", "20260501-000000000.csv"), "U,o1\n")
    with pytest.raises(Exception):
        read_log(spark, os.path.join(scratch, "load"), os.path.join(scratch, "changes"),
                 "2026*.csv", ORDER_SNAPSHOT, ORDER_CHANGE_FILE).collect()


def test_events_read_from_nested_folders(spark, scratch):
    # Made-up click records for the test.
    write(os.path.join(scratch, "ev", "2026", "06", "01", "00", "a.json.gz"),
          '{"event_id":"e1","user_id":"u1","timestamp":"2026-06-01T00:00:01",'
          '"arrival_ts":"2026-06-01T00:01:00.000000Z"}\n', zipped=True)
    write(os.path.join(scratch, "ev", "2026", "06", "02", "b.json.gz"),
          '{"event_id":"e2","referrer":null,"arrival_ts":"2026-06-02T00:01:00Z"}\n'
          '{"event_id":"e2","referrer":null,"arrival_ts":"2026-06-02T00:01:00Z"}\n', zipped=True)
    rows = read_events(spark, os.path.join(scratch, "ev")).collect()
    assert sorted(r.event_id for r in rows) == ["e1", "e2", "e2"]
    e1 = [r for r in rows if r.event_id == "e1"][0]
    assert e1.timestamp == "2026-06-01T00:00:01" and e1.device is None
    assert e1.arrival_ts == datetime(2026, 6, 1, 0, 1)


def test_concatenated_objects_split_only_outside_strings(spark, scratch):
    # Made-up records whose text holds braces and the sequence }{.
    line = ('{"event_id":"e1","referrer":"https://x.test/?q={a}{b}"}'
            '{"event_id":"e2","referrer":"quote \\" and }{ inside"}'
            '{"event_id":"e3","arrival_ts":"2026-06-01T00:00:00Z"}\n'
            '{"event_id":"e4"}\n')
    write(os.path.join(scratch, "cc", "part-0.gz"), line, zipped=True)
    rows = read_concatenated_events(spark, os.path.join(scratch, "cc")).collect()
    got = {r.event_id: r.referrer for r in rows}
    assert got == {"e1": "https://x.test/?q={a}{b}", "e2": 'quote " and }{ inside',
                   "e3": None, "e4": None}
    assert [f.name for f in CLICK_EVENT.fields] == rows[0].__fields__


def test_broken_concatenated_records_become_rejects(spark, scratch):
    # Made-up records, corrupted for the test: the second is cut off.
    line = ('{"event_id":"e1","extra":{"a":{"b":1}}}{"event_id":"e2","user_id":"u'
            '{"event_id":"e3"}{"event_id":"e4"}\n')
    write(os.path.join(scratch, "cut", "part-0.gz"), line, zipped=True)
    schema = StructType([*CLICK_EVENT.fields, StructField("_corrupt_record", StringType())])
    rows = read_concatenated_events(spark, os.path.join(scratch, "cut"), schema).collect()
    assert sorted(r.event_id for r in rows if r.event_id) == ["e1", "e3", "e4"]
    assert [r._corrupt_record for r in rows if not r.event_id] == ['{"event_id":"e2","user_id":"u']


def test_append_creates_once_and_prunes_by_day(spark, scratch):
    schema = "k string, day date"
    path = os.path.join(scratch, "t")
    struct = spark.createDataFrame([], schema).schema
    for part in ([("a", date(2026, 5, 1))], [("b", date(2026, 5, 2)), ("c", None)]):
        ensure_table(spark, path, struct)
        append_table(spark.createDataFrame(part, schema), path)
    t = read_partitioned(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(r.k for r in t.collect()) == ["a", "b", "c"]
    assert [r.k for r in t.where(F.col("day") == date(2026, 5, 2)).collect()] == ["b"]


D1, D2, D3 = (date(2026, 5, i) for i in (1, 2, 3))


def keys(table):
    return sorted(r.k for r in table.collect())


def test_replacing_days_and_failed_builds(spark, scratch):
    schema = spark.createDataFrame([], "k string, day date").schema
    table = StoredTable(spark, os.path.join(scratch, "v"), schema)
    assert table.publish(spark.createDataFrame([("a", D1), ("b", D2), ("c", D3), ("n", None)], schema)) == 4
    # Day 2 is emptied, day 3 rewritten, day 1 and the null day kept.
    table.publish(spark.createDataFrame([("c2", D3)], schema), [D2, D3])
    assert keys(table.read()) == ["a", "c2", "n"]
    assert keys(table.read().where("day is null")) == ["n"]
    # A build failing while it runs leaves the table as it was.
    broken = spark.createDataFrame([("x", D1)], schema).withColumn("k", F.raise_error(F.lit("build failed")))
    for days in (None, [D1]):
        with pytest.raises(Exception):
            table.publish(broken, days)
    same = StoredTable(spark, os.path.join(scratch, "v"), schema)
    assert keys(same.read()) == ["a", "c2", "n"]
    # A build may read the table that it replaces; the null day changes over like any other.
    assert same.publish(same.read().where("day is null").withColumn("k", F.lit("m")), [None]) == 1
    assert keys(same.read()) == ["a", "c2", "m"]
    assert same.publish(spark.createDataFrame([], schema), [D1]) == 0
    assert keys(same.read()) == ["c2", "m"]


def test_replacing_a_table_can_keep_the_former_one(spark, scratch):
    schema = spark.createDataFrame([], "k string, day date").schema
    table = StoredTable(spark, os.path.join(scratch, "w"), schema, properties={"size": "3"})
    table.publish(spark.createDataFrame([("a", D1), ("b", D2)], schema))
    table.publish(table.read().where("k = 'a'").withColumn("k", F.lit("a2")), keep_as="w_in_may")
    kept = StoredTable(spark, os.path.join(scratch, "w"), schema, name=f"{table.database}.w_in_may", properties={"size": "9"})
    table.publish(spark.createDataFrame([("a3", D1)], schema), [D1])
    assert keys(table.read()) == ["a3"] and keys(kept.read()) == ["a", "b"]
    assert table.properties == kept.properties == {"size": "3"}
    # A run stopped between the two renames of a replacement left the table under another name.
    spark.sql(f"ALTER TABLE {table.name} RENAME TO {table._named('before')}")
    assert keys(StoredTable(spark, os.path.join(scratch, "w"), schema).read()) == ["a3"]


def test_compaction_merges_files_within_days(spark, scratch, monkeypatch):
    schema = spark.createDataFrame([], "k string, day date").schema
    table = StoredTable(spark, os.path.join(scratch, "c"), schema)
    for i in range(4):
        table.append(spark.createDataFrame([(f"a{i}", D1), (f"n{i}", None), *([("b", D2)] if i == 0 else [])], schema))
    rows = ["a0", "a1", "a2", "a3", "b", "n0", "n1", "n2", "n3"]

    def files():
        found = table.read().select("day", "_metadata.file_path").distinct().groupBy("day").count()
        return {r.day: r["count"] for r in found.collect()}

    assert keys(table.read()) == rows and files() == {D1: 4, D2: 1, None: 4}
    # Stopped after one day has changed over, the table is complete.
    sql, moved = spark.sql, []

    def stop(text, *args, **kwargs):
        if " SET LOCATION " in text:
            if moved:
                raise RuntimeError("stopped")
            moved.append(text)
        return sql(text, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", stop)
    with pytest.raises(RuntimeError):
        table.compact()
    monkeypatch.undo()
    assert keys(table.read()) == rows
    assert len(table.compact()) == 1 and files() == {D1: 1, D2: 1, None: 1}
    assert table.compact() == [] and keys(table.read()) == rows
    assert keys(table.read().where(F.col("day") == D1)) == rows[:4]


def test_views_answer_sql(spark):
    from cartwheel.sources.tables import register_raw_tables
    from tests.conftest import tables
    names = register_raw_tables(spark, tables("sf0.001"))
    assert "user_changes" in names
    n = spark.sql("SELECT count(*) FROM user_changes WHERE op IN ('I', 'U', 'D')").first()[0]
    assert n == spark.read.parquet(f"{tables('sf0.001')}/user_changes.parquet").count()
