"""User history: golden cases, tracked columns, incremental application."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from cartwheel.functions.parsing import LOAD_TS
from cartwheel.operators import scd2
from cartwheel.plans.base import Curated
from cartwheel.plans.incremental import publish_user_batch, users_table, with_bucket
from cartwheel.schemas import USER_SNAPSHOT

T0 = LOAD_TS
T1 = T0 + timedelta(days=1)
T2 = T0 + timedelta(days=2)
CHANGE_SCHEMA = ("change_seq long, change_ts timestamp, op string, user_id string, name string, "
                 "email string, address string, created_at timestamp, status string")


def snapshot(spark):
    # Made-up users for the test.
    rows = [(u, f"name {u}", f"{u}@example.test", f"{u} street\nflat \"2\", left", T0, "active")
            for u in "abcde"]
    return spark.createDataFrame(rows, USER_SNAPSHOT)


def change(seq, ts, op, user, status="active", address=None):
    address = address if address is not None else f"{user} street\nflat \"2\", left"
    if op == "D":
        return (seq, ts, op, user, None, None, None, None, None)
    return (seq, ts, op, user, f"name {user}", f"{user}@example.test", address, T0, status)


def changes(spark):
    rows = [
        change(1, T1, "U", "a", "premium"),
        change(2, T1, "D", "b"),
        change(3, T1, "U", "c", "inactive"), change(4, T2, "U", "c", "active"),
        change(5, T1, "D", "d"), change(6, T2, "I", "d", "premium"),
        change(7, T1, "U", "e", "active"),
        change(8, T1, "U", "x", "active"),
        change(9, T1, "D", "y"),
        change(7, T1, "U", "e", "active"),  # a repeated delivery of change 7
    ]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def versions(df):
    return sorted((r.user_id, r.status, r.effective_date, r.expiration_date, r.is_current)
                  for r in df.collect())


def utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def test_history_golden(spark):
    h = Curated(spark, None, user_snapshot=snapshot(spark), user_changes=changes(spark)).users_scd2
    t0, t1, t2 = utc(T0), utc(T1), utc(T2)
    assert versions(h) == sorted([
        ("a", "active", t0, t1, False), ("a", "premium", t1, None, True),
        ("b", "active", t0, t1, False),
        ("c", "active", t0, t1, False), ("c", "inactive", t1, t2, False),
        ("c", "active", t2, None, True),
        ("d", "active", t0, t1, False), ("d", "premium", t2, None, True),
        ("e", "active", t0, t1, False), ("e", "active", t1, None, True),
        ("x", "active", t1, None, True),
    ])


def test_tracked_history_drops_unchanged_updates(spark):
    c = Curated(spark, None, user_snapshot=snapshot(spark), user_changes=changes(spark))
    h = scd2.public(scd2.build_history(scd2.thin_updates(c.user_log, ["address", "status"])))
    assert h.count() == 10
    assert h.where(F.col("user_id") == "e").count() == 1


def test_tracked_history_keeps_edits_for_the_next_version(spark):
    # u1 renames (dropped), then changes status: the new version carries the rename.
    snap = spark.createDataFrame([("u1", "old", None, "addr", T0, "active")], USER_SNAPSHOT)
    rows = [(1, T1, "U", "u1", "new", None, "addr", T0, "active"),
            (2, T2, "U", "u1", "new", None, "addr", T0, "premium")]
    c = Curated(spark, None, user_snapshot=snap,
                user_changes=spark.createDataFrame(rows, CHANGE_SCHEMA))
    h = scd2.public(scd2.build_history(scd2.thin_updates(c.user_log, ["address", "status"])))
    got = sorted((r.name, r.status) for r in h.collect())
    assert got == [("new", "premium"), ("old", "active")]


def test_neighbor_lookup_is_independent_of_bucket_size(spark):
    c = Curated(spark, None, user_snapshot=snapshot(spark), user_changes=changes(spark))
    wide = scd2.build_history(c.user_log, bucket_bits=40)
    narrow = scd2.build_history(c.user_log, bucket_bits=1)
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, narrow.collect()))


def test_batch_application_equals_rebuild_and_replay_changes_nothing(spark, scratch):
    snap, log = snapshot(spark), changes(spark)
    full = Curated(spark, None, user_snapshot=snap, user_changes=log).history
    want = sorted(map(tuple, full.collect()), key=repr)
    early = Curated(spark, None, user_snapshot=snap, user_changes=log.where("change_seq <= 3")).history
    late = log.where("change_seq > 3")

    def stored(table):
        return sorted(map(tuple, table.read().drop("bucket").collect()), key=repr)

    table = users_table(spark, os.path.join(scratch, "late"), buckets=4)
    table.publish(with_bucket(early, table))
    assert publish_user_batch(table, late) and stored(table) == want
    assert not publish_user_batch(table, late) and stored(table) == want
    # A batch mixing replayed and new rows applies only the new ones.
    mixed = users_table(spark, os.path.join(scratch, "mixed"), buckets=4)
    mixed.publish(with_bucket(early, mixed))
    # The number of partitions stays that of the first run.
    assert publish_user_batch(users_table(spark, os.path.join(scratch, "mixed"), buckets=7), log) and stored(mixed) == want


def test_one_user_rewrites_one_partition(spark, scratch):
    table = users_table(spark, os.path.join(scratch, "h"), buckets=16)
    people = spark.range(500).select(F.concat(F.lit("u"), "id").alias("user_id"), *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in USER_SNAPSHOT if f.name != "user_id"])
    table.publish(with_bucket(Curated(spark, None, user_snapshot=people, user_changes=changes(spark).limit(0)).history, table))
    before = set(table.read().inputFiles())
    publish_user_batch(table, spark.createDataFrame([change(1, T1, "U", "u7", "premium")], CHANGE_SCHEMA))
    kept = before & set(table.read().inputFiles())
    assert len(before) - len(kept) == 1 and table.read().count() == 501


def test_as_of_never_returns_zero_length_versions(spark):
    rows = [(1, T1, "U", "premium"), (2, T1, "U", "inactive")]
    log = spark.createDataFrame(
        [change(s, ts, op, "a", st) for s, ts, op, st in rows], CHANGE_SCHEMA)
    h = Curated(spark, None, user_snapshot=snapshot(spark), user_changes=log).users_scd2
    got = scd2.as_of(h.where(F.col("user_id") == "a"), datetime(2026, 5, 2, tzinfo=timezone.utc))
    assert [r.status for r in got.collect()] == ["inactive"]
