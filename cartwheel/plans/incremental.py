"""Incremental maintenance of the curated tables from new batches of changes.

Each function merges a batch into stored tables instead of rebuilding them,
touching only the partitions that the batch affects, and recognises changes it
has already applied, so replays change nothing:

* :func:`publish_user_batch` closes and opens versions of the users with fresh
  changes. The history is split by a hash of the user id, so all versions of a
  user lie in one partition: a batch reads and rewrites only its users' ones,
  and a run that stops has either applied a user's changes or not.
* :func:`upsert_order_batch` merges order changes (and the effect of user
  changes) into the order state and fact tables.
* :func:`refresh_session_days` recomputes the sessions of the days newly
  landed events touch, from all events of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_event_time
from cartwheel.operators import clicks, facts, scd2
from cartwheel.operators.changes import checked_ops, latest_by_key
from cartwheel.schemas import (
    FACT_ORDERS_TABLE,
    ORDER_COLUMNS,
    ORDER_STATE_TABLE,
    SESSIONS_TABLE,
    USER_BUCKETS_TABLE,
    USER_COLUMNS,
)
from cartwheel.sinks.tables import StoredTable, in_parts, with_day

#: Partitions of a new user history. A batch of one user rewrites one of them.
USER_BUCKETS = 64


def _distinct(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column: as many as there are days, months or buckets."""
    return [r[0] for r in df.select(column).distinct().collect()]


# Users ---------------------------------------------------------------------

def users_table(spark: SparkSession, path: str, buckets: int = USER_BUCKETS) -> StoredTable:
    """The user history as a merge target. ``buckets`` counts for a new table only."""
    return StoredTable(spark, path, USER_BUCKETS_TABLE, "bucket", properties={"buckets": str(buckets)})


def with_bucket(rows: DataFrame, table: StoredTable) -> DataFrame:
    """Add the partition of each user in a history table."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(int(table.properties["buckets"]))).cast("int"))


def publish_user_batch(table: StoredTable, batch: DataFrame) -> bool:
    """Apply user change rows to a stored history; False if they were all applied before."""
    batch = checked_ops(batch.select("op", *USER_COLUMNS, "change_seq", "change_ts"))
    buckets = _distinct(with_bucket(batch, table), "bucket")
    fresh = scd2.fresh_changes(table.read().where(F.col("bucket").isin(buckets)), batch).cache()
    try:
        buckets = _distinct(with_bucket(fresh, table), "bucket")
        if not buckets:
            return False
        stored = table.read().where(F.col("bucket").isin(buckets)).drop("bucket")
        merged = scd2.apply_changes(stored, fresh, fresh.select("user_id").distinct())
        written = table.write(with_bucket(merged, table))
    finally:
        fresh.unpersist()
    table.switch(written, buckets)
    return True


# Orders --------------------------------------------------------------------

def order_state(order_log: DataFrame) -> DataFrame:
    """Latest entry per order, deletes included (the merge target of upserts),
    with its storage partition ``month`` (first day of the order_date month)."""
    return with_month(latest_by_key(order_log, "order_id"))


def with_month(df: DataFrame, ts_col: str = "order_date") -> DataFrame:
    return df.withColumn("month", F.trunc(F.to_date(ts_col), "month"))


def upsert_order_batch(state_table: StoredTable, fact_table: StoredTable,
                       batch: DataFrame, current_users: DataFrame,
                       changed_users: DataFrame) -> list:
    """Merge order change rows and user changes into the order state and fact tables.

    ``current_users`` is the user dimension after the user batch and
    ``changed_users`` the keys whose current version changed. Affected orders
    are those with fresh changes (log position above the stored one) and
    the live orders of changed users. Only the day partitions (of order_date)
    holding an affected order before or after the merge are rewritten in the
    fact table (and their months in the state table); other partitions keep
    their files. Returns the rewritten days.
    """
    state = state_table.read()
    batch = checked_ops(batch.select("op", *ORDER_COLUMNS, "change_seq", "change_ts"))
    # Used several times: cached until both tables are written.
    cached: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        cached.append(df.cache())
        return df

    try:
        latest = keep(latest_by_key(batch, "order_id"))
        user_keys = changed_users.select("user_id").distinct().withColumn("_changed", F.lit(True))
        # One pass over the state finds the stored orders of the batch and of changed users.
        found = keep(state.join(latest.select("order_id", F.col("change_seq").alias("_seq")), "order_id", "left")
                     .join(user_keys, "user_id", "left")
                     .withColumn("_changed", F.col("_changed").isNotNull() & (F.col("op") != "D"))
                     .withColumn("_replaced", F.coalesce(F.col("_seq") > F.col("change_seq"), F.lit(False)))
                     .where(F.col("_changed") | F.col("_seq").isNotNull()))
        # A merge that stopped may have left an order's old row in another month.
        applied = found.groupBy("order_id").agg(F.max("_replaced").alias("_replaced")).where(~F.col("_replaced"))
        fresh = latest.join(applied, "order_id", "left_anti")
        old = found.where(F.col("_changed") | F.col("_replaced")).select(*latest.columns)
        new_state = keep(order_state(old.unionByName(fresh)))
        spots = (old.select("order_date").unionByName(new_state.select("order_date"))
                 .select(F.to_date("order_date").alias("day"),
                         F.trunc(F.to_date("order_date"), "month").alias("month"))
                 .distinct().collect())
        days = sorted({r.day for r in spots}, key=lambda d: (d is None, d))
        months = list({r.month for r in spots})
        if not days:
            return []
        affected = new_state.select("order_id")
        kept_state = state.where(in_parts("month", months)).join(affected, "order_id", "left_anti")
        fact = fact_table.read().where(in_parts("day", days)).join(affected, "order_id", "left_anti")
        new_fact = with_day(facts.enrich(
            new_state.where(F.col("op") != "D").select(*ORDER_COLUMNS), current_users),
            "order_date")
        written_facts = fact_table.write(fact.unionByName(new_fact))
        written_state = state_table.write(kept_state.unionByName(new_state))
    finally:
        for df in cached:
            df.unpersist()
    # Facts first: after a stop in between, the old state still shows the
    # batch as fresh, and a rerun merges it again with the same result.
    fact_table.switch(written_facts, days)
    state_table.switch(written_state, months)
    return days


# Sessions ------------------------------------------------------------------

def refresh_session_days(sessions_table: StoredTable, all_events: DataFrame,
                         new_events: DataFrame) -> list:
    """Recompute the sessions of the days that new valid events touch.

    A day is touched when a new event with an id and a parseable time falls
    on it. Its sessions are rebuilt from the surviving copies of every event
    id with any copy on a touched day, deduplicated over all landed copies
    of those ids (old and new, whatever day their own times name), so an
    event delivered again counts once and late events join their day.
    Other days keep their rows and files. Returns the touched days.
    """
    day_of = F.to_date(parse_event_time("timestamp"))
    valid = new_events.where(F.col("event_id").isNotNull())
    days = _distinct(valid.select(day_of.alias("day")).where(F.col("day").isNotNull()), "day")
    if not days:
        return []
    touched = day_of.isin(days)
    ids = all_events.where(touched & F.col("event_id").isNotNull()).select("event_id").distinct()
    survivors = clicks.dedupe_events(all_events.join(ids, "event_id", "left_semi"))
    on_days = clicks.timed_events(survivors).where(F.to_date("event_time").isin(days))
    rows = with_day(clicks.sessionize(on_days), "session_hour")
    sessions_table.publish(rows, parts=days)
    return days


def order_state_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, ORDER_STATE_TABLE, "month")


def fact_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, FACT_ORDERS_TABLE)


def sessions_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, SESSIONS_TABLE)
