"""Change logs as streams: keeping the user history and order facts current.

Both streams use ``foreachBatch`` and the incremental merges of
:mod:`cartwheel.plans.incremental`. Those recognise changes already applied
by their log positions, so rows replayed in a later micro-batch, and an
epoch re-run after a restart, change nothing; empty micro-batches write
nothing. Every publish goes to a fresh folder, so the version being read is
never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cartwheel.operators import scd2
from cartwheel.operators.facts import enrich
from cartwheel.plans.base import Curated
from cartwheel.plans.incremental import order_state, publish_user_batch, upsert_order_batch, with_bucket
from cartwheel.schemas import ORDER_SNAPSHOT, USER_COLUMNS, USER_SNAPSHOT
from cartwheel.sinks.tables import StoredTable, with_day

# One row of either log: the entity it belongs to, the op, its log position
# and commit time, then the user and order columns (the other entity's null).
CHANGE_STREAM = StructType([
    StructField("entity", StringType()), StructField("op", StringType()),
    StructField("change_seq", LongType()), StructField("change_ts", TimestampType()),
    *USER_SNAPSHOT.fields,
    *[f for f in ORDER_SNAPSHOT.fields if f.name != "user_id"]])
ORDER_FIELDS = [f.name for f in ORDER_SNAPSHOT.fields]


def as_change_stream(df: DataFrame, entity: str) -> DataFrame:
    """A change log frame in the common two-entity layout."""
    return df.select(*[F.lit(entity).alias(f.name) if f.name == "entity"
                       else (F.col(f.name) if f.name in df.columns
                             else F.lit(None).cast(f.dataType).alias(f.name))
                       for f in CHANGE_STREAM.fields])


def init_user_history(spark: SparkSession, table: StoredTable, user_snapshot: DataFrame) -> None:
    """Publish the history of the full load alone, unless the table exists."""
    if table.parts():
        return
    empty = spark.createDataFrame([], "op string, change_seq long, change_ts timestamp") \
        .select("op", *[F.lit(None).cast(f.dataType).alias(f.name) for f in USER_SNAPSHOT.fields],
                "change_seq", "change_ts")
    history = Curated(spark, None, user_snapshot=user_snapshot, user_changes=empty).history
    table.publish(with_bucket(history, table))


def user_history_batch(table: StoredTable):
    """``foreachBatch`` function applying each micro-batch of user changes."""
    def apply(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        publish_user_batch(table, batch)
    return apply


def init_order_tables(spark: SparkSession, users: StoredTable, state: StoredTable,
                      facts: StoredTable, user_snapshot: DataFrame,
                      order_snapshot: DataFrame) -> None:
    """Publish the tables of the two full loads alone, unless they exist."""
    init_user_history(spark, users, user_snapshot)
    if state.parts() and facts.parts():
        return
    empty = spark.createDataFrame([], CHANGE_STREAM).select(
        "op", *ORDER_FIELDS, "change_seq", "change_ts")
    c = Curated(spark, None, user_snapshot=user_snapshot, order_snapshot=order_snapshot,
                order_changes=empty)
    current = scd2.current_rows(users.read()).select(*scd2.CURRENT_COLUMNS)
    state.publish(order_state(c.order_log))
    orders = state.read().where(F.col("op") != "D").select(*ORDER_FIELDS)
    facts.publish(with_day(enrich(orders, current), "order_date"))


def order_facts_batch(users: StoredTable, state: StoredTable, facts: StoredTable):
    """``foreachBatch`` function: user changes first, then the order changes of
    the batch, with orders of every user changed in it re-enriched."""
    def apply(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        user_rows = batch.where(F.col("entity") == "users").select(
            "op", *USER_COLUMNS, "change_seq", "change_ts")
        order_rows = batch.where(F.col("entity") == "orders").select(
            "op", *ORDER_FIELDS, "change_seq", "change_ts")
        publish_user_batch(users, user_rows)
        # All users of the batch, replayed or not, so that an epoch re-run
        # after a partial failure still refreshes their orders.
        changed = user_rows.select("user_id").distinct()
        current = scd2.current_rows(users.read()).select(*scd2.CURRENT_COLUMNS)
        upsert_order_batch(state, facts, order_rows, current, changed)
    return apply


def start_batches(stream: DataFrame, fn, checkpoint: str, trigger: dict | None = None):
    """Start a ``foreachBatch`` query (default trigger: every 60 seconds)."""
    trigger = trigger or {"processingTime": "60 seconds"}
    return (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())
