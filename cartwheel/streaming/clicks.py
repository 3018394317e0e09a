"""Click events as a stream: exactly-once deduplication, session metrics and funnel.

Which event ids have been seen is kept in Spark's state store, on the
executors' disks (RocksDB) with only changes written to the checkpoint. Per id it
holds the first copy and the times of the first and last micro-batch that had
one; an event is new while both are equal. So a batch looks up its own ids and
never reads earlier events, however late a repeat comes.

Every micro-batch writes its new events and what they add to the session
metrics. Counts of new events only ever add up, so the session table is the sum
of what all batches added, and no batch reads an earlier one. A batch is one
partition of both tables: run again after a stop, it replaces that partition
with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cartwheel.functions.parsing import parse_event_time
from cartwheel.operators import clicks
from cartwheel.schemas import CLICK_EVENT, SESSIONS
from cartwheel.sinks.tables import StoredTable

BATCH = StructField("batch", StringType())
EVENTS = StructType([*CLICK_EVENT.fields, StructField("event_time", TimestampType())])
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def new_events(events: DataFrame) -> DataFrame:
    """The first copy of each event id that no earlier micro-batch had.

    Of copies that arrive together, the one that landed first counts, then the
    smallest in its other columns, as in :func:`cartwheel.operators.clicks.dedupe_events`.
    """
    values = ["arrival_ts", *(c for c in clicks.RAW_COLUMNS if c not in ("event_id", "arrival_ts"))]
    # The time is the same for a whole micro-batch, also when it runs again.
    return (events.where("event_id is not null").withColumn("taken", F.current_timestamp()).groupBy("event_id")
            .agg(F.min(F.struct(*values)).alias("copy"), F.min("taken").alias("first"), F.max("taken").alias("last"))
            .where("first = last").select("event_id", "copy.*")
            .select(*CLICK_EVENT.fieldNames(), parse_event_time("timestamp").alias("event_time")))


class ClickTables:
    """What a click stream has taken in: tables in a folder, readable at any time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.event_parts = StoredTable(spark, os.path.join(root, "events"), StructType([*EVENTS.fields, BATCH]), "batch")
        self.session_parts = StoredTable(
            spark, os.path.join(root, "sessions"), StructType([*SESSIONS.fields, BATCH]), "batch")
        self.without_id = os.path.join(root, "events_without_id")

    def events(self) -> DataFrame:
        """Every event once, with its event time (null if unparseable)."""
        return self.event_parts.read().drop("batch")

    def sessions(self) -> DataFrame:
        """Hourly session metrics over all events so far."""
        counts = [c for c in SESSIONS.fieldNames() if c not in clicks.SESSION_KEYS]
        return (self.session_parts.read().groupBy(*clicks.SESSION_KEYS)
                .agg(*(F.sum(c).alias(c) for c in counts)).select(*SESSIONS.fieldNames()))

    def funnel(self, by: str = "referrer") -> DataFrame:
        """The conversion funnel over all events so far."""
        return funnel(self.sessions(), by)

    def rejects(self) -> DataFrame:
        """Records that no session metric counts, with the reason."""
        no_id = (self.spark.read.schema(CLICK_EVENT).parquet(self.without_id)
                 .withColumn("reason", F.lit("null_event_id")))
        bad_time = self.events().where("event_time is null").drop("event_time")
        return no_id.unionByName(bad_time.withColumn("reason", F.lit("bad_time")))

    def take(self, batch: DataFrame, epoch: int, stream: str) -> None:
        """Store the new events of a micro-batch. Batches of a stream count from 0.

        A stream that starts over with a new checkpoint has forgotten what others
        took in, so only then are the events of earlier streams looked at.
        """
        name = f"{stream}-{epoch:09d}"
        others = [p for p in self.event_parts.parts() if not p.startswith(f"batch={stream}-")]
        if others:
            seen = self.event_parts.read().where(~F.col("batch").startswith(f"{stream}-")).select("event_id")
            batch = batch.join(seen, "event_id", "left_anti")
        if not self.event_parts.publish(batch.withColumn("batch", F.lit(name)), [name]):
            return
        written = clicks.timed_events(self.event_parts.read().where(F.col("batch") == name))
        self.session_parts.publish(clicks.sessionize(written).withColumn("batch", F.lit(name)), [name])


def start_click_stream(events: DataFrame, tables: ClickTables, checkpoint: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Start taking in click events: one query for events, one for records without an id.

    ``trigger`` as for ``DataStreamWriter.trigger`` (default: a micro-batch every 60
    seconds). A restart with the same checkpoint folder goes on where it stopped.
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    for key, value in STATE_STORE.items():
        tables.spark.conf.set(key, value)
    known, unnamed = os.path.join(checkpoint, "events"), os.path.join(checkpoint, "without_id")

    def take(batch: DataFrame, epoch: int) -> None:
        # Spark notes the stream's id in the checkpoint before the first batch.
        stream = tables.spark.read.json(os.path.join(known, "metadata")).first()["id"]
        tables.take(batch, epoch, stream)

    return [new_events(events).writeStream.outputMode("update").foreachBatch(take)
            .option("checkpointLocation", known).trigger(**trigger).start(),
            events.where("event_id is null").select(*CLICK_EVENT.fieldNames()).writeStream.format("parquet")
            .option("path", tables.without_id).option("checkpointLocation", unnamed).trigger(**trigger).start()]
