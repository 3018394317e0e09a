"""Landing the click event stream as gzip JSON Lines files.

The file sink is exactly-once: each micro-batch's files are recorded in the
sink's metadata log under the output folder, and a restart from the
checkpoint re-runs only uncommitted batches. Readers that read the output
folder itself go through that log and never see a partial batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from cartwheel.schemas import CLICK_EVENT
from cartwheel.sources.json_events import JSON_TIME_FORMAT

ARRIVAL_FOLDERS = ("arrival_date", "arrival_hour")


def landing_frame(events: DataFrame) -> DataFrame:
    """The nine event fields plus the UTC date and hour of arrival to land by."""
    return events.select(*CLICK_EVENT.fieldNames(),
                         F.to_date("arrival_ts").alias("arrival_date"),
                         F.date_format("arrival_ts", "HH").alias("arrival_hour"))


def start_landing(events: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None):
    """Land a stream of events in folders per arrival date and hour.

    Every record becomes one JSON object (null fields omitted, arrival_ts
    as ISO-8601 UTC text with microseconds) in gzip files, by default once
    every 60 seconds.
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    return (landing_frame(events).writeStream.format("json")
            .option("path", path).option("checkpointLocation", checkpoint)
            .option("compression", "gzip").option("ignoreNullFields", "true")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("timeZone", "UTC")
            .partitionBy(*ARRIVAL_FOLDERS)
            .trigger(**trigger).outputMode("append").start())


def read_landed(spark, path: str) -> DataFrame:
    """Landed events, read through the sink's log (only complete batches)."""
    schema = StructType([*CLICK_EVENT.fields, StructField("arrival_date", DateType()),
                         StructField("arrival_hour", StringType())])
    return (spark.read.schema(schema).option("timestampFormat", JSON_TIME_FORMAT)
            .option("timeZone", "UTC").json(path).select(*CLICK_EVENT.fieldNames()))
