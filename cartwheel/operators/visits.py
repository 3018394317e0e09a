"""Inactivity-gap visits: a new visit starts when a key's events pause longer than a gap.

A window over all of a key's events puts a heavy key (such as a monitoring
account with a tenth of all clicks) into one task. Here events are windowed
per (key, time bucket); a small per-(key, bucket) summary (first and last
event time, last visit start inside the bucket) decides, with a window over
the key's buckets, whether a bucket's first event continues the previous
bucket's visit and which visit start carries into the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default time bucket: ten minutes, in microseconds.
BUCKET_MICROS = 600 * 1_000_000


def visit_starts(events: DataFrame, key: str, time: str, gap_seconds: int,
                 bucket_micros: int = BUCKET_MICROS, out: str = "visit_start") -> DataFrame:
    """Add ``out``: the start time of the visit each event belongs to.

    Events need non-null key and time. Consecutive events of a key belong to
    one visit while the gap between them is at most ``gap_seconds``; equal
    times never split.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(time))
    bucketed = events.withColumn("_bkt", F.floor(micros / bucket_micros))
    local_w = Window.partitionBy(key, "_bkt").orderBy(time)
    prev = F.lag(F.col(time)).over(local_w)
    local = bucketed.withColumn(
        "_ls", prev.isNotNull() & ((micros - F.unix_micros(prev)) > gap))
    running_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumn(
        "_local_start", F.last(F.when(F.col("_ls"), F.col(time)), ignorenulls=True).over(running_w))

    summary = local.groupBy(key, "_bkt").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"),
        F.max(F.when(F.col("_ls"), F.col(time))).alias("_last_local_start"))
    bucket_w = Window.partitionBy(key).orderBy("_bkt")
    prev_last = F.lag("_last").over(bucket_w)
    first_starts = prev_last.isNull() | (
        (F.unix_micros(F.col("_first")) - F.unix_micros(prev_last)) > gap)
    summary = summary.withColumn("_first_starts", first_starts).withColumn(
        "_bucket_last_start",
        F.coalesce(F.col("_last_local_start"),
                   F.when(F.col("_first_starts"), F.col("_first"))))
    carry_w = bucket_w.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_carry", F.last("_bucket_last_start", ignorenulls=True).over(carry_w))
    entry = summary.select(
        key, "_bkt",
        F.when(F.col("_first_starts"), F.col("_first")).otherwise(F.col("_carry")).alias("_entry"))

    joined = local.join(entry, [key, "_bkt"], "inner")
    return joined.withColumn(out, F.coalesce(F.col("_local_start"), F.col("_entry"))) \
        .drop("_bkt", "_ls", "_local_start", "_entry")
