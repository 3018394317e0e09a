"""As-of join: for each left row, the latest right row of the same key at or before its time.

Spark has no native as-of join, and an equi-join on the key followed by a
range filter emits every (left, right) pair of a key, which explodes for a
hot key. Instead both sides go into one stream keyed by (key, time bucket):

1. Within each (key, bucket) window partition, ``last(..., ignorenulls)``
   carries the latest right row forward onto the left rows.
2. Left rows that see no right row in their own bucket take the last right
   row of the nearest earlier bucket of the key: a per-(key, bucket)
   summary (a partial ``max`` aggregate), carried forward by a window over
   the key's buckets and joined back on (key, bucket).

Every window partition holds at most one bucket of one key, so a key with a
large share of rows spreads over many tasks, and no pairs are ever formed.
Left rows travel through the stream whole (as a struct), so no row ids or
join back to the input are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default time bucket: one day, in microseconds.
DAY_MICROS = 86_400 * 1_000_000


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str,
              right_time: str, right_order: Sequence[str], payload: Sequence[str],
              out: str = "match", bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Add struct column ``out`` to ``left``: the ``payload`` of the right row of the
    same key with the greatest (``right_time``, *``right_order``) whose
    ``right_time`` is at or before ``left_time``; null if there is none, or if
    the key or the left time is null. ``right_order`` columns break ties
    between right rows of equal time.
    """
    rank = [F.col(right_time).alias("_t"),
            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)]]
    r_struct = F.struct(F.struct(*rank).alias("rank"), *[F.col(c) for c in payload])
    l_struct = F.struct(*[F.col(c) for c in left.columns])

    right_rows = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_time).alias("_time"), F.lit(0).alias("_side"),
        r_struct.alias("_r"), F.lit(None).cast(left.schema).alias("_l"))
    matchable = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    left_rows = left.where(matchable).select(
        F.col(key).alias("_k"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        F.lit(None).cast(right_rows.schema["_r"].dataType).alias("_r"), l_struct.alias("_l"))
    stream = right_rows.unionByName(left_rows).withColumn(
        "_bkt", F.floor(F.unix_micros("_time") / bucket_micros))

    # Within a bucket, right rows sort before left rows of the same time.
    local_w = (Window.partitionBy("_k", "_bkt").orderBy("_time", "_side", "_r.rank")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (stream.withColumn("_loc", F.last("_r", ignorenulls=True).over(local_w))
             .where(F.col("_side") == 1))

    # Last right row of every earlier bucket of the key (nulls for left-only buckets).
    carry_w = (Window.partitionBy("_k").orderBy("_bkt")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (stream.groupBy("_k", "_bkt").agg(F.max("_r").alias("_last"))
             .select("_k", "_bkt", F.last("_last", ignorenulls=True).over(carry_w).alias("_carry")))

    matched = local.join(carry, ["_k", "_bkt"], "left").select(
        "_l", F.coalesce("_loc", "_carry").alias("_m"))
    payload_out = F.when(F.col("_m").isNull(), F.lit(None)).otherwise(
        F.struct(*[F.col("_m")[c].alias(c) for c in payload]))
    found = matched.select(*[F.col("_l")[c].alias(c) for c in left.columns],
                           payload_out.alias(out))
    unmatched = left.where(~matchable).withColumn(out, F.lit(None).cast(found.schema[out].dataType))
    return found.unionByName(unmatched)
