"""Neighbour lookups along a per-key sequence that stay balanced under key skew.

A plain ``lead``/``lag`` window partitioned by the key sends every row of one
key to one task, so a key holding a large share of the log becomes one huge
task. Here the window is partitioned by the key *and* a bucket of the
sequence number (``seq >> bucket_bits``), which splits a hot key into many
independent window partitions. Only the rows at a bucket edge need a value
from another bucket; those come from a small per-(key, bucket) summary
(first or last row of each bucket, built with a partially aggregated
``min``/``max`` of a struct) that is shifted by one bucket with a window over
the summaries and joined back on (key, bucket).

Keys must be non-null; sequence values must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default bucket size of 2**32 sequence numbers.
DEFAULT_BUCKET_BITS = 32


def with_neighbor(df: DataFrame, key: Sequence[str], seq: str, columns: Sequence[str],
                  direction: str = "next", prefix: str | None = None,
                  bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``<prefix><col>`` holding ``col`` of the next (or previous) row of the same key.

    ``direction`` is ``"next"`` (lead) or ``"prev"`` (lag). A column
    ``<prefix>exists`` tells whether such a row exists at all, since the
    neighbour's value itself may be null.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    key = list(key)
    prefix = prefix if prefix is not None else f"{direction}_"
    shift = F.lead if direction == "next" else F.lag
    carried = [seq, *[c for c in columns if c != seq]]

    bucketed = df.withColumn("_bkt", F.shiftright(F.col(seq), bucket_bits))
    local_w = Window.partitionBy(*key, "_bkt").orderBy(seq)
    local = bucketed.select(
        "*",
        *[shift(c).over(local_w).alias(f"_loc_{c}") for c in carried],
    )

    # Edge value: the first (for "next") or last (for "prev") row of the
    # adjacent non-empty bucket of the same key.
    pick = F.min if direction == "next" else F.max
    edges = (bucketed.groupBy(*key, "_bkt")
             .agg(pick(F.struct(*[F.col(c) for c in carried])).alias("_edge")))
    bucket_w = Window.partitionBy(*key).orderBy("_bkt")
    adjacent = edges.select(*key, "_bkt", shift("_edge").over(bucket_w).alias("_adj"))

    joined = local.join(adjacent, [*key, "_bkt"], "left")
    at_edge = F.col(f"_loc_{seq}").isNull()
    out = joined.select(
        *df.columns,
        *[F.when(at_edge, F.col("_adj")[c]).otherwise(F.col(f"_loc_{c}")).alias(f"{prefix}{c}")
          for c in columns],
        F.when(at_edge, F.col("_adj").isNotNull()).otherwise(F.lit(True)).alias(f"{prefix}exists"),
    )
    return out
