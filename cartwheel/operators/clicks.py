"""Click events: deduplication, rejects and hourly session metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_event_time

RAW_COLUMNS = ("event_id", "user_id", "event_type", "product_id", "timestamp",
               "session_id", "device", "referrer", "arrival_ts")
SESSION_KEYS = ("user_id", "session_id", "session_hour", "device", "referrer")
# Event types counted by the session metrics, with the counter each feeds.
COUNTED_TYPES = (("click", "clicks"), ("add_to_cart", "add_to_carts"),
                 ("purchase", "purchases"), ("view", "views"))


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per non-null ``event_id`` with its parsed ``event_time``.

    The survivor is the copy that arrived first; ties go to the copy smallest
    in its other columns, in table order, nulls first. Picking is a
    ``min(struct(...))`` aggregate, computed partially before the shuffle, so
    an event delivered very many times collapses map-side.
    """
    tie_break = [c for c in RAW_COLUMNS if c not in ("event_id", "arrival_ts")]
    best = (raw.where(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(F.min(F.struct("arrival_ts", *tie_break)).alias("_s")))
    return best.select(
        "event_id", *[F.col("_s")[c].alias(c) for c in tie_break],
        F.col("_s.arrival_ts").alias("arrival_ts"),
    ).withColumn("event_time", parse_event_time("timestamp"))


def timed_events(deduped: DataFrame) -> DataFrame:
    """Deduplicated events whose time parsed."""
    return deduped.where(F.col("event_time").isNotNull())


def event_rejects(raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """Raw rows that cannot become session metrics, with the reason.

    ``null_event_id``: every raw row without an id, repeats included.
    ``bad_time``: the surviving copy of an event whose time does not parse.
    """
    no_id = raw.where(F.col("event_id").isNull()).select(
        *RAW_COLUMNS, F.lit("null_event_id").alias("reason"))
    bad_time = deduped.where(F.col("event_time").isNull()).select(
        *RAW_COLUMNS, F.lit("bad_time").alias("reason"))
    return no_id.unionByName(bad_time)


def type_counters() -> list:
    """count_if per counted event type (exact, case-sensitive match)."""
    return [F.count_if(F.col("event_type") == t).alias(name) for t, name in COUNTED_TYPES]


def sessionize(events: DataFrame) -> DataFrame:
    """Hourly session metrics from deduplicated, timed events.

    One row per (user_id, session_id, session_hour, device, referrer); null
    keys form their own groups. ``event_count`` counts every event whatever
    its type; the four counters count exact type matches and are 0, not null,
    when absent. Partial aggregation keeps a heavy user or session from
    concentrating in one task before the shuffle.
    """
    return (events
            .withColumn("session_hour", F.date_trunc("hour", "event_time"))
            .groupBy(*SESSION_KEYS)
            .agg(F.count(F.lit(1)).alias("event_count"), *type_counters())
            .select(*SESSION_KEYS, "event_count", "clicks", "add_to_carts", "purchases", "views"))
