"""Type 2 slowly changing dimension: a versioned history built from a change log.

Each insert or update opens a version holding the row's values; a version is
valid from its change's commit time until the commit time of the key's next
change of any op. Deletes open nothing, they only close. Besides the public
columns the history keeps ``open_seq`` and ``close_seq``, the log positions
of the changes that opened and closed each version; incremental application
uses them to recognise changes it has already applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.changes import distinct_changes
from cartwheel.operators.sequence import DEFAULT_BUCKET_BITS, with_neighbor

USER_VALUES = ("name", "email", "address", "status", "created_at")
HISTORY_COLUMNS = ("user_id", *USER_VALUES, "effective_date", "expiration_date", "is_current")
CURRENT_COLUMNS = ("user_id", "name", "email", "address", "status", "created_at", "effective_date")


def build_history(log: DataFrame, key: str = "user_id", values: Sequence[str] = USER_VALUES,
                  bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Versions from a log of distinct entries (op, key, values, change_seq, change_ts).

    Output: key, values, effective_date, expiration_date, is_current,
    open_seq, close_seq.
    """
    linked = with_neighbor(log, [key], "change_seq", ["change_seq", "change_ts"],
                           direction="next", prefix="next_", bucket_bits=bucket_bits)
    return linked.where(F.col("op").isin("I", "U")).select(
        key, *values,
        F.col("change_ts").alias("effective_date"),
        F.col("next_change_ts").alias("expiration_date"),
        F.col("next_change_ts").isNull().alias("is_current"),
        F.col("change_seq").alias("open_seq"),
        F.col("next_change_seq").alias("close_seq"),
    )


def thin_updates(log: DataFrame, tracked: Sequence[str], key: str = "user_id",
                 bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Drop updates that change none of the ``tracked`` columns.

    An update is dropped when the key's previous entry is an insert or update
    whose tracked values all equal its own (null equals null). Because a
    dropped entry equals the kept one before it, comparing with the
    immediately previous entry is the same as comparing with the nearest
    earlier kept entry.
    """
    linked = with_neighbor(log, [key], "change_seq", ["op", *tracked],
                           direction="prev", prefix="prev_", bucket_bits=bucket_bits)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    drop = ((F.col("op") == "U") & F.col("prev_exists")
            & F.col("prev_op").isin("I", "U") & same)
    return linked.where(~drop).select(*log.columns)


def public(history: DataFrame) -> DataFrame:
    """The history with its public columns only."""
    return history.select(*HISTORY_COLUMNS)


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions: one per user that is not deleted."""
    return history.where(F.col("expiration_date").isNull())


def valid_at(at: Column) -> Column:
    """Predicate: the version was valid at instant ``at`` (zero-length versions never are)."""
    return (F.col("effective_date") <= at) & (
        F.col("expiration_date").isNull() | (F.col("expiration_date") > at))


def as_of(history: DataFrame, at: datetime) -> DataFrame:
    """The dimension as it stood at ``at``: the version valid then, per user."""
    return history.where(valid_at(F.lit(at)))


def history_entries(history: DataFrame, key: str = "user_id",
                    values: Sequence[str] = USER_VALUES) -> DataFrame:
    """Open versions turned back into log entries, so new changes can close them."""
    return current_rows(history).select(
        F.lit("U").alias("op"), key, *values,
        F.col("open_seq").alias("change_seq"), F.col("effective_date").alias("change_ts"))


def apply_changes(history: DataFrame, batch: DataFrame, touched_keys: DataFrame,
                  key: str = "user_id", values: Sequence[str] = USER_VALUES,
                  bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Apply a batch of change rows to a history, touching only changed keys.

    ``batch`` holds change rows (op, key, values, change_seq, change_ts), maybe
    with copies and replays. A change at or before its key's last applied log
    position (the largest ``open_seq``/``close_seq`` of the key) is a replay
    and skipped. For keys with fresh changes, the open version is re-linked
    with the fresh entries; their closed versions, and every other key, pass
    through unchanged. ``touched_keys`` is the one-column frame of keys with
    fresh changes (see :func:`fresh_changes`), passed in so the caller can
    size-check it once and reuse it.
    """
    touched = history.join(touched_keys, key, "left_semi")
    untouched = history.join(touched_keys, key, "left_anti")
    kept_closed = touched.where(F.col("expiration_date").isNotNull())
    relinked = build_history(
        history_entries(touched, key, values).unionByName(batch.select(
            "op", key, *values, "change_seq", "change_ts")),
        key, values, bucket_bits)
    return untouched.unionByName(kept_closed).unionByName(relinked)


def fresh_changes(history: DataFrame, batch: DataFrame, key: str = "user_id",
                  batch_keys: DataFrame | None = None) -> DataFrame:
    """Distinct batch changes not yet reflected in ``history``.

    A change at or before its key's last applied log position is a replay.
    Deletes of a key the history has never seen leave no trace, so they are
    dropped unless the batch also inserts or updates that key. Only the
    history rows of the batch's keys are read (pass ``batch_keys``, for
    example a size-checked broadcast of them, to choose the join).
    """
    distinct = distinct_changes(batch)
    keys = batch_keys if batch_keys is not None else distinct.select(key).distinct()
    applied = (history.join(keys, key, "left_semi").groupBy(key)
               .agg(F.max(F.greatest("open_seq", F.coalesce("close_seq", "open_seq")))
                    .alias("_applied")))
    live = distinct.groupBy(key).agg(F.max(F.col("op").isin("I", "U")).alias("_live"))
    return (distinct.join(applied, key, "left").join(live, key, "left")
            .where((F.col("_applied").isNull() & F.col("_live"))
                   | (F.col("change_seq") > F.col("_applied")))
            .drop("_applied", "_live"))
