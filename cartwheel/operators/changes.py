"""Change logs: combining a full load with its change records.

A change log row carries ``op`` (``I``, ``U`` or ``D``), the row's columns
after the change, a log position ``change_seq`` and a commit time
``change_ts``. A full load is a set of inserts that precede every change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_OPS = ("I", "U", "D")


def as_inserts(snapshot: DataFrame, load_ts: datetime, seq: int = 0) -> DataFrame:
    """Tag full-load rows as inserts at ``load_ts`` with log position ``seq``."""
    return snapshot.select(
        F.lit("I").alias("op"),
        *snapshot.columns,
        F.lit(seq).cast("bigint").alias("change_seq"),
        F.lit(load_ts).cast("timestamp").alias("change_ts"),
    )


def change_log(snapshot: DataFrame, changes: DataFrame, load_ts: datetime) -> DataFrame:
    """Bag union, by column name, of the tagged full load and the change rows."""
    return as_inserts(snapshot, load_ts).unionByName(changes.select(
        "op", *snapshot.columns, "change_seq", "change_ts"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows sharing a ``change_seq`` are copies.

    Planned as an aggregate on ``change_seq``, so copies collapse map-side
    before the shuffle even when one record was delivered very many times.
    """
    return changes.dropDuplicates(["change_seq"])


def entries(snapshot: DataFrame, changes: DataFrame, load_ts: datetime,
            columns: Sequence[str]) -> DataFrame:
    """The log a history is built from: the full load as inserts at position 0,
    then each distinct change. Columns: op, *columns, change_seq, change_ts."""
    loaded = as_inserts(snapshot.select(*columns), load_ts)
    changed = distinct_changes(changes).select("op", *columns, "change_seq", "change_ts")
    return loaded.unionByName(changed)


def checked_ops(df: DataFrame, op: str = "op") -> DataFrame:
    """Fail the job at run time on an op other than I, U or D.

    The check is an expression inside the plan (``raise_error``), so it costs
    no extra pass over the data.
    """
    bad = ~F.col(op).isin(*VALID_OPS) | F.col(op).isNull()
    return df.withColumn(op, F.when(bad, F.raise_error(
        F.concat(F.lit("invalid change op: "), F.coalesce(F.col(op), F.lit("null"))))
    ).otherwise(F.col(op)))


def op_counts(log: DataFrame, entity: str) -> DataFrame:
    """Rows per op of one log, labelled with the entity name."""
    return log.groupBy("op").count().select(F.lit(entity).alias("entity"), "op", "count")


def latest_by_key(log: DataFrame, key: str, seq: str = "change_seq") -> DataFrame:
    """The row with the highest ``seq`` per key.

    Expressed as ``max(struct(seq, ...))`` per key instead of a ranking window:
    the aggregate is computed partially before the shuffle, so a key with many
    changes (or a record delivered many times) never lands whole in one task.
    """
    others = [c for c in log.columns if c not in (key, seq)]
    best = log.groupBy(key).agg(F.max(F.struct(seq, *others)).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in (seq, *others)]) \
        .select(*log.columns)
