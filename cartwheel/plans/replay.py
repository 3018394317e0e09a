"""Day-by-day replays of the change logs, with resumable progress.

A replay starts from the full loads alone and applies the change rows of each
UTC day of ``change_ts`` in date order to what the days before left. A day
writes only the rows it changes, to a new folder of the table. A progress log
then names that folder and holds the day's figures, which follow from the
figures of the day before and the rows written. This has three effects:

* the cost of a day follows its changes; nothing written earlier is rewritten;
* the table as it stood after any day stays readable: it is the newest row of
  each key among the folders committed until then;
* a run that stops leaves at most one folder that the log doesn't name. No
  reader looks at it, and the next run applies that day again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cartwheel.functions.parsing import LOAD_TS, parse_money
from cartwheel.operators import scd2
from cartwheel.operators.changes import as_inserts, checked_ops, latest_by_key
from cartwheel.operators.facts import FACT_COLUMNS, user_attributes
from cartwheel.schemas import FACT_ORDERS, ORDER_COLUMNS, USER_COLUMNS, USER_SNAPSHOT, USERS_HISTORY
from cartwheel.session import checkpoint_root, ensure_utc, work_dir
from cartwheel.sources.tables import Tables

# The days replayed: the span of the change logs.
FIRST_DAY = date(2026, 5, 1)
LAST_DAY = date(2026, 6, 30)
#: Keys of a day that may be sent to every task.
SENT_KEYS = 1_000_000

USER_FIGURES = StructType([StructField(name, LongType()) for name in ("versions", "open_versions", "users")])
FACT_FIGURES = StructType([
    StructField("fact_rows", LongType()), StructField("completed_revenue", DecimalType(20, 2))])

# Versions opened or closed by a day; is_new: opened by it, new_user: the user had none before.
VERSION_ROWS = StructType([*USERS_HISTORY.fields, StructField("is_new", BooleanType()),
                           StructField("new_user", BooleanType())])
# Latest change of each user of a day, deletes included.
USER_ROWS = StructType([StructField("op", StringType()), *USER_SNAPSHOT.fields, StructField("change_seq", LongType())])
# Orders that a day changed, deletes included, with what that adds to the figures.
ORDER_ROWS = StructType([
    StructField("op", StringType()), *FACT_ORDERS.fields, StructField("change_seq", LongType()),
    StructField("written", DateType()), *[StructField(f"{f.name}_added", f.dataType) for f in FACT_FIGURES]])


class DayTable:
    """A table written in one folder per day, each holding the rows changed that day."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = ensure_utc(spark), path, schema

    def read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.path, f) for f in folders])

    def write(self, rows: DataFrame, folder: str) -> DataFrame:
        """Write rows to a new folder and return them as read from it."""
        rows.select(*self.schema.fieldNames()).write.parquet(os.path.join(self.path, folder))
        return self.read([folder])


class Progress:
    """An append-only log of finished days: the folder and the figures of each.

    The first entry, without a date, stands for the full load. Its size is
    bounded by the number of days.
    """

    def __init__(self, spark: SparkSession, path: str, figures: StructType):
        self.spark, self.path, self.figures = spark, path, figures
        self.schema = StructType([StructField("batch_date", DateType()), StructField("folder", StringType()),
                                  *figures.fields])
        self.entries = sorted(self._log().collect(), key=lambda r: r.batch_date or date.min)

    def _log(self) -> DataFrame:
        self.spark.createDataFrame([], self.schema).write.mode("ignore").json(self.path)
        return self.spark.read.schema(self.schema).json(self.path)

    def folders(self, until: date | None = None) -> list[str]:
        """Folders committed until a day, or all."""
        return [r.folder for r in self.entries if until is None or (r.batch_date or date.min) <= until]

    def append(self, day: date | None, folder: str, added: tuple) -> None:
        before = self.entries[-1][2:] if self.entries else (0,) * len(added)
        row = (day, folder, *[(a or 0) + b for a, b in zip(added, before)])
        entry = self.spark.range(1).coalesce(1).select(
            *[F.lit(value).cast(f.dataType).alias(f.name) for f, value in zip(self.schema, row)])
        entry.write.mode("append").json(self.path)
        self.entries.append(Row(*self.schema.fieldNames())(*row))

    def days(self) -> DataFrame:
        """One row of figures per finished day."""
        return self._log().where(F.col("batch_date").isNotNull()).drop("folder")

    def run(self, first: date, last: date, apply: Callable[[date | None, str], tuple]) -> DataFrame:
        """Call ``apply(day, folder)`` for the load and each day that is not finished.

        It writes the folder and returns what the day adds to each figure.
        """
        done = {r.batch_date for r in self.entries}
        for day in [None, *[first + timedelta(days=i) for i in range((last - first).days + 1)]]:
            if day not in done:
                folder = f"{day or 'load'}-{uuid.uuid4().hex[:8]}"
                self.append(day, folder, apply(day, folder))
        return self.days()


def _batch(snapshot: DataFrame, changes: DataFrame, day: date | None) -> DataFrame:
    """The full load as inserts, or the changes of a UTC day, by a time range that the scan can use."""
    if day is None:
        return as_inserts(snapshot, LOAD_TS)
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return changes.where((F.col("change_ts") >= F.lit(start)) & (F.col("change_ts") < F.lit(start + timedelta(days=1))))


def rows_of(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Stored rows that have one of the keys.

    A day's keys are few next to all rows stored before, so they are sent to where
    those rows are read. Only the rows found go on. Many keys, such as those of the
    full load, are joined as Spark sees fit.
    """
    checkpoint_root(keys.sparkSession)
    keys = keys.select(key).distinct().checkpoint()
    return stored.join(F.broadcast(keys) if keys.count() <= SENT_KEYS else keys, key, "left_semi")


# User history --------------------------------------------------------------

def newest_versions(rows: DataFrame) -> DataFrame:
    """Each version once: as closed, where a later day closed it.

    A version is written when it opens and again when it closes, so the only
    differences between its copies are its end and the marks of the day.
    """
    values = [c for c in USERS_HISTORY.fieldNames()
              if c not in ("user_id", "open_seq", "close_seq", "expiration_date", "is_current")]
    return rows.groupBy("user_id", "open_seq").agg(
        *[F.first(c).alias(c) for c in values],
        F.max("expiration_date").alias("expiration_date"), F.max("close_seq").alias("close_seq"),
        F.min("is_current").alias("is_current")).select(*USERS_HISTORY.fieldNames())


def changed_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Versions that a batch of user changes opens or closes.

    ``stored`` holds the rows of the days before. Only those of the batch's
    users are looked at.
    """
    columns = ["op", *USER_COLUMNS, "change_seq", "change_ts"]
    batch = checked_ops(batch.select(*columns)).dropDuplicates(["user_id", "change_seq"])
    known = newest_versions(rows_of(stored, batch, "user_id"))
    entries = scd2.history_entries(known).select(*columns, F.lit(False).alias("is_new"))
    linked = scd2.build_history(entries.unionByName(batch.withColumn("is_new", F.lit(True))),
                                values=(*scd2.USER_VALUES, "is_new"))
    seen = known.select("user_id").distinct().withColumn("seen", F.lit(True))
    return linked.join(seen, "user_id", "left").withColumn("new_user", F.col("seen").isNull()).drop("seen")


def _history(spark: SparkSession, warehouse: str) -> tuple[DayTable, Progress]:
    return (DayTable(spark, os.path.join(warehouse, "users_scd2"), VERSION_ROWS),
            Progress(spark, os.path.join(warehouse, "user_progress"), USER_FIGURES))


def replay_user_history(spark: SparkSession, root: str, warehouse: str,
                        first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Apply the user change log day by day; one progress row per day."""
    raw = Tables(spark, root)
    table, progress = _history(spark, warehouse)

    def apply(day: date | None, folder: str) -> tuple:
        rows = changed_versions(table.read(progress.folders()), _batch(raw.user_snapshot, raw.user_changes, day))
        return tuple(table.write(rows, folder).agg(
            F.count_if("is_new"),
            F.count_if(F.col("is_new") & F.col("is_current")) - F.count_if(~F.col("is_new")),
            F.count_distinct(F.when(F.col("new_user"), F.col("user_id")))).first())

    return progress.run(first, last, apply)


def user_history_after(spark: SparkSession, warehouse: str, day: date | None = None) -> DataFrame:
    """The user history as it stood after a replayed day (the newest by default)."""
    table, progress = _history(spark, warehouse)
    return scd2.public(newest_versions(table.read(progress.folders(day))))


# Order facts ---------------------------------------------------------------

def changed_orders(stored: DataFrame, batch: DataFrame, changed_users: DataFrame) -> DataFrame:
    """Orders that a batch of order changes and user changes touches, after the batch.

    These are the orders of the batch and the stored orders of changed users.
    ``stored`` holds the rows of the days before; only those of touched orders
    are compared to find the newest. The added figures are those of the new
    row less those of the old one.
    """
    fresh = latest_by_key(checked_ops(batch.select("op", *ORDER_COLUMNS, "change_seq")), "order_id")
    fresh = fresh.withColumn("total_amount", parse_money("total_amount"))
    values = [c for c in fresh.columns if c != "order_id"]
    ids = fresh.select("order_id").unionByName(
        rows_of(stored, changed_users, "user_id").select("order_id"))
    before = latest_by_key(rows_of(stored, ids, "order_id").select("order_id", *values, "written"),
                           "order_id", "written")
    both = before.select("order_id", F.struct(*values).alias("old")).join(
        fresh.select("order_id", F.struct(*values).alias("new")), "order_id", "full")
    now = F.coalesce("new", "old")

    def count(row: Column) -> Column:
        return F.when(row["op"] != "D", 1).otherwise(0)

    def revenue(row: Column) -> Column:
        return F.coalesce(F.when(row["order_status"] == "completed", row["total_amount"]), F.lit(0))

    return both.select(
        "order_id", *[now[c].alias(c) for c in values],
        (count(now) - count(F.col("old"))).cast("bigint").alias("fact_rows_added"),
        (revenue(now) - revenue(F.col("old"))).cast("decimal(20,2)").alias("completed_revenue_added"))


def _facts(spark: SparkSession, warehouse: str) -> tuple[DayTable, DayTable, Progress]:
    return (DayTable(spark, os.path.join(warehouse, "users"), USER_ROWS),
            DayTable(spark, os.path.join(warehouse, "fact_orders"), ORDER_ROWS),
            Progress(spark, os.path.join(warehouse, "fact_progress"), FACT_FIGURES))


def replay_order_facts(spark: SparkSession, root: str, warehouse: str,
                       first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Apply both change logs day by day to the order facts; one progress row per day."""
    raw = Tables(spark, root)
    users, facts, progress = _facts(spark, warehouse)

    def apply(day: date | None, folder: str) -> tuple:
        finished = progress.folders()
        user_batch = _batch(raw.user_snapshot, raw.user_changes, day)
        changed = users.write(latest_by_key(
            checked_ops(user_batch.select("op", *USER_COLUMNS, "change_seq")), "user_id"), folder)
        orders = changed_orders(facts.read(finished), _batch(raw.order_snapshot, raw.order_changes, day),
                                changed.select("user_id"))
        needed = rows_of(users.read([*finished, folder]), orders, "user_id")
        current = latest_by_key(needed, "user_id").where(F.col("op") != "D")
        rows = orders.join(user_attributes(current), "user_id", "left").withColumn("written", F.lit(day).cast("date"))
        return tuple(facts.write(rows, folder).agg(
            F.sum("fact_rows_added"), F.sum("completed_revenue_added").cast("decimal(20,2)")).first())

    return progress.run(first, last, apply)


def order_facts_after(spark: SparkSession, warehouse: str, day: date | None = None) -> DataFrame:
    """The order fact table as it stood after a replayed day (the newest by default)."""
    _, facts, progress = _facts(spark, warehouse)
    rows = latest_by_key(facts.read(progress.folders(day)), "order_id", "written")
    return rows.where(F.col("op") != "D").select(*FACT_COLUMNS)


def users_scd2_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """Versions, open versions and users of the history after each day's batch."""
    return replay_user_history(spark, root, work_dir(spark, "user-replay"))


def fact_orders_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and completed revenue after each day's batches."""
    return replay_order_facts(spark, root, work_dir(spark, "fact-replay"))
