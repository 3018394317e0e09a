"""Partitioned Parquet tables: create, append, replace and compact.

Plain folders take appends (:func:`append_table`). A :class:`StoredTable` is a
table of the session's catalog that can also be replaced, whole or by
partition. Rows are always written to a fresh folder, and the catalog is told
afterwards that a partition now lies there. So a build may read the table it
replaces, a build that fails leaves the table as it was, and no file is ever
overwritten or deleted. Old folders can go when no reader needs them.

Spark's built-in catalog forgets its tables when the session ends; configure a
metastore for lasting ones. One writer per table is assumed.
"""

from __future__ import annotations

import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.session import ensure_utc

DAY = "day"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Size that compaction aims at, per file.
FILE_BYTES = 128 * 1024 * 1024
#: Partitions that change over at the same time.
SWITCHES = 8


def with_day(df: DataFrame, ts_col: str, day_col: str = DAY) -> DataFrame:
    """Add the partition column: the UTC date of ``ts_col`` (null stays null)."""
    return df.withColumn(day_col, F.to_date(F.col(ts_col)))


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: tuple[str, ...] = (DAY,)) -> None:
    """Create an empty partitioned table at ``path`` unless one exists."""
    (spark.createDataFrame([], schema).write.mode("ignore")
     .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (DAY,)) -> None:
    """Append rows to a partitioned table.

    A ``rebalance`` on the partition columns clusters rows by partition value,
    so each task writes few partition folders; adaptive execution splits a
    day holding a large share of the rows over several tasks instead of one.
    """
    (df.hint("rebalance", *partition_by).write.mode("append")
     .partitionBy(*partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (partition column included).

    A filter on the partition column prunes folders at planning time.
    """
    ensure_utc(spark)
    return spark.read.schema(schema).parquet(path)


def in_parts(column: str, values: list) -> Column:
    """Whether a partition column has one of the values, null included."""
    known = [v for v in values if v is not None]
    found = F.col(column).isin(known) if known else F.lit(False)
    return found | F.col(column).isNull() if None in values else found


class Written(NamedTuple):
    """Rows in a folder that no table shows yet."""

    folder: str
    rows: int
    parts: list


class StoredTable:
    """A table of the catalog, partitioned by its last column, ``by``.

    Created on first use. Its files lie below ``path``; its name is that of the
    folder, in a database named after the path to it, unless given.
    ``properties`` are kept with the table: one that exists already has its own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, by: str = DAY,
                 name: str | None = None, properties: dict[str, str] | None = None):
        self.spark, self.path, self.schema, self.by = ensure_utc(spark), path, schema, by
        folder, base = os.path.split(path.rstrip("/"))
        database, table = name.split(".") if name else (re.sub(r"\W+", "_", folder).strip("_"), base)
        self.database, self.name = database, f"`{database}`.`{table}`"
        self.properties = properties or {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
        if not spark.catalog.tableExists(self.name) and spark.catalog.tableExists(self._named("before")):
            # A whole replacement stopped between its two renames.
            spark.sql(f"ALTER TABLE {self._named('before')} RENAME TO {self.name}")
        self._create(self.name)
        stored = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        self.properties = {key: stored.get(key, value) for key, value in self.properties.items()}

    def _named(self, suffix: str) -> str:
        return f"{self.name[:-1]}_{suffix}`"

    def _create(self, name: str) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        kept = ", ".join(f"'{key}' = '{value}'" for key, value in self.properties.items())
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (`{self.by}`) "
                       f"LOCATION '{self.path}'" + (f" TBLPROPERTIES ({kept})" if kept else ""))

    def read(self) -> DataFrame:
        """The table's rows. A frame read before a replacement may show what came after it."""
        return self.spark.table(self.name)

    def parts(self) -> list[str]:
        """The partitions, as ``column=value`` texts."""
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]

    def append(self, df: DataFrame) -> None:
        """Add rows to their partitions, in new files."""
        df.select(*self.schema.fieldNames()).hint("rebalance", self.by).write.insertInto(self.name)

    def publish(self, df: DataFrame, parts: list | None = None, keep_as: str | None = None) -> int:
        """Replace the table by ``df``, or only the partitions in ``parts``; returns the rows written.

        Listed partitions for which ``df`` has no rows become empty. Each partition
        changes over by itself; a whole replacement changes over at once, and
        ``keep_as`` keeps the table as it was under another name in the same database.
        """
        return self.switch(self.write(df), parts, keep_as)

    def write(self, df: DataFrame) -> Written:
        """Write rows to a fresh folder, for :meth:`switch`. The table stays as it is."""
        folder = os.path.join(self.path, f"write-{uuid.uuid4().hex[:12]}")
        return Written(folder, *self._written(df, folder))

    def switch(self, new: Written, parts: list | None = None, keep_as: str | None = None) -> int:
        """Let the catalog show what :meth:`write` wrote, as :meth:`publish` says.

        Spark plans every cached frame that reads the table anew for each partition
        that changes over, so release such frames first.
        """
        rows, folder, written = new.rows, new.folder, new.parts
        if parts is not None:
            known = set(self.parts())
            gone = [self._part(v) for v in parts if v not in written and self._text(v) in known]
            moved = [v for v in written if self._text(v) in known]
            with ThreadPoolExecutor(SWITCHES) as pool:
                for _ in pool.map(lambda v: self.spark.sql(
                        f"ALTER TABLE {self.name} {self._part(v)} SET {self._at(folder, v)}"), moved):
                    pass
            self._register(self.name, folder, [v for v in written if self._text(v) not in known])
            if gone:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(gone)}")
            return rows
        after, before = self._named("after"), f"`{self.database}`.`{keep_as}`" if keep_as else self._named("before")
        self.spark.sql(f"DROP TABLE IF EXISTS {after}")
        self.spark.sql(f"DROP TABLE IF EXISTS {before}")
        self._create(after)
        self._register(after, folder, written)
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {before}")
        self.spark.sql(f"ALTER TABLE {after} RENAME TO {self.name}")
        if not keep_as:
            self.spark.sql(f"DROP TABLE {before}")
        return rows

    def compact(self, file_bytes: int = FILE_BYTES) -> list:
        """Merge the files of every partition that has more of them than its size needs.

        Runs only when called. Returns the partitions it rewrote. Stopped half way,
        it leaves each partition either merged or as it was.
        """
        files = self.read().select(self.by, "_metadata.file_path", "_metadata.file_size").distinct()
        needed = F.greatest(F.lit(1), F.ceil(F.sum("file_size") / file_bytes))
        crowded = [r[0] for r in files.groupBy(self.by).agg((F.count("*") > needed).alias("crowded"))
                   .where("crowded").select(self.by).collect()]
        if crowded:
            self.publish(self.read().where(in_parts(self.by, crowded)), crowded)
        return crowded

    def _written(self, df: DataFrame, folder: str) -> tuple[int, list]:
        """Write rows to a new folder; returns their number and the partitions they have."""
        observed = Observation(f"write_{uuid.uuid4().hex[:8]}")
        figures = [F.count(F.lit(1)).alias("rows"), F.collect_set(F.struct(self.by)).alias("parts")]
        (df.select(*self.schema.fieldNames()).observe(observed, *figures).hint("rebalance", self.by)
         .write.partitionBy(self.by).parquet(folder))
        try:
            found = observed.get
        except Exception:
            # A write without any task reports nothing.
            found = read_partitioned(self.spark, folder, self.schema).agg(*figures).first().asDict()
        return found["rows"], [p[0] for p in found["parts"]]

    def _text(self, value) -> str:
        return f"{self.by}={NULL_FOLDER if value is None else value}"

    def _part(self, value) -> str:
        return f"PARTITION (`{self.by}` = " + ("null)" if value is None else f"'{value}')")

    def _at(self, folder: str, value) -> str:
        return f"LOCATION '{os.path.join(folder, self._text(value))}'"

    def _register(self, name: str, folder: str, values: list) -> None:
        if values:
            self.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(
                f"{self._part(value)} {self._at(folder, value)}" for value in values))
