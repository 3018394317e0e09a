"""Headerless CSV exports of database tables: full loads and op-prefixed change files.

Exports quote text holding commas, quotes, newlines or edge blanks with
``"`` and double inner quotes; a record may span lines. Files are read with
a declared schema by position and ``FAILFAST``: a record with a wrong field
count or an unparseable value fails the read instead of yielding a row.
Multi-line files cannot be split, so parallelism comes from the number of
files; convert to Parquet early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.session import ensure_utc

CSV_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a full-load export (a file, folder or glob) with ``schema`` by position.

    Empty text and null both read as null.
    """
    ensure_utc(spark)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_changes(spark: SparkSession, path: str, schema: StructType,
                 glob: str | None = None) -> DataFrame:
    """Read op-prefixed change files and recover the order of the changes.

    Change files carry no sequence column. Their order is the file names'
    order (names start with the time of their first change), then the line
    order within a file. Adds ``file_name`` (base name) and ``change_rank``,
    the 1-based position in the whole log.

    Within a file, ``monotonically_increasing_id`` numbers records
    consecutively in read order (an unsplittable file is read by one task,
    front to back). The per-file starting offsets come from a small per-file
    aggregate (one row per file) summed along the file names, so no window
    ever spans the whole log. A folder without any matching file yields no
    rows.
    """
    ensure_utc(spark)
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    rows = (reader.csv(path)
            .withColumn("file_name", F.col("_metadata.file_name"))
            .withColumn("_pos", F.monotonically_increasing_id()))
    per_file = rows.groupBy("file_name").agg(F.min("_pos").alias("_first"),
                                             F.count(F.lit(1)).alias("_n"))
    offsets = per_file.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("file_name").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = rows.join(offsets.select("file_name", "_first", "_offset"), "file_name")
    return ranked.select(
        *[f.name for f in schema.fields], "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("change_rank"))


def write_export(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as a headerless CSV export (nulls as empty unquoted fields)."""
    out = df.repartition(files) if files else df
    (out.write.mode("errorifexists")
     .options(header="false", quote='"', escape='"', nullValue="",
              timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", timeZone="UTC",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))


def read_log(spark: SparkSession, snapshot_path: str, changes_path: str, glob: str,
             snapshot_schema: StructType, change_schema: StructType) -> DataFrame:
    """The log of a table from its exports: full load as inserts at position 0,
    then the change files matching ``glob`` in log order (position = rank).

    No matching change file means no changes; a malformed change file fails
    the read. Values stay as exported (money stays text).
    """
    columns = [f.name for f in snapshot_schema.fields]
    load = read_snapshot(spark, snapshot_path, snapshot_schema).select(
        F.lit("I").alias("op"), *columns, F.lit(0).cast("bigint").alias("change_seq"))
    changes = read_changes(spark, changes_path, change_schema, glob).select(
        "op", *columns, F.col("change_rank").alias("change_seq"))
    return load.unionByName(changes)
