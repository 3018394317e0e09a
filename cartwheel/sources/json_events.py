"""Landed click event files: gzip JSON, one object per line or back to back.

Gzip files cannot be split, so parallelism comes from the number of files.
Folders are read recursively (events land in nested date/hour folders); an
explicit schema avoids the extra inference pass and keeps the client
``timestamp`` as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.schemas import CLICK_EVENT
from cartwheel.session import ensure_utc

# Event times are ISO-8601 with an optional fraction of up to 6 digits and a zone.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
JSON_OPTIONS = {"recursiveFileLookup": "true", "timeZone": "UTC",
                "timestampFormat": JSON_TIME_FORMAT}

# One JSON object, with up to two levels of objects inside it. Braces in string
# literals don't count; a literal is quotes around non-quote, non-backslash runs or
# escape pairs. Possessive quantifiers keep the JVM matcher from backtracking.
_TEXT = r'"(?:[^"\\]++|\\.)*+"'
_FLAT = r'\{(?:[^"{}]++|' + _TEXT + r')*+\}'
_NESTED = r'\{(?:[^"{}]++|' + _TEXT + '|' + _FLAT + r')*+\}'
OBJECT_PATTERN = r'\{(?:[^"{}]++|' + _TEXT + '|' + _NESTED + r')*+\}'
# What a broken record leaves: text up to the next opening brace.
BROKEN_PATTERN = r'\{[^{]*+|[^{\s][^{]*+'


def read_events(spark: SparkSession, path: str, schema: StructType | None = CLICK_EVENT,
                mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON Lines event files under ``path`` at any folder depth.

    An omitted field reads as null. With ``mode="PERMISSIVE"`` a corrupt
    line becomes a row of nulls (and so a reject downstream);
    ``"FAILFAST"`` fails the read instead. ``schema=None`` infers the schema,
    at the cost of an extra pass over the files.
    """
    ensure_utc(spark)
    reader = spark.read.options(**JSON_OPTIONS).option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_concatenated_events(spark: SparkSession, path: str,
                             schema: StructType = CLICK_EVENT) -> DataFrame:
    """Read files whose JSON objects were written back to back without a delimiter.

    Each line is split into objects where one object closes and the next
    opens outside any string value (braces or ``}{`` inside strings never
    split), then every object is parsed with ``schema``. What remains of a
    broken record becomes a row of nulls, and so a reject downstream; add a
    string field ``_corrupt_record`` to ``schema`` to get its text. Runs
    entirely in the JVM: a regex extraction, an explode and ``from_json``.
    """
    ensure_utc(spark)
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    objects = lines.select(F.explode(F.regexp_extract_all(
        "value", F.lit(f"{OBJECT_PATTERN}|{BROKEN_PATTERN}"), 0)).alias("obj"))
    parsed = objects.select(F.from_json("obj", schema, {
        "timeZone": "UTC", "timestampFormat": JSON_TIME_FORMAT,
        "columnNameOfCorruptRecord": "_corrupt_record"}).alias("e"))
    return parsed.select("e.*")


def land_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write events as gzip JSON Lines (null fields omitted, ISO-8601 UTC times)."""
    writer = (df.write.mode("errorifexists")
              .option("compression", "gzip")
              .option("ignoreNullFields", "true")
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
              .option("timeZone", "UTC"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def to_json_objects(df: DataFrame) -> DataFrame:
    """One JSON object text per row (null fields omitted, ISO-8601 UTC times)."""
    return df.select(F.to_json(F.struct(*df.columns), {
        "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "true"}).alias("value"))
