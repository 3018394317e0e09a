"""Reading the raw Parquet tables of the shop back end.

Every table lives at ``<root>/<name>.parquet``. Reads are lazy and
schema-carrying, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import ensure_utc

RAW_TABLES = ("user_snapshot", "user_changes", "order_snapshot", "order_changes",
              "order_items", "products", "click_events")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one raw table."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Named access to the raw tables under one folder, e.g. ``t.user_changes``.

    ``frames`` replace tables by name with given DataFrames, for example a
    batch of new changes or a filtered log.
    """

    def __init__(self, spark: SparkSession, root: str | None, **frames: DataFrame):
        self.spark = ensure_utc(spark)
        self.root = root
        self.frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "frames"):
            raise AttributeError(name)
        if name in self.frames:
            return self.frames[name]
        if self.root is None:
            raise ValueError(f"no table {name} given")
        return read_table(self.spark, self.root, name)


def register_views(spark: SparkSession, **frames: DataFrame) -> list[str]:
    """Name DataFrames as temporary views so SQL can query them; returns the names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)


def register_raw_tables(spark: SparkSession, root: str) -> list[str]:
    """Register every raw table under ``root`` as a view named after it."""
    return register_views(spark, **{name: read_table(spark, root, name) for name in RAW_TABLES})
