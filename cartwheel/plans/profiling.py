"""Source quality: null shares of every column of the raw inputs, and records per source and day."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.ratios import ratio
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import RAW_TABLES, read_table

log = logging.getLogger("cartwheel.profiling")

#: The time by which each source's records are counted per day.
DELIVERED = {"user_changes": "change_ts", "order_changes": "change_ts", "click_events": "arrival_ts"}


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, rows, nulls, completeness.

    All columns are profiled in a single aggregate pass over the table.
    Empty or blank text is a value, not a null.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").alias("nulls"))
               for i, c in enumerate(df.columns)]
    return (counts.select("_rows", F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.column_name",
                    F.col("_rows").alias("rows"), "e.nulls",
                    ratio(F.col("_rows") - F.col("e.nulls"), "_rows").alias("completeness")))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Null shares of every column of the seven raw input tables."""
    parts = [null_profile(read_table(spark, root, name), name) for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def source_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Records per source and day against the mean of the week before; logs an alert for days far off."""
    checkpoint_root(spark)
    counts = reduce(DataFrame.unionByName, (
        read_table(spark, root, name).groupBy(F.to_date(time).alias("day")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("source"), "day", "n") for name, time in DELIVERED.items())).checkpoint()
    days = counts.groupBy("source").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    # From here on there is one row per source and day.
    week = Window.partitionBy("source").orderBy("day").rowsBetween(-7, -1)
    records, baseline = F.col("records"), F.col("baseline")
    level = F.when(records < baseline / 2, "low").when(records > baseline * 2, "high").when(baseline.isNotNull(), "normal")
    report = (days.join(counts, ["source", "day"], "left").select("source", "day", F.coalesce("n", F.lit(0)).alias("records"))
              .withColumn("baseline", F.when(F.count("records").over(week) == 7, F.avg("records").over(week)))
              .withColumn("level", level).checkpoint())
    for row in report.where("level in ('low', 'high')").orderBy("day", "source").collect():
        log.error("ALERT: %s delivered %d records on %s, %s against a mean of %.1f", row.source, row.records, row.day,
                  row.level, row.baseline)
    return report


SOURCE_VOLUME_ALERTS_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT '{name}' AS source, CAST({time} AS DATE) AS day FROM {name}"
                               for name, time in DELIVERED.items())}),
d AS (SELECT source, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY source),
r AS (SELECT source, day, (SELECT count(*) FROM c WHERE c.source = d.source AND c.day = d.day) AS records FROM d),
b AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(records) OVER w END AS baseline FROM r
      WINDOW w AS (PARTITION BY source ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN records < baseline / 2 THEN 'low' WHEN records > baseline * 2 THEN 'high'
               WHEN baseline IS NOT NULL THEN 'normal' END AS level FROM b
"""
