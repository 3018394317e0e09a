"""Data quality rules evaluated as Spark aggregates.

A ruleset is a list of :class:`Rule`. :func:`check_quality` evaluates all
completeness and row-count rules in one aggregate pass, and each uniqueness
rule with one grouped aggregate, and returns one row per rule:
``rule, column, observed, passed``. A null observed value (zero divisor)
fails its rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from cartwheel.functions.ratios import ratio

RESULT_SCHEMA = StructType([
    StructField("rule", StringType()), StructField("column", StringType()),
    StructField("observed", DoubleType()), StructField("passed", BooleanType())])


@dataclass(frozen=True)
class Rule:
    kind: str
    column: str | None = None
    minimum: float = 1.0
    maximum: float | None = None


def completeness(column: str, minimum: float = 1.0) -> Rule:
    """Share of non-null values in ``column`` is at least ``minimum``."""
    return Rule("completeness", column, minimum)


def uniqueness(column: str, minimum: float = 1.0) -> Rule:
    """Share of non-null rows whose value occurs exactly once is at least ``minimum``."""
    return Rule("uniqueness", column, minimum)


def row_count(minimum: float = 1, maximum: float | None = None) -> Rule:
    """Number of rows within [minimum, maximum]."""
    return Rule("row_count", None, minimum, maximum)


# The fact table's ruleset: key and money columns complete, unique order ids,
# and at least one row.
FACT_ORDERS_RULES = (
    completeness("order_id"), completeness("user_id"), completeness("total_amount"),
    uniqueness("order_id"), row_count(1),
)


def _passed(observed, rule: Rule):
    ok = observed >= F.lit(rule.minimum)
    if rule.maximum is not None:
        ok = ok & (observed <= F.lit(rule.maximum))
    return F.coalesce(ok, F.lit(False))


def check_quality(df: DataFrame, rules) -> DataFrame:
    """Evaluate ``rules`` on ``df``; one result row per rule, in rule order."""
    rules = list(rules)
    parts = []
    simple = [r for r in rules if r.kind in ("completeness", "row_count")]
    if simple:
        total = F.count(F.lit(1))
        aggs = [total.alias("_rows")]
        for i, r in enumerate(simple):
            if r.kind == "completeness":
                aggs.append(ratio(F.count(F.col(r.column)), total).alias(f"_v{i}"))
        counts = df.agg(*aggs)
        rows = []
        for i, r in enumerate(simple):
            observed = (F.col("_rows").cast("double") if r.kind == "row_count"
                        else F.col(f"_v{i}"))
            rows.append(F.struct(F.lit(rules.index(r)).alias("pos"), F.lit(r.kind).alias("rule"),
                                 F.lit(r.column).cast("string").alias("column"),
                                 observed.alias("observed"),
                                 _passed(observed, r).alias("passed")))
        parts.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    for r in rules:
        if r.kind != "uniqueness":
            continue
        per_value = df.where(F.col(r.column).isNotNull()).groupBy(r.column).count()
        observed = ratio(F.count_if(F.col("count") == 1), F.sum("count"))
        parts.append(per_value.agg(observed.alias("observed")).select(
            F.lit(rules.index(r)).alias("pos"), F.lit(r.kind).alias("rule"),
            F.lit(r.column).cast("string").alias("column"), "observed",
            _passed(F.col("observed"), r).alias("passed")))
    unknown = [r.kind for r in rules if r.kind not in ("completeness", "row_count", "uniqueness")]
    if unknown:
        raise ValueError(f"unknown rule kinds: {unknown}")
    combined = reduce(DataFrame.unionByName, parts)
    return combined.orderBy("pos").drop("pos")
