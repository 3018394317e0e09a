"""Reports over the orders log, the order fact table and order lines."""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_money
from cartwheel.functions.ratios import ratio
from cartwheel.operators import dml
from cartwheel.operators.asof import asof_join
from cartwheel.operators.changes import distinct_changes, latest_by_key
from cartwheel.operators.quality import FACT_ORDERS_RULES, check_quality
from cartwheel.plans.base import Curated
from cartwheel.plans.users import CURRENT_USERS_SQL, USER_HISTORY_SQL
from cartwheel.schemas import (
    FACT_ORDER_ITEMS,
    FACT_ORDERS_TABLE,
    ORDER_COLUMNS,
    REFUSED_ORDER_CHANGES_TABLE,
    with_day_field,
)
from cartwheel.session import work_dir
from cartwheel.sinks.tables import StoredTable, with_day

log = logging.getLogger("cartwheel.orders")

# Statuses an order can have.
ORDER_STATUSES = ("pending", "completed", "cancelled")
MONEY = "decimal(20,2)"


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every order; orders whose latest change is a delete are absent."""
    return Curated(spark, root).latest_orders().select(
        *ORDER_COLUMNS, "change_seq", "change_ts")


def fact_orders_build(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with parsed amounts and the user's current name, email and status."""
    return Curated(spark, root).fact


def fact_orders_ignore_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Order facts with delete records discarded before picking the latest state."""
    return Curated(spark, root).fact_orders(deletes="ignore")


def order_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders and average value per status, largest status first."""
    f = Curated(spark, root).order_amounts
    avg = F.round(F.try_divide(F.sum("total_amount"), F.count("total_amount")), 2)
    return (f.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("count"), avg.cast("decimal(14,2)").alias("avg_value"))
            .orderBy(F.desc("count"), F.asc_nulls_last("order_status")))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the order fact job, from one pass over each table.

    Every order carries how many load and change rows it had. Orders are summed per
    user before they meet the users, so a user with very many is one row there.
    """
    c = Curated(spark, root)
    entries = c.order_log.withColumn("changed", (F.col("change_seq") != 0).cast("long"))
    last = F.max_by(F.struct("op", "user_id"), "change_seq")
    orders = (entries.groupBy("order_id").agg(last.alias("last"), F.sum("changed").alias("changes"),
                                              (F.count(F.lit(1)) - F.sum("changed")).alias("loads"))
              .groupBy("last.user_id").agg(F.sum("loads").alias("loads"), F.sum("changes").alias("changes"),
                                           F.count_if(F.col("last.op") != "D").alias("live")))
    users = (latest_by_key(c.user_log.select("user_id", "change_seq", "op"), "user_id").where("op != 'D'")
             .select("user_id", F.lit(1).alias("current")))
    stages = {"order_load": F.sum("loads"), "order_changes": F.sum("changes"), "latest_orders": F.sum("live"),
              "current_users": F.sum("current"), "fact_orders": F.sum("live"),
              "fact_orders_with_user": F.sum(F.col("live") * F.col("current"))}
    counts = orders.join(users, "user_id", "full").agg(*(
        F.coalesce(count, F.lit(0)).cast("long").alias(name) for name, count in stages.items()))
    return counts.unpivot([], list(stages), "stage", "rows")


def order_delete(spark: SparkSession, root: str) -> DataFrame:
    """The orders table without every order named by a delete record."""
    raw = Curated(spark, root).raw
    keys = raw.order_changes.where(F.col("op") == "D").select("order_id")
    return dml.delete_rows(raw.order_snapshot.select(*ORDER_COLUMNS), keys, "order_id")


def cancelled_order_pick(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """A repeatable cleanup batch: the n smallest cancelled order ids."""
    raw = Curated(spark, root).raw
    return dml.pick_keys(raw.order_snapshot, F.col("order_status") == "cancelled", "order_id", n)


def deleted_orders(c: Curated) -> DataFrame:
    """Order ids whose latest entry is a delete."""
    latest = latest_by_key(c.order_log.select("order_id", "change_seq", "op"), "order_id")
    return latest.where(F.col("op") == "D").select("order_id")


def without_deleted_orders(c: Curated, target: str) -> tuple[DataFrame, DataFrame]:
    """The orders and order lines without deleted orders, both stored below ``target``.

    One key set serves both; lines of unknown orders and without an order stay.
    """
    kept = dml.cascade_delete(c.raw.order_snapshot, c.raw.order_items, deleted_orders(c).checkpoint(), "order_id")
    paths = [os.path.join(target, name) for name in ("orders", "order_items")]
    for rows, path in zip(kept, paths):
        rows.write.parquet(path)
    return tuple(c.spark.read.parquet(path) for path in paths)


def order_items_cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Order lines after deleting orders together with their lines."""
    _, items = without_deleted_orders(Curated(spark, root), work_dir(spark, "cascade"))
    return items


def fact_order_items(c: Curated) -> DataFrame:
    """The lines of current orders with their product, order and customer status."""
    fact = c.fact.select("order_id", "user_id", "order_date", "order_status", "user_status")
    products = c.raw.products.select("product_id", F.col("name").alias("product_name"), "category")
    amount = (F.col("quantity").cast("decimal(10,0)") * F.col("price_at_time")).cast(MONEY)
    return (c.raw.order_items.join(fact, "order_id").join(products, "product_id", "left")
            .withColumn("line_amount", amount).select(*FACT_ORDER_ITEMS.fieldNames()))


def fact_order_items_build(spark: SparkSession, root: str) -> DataFrame:
    """Store the order line facts by day of order_date, and log how many lines have a current order."""
    c = Curated(spark, root)
    table = StoredTable(spark, os.path.join(work_dir(spark, "order-items"), "fact_order_items"),
                        with_day_field(FACT_ORDER_ITEMS))
    written, read = table.publish(with_day(fact_order_items(c), "order_date")), c.raw.order_items.count()
    log.info("fact_order_items: %d lines read, %d written, %d left out", read, written, read - written)
    return table.read().drop("day")


def order_change_problems(changes: DataFrame) -> DataFrame:
    """Order change rows that break the expected shape, one row per (change_seq, reason)."""
    live = F.col("op").isin("I", "U")
    reasons = F.array_compact(F.array(
        F.when(~F.col("op").isin("I", "U", "D") | F.col("op").isNull(), F.lit("bad_op")),
        F.when(live & parse_money("total_amount").isNull(), F.lit("bad_amount")),
        F.when(live & (~F.col("order_status").isin(*ORDER_STATUSES)
                       | F.col("order_status").isNull()), F.lit("bad_status")),
        F.when(live & F.col("user_id").isNull(), F.lit("missing_user")),
    ))
    return distinct_changes(changes).select("change_seq", F.explode(reasons).alias("reason"), "order_id", "op")


def order_changes_validate(spark: SparkSession, root: str) -> DataFrame:
    """Set aside the order change rows that break the expected shape, with the reason.

    A row with an unknown op also fails the order fact build (``checked_ops``).
    """
    refused = StoredTable(spark, os.path.join(work_dir(spark, "order-changes"), "refused_order_changes"),
                          REFUSED_ORDER_CHANGES_TABLE, "reason")
    refused.publish(order_change_problems(Curated(spark, root).raw.order_changes))
    return refused.read().select("change_seq", "reason", "order_id", "op")


def revenue_per_day(orders: DataFrame) -> DataFrame:
    """Completed orders, buying customers, revenue and average order value per day of order facts."""
    f = orders.where((F.col("order_status") == "completed") & F.col("order_date").isNotNull())
    revenue = F.sum("total_amount").cast(MONEY)
    return (f.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("user_id").alias("customers"),
                 revenue.alias("revenue"),
                 ratio(revenue, F.count("total_amount")).alias("avg_order_value")))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, buying customers, revenue and average order value per day."""
    return revenue_per_day(Curated(spark, root).order_amounts)


#: When the daily revenue was last reported.
REPORTED_AT = datetime(2026, 6, 1, tzinfo=timezone.utc)


def restated_revenue(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Days whose orders or revenue differ between two states of the order facts.

    A day that one state lacks has no orders and null revenue there.
    """
    def figures(facts: DataFrame, name: str) -> DataFrame:
        return revenue_per_day(facts).select("order_day", F.col("orders").alias(f"{name}_orders"),
                                             F.col("revenue").alias(f"{name}_revenue"))

    orders = [F.coalesce(f"{name}_orders", F.lit(0)).alias(f"{name}_orders") for name in ("reported", "current")]
    known = [F.coalesce(f"{name}_revenue", F.lit(0).cast(MONEY)) for name in ("current", "reported")]
    same = (F.col("reported_orders") == F.col("current_orders")) & F.col("reported_revenue").eqNullSafe(F.col("current_revenue"))
    return (figures(reported, "reported").join(figures(current, "current"), "order_day", "full")
            .select("order_day", *orders, "reported_revenue", "current_revenue",
                    (known[0] - known[1]).cast("decimal(21,2)").alias("revenue_change"))
            .where(~same))


def revenue_restatement(spark: SparkSession, root: str, reported_at: datetime = REPORTED_AT) -> DataFrame:
    """How daily revenue changed since it was reported.

    The order facts as of then are stored first. The present build replaces them
    and keeps the older state under a name of its own, from which the reported
    figures are read.
    """
    now = Curated(spark, root)
    before = F.col("change_ts") < F.lit(reported_at)
    then = Curated(spark, root, order_changes=now.raw.order_changes.where(before),
                   user_changes=now.raw.user_changes.where(before))
    table = StoredTable(spark, os.path.join(work_dir(spark, "restatement"), "fact_orders"), FACT_ORDERS_TABLE)
    table.publish(with_day(then.fact, "order_date"))
    table.publish(with_day(now.fact, "order_date"), keep_as="fact_orders_reported")
    return restated_revenue(spark.table(f"`{table.database}`.fact_orders_reported"), table.read())


def revenue_by_user_status(spark: SparkSession, root: str) -> DataFrame:
    """Completed-order revenue per current status of the ordering user."""
    f = Curated(spark, root).completed
    return (f.groupBy("user_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("user_id").alias("users"),
                 F.sum("total_amount").cast(MONEY).alias("revenue")))


def orders_user_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the user's status when it was placed and the current status.

    The status at order time comes from an as-of join of orders to user
    versions (latest version starting at or before the order date). An order
    dated before the user's first version takes that first version; an order
    in a gap after a delete gets null.
    """
    c = Curated(spark, root)
    f = c.fact.select("order_id", "user_id", "order_date", "order_status", "total_amount",
                      F.col("user_status").alias("current_status"))
    h = c.history
    matched = asof_join(f, h, "user_id", "order_date", "effective_date", ["open_seq"],
                        ["status", "expiration_date"], out="v")
    first = h.groupBy("user_id").agg(
        F.min(F.struct("effective_date", "open_seq", "status")).alias("first"))
    joined = matched.join(first, "user_id", "left")
    in_force = F.col("v").isNotNull() & (
        F.col("v.expiration_date").isNull() | (F.col("v.expiration_date") > F.col("order_date")))
    before_first = F.col("v").isNull() & (F.col("order_date") < F.col("first.effective_date"))
    status = (F.when(F.col("user_id").isNull() | F.col("order_date").isNull(), F.lit(None))
              .when(in_force, F.col("v.status"))
              .when(before_first, F.col("first.status")))
    return joined.select("order_id", "user_id", "order_date", "order_status", "total_amount",
                         status.alias("status_at_order"), "current_status")


def user_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Per-user order counts, completed revenue, first and last order dates, status."""
    f = Curated(spark, root).fact.where(F.col("user_id").isNotNull())
    done = F.col("order_status") == "completed"
    return f.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(done).alias("completed_orders"),
        F.sum(F.when(done, F.col("total_amount"))).cast(MONEY).alias("completed_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("user_status").alias("user_status"),
    )


def top_users_by_revenue(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n customers with the highest completed-order revenue."""
    v = user_order_value(spark, root).where(F.col("completed_revenue").isNotNull())
    order = [F.desc("completed_revenue"), F.asc("user_id")]
    top = v.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "completed_revenue", "completed_orders", "user_status")


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's buyers with two or more completed orders that month."""
    f = Curated(spark, root).completed_orders.where(
        F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    per_buyer = (f.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"), "user_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_buyer.groupBy("month")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate", ratio("repeat_buyers", "buyers")))


def order_completion_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from placement to completion, per completion day, from the order log."""
    log = Curated(spark, root).order_log
    first_pending = (log.where(F.col("op").isin("I", "U") & (F.col("order_status") == "pending"))
                     .groupBy("order_id").agg(F.min("change_seq").alias("pending_seq")))
    completions = (log.where((F.col("op") == "U") & (F.col("order_status") == "completed"))
                   .join(first_pending, "order_id")
                   .where(F.col("change_seq") > F.col("pending_seq"))
                   .groupBy("order_id")
                   .agg(F.min(F.struct("change_seq", "change_ts", "order_date")).alias("c")))
    hours = (F.unix_micros("c.change_ts") - F.unix_micros("c.order_date")) / F.lit(3_600_000_000)
    done = completions.where(F.col("c.order_date").isNotNull()).select(
        F.to_date("c.change_ts").alias("completion_date"), hours.alias("h"))
    return done.groupBy("completion_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("h").alias("avg_latency_hours"),
        F.max("h").alias("max_latency_hours"))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units and line revenue of completed orders per product category."""
    c = Curated(spark, root)
    lines = c.raw.order_items.join(c.completed_orders.select("order_id"), "order_id", "left_semi")
    products = c.raw.products.select("product_id", "category")
    priced = F.col("quantity") * F.col("price_at_time")
    return (lines.join(products, "product_id", "left")
            .groupBy("category")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(priced).cast("decimal(22,2)").alias("line_revenue")))


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose user is null, unknown or deleted."""
    c = Curated(spark, root)
    users = c.users_scd2.groupBy("user_id").agg(
        F.max(F.col("expiration_date").isNull()).alias("has_open"))
    joined = c.latest_orders().select("order_id", "user_id").join(users, "user_id", "left")
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("has_open").isNull(), "unknown_user")
              .when(~F.col("has_open"), "deleted_user"))
    return joined.select("order_id", "user_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of no known order or no known product, one row per reason."""
    raw = Curated(spark, root).raw
    known_orders = (raw.order_snapshot.select("order_id")
                    .unionByName(raw.order_changes.where(F.col("op") == "I").select("order_id"))
                    .distinct().withColumn("_known_order", F.lit(True)))
    known_products = raw.products.select("product_id", F.lit(True).alias("_known_product"))
    items = (raw.order_items.select("item_id", "order_id", "product_id")
             .join(known_orders, "order_id", "left")
             .join(known_products, "product_id", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("_known_order").isNull(), F.lit("unknown_order")),
        F.when(F.col("_known_product").isNull(), F.lit("unknown_product"))))
    return items.select("item_id", F.explode(reasons).alias("reason"), "order_id", "product_id")


def approx_order_amount_quantiles(spark: SparkSession, root: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per month.

    ``percentile_approx`` keeps a bounded-size sketch per month; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the month's count.
    """
    f = Curated(spark, root).order_amounts.where(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (f.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The fact table's quality ruleset, one row per rule."""
    return check_quality(Curated(spark, root).order_amounts, FACT_ORDERS_RULES)


# Reference SQL (DuckDB dialect, session time zone UTC) stating what the
# reports above return, over views named like the raw tables. Tests compare
# each report with its statement.

def money_sql(text: str) -> str:
    clean = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({clean}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({clean} AS DECIMAL(10,2)) END")


ORDER_LOG_SQL = """
SELECT 'I' AS op, order_id, user_id, order_date, total_amount, order_status,
       CAST(0 AS BIGINT) AS change_seq, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS change_ts
FROM order_snapshot
UNION ALL
SELECT DISTINCT ON (change_seq) op, order_id, user_id, order_date, total_amount, order_status,
       change_seq, change_ts
FROM order_changes
"""

LATEST_ORDERS_SQL = f"""
SELECT order_id, user_id, order_date, total_amount, order_status, change_seq, change_ts
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) AS rn
      FROM ({ORDER_LOG_SQL}))
WHERE rn = 1 AND op <> 'D'
"""

_LATEST_KEEPING_DELETES_SQL = f"""
SELECT order_id, user_id, order_date, total_amount, order_status, change_seq, change_ts
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) AS rn
      FROM ({ORDER_LOG_SQL}) WHERE op <> 'D')
WHERE rn = 1
"""


def _fact_sql(latest: str) -> str:
    return f"""
SELECT o.order_id, o.user_id, o.order_date, {money_sql('o.total_amount')} AS total_amount,
       o.order_status, u.name AS user_name, u.email AS user_email, u.status AS user_status
FROM ({latest}) o LEFT JOIN ({CURRENT_USERS_SQL}) u ON o.user_id = u.user_id
"""


FACT_ORDERS_SQL = _fact_sql(LATEST_ORDERS_SQL)
FACT_ORDERS_IGNORING_DELETES_SQL = _fact_sql(_LATEST_KEEPING_DELETES_SQL)
_COMPLETED_SQL = f"SELECT * FROM ({FACT_ORDERS_SQL}) WHERE order_status = 'completed'"

ORDER_STATUS_SUMMARY_SQL = f"""
SELECT order_status, count(*) AS count,
       CAST(round(sum(total_amount) / count(total_amount), 2) AS DECIMAL(14,2)) AS avg_value
FROM ({FACT_ORDERS_SQL}) GROUP BY order_status
ORDER BY count DESC, order_status ASC NULLS LAST
"""

STAGE_COUNTS_SQL = f"""
SELECT 'order_load' AS stage, count(*) AS rows FROM order_snapshot
UNION ALL SELECT 'order_changes', count(*) FROM order_changes
UNION ALL SELECT 'latest_orders', count(*) FROM ({LATEST_ORDERS_SQL})
UNION ALL SELECT 'current_users', count(*) FROM ({CURRENT_USERS_SQL})
UNION ALL SELECT 'fact_orders', count(*) FROM ({FACT_ORDERS_SQL})
UNION ALL SELECT 'fact_orders_with_user', count(*) FROM ({FACT_ORDERS_SQL}) f
  WHERE f.user_id IN (SELECT user_id FROM ({CURRENT_USERS_SQL}))
"""

ORDER_DELETE_SQL = """
SELECT order_id, user_id, order_date, total_amount, order_status FROM order_snapshot
WHERE order_id IS NULL
   OR order_id NOT IN (SELECT order_id FROM order_changes WHERE op = 'D' AND order_id IS NOT NULL)
"""

CANCELLED_ORDER_PICK_SQL = """
SELECT order_id, CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS pick_rank
FROM order_snapshot WHERE order_status = 'cancelled' ORDER BY order_id LIMIT 50
"""

ORDER_ITEMS_CASCADE_DELETE_SQL = f"""
WITH deleted AS (
  SELECT order_id FROM (
    SELECT order_id, op, row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) AS rn
    FROM ({ORDER_LOG_SQL})) WHERE rn = 1 AND op = 'D'
)
SELECT * FROM order_items
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM deleted)
"""

ORDER_CHANGES_VALIDATE_SQL = f"""
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM order_changes)
SELECT change_seq, 'bad_op' AS reason, order_id, op FROM c
WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
UNION ALL
SELECT change_seq, 'bad_amount', order_id, op FROM c
WHERE op IN ('I', 'U') AND ({money_sql('total_amount')}) IS NULL
UNION ALL
SELECT change_seq, 'bad_status', order_id, op FROM c
WHERE op IN ('I', 'U')
  AND (order_status IS NULL OR order_status NOT IN ('pending', 'completed', 'cancelled'))
UNION ALL
SELECT change_seq, 'missing_user', order_id, op FROM c WHERE op IN ('I', 'U') AND user_id IS NULL
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders,
       count(DISTINCT user_id) AS customers,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value
FROM ({_COMPLETED_SQL}) WHERE order_date IS NOT NULL GROUP BY 1
"""

REVENUE_BY_USER_STATUS_SQL = f"""
SELECT user_status, count(*) AS orders, count(DISTINCT user_id) AS users,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM ({_COMPLETED_SQL}) GROUP BY user_status
"""

ORDERS_USER_AT_ORDER_TIME_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), h AS ({USER_HISTORY_SQL}),
firsts AS (
  SELECT user_id, status FROM (
    SELECT user_id, status, row_number() OVER (
      PARTITION BY user_id ORDER BY effective_date, expiration_date NULLS LAST) AS rn FROM h)
  WHERE rn = 1
),
starts AS (SELECT user_id, min(effective_date) AS first_eff FROM h GROUP BY user_id),
valid AS (
  SELECT f.order_id, h.status FROM f JOIN h ON f.user_id = h.user_id
   AND h.effective_date <= f.order_date
   AND (h.expiration_date IS NULL OR h.expiration_date > f.order_date)
)
SELECT f.order_id, f.user_id, f.order_date, f.order_status, f.total_amount,
       CASE WHEN f.user_id IS NULL OR f.order_date IS NULL THEN NULL
            WHEN v.order_id IS NOT NULL THEN v.status
            WHEN f.order_date < s.first_eff THEN fi.status END AS status_at_order,
       f.user_status AS current_status
FROM f LEFT JOIN valid v ON f.order_id = v.order_id
LEFT JOIN starts s ON f.user_id = s.user_id
LEFT JOIN firsts fi ON f.user_id = fi.user_id
"""

USER_ORDER_VALUE_SQL = f"""
SELECT user_id, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
       CAST(sum(total_amount) FILTER (WHERE order_status = 'completed') AS DECIMAL(20,2))
         AS completed_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       max(user_status) AS user_status
FROM ({FACT_ORDERS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_USERS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY completed_revenue DESC, user_id) AS INTEGER) AS rank,
       user_id, completed_revenue, completed_orders, user_status
FROM ({USER_ORDER_VALUE_SQL}) WHERE completed_revenue IS NOT NULL
ORDER BY completed_revenue DESC, user_id LIMIT 100
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH b AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, user_id, count(*) AS n
  FROM ({_COMPLETED_SQL}) WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT month, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM b GROUP BY month
"""

ORDER_COMPLETION_LATENCY_SQL = f"""
WITH log AS ({ORDER_LOG_SQL}),
p AS (SELECT order_id, min(change_seq) AS pseq FROM log
      WHERE op IN ('I', 'U') AND order_status = 'pending' GROUP BY order_id),
c AS (
  SELECT order_id, change_ts, order_date FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.order_id ORDER BY l.change_seq) AS rn
    FROM log l JOIN p ON l.order_id = p.order_id
    WHERE l.op = 'U' AND l.order_status = 'completed' AND l.change_seq > p.pseq)
  WHERE rn = 1 AND order_date IS NOT NULL
)
SELECT CAST(change_ts AS DATE) AS completion_date, count(*) AS orders,
       avg((epoch_us(change_ts) - epoch_us(order_date)) / 3600000000.0) AS avg_latency_hours,
       max((epoch_us(change_ts) - epoch_us(order_date)) / 3600000000.0) AS max_latency_hours
FROM c GROUP BY 1
"""

CATEGORY_REVENUE_SQL = f"""
SELECT p.category, count(DISTINCT i.order_id) AS orders, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.quantity * i.price_at_time) AS DECIMAL(22,2)) AS line_revenue
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
WHERE i.order_id IN (SELECT order_id FROM ({_COMPLETED_SQL}))
GROUP BY p.category
"""

ORPHAN_ORDERS_SQL = f"""
WITH u AS (SELECT user_id, bool_or(expiration_date IS NULL) AS has_open
           FROM ({USER_HISTORY_SQL}) GROUP BY user_id)
SELECT f.order_id, f.user_id,
       CASE WHEN f.user_id IS NULL THEN 'null_user' WHEN u.user_id IS NULL THEN 'unknown_user'
            ELSE 'deleted_user' END AS reason
FROM ({FACT_ORDERS_SQL}) f LEFT JOIN u ON f.user_id = u.user_id
WHERE f.user_id IS NULL OR u.user_id IS NULL OR NOT u.has_open
"""

ORPHAN_ORDER_ITEMS_SQL = """
WITH k AS (SELECT order_id FROM order_snapshot
           UNION SELECT order_id FROM order_changes WHERE op = 'I')
SELECT item_id, 'unknown_order' AS reason, order_id, product_id FROM order_items
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM k WHERE order_id IS NOT NULL)
UNION ALL
SELECT item_id, 'unknown_product', order_id, product_id FROM order_items
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
"""

QUALITY_REPORT_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
k AS (SELECT order_id, count(*) AS n FROM f WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (
  SELECT 'completeness' AS rule, 'order_id' AS "column",
         CAST(count(order_id) AS DOUBLE) / nullif(count(*), 0) AS observed FROM f
  UNION ALL SELECT 'completeness', 'user_id', CAST(count(user_id) AS DOUBLE) / nullif(count(*), 0) FROM f
  UNION ALL SELECT 'completeness', 'total_amount',
         CAST(count(total_amount) AS DOUBLE) / nullif(count(*), 0) FROM f
  UNION ALL SELECT 'uniqueness', 'order_id',
         CAST(count(*) FILTER (WHERE n = 1) AS DOUBLE) / nullif(sum(n), 0) FROM k
  UNION ALL SELECT 'row_count', NULL, CAST(count(*) AS DOUBLE) FROM f
)
SELECT rule, "column", observed, coalesce(observed >= 1.0, false) AS passed FROM r
"""

FACT_ORDERS_QUALITY_GATE_SQL = f"SELECT * FROM ({QUALITY_REPORT_SQL}) WHERE NOT passed"

_REPORTED_ORDERS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM ({facts}) WHERE order_status = 'completed' AND order_date IS NOT NULL GROUP BY 1
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH reported AS ({_REPORTED_ORDERS_SQL.format(facts=FACT_ORDERS_SQL.replace(
    "order_changes", "(SELECT * FROM order_changes WHERE change_ts < TIMESTAMP '2026-06-01')"))}),
now AS ({_REPORTED_ORDERS_SQL.format(facts=FACT_ORDERS_SQL)})
SELECT order_day, coalesce(r.orders, 0) AS reported_orders, coalesce(n.orders, 0) AS current_orders,
       r.revenue AS reported_revenue, n.revenue AS current_revenue,
       CAST(coalesce(n.revenue, 0) - coalesce(r.revenue, 0) AS DECIMAL(21,2)) AS revenue_change
FROM reported r FULL JOIN now n USING (order_day)
WHERE coalesce(r.orders, 0) <> coalesce(n.orders, 0) OR r.revenue IS DISTINCT FROM n.revenue
"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT i.item_id, i.order_id, i.product_id, i.quantity, i.price_at_time,
       CAST(i.quantity * i.price_at_time AS DECIMAL(20,2)) AS line_amount, p.name AS product_name, p.category,
       f.user_id, f.order_date, f.order_status, f.user_status
FROM order_items i JOIN ({FACT_ORDERS_SQL}) f USING (order_id) LEFT JOIN products p USING (product_id)
"""
