"""Reports over click events and session metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.ratios import ratio
from cartwheel.operators import clicks
from cartwheel.operators.funnel import funnel
from cartwheel.operators.visits import visit_starts
from cartwheel.plans.base import Curated

# Inactivity that ends a visit, in seconds.
VISIT_GAP_SECONDS = 30 * 60
# Lateness thresholds of the late event report, in seconds.
LATE_SECONDS = 300
VERY_LATE_SECONDS = 3_600


def events_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per click event (first arrival wins) with its parsed event time."""
    return Curated(spark, root).events


def event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw events that cannot become session metrics, with the reason."""
    c = Curated(spark, root)
    return clicks.event_rejects(c.raw.click_events, c.events)


def sessions_build(spark: SparkSession, root: str) -> DataFrame:
    """Hourly session metrics per user, session, device and referrer."""
    return Curated(spark, root).sessions


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, step totals and step conversion rates per referrer."""
    return funnel(Curated(spark, root).sessions, "referrer")


def funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, step totals and step conversion rates per device."""
    return funnel(Curated(spark, root).sessions, "device")


def funnel_by_user_status(spark: SparkSession, root: str) -> DataFrame:
    """Conversion funnel per current status of the visiting user."""
    c = Curated(spark, root)
    status = c.current_users.select("user_id", F.col("status").alias("user_status"))
    return funnel(c.sessions.join(status, "user_id", "left"), "user_status")


def _signed_in(c: Curated) -> DataFrame:
    return c.timed_events.where(F.col("user_id").isNotNull())


def inactivity_sessions(spark: SparkSession, root: str,
                        gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of signed-in users split by more than 30 minutes of inactivity."""
    events = visit_starts(_signed_in(Curated(spark, root)), "user_id", "event_time", gap_seconds)
    return events.groupBy("user_id", "visit_start").agg(
        F.max("event_time").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_distinct("session_id").alias("sessions"),
    )


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per hour and exact event type."""
    e = Curated(spark, root).timed_events
    return (e.groupBy(F.date_trunc("hour", "event_time").alias("event_hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, how late events land (arrival minus event time)."""
    e = Curated(spark, root).timed_events
    late = (F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (e.select(F.to_date("event_time").alias("event_date"), late.alias("l"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("l") > LATE_SECONDS).alias("late_events"),
                 F.count_if(F.col("l") > VERY_LATE_SECONDS).alias("very_late_events"),
                 F.max("l").alias("max_lateness_s"))
            .withColumn("late_share", ratio("late_events", "events")))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows, rows without id, first copies, repeats and repeat rate.

    A surviving copy is exactly one raw row and keeps its arrival time, so
    first copies per day are the deduplicated events counted by their
    arrival date; both sides are per-day aggregates joined on the day.
    """
    c = Curated(spark, root)
    landed = (c.raw.click_events.groupBy(F.to_date("arrival_ts").alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("event_id").isNull()).alias("null_id_rows")))
    firsts = (c.events.groupBy(F.to_date("arrival_ts").alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("first_copies")))
    joined = landed.join(firsts, "arrival_date", "left").fillna(0, ["first_copies"])
    repeats = F.col("rows") - F.col("null_id_rows") - F.col("first_copies")
    return joined.select(
        "arrival_date", "rows", "null_id_rows", "first_copies", repeats.alias("repeats"),
        ratio(repeats, F.col("rows") - F.col("null_id_rows")).alias("duplicate_rate"))


def _product_counts(c: Curated) -> DataFrame:
    e = c.timed_events.where(F.col("product_id").isNotNull())
    return e.groupBy("product_id").agg(
        *clicks.type_counters(),
        F.max(F.when(F.col("event_type") == "view", F.col("event_time"))).alias("last_view_time"))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product: views, clicks, cart adds, purchases, with catalog name and category."""
    c = Curated(spark, root)
    catalog = c.raw.products.select("product_id", "name", "category")
    return (_product_counts(c).join(catalog, "product_id", "left")
            .select("product_id", "name", "category", "views", "clicks", "add_to_carts",
                    "purchases", ratio("purchases", "views").alias("view_to_purchase")))


def out_of_stock_views(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-stock products that shoppers still view or add to carts."""
    c = Curated(spark, root)
    empty = c.raw.products.where(F.col("stock") == 0).select("product_id", "name", "category")
    counts = _product_counts(c).where((F.col("views") > 0) | (F.col("add_to_carts") > 0))
    return empty.join(counts, "product_id").select(
        "product_id", "name", "category", "views", "add_to_carts", "last_view_time")


def _daily_views(c: Curated) -> DataFrame:
    views = c.timed_events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    return (views.groupBy(F.to_date("event_time").alias("view_date"), "product_id")
            .agg(F.count(F.lit(1)).alias("views")))


def top_viewed_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most viewed products of each day (ties broken by product id)."""
    daily = _daily_views(Curated(spark, root))
    w = Window.partitionBy("view_date").orderBy(F.desc("views"), F.asc("product_id"))
    return (daily.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("view_date", "rank", "product_id", "views"))


def approx_top_products(spark: SparkSession, root: str, share: float = 0.0075) -> DataFrame:
    """Each day's heavily viewed products: those with at least ``share`` of the day's views.

    Views are counted per (day, product) with partial aggregation, so the
    state is bounded by the product catalog per day, not by the event
    volume; the counts are exact, which satisfies any error bound.
    """
    daily = _daily_views(Curated(spark, root))
    day_total = F.sum("views").over(Window.partitionBy("view_date"))
    return (daily.withColumn("_v", day_total)
            .where(F.col("views") >= F.col("_v") * F.lit(share))
            .select("view_date", "product_id", F.col("views").cast("double").alias("est_views")))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct signed-in users, their events and sessions per day."""
    e = _signed_in(Curated(spark, root))
    return (e.groupBy(F.to_date("event_time").alias("activity_date"))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_distinct("session_id").alias("sessions")))


def approx_daily_active_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct signed-in users per day (HyperLogLog++), exact event counts.

    With relative standard deviation ``rsd`` = 1%, the 5% bound is five
    standard errors wide.
    """
    e = _signed_in(Curated(spark, root))
    return (e.groupBy(F.to_date("event_time").alias("activity_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_est"),
                 F.count(F.lit(1)).alias("events")))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of signed-in visitors by the week they were first seen."""
    e = _signed_in(Curated(spark, root))
    user_weeks = e.select("user_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")) \
        .distinct()
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_weeks.join(cohorts, "user_id")
              .select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_users",
                    ratio("active_users", "cohort_size").alias("retention")))


# Reference SQL (DuckDB dialect, session time zone UTC) stating what the
# reports above return, over views named like the raw tables. Tests compare
# each report with its statement. The approximate reports have none: their
# results are checked against error bounds instead.

EVENTS_DEDUPE_SQL = """
SELECT event_id, user_id, event_type, product_id, timestamp, session_id, device, referrer,
       arrival_ts,
       CASE WHEN regexp_full_match(timestamp,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
            THEN TRY_CAST(timestamp || '+00' AS TIMESTAMPTZ) END AS event_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY arrival_ts, user_id NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
             timestamp NULLS FIRST, session_id NULLS FIRST, device NULLS FIRST,
             referrer NULLS FIRST) AS rn
  FROM click_events WHERE event_id IS NOT NULL)
WHERE rn = 1
"""

_TIMED_SQL = f"SELECT * FROM ({EVENTS_DEDUPE_SQL}) WHERE event_time IS NOT NULL"
_SIGNED_IN_SQL = f"SELECT * FROM ({_TIMED_SQL}) WHERE user_id IS NOT NULL"

EVENT_REJECTS_SQL = f"""
SELECT event_id, user_id, event_type, product_id, timestamp, session_id, device, referrer,
       arrival_ts, 'null_event_id' AS reason
FROM click_events WHERE event_id IS NULL
UNION ALL
SELECT event_id, user_id, event_type, product_id, timestamp, session_id, device, referrer,
       arrival_ts, 'bad_time' AS reason
FROM ({EVENTS_DEDUPE_SQL}) WHERE event_time IS NULL
"""

SESSIONS_SQL = f"""
SELECT user_id, session_id, date_trunc('hour', event_time) AS session_hour, device, referrer,
       count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'view') AS views
FROM ({_TIMED_SQL})
GROUP BY user_id, session_id, date_trunc('hour', event_time), device, referrer
"""

SESSIONS_BY_DAY_SQL = f"SELECT *, CAST(session_hour AS DATE) AS day FROM ({SESSIONS_SQL})"


def _funnel_sql(sessions: str, by: str) -> str:
    return f"""
SELECT {by}, count(DISTINCT session_id) AS sessions,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(add_to_carts) AS BIGINT) AS add_to_carts,
       CAST(sum(purchases) AS BIGINT) AS purchases,
       CAST(sum(clicks) AS DOUBLE) / nullif(sum(views), 0) AS click_rate,
       CAST(sum(add_to_carts) AS DOUBLE) / nullif(sum(clicks), 0) AS cart_rate,
       CAST(sum(purchases) AS DOUBLE) / nullif(sum(add_to_carts), 0) AS purchase_rate,
       CAST(sum(purchases) AS DOUBLE) / nullif(sum(views), 0) AS conversion_rate
FROM ({sessions}) GROUP BY {by}
"""


CONVERSION_FUNNEL_SQL = _funnel_sql(SESSIONS_SQL, "referrer")
FUNNEL_BY_DEVICE_SQL = _funnel_sql(SESSIONS_SQL, "device")


def _funnel_by_user_status_sql() -> str:
    from cartwheel.plans.users import CURRENT_USERS_SQL
    joined = (f"SELECT s.*, u.status AS user_status FROM ({SESSIONS_SQL}) s "
              f"LEFT JOIN ({CURRENT_USERS_SQL}) u ON s.user_id = u.user_id")
    return _funnel_sql(joined, "user_status")


FUNNEL_BY_USER_STATUS_SQL = _funnel_by_user_status_sql()

INACTIVITY_SESSIONS_SQL = f"""
WITH e AS ({_SIGNED_IN_SQL}),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
v AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time, event_id
                         ROWS UNBOUNDED PRECEDING) AS vid
  FROM g
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT session_id) AS sessions
FROM v GROUP BY user_id, vid
"""

HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS event_hour, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM ({_TIMED_SQL}) GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = f"""
WITH l AS (SELECT CAST(event_time AS DATE) AS event_date,
                  (epoch_us(arrival_ts) - epoch_us(event_time)) / 1000000.0 AS s
           FROM ({_TIMED_SQL}))
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE s > 300) AS late_events,
       count(*) FILTER (WHERE s > 3600) AS very_late_events, max(s) AS max_lateness_s,
       CAST(count(*) FILTER (WHERE s > 300) AS DOUBLE) / count(*) AS late_share
FROM l GROUP BY event_date
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH r AS (SELECT CAST(arrival_ts AS DATE) AS d, count(*) AS rows,
                  count(*) FILTER (WHERE event_id IS NULL) AS null_id_rows
           FROM click_events GROUP BY 1),
f AS (SELECT CAST(arrival_ts AS DATE) AS d, count(*) AS first_copies
      FROM ({EVENTS_DEDUPE_SQL}) GROUP BY 1)
SELECT r.d AS arrival_date, rows, null_id_rows, coalesce(first_copies, 0) AS first_copies,
       rows - null_id_rows - coalesce(first_copies, 0) AS repeats,
       CAST(rows - null_id_rows - coalesce(first_copies, 0) AS DOUBLE)
         / nullif(rows - null_id_rows, 0) AS duplicate_rate
FROM r LEFT JOIN f ON r.d = f.d
"""

_PRODUCT_COUNTS_SQL = f"""
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       max(event_time) FILTER (WHERE event_type = 'view') AS last_view_time
FROM ({_TIMED_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCT_FUNNEL_SQL = f"""
SELECT c.product_id, p.name, p.category, c.views, c.clicks, c.add_to_carts, c.purchases,
       CAST(c.purchases AS DOUBLE) / nullif(c.views, 0) AS view_to_purchase
FROM ({_PRODUCT_COUNTS_SQL}) c LEFT JOIN products p ON c.product_id = p.product_id
"""

OUT_OF_STOCK_VIEWS_SQL = f"""
SELECT p.product_id, p.name, p.category, c.views, c.add_to_carts, c.last_view_time
FROM products p JOIN ({_PRODUCT_COUNTS_SQL}) c ON p.product_id = c.product_id
WHERE p.stock = 0 AND (c.views > 0 OR c.add_to_carts > 0)
"""

TOP_VIEWED_PRODUCTS_SQL = f"""
WITH d AS (SELECT CAST(event_time AS DATE) AS view_date, product_id, count(*) AS views
           FROM ({_TIMED_SQL}) WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT view_date, rank, product_id, views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY view_date ORDER BY views DESC, product_id)
                 AS INTEGER) AS rank FROM d)
WHERE rank <= 10
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(event_time AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users,
       count(*) AS events, count(DISTINCT session_id) AS sessions
FROM ({_SIGNED_IN_SQL}) GROUP BY 1
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
            FROM ({_SIGNED_IN_SQL})),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS active_users,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM uw JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, uw.week, s.cohort_size
"""
