"""Reports over the users full load, its change log and the user history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import LOAD_TS
from cartwheel.functions.ratios import ratio
from cartwheel.operators import scd2
from cartwheel.operators.changes import change_log as union_log
from cartwheel.operators.changes import latest_by_key, op_counts as count_ops
from cartwheel.operators.dml import diff_snapshots, update_rows
from cartwheel.operators.sequence import with_neighbor
from cartwheel.plans.base import Curated
from cartwheel.schemas import USER_COLUMNS

AS_OF_TS = datetime(2026, 6, 1, tzinfo=timezone.utc)
# Statuses that count as churned in the churn KPIs.
CHURNED_STATUSES = ("inactive", "suspended")
# First and last day of the daily status report.
STATUS_FIRST_DAY = datetime(2026, 5, 1, tzinfo=timezone.utc)
STATUS_LAST_DAY = datetime(2026, 6, 30, tzinfo=timezone.utc)


def users_scd2_build(spark: SparkSession, root: str) -> DataFrame:
    """The versioned user history (type 2 dimension) from full load and change log."""
    return Curated(spark, root).users_scd2


def users_scd2_tracked(spark: SparkSession, root: str) -> DataFrame:
    """User history in which only address or status changes open versions."""
    c = Curated(spark, root)
    thinned = scd2.thin_updates(c.user_log, ["address", "status"])
    return scd2.public(scd2.build_history(thinned))


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """Each user's open version; deleted users are absent."""
    return Curated(spark, root).current_users


def current_users_sample(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A repeatable preview: the n current users with the smallest user_id."""
    return Curated(spark, root).current_users.orderBy("user_id").limit(n)


def users_as_of(spark: SparkSession, root: str, at: datetime = AS_OF_TS) -> DataFrame:
    """The users dimension as it stood at ``at`` (a stand-in for time travel)."""
    h = Curated(spark, root).users_scd2
    return scd2.as_of(h, at).select(
        "user_id", "name", "email", "address", "status", "created_at",
        "effective_date", "expiration_date")


def version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open and closed version counts, as the history job reports them."""
    return Curated(spark, root).users_scd2.groupBy("is_current").count()


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Users full load (as inserts at load time) and change log in one bag."""
    c = Curated(spark, root)
    return union_log(c.raw.user_snapshot.select(*USER_COLUMNS), c.raw.user_changes, LOAD_TS)


def op_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log rows per op for users and orders, full-load rows counted as inserts."""
    raw = Curated(spark, root).raw

    def log(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return snapshot.select(F.lit("I").alias("op")).unionByName(changes.select("op"))

    return count_ops(log(raw.user_snapshot, raw.user_changes), "users").unionByName(
        count_ops(log(raw.order_snapshot, raw.order_changes), "orders"))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """I/U/D records turning the users full load into the current users."""
    c = Curated(spark, root)
    new = c.current_users.select(*USER_COLUMNS)
    return diff_snapshots(c.raw.user_snapshot.select(*USER_COLUMNS), new, "user_id")


def user_status_update(spark: SparkSession, root: str) -> DataFrame:
    """The users table after setting each user's status from its latest update."""
    raw = Curated(spark, root).raw
    updates = latest_by_key(
        raw.user_changes.where(F.col("op") == "U").select("user_id", "change_seq", "status"),
        "user_id").select("user_id", "status")
    return update_rows(raw.user_snapshot.select(*USER_COLUMNS), updates, "user_id")


def user_churn(spark: SparkSession, root: str) -> DataFrame:
    """Total, active, churned and deleted users, and the churn rate."""
    per_user = _user_classes(Curated(spark, root).users_scd2)
    return per_user.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("cls") == "active").alias("active_users"),
        F.count_if(F.col("cls") == "churned").alias("churned_users"),
        F.count_if(F.col("cls") == "deleted").alias("deleted_users"),
    ).withColumn("churn_rate", ratio(F.col("churned_users") + F.col("deleted_users"),
                                     "total_users"))


def _user_classes(history: DataFrame) -> DataFrame:
    """Per user: deleted (no open version), churned or active, plus first version."""
    is_open = F.col("expiration_date").isNull()
    per_user = history.groupBy("user_id").agg(
        F.max(is_open).alias("has_open"),
        F.max(F.when(is_open, F.col("status").isin(*CHURNED_STATUSES))).alias("churned"),
        F.min(F.struct("effective_date", F.col("expiration_date").isNull().alias("open"),
                       "expiration_date", "created_at")).alias("first"),
    )
    cls = (F.when(~F.col("has_open"), "deleted")
           .when(F.coalesce(F.col("churned"), F.lit(False)), "churned")
           .otherwise("active"))
    return per_user.select("user_id", cls.alias("cls"), F.col("first.created_at").alias("created_at"))


def churn_by_signup_month(spark: SparkSession, root: str) -> DataFrame:
    """Churn and deletion rates per signup month (month of the first version's created_at)."""
    per_user = _user_classes(Curated(spark, root).users_scd2)
    return (per_user.withColumn("signup_month", F.trunc(F.to_date("created_at"), "month"))
            .groupBy("signup_month")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("cls") == "churned").alias("churned_users"),
                 F.count_if(F.col("cls") == "deleted").alias("deleted_users"))
            .withColumn("churn_rate", ratio(F.col("churned_users") + F.col("deleted_users"),
                                            "users")))


def user_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How users move between statuses, deletions and re-activations included."""
    log = Curated(spark, root).user_log
    linked = with_neighbor(log, ["user_id"], "change_seq", ["op", "status"],
                           direction="prev", prefix="prev_")
    live = ("I", "U")
    both_live = F.col("op").isin(*live) & F.col("prev_op").isin(*live)
    from_status = (F.when(both_live, F.col("prev_status"))
                   .when((F.col("op") == "D") & F.col("prev_op").isin(*live), F.col("prev_status"))
                   .when((F.col("op") == "I") & (F.col("prev_op") == "D"), F.lit("deleted")))
    to_status = (F.when(both_live, F.col("status"))
                 .when((F.col("op") == "D") & F.col("prev_op").isin(*live), F.lit("deleted"))
                 .when((F.col("op") == "I") & (F.col("prev_op") == "D"), F.col("status")))
    counted = (F.col("prev_exists")
               & ((both_live & ~F.col("prev_status").eqNullSafe(F.col("status")))
                  | ((F.col("op") == "D") & F.col("prev_op").isin(*live))
                  | ((F.col("op") == "I") & (F.col("prev_op") == "D"))))
    return (linked.where(counted)
            .select("user_id", from_status.alias("from_status"), to_status.alias("to_status"))
            .groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("user_id").alias("users")))


def daily_status_counts(spark: SparkSession, root: str,
                        first_day: datetime = STATUS_FIRST_DAY,
                        last_day: datetime = STATUS_LAST_DAY) -> DataFrame:
    """Users per status at the end of each day (the versions valid at next midnight).

    Each version is expanded to the report days at whose end it was valid;
    the expansion is bounded by the report calendar, not by the data.
    """
    h = Curated(spark, root).users_scd2
    one_day = F.expr("INTERVAL 1 DAY")
    first_end = F.lit(first_day) + one_day
    last_end = F.lit(last_day) + one_day
    eff, exp = F.col("effective_date"), F.col("expiration_date")
    eff_day = F.date_trunc("day", eff)
    exp_day = F.date_trunc("day", exp)
    # Smallest midnight at or after eff; largest midnight strictly before exp.
    start = F.when(eff == eff_day, eff).otherwise(eff_day + one_day)
    end = (F.when(exp.isNull(), last_end)
           .when(exp == exp_day, exp - one_day).otherwise(exp_day))
    start = F.greatest(start, first_end)
    end = F.least(end, last_end)
    days = F.sequence(F.date_sub(F.to_date(start), 1), F.date_sub(F.to_date(end), 1))
    return (h.where(start <= end)
            .select(F.explode(days).alias("day"), "status")
            .groupBy("day", "status")
            .agg(F.count(F.lit(1)).alias("users")))


# Reference SQL (DuckDB dialect, session time zone UTC) stating what the
# reports above return, over views named like the raw tables. Tests compare
# each report with its statement.

USER_LOG_SQL = """
SELECT 'I' AS op, user_id, name, email, address, created_at, status,
       CAST(0 AS BIGINT) AS change_seq, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS change_ts
FROM user_snapshot
UNION ALL
SELECT DISTINCT ON (change_seq) op, user_id, name, email, address, created_at, status,
       change_seq, change_ts
FROM user_changes
"""

USER_HISTORY_SQL = f"""
WITH log AS ({USER_LOG_SQL}),
linked AS (
  SELECT *, lead(change_ts) OVER (PARTITION BY user_id ORDER BY change_seq) AS next_ts FROM log
)
SELECT user_id, name, email, address, status, created_at, change_ts AS effective_date,
       next_ts AS expiration_date, next_ts IS NULL AS is_current
FROM linked WHERE op IN ('I', 'U')
"""

TRACKED_USER_HISTORY_SQL = f"""
WITH log AS ({USER_LOG_SQL}),
prev AS (
  SELECT *, lag(op) OVER w AS p_op, lag(address) OVER w AS p_address,
         lag(status) OVER w AS p_status, row_number() OVER w AS rn
  FROM log WINDOW w AS (PARTITION BY user_id ORDER BY change_seq)
),
kept AS (
  SELECT * FROM prev
  WHERE NOT (op = 'U' AND rn > 1 AND p_op IN ('I', 'U')
             AND address IS NOT DISTINCT FROM p_address AND status IS NOT DISTINCT FROM p_status)
),
linked AS (
  SELECT *, lead(change_ts) OVER (PARTITION BY user_id ORDER BY change_seq) AS next_ts FROM kept
)
SELECT user_id, name, email, address, status, created_at, change_ts AS effective_date,
       next_ts AS expiration_date, next_ts IS NULL AS is_current
FROM linked WHERE op IN ('I', 'U')
"""

CURRENT_USERS_SQL = f"""
SELECT user_id, name, email, address, status, created_at, effective_date
FROM ({USER_HISTORY_SQL}) WHERE expiration_date IS NULL
"""

CURRENT_USERS_SAMPLE_SQL = f"SELECT * FROM ({CURRENT_USERS_SQL}) ORDER BY user_id LIMIT 20"

USERS_AS_OF_SQL = f"""
SELECT user_id, name, email, address, status, created_at, effective_date, expiration_date
FROM ({USER_HISTORY_SQL})
WHERE effective_date <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND (expiration_date IS NULL OR expiration_date > TIMESTAMPTZ '2026-06-01 00:00:00+00')
"""

VERSION_COUNTS_SQL = f"""
SELECT is_current, count(*) AS count FROM ({USER_HISTORY_SQL}) GROUP BY is_current
"""

USER_CHANGE_LOG_SQL = """
SELECT 'I' AS op, user_id, name, email, address, created_at, status,
       CAST(0 AS BIGINT) AS change_seq, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS change_ts
FROM user_snapshot
UNION ALL
SELECT op, user_id, name, email, address, created_at, status, change_seq, change_ts
FROM user_changes
"""

OP_COUNTS_SQL = """
SELECT 'users' AS entity, op, count(*) AS count
FROM (SELECT 'I' AS op FROM user_snapshot UNION ALL SELECT op FROM user_changes) GROUP BY op
UNION ALL
SELECT 'orders' AS entity, op, count(*) AS count
FROM (SELECT 'I' AS op FROM order_snapshot UNION ALL SELECT op FROM order_changes) GROUP BY op
"""

SNAPSHOT_DIFF_SQL = f"""
WITH o AS (SELECT user_id, name, email, address, created_at, status FROM user_snapshot),
n AS (SELECT user_id, name, email, address, created_at, status FROM ({CURRENT_USERS_SQL}))
SELECT CASE WHEN o.user_id IS NULL THEN 'I' WHEN n.user_id IS NULL THEN 'D' ELSE 'U' END AS op,
       coalesce(n.user_id, o.user_id) AS user_id, n.name, n.email, n.address, n.created_at, n.status
FROM o FULL OUTER JOIN n ON o.user_id = n.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.email IS DISTINCT FROM n.email
   OR o.address IS DISTINCT FROM n.address OR o.created_at IS DISTINCT FROM n.created_at
   OR o.status IS DISTINCT FROM n.status
"""

USER_STATUS_UPDATE_SQL = """
WITH u AS (
  SELECT user_id, status FROM (
    SELECT user_id, status, row_number() OVER (PARTITION BY user_id ORDER BY change_seq DESC) AS rn
    FROM user_changes WHERE op = 'U') WHERE rn = 1
)
SELECT s.user_id, s.name, s.email, s.address, s.created_at,
       CASE WHEN u.user_id IS NOT NULL THEN u.status ELSE s.status END AS status
FROM user_snapshot s LEFT JOIN u ON s.user_id = u.user_id
"""

_USER_CLASSES_SQL = f"""
SELECT user_id,
       bool_or(expiration_date IS NULL) AS has_open,
       bool_or(expiration_date IS NULL AND coalesce(status IN ('inactive', 'suspended'), false))
         AS churned
FROM ({USER_HISTORY_SQL}) GROUP BY user_id
"""

USER_CHURN_SQL = f"""
SELECT count(*) AS total_users,
       count(*) FILTER (WHERE has_open AND NOT churned) AS active_users,
       count(*) FILTER (WHERE churned) AS churned_users,
       count(*) FILTER (WHERE NOT has_open) AS deleted_users,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         CAST(count(*) FILTER (WHERE churned) + count(*) FILTER (WHERE NOT has_open) AS DOUBLE)
         / count(*) END AS churn_rate
FROM ({_USER_CLASSES_SQL})
"""

CHURN_BY_SIGNUP_MONTH_SQL = f"""
WITH firsts AS (
  SELECT user_id, created_at FROM (
    SELECT user_id, created_at, row_number() OVER (
      PARTITION BY user_id ORDER BY effective_date, expiration_date NULLS LAST) AS rn
    FROM ({USER_HISTORY_SQL})) WHERE rn = 1
)
SELECT CAST(date_trunc('month', f.created_at) AS DATE) AS signup_month, count(*) AS users,
       count(*) FILTER (WHERE c.churned) AS churned_users,
       count(*) FILTER (WHERE NOT c.has_open) AS deleted_users,
       CAST(count(*) FILTER (WHERE c.churned) + count(*) FILTER (WHERE NOT c.has_open) AS DOUBLE)
         / count(*) AS churn_rate
FROM firsts f JOIN ({_USER_CLASSES_SQL}) c USING (user_id)
GROUP BY 1
"""

USER_STATUS_TRANSITIONS_SQL = f"""
WITH log AS ({USER_LOG_SQL}),
p AS (
  SELECT user_id, op, status, lag(op) OVER w AS p_op, lag(status) OVER w AS p_status,
         row_number() OVER w AS rn
  FROM log WINDOW w AS (PARTITION BY user_id ORDER BY change_seq)
),
t AS (
  SELECT user_id, p_status AS from_status, status AS to_status FROM p
  WHERE rn > 1 AND op IN ('I', 'U') AND p_op IN ('I', 'U') AND p_status IS DISTINCT FROM status
  UNION ALL
  SELECT user_id, p_status, 'deleted' FROM p WHERE rn > 1 AND op = 'D' AND p_op IN ('I', 'U')
  UNION ALL
  SELECT user_id, 'deleted', status FROM p WHERE rn > 1 AND op = 'I' AND p_op = 'D'
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM t GROUP BY from_status, to_status
"""

DAILY_STATUS_COUNTS_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day, CAST(d + INTERVAL 1 DAY AS TIMESTAMPTZ) AS t
  FROM generate_series(TIMESTAMP '2026-05-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) g(d)
)
SELECT days.day, h.status, count(*) AS users
FROM days JOIN ({USER_HISTORY_SQL}) h
  ON h.effective_date <= days.t AND (h.expiration_date IS NULL OR h.expiration_date > days.t)
GROUP BY days.day, h.status
"""
