"""Churn propensity: score current users by their likelihood to churn.

A logistic regression (:mod:`cartwheel.operators.logistic`) learns from the past. Users who were live and not churned at a cutoff get
features as of that cutoff, and the label is whether they churned
(status inactive or suspended) or were deleted by the end of the log. The
fitted model then scores every current user on the same features taken as
of the end of the log.

Features per user, at an instant ``at``:

* the user's current status at ``at`` (premium flag) and tenure in days;
* the number of changes and of status changes logged up to ``at``;
* orders placed up to ``at``: count, completed and cancelled counts, and
  completed revenue;
* click activity in the 14 days before ``at``: events, purchases and
  distinct sessions.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_money
from cartwheel.operators import logistic, scd2
from cartwheel.operators.changes import latest_by_key
from cartwheel.operators.sequence import with_neighbor
from cartwheel.plans.base import Curated
from cartwheel.plans.users import CHURNED_STATUSES
from cartwheel.session import checkpoint_root

log = logging.getLogger("cartwheel.propensity")

TRAIN_CUTOFF = datetime(2026, 6, 15, tzinfo=timezone.utc)
LOG_END = datetime(2026, 7, 1, tzinfo=timezone.utc)
ACTIVITY_DAYS = 14
FOLDS = 5
FEATURES = ("is_premium", "tenure_days", "changes", "status_changes", "orders",
            "completed_orders", "cancelled_orders", "completed_revenue", "events",
            "purchases", "sessions")


def features_at(c: Curated, at: datetime) -> DataFrame:
    """One row per user live at ``at`` (open version valid then), with features."""
    at_lit = F.lit(at)
    live = scd2.as_of(c.users_scd2, at).select(
        "user_id", "status",
        F.coalesce(F.datediff(at_lit, "created_at"), F.lit(0)).cast("double").alias("tenure_days"),
        (F.col("status") == "premium").cast("double").alias("is_premium"))

    log_upto = c.user_log.where(F.col("change_ts") <= at_lit)
    linked = with_neighbor(log_upto, ["user_id"], "change_seq", ["status"], direction="prev",
                           prefix="prev_")
    changes = linked.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("changes"),
        F.count_if(F.col("prev_exists") & ~F.col("prev_status").eqNullSafe(F.col("status")))
        .cast("double").alias("status_changes"))

    orders = latest_by_key(c.order_log.where(F.col("change_ts") <= at_lit), "order_id") \
        .where((F.col("op") != "D") & (F.col("order_date") <= at_lit))
    done = F.col("order_status") == "completed"
    per_user_orders = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.count_if(done).cast("double").alias("completed_orders"),
        F.count_if(F.col("order_status") == "cancelled").cast("double").alias("cancelled_orders"),
        F.sum(F.when(done, parse_money("total_amount"))).cast("double").alias("completed_revenue"))

    since = F.lit(at - timedelta(days=ACTIVITY_DAYS))
    recent = c.timed_events.where((F.col("event_time") <= at_lit) & (F.col("event_time") > since)
                                  & F.col("user_id").isNotNull())
    activity = recent.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_if(F.col("event_type") == "purchase").cast("double").alias("purchases"),
        F.count_distinct("session_id").cast("double").alias("sessions"))

    joined = (live.join(changes, "user_id", "left").join(per_user_orders, "user_id", "left")
              .join(activity, "user_id", "left"))
    return joined.fillna(0.0, list(FEATURES))


def training_set(c: Curated, cutoff: datetime) -> DataFrame:
    """Users live and not churned at ``cutoff``, labelled 1 if churned or deleted by the end."""
    base = features_at(c, cutoff).where(~F.col("status").isin(*CHURNED_STATUSES)
                                        | F.col("status").isNull())
    end = scd2.current_rows(c.users_scd2).select(
        "user_id", F.col("status").isin(*CHURNED_STATUSES).alias("_churned_now"))
    labelled = base.join(end, "user_id", "left")
    label = F.when(F.col("_churned_now").isNull() | F.col("_churned_now"), 1.0).otherwise(0.0)
    return labelled.withColumn("label", label).drop("_churned_now")


def churn_scores(spark: SparkSession, root: str, cutoff: datetime = TRAIN_CUTOFF,
                 now: datetime = LOG_END) -> tuple[DataFrame, float | None]:
    """(scores of current users, AUC of the model).

    Few users churn, so the AUC covers them all: each fifth of the users is scored by
    a model fitted to the others.
    """
    checkpoint_root(spark)
    c = Curated(spark, root)
    train = training_set(c, cutoff).select("user_id", "label", *FEATURES).checkpoint()
    fold, unseen = F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)), F.lit(None)
    for k in range(FOLDS):
        others = logistic.fit(train.where(fold != k), FEATURES, "label")
        unseen = F.when(fold == k, others.probability()).otherwise(unseen)
    auc = logistic.area_under_curve(train, unseen, "label")
    log.info("churn model AUC %s", auc)
    model = logistic.fit(train, FEATURES, "label")
    current = features_at(c, now).join(
        scd2.current_rows(c.users_scd2).select("user_id"), "user_id", "left_semi")
    return current.select("user_id", "status", model.probability().alias("churn_score"), *FEATURES), auc


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Every current user with a churn score in [0, 1] and the features behind it."""
    return churn_scores(spark, root)[0]
