"""Order facts: the latest state of each order, enriched with user attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.parsing import parse_money
from cartwheel.operators.changes import as_inserts, latest_by_key
from cartwheel.schemas import ORDER_COLUMNS

FACT_COLUMNS = ("order_id", "user_id", "order_date", "total_amount", "order_status",
                "user_name", "user_email", "user_status")


def order_entries(snapshot: DataFrame, changes: DataFrame, load_ts: datetime) -> DataFrame:
    """Full load (position 0) plus change rows: op, order columns, change_seq, change_ts.

    Copies of a change are left in: every consumer picks by log position, and
    identical copies cannot change which row wins.
    """
    return as_inserts(snapshot.select(*ORDER_COLUMNS), load_ts).unionByName(
        changes.select("op", *ORDER_COLUMNS, "change_seq", "change_ts"))


def latest_orders(entries: DataFrame, deletes: str = "apply") -> DataFrame:
    """Latest entry per order; orders whose latest entry is a delete are dropped.

    ``deletes="ignore"`` discards delete entries before picking, so a deleted
    order keeps its last inserted or updated state.
    """
    if deletes == "ignore":
        entries = entries.where(F.col("op") != "D")
    elif deletes != "apply":
        raise ValueError("deletes must be 'apply' or 'ignore'")
    return latest_by_key(entries, "order_id").where(F.col("op") != "D")


def user_attributes(current_users: DataFrame) -> DataFrame:
    """Current user columns under the names the fact table uses."""
    return current_users.select(
        "user_id",
        F.col("name").alias("user_name"),
        F.col("email").alias("user_email"),
        F.col("status").alias("user_status"),
    )


def enrich(orders: DataFrame, current_users: DataFrame) -> DataFrame:
    """Fact rows: parsed amounts plus the user's current name, email and status.

    A left join on ``user_id``: orders of unknown or deleted users keep null
    user columns. No broadcast is forced because the user dimension grows
    with the data; adaptive execution broadcasts it only when its measured
    size is under the threshold, and splits skewed user keys otherwise.
    """
    facts = orders.select(
        "order_id", "user_id", "order_date",
        parse_money("total_amount").alias("total_amount"),
        "order_status",
    )
    return facts.join(user_attributes(current_users), "user_id", "left").select(*FACT_COLUMNS)
