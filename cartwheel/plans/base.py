"""Shared lazy building blocks of the named reports.

``Curated`` derives the three curated tables (user history, order facts,
session metrics) and their common intermediates from the raw tables under
one folder. Nothing is computed until a report's DataFrame is acted on, so
each report plans only the parts it uses and Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parsing import LOAD_TS, parse_money
from cartwheel.operators import clicks, facts, scd2
from cartwheel.operators.changes import checked_ops, entries
from cartwheel.schemas import USER_COLUMNS
from cartwheel.sources.tables import Tables


class Curated:
    """Curated tables derived from the raw tables in ``root``.

    Keyword arguments replace raw tables by name (see :class:`Tables`).
    """

    def __init__(self, spark: SparkSession, root: str | None, **frames: DataFrame):
        self.spark = spark
        self.raw = Tables(spark, root, **frames)

    # Users -----------------------------------------------------------------
    @cached_property
    def user_log(self) -> DataFrame:
        """Full load then distinct changes; an unknown op fails the job."""
        return checked_ops(entries(self.raw.user_snapshot, self.raw.user_changes,
                                   LOAD_TS, USER_COLUMNS))

    @cached_property
    def history(self) -> DataFrame:
        """User history with log positions (open_seq, close_seq)."""
        return scd2.build_history(self.user_log)

    @cached_property
    def users_scd2(self) -> DataFrame:
        return scd2.public(self.history)

    @cached_property
    def current_users(self) -> DataFrame:
        return scd2.current_rows(self.users_scd2).select(*scd2.CURRENT_COLUMNS)

    # Orders ----------------------------------------------------------------
    @cached_property
    def order_log(self) -> DataFrame:
        return checked_ops(facts.order_entries(self.raw.order_snapshot,
                                               self.raw.order_changes, LOAD_TS))

    def latest_orders(self, deletes: str = "apply") -> DataFrame:
        return facts.latest_orders(self.order_log, deletes)

    def fact_orders(self, deletes: str = "apply") -> DataFrame:
        return facts.enrich(self.latest_orders(deletes), self.current_users)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_orders()

    @cached_property
    def order_amounts(self) -> DataFrame:
        """Latest orders with parsed amounts, for reports that need no user columns."""
        return self.latest_orders().select(
            "order_id", "user_id", "order_date", parse_money("total_amount").alias("total_amount"), "order_status")

    @cached_property
    def completed_orders(self) -> DataFrame:
        return self.order_amounts.where(F.col("order_status") == "completed")

    @cached_property
    def completed(self) -> DataFrame:
        return self.fact.where(F.col("order_status") == "completed")

    # Clicks ----------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        """Deduplicated events with parsed event_time (null when unparseable)."""
        return clicks.dedupe_events(self.raw.click_events)

    @cached_property
    def timed_events(self) -> DataFrame:
        return clicks.timed_events(self.events)

    @cached_property
    def sessions(self) -> DataFrame:
        return clicks.sessionize(self.timed_events)
