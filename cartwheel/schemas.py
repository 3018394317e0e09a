"""Declared schemas of the raw inputs and curated tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


USER_COLUMNS = ("user_id", "name", "email", "address", "created_at", "status")
ORDER_COLUMNS = ("order_id", "user_id", "order_date", "total_amount", "order_status")

USER_SNAPSHOT = _schema(
    ("user_id", StringType()), ("name", StringType()), ("email", StringType()),
    ("address", StringType()), ("created_at", TimestampType()), ("status", StringType()))

# A change file row: the op, then the row's columns after the change.
USER_CHANGE_FILE = _schema(("op", StringType()), *[(f.name, f.dataType) for f in USER_SNAPSHOT])

ORDER_SNAPSHOT = _schema(
    ("order_id", StringType()), ("user_id", StringType()), ("order_date", TimestampType()),
    ("total_amount", StringType()), ("order_status", StringType()))

ORDER_CHANGE_FILE = _schema(("op", StringType()), *[(f.name, f.dataType) for f in ORDER_SNAPSHOT])

CLICK_EVENT = _schema(
    ("event_id", StringType()), ("user_id", StringType()), ("event_type", StringType()),
    ("product_id", StringType()), ("timestamp", StringType()), ("session_id", StringType()),
    ("device", StringType()), ("referrer", StringType()), ("arrival_ts", TimestampType()))

USERS_SCD2 = _schema(
    ("user_id", StringType()), ("name", StringType()), ("email", StringType()),
    ("address", StringType()), ("status", StringType()), ("created_at", TimestampType()),
    ("effective_date", TimestampType()), ("expiration_date", TimestampType()),
    ("is_current", BooleanType()))

FACT_ORDERS = _schema(
    ("order_id", StringType()), ("user_id", StringType()), ("order_date", TimestampType()),
    ("total_amount", DecimalType(10, 2)), ("order_status", StringType()),
    ("user_name", StringType()), ("user_email", StringType()), ("user_status", StringType()))

SESSIONS = _schema(
    ("user_id", StringType()), ("session_id", StringType()), ("session_hour", TimestampType()),
    ("device", StringType()), ("referrer", StringType()), ("event_count", LongType()),
    ("clicks", LongType()), ("add_to_carts", LongType()), ("purchases", LongType()),
    ("views", LongType()))

ORDER_ITEMS = _schema(
    ("item_id", StringType()), ("order_id", StringType()), ("product_id", StringType()),
    ("quantity", IntegerType()), ("price_at_time", DecimalType(10, 2)))

FACT_ORDER_ITEMS = _schema(
    *[(f.name, f.dataType) for f in ORDER_ITEMS], ("line_amount", DecimalType(20, 2)), ("product_name", StringType()),
    ("category", StringType()), ("user_id", StringType()), ("order_date", TimestampType()), ("order_status", StringType()),
    ("user_status", StringType()))


def with_day_field(schema: StructType, name: str = "day") -> StructType:
    """``schema`` plus the date partition column."""
    return StructType([*schema.fields, StructField(name, DateType(), True)])


# The stored user history keeps the log positions that opened and closed each
# version, so later batches can recognise changes already applied.
USERS_HISTORY = StructType([*USERS_SCD2.fields, StructField("open_seq", LongType(), True),
                            StructField("close_seq", LongType(), True)])
USERS_SCD2_TABLE = with_day_field(USERS_HISTORY)
# Merges store it by a hash of the user id: all versions of a user in one partition.
USER_BUCKETS_TABLE = StructType([*USERS_HISTORY.fields, StructField("bucket", IntegerType(), True)])

# Latest log entry per order, deletes included: the state order upserts merge into.
# Stored by month of order_date: it is read only through key lookups, so coarse
# partitions keep its file count low.
ORDER_STATE = _schema(
    ("op", StringType()), ("order_id", StringType()), ("user_id", StringType()),
    ("order_date", TimestampType()), ("total_amount", StringType()),
    ("order_status", StringType()), ("change_seq", LongType()), ("change_ts", TimestampType()))
ORDER_STATE_TABLE = with_day_field(ORDER_STATE, "month")
FACT_ORDERS_TABLE = with_day_field(FACT_ORDERS)
# Order changes that break the expected shape, once per reason.
REFUSED_ORDER_CHANGES_TABLE = _schema(
    ("change_seq", LongType()), ("order_id", StringType()), ("op", StringType()), ("reason", StringType()))
# Records of change files that can't be applied, once per reason.
REFUSED_RECORDS_TABLE = _schema(
    ("record_seq", LongType()), ("file_name", StringType()), ("record", StringType()), ("reason", StringType()))
SESSIONS_TABLE = with_day_field(SESSIONS)
