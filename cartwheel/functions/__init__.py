"""Column expressions shared by the jobs; all run inside Spark's codegen."""

from cartwheel.functions.parsing import (
    LOAD_TS,
    parse_event_time,
    parse_money,
    utc_ts,
)
from cartwheel.functions.ratios import ratio

__all__ = ["LOAD_TS", "parse_event_time", "parse_money", "utc_ts", "ratio"]
