"""Parsing of the raw text fields: money amounts and client event times.

Both parsers first check the text against a strict pattern and only then
cast with ``try_cast``, so malformed text becomes null instead of failing
the job under ANSI mode, and the accepted layouts do not depend on what the
cast happens to tolerate.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money text as exported: optional sign, digits, optional fraction.
MONEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Client event time: yyyy-MM-dd, T or a space, HH:mm:ss, optional fraction of
# 1 to 6 digits, no offset.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Time of the full load that starts both change logs.
LOAD_TS = datetime(2026, 5, 1, tzinfo=timezone.utc)


def utc_ts(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
           second: int = 0) -> Column:
    """A timestamp literal given in UTC, independent of the session zone."""
    return F.lit(datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc))


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_money(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money text to ``decimal(precision, scale)``, rounded half up.

    Surrounding white space is ignored. Empty or malformed text (``N/A``,
    ``12,50``), null, and values too large for the type give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    clean = _strip(text)
    # The decimal cast rounds half up to the target scale; try_cast turns an
    # out-of-range value into null instead of an error.
    target = f"decimal({precision},{scale})"
    return F.when(clean.rlike(MONEY_PATTERN), clean.try_cast(target))


# Name of a change file: its capture time in UTC, to the millisecond.
FILE_NAME_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{3})\.csv$"

# One field of a CSV record with the comma before it: quoted, over commas and line
# breaks and with inner quotes doubled, or plain up to the next comma.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
CSV_FIELD = rf',({_QUOTED}|[^,]*+)'
CSV_RECORD = rf'\A(?:,(?:{_QUOTED}(?=,|\z)|(?!")[^,]*+))*+\z'


def csv_fields(record: Column | str) -> Column:
    """The fields of one CSV record as an array of text; empty fields are empty texts.

    A field that starts with a double quote runs to its closing quote. Null if such
    a field never closes or goes on after its closing quote, or if the record is
    null. Quotes within plain fields are ordinary text.
    """
    record = F.concat(F.lit(","), F.col(record) if isinstance(record, str) else record)
    fields = F.regexp_extract_all(record, F.lit(CSV_FIELD), F.lit(1))
    plain = F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(record.rlike(CSV_RECORD), plain)


def parse_file_time(name: Column | str) -> Column:
    """The capture time in a change file's name (yyyyMMdd-HHmmssSSS.csv); null for other names."""
    name = F.col(name) if isinstance(name, str) else name
    iso = F.regexp_replace(name, FILE_NAME_PATTERN, "$1-$2-$3T$4:$5:$6.$7Z")
    return F.when(name.rlike(FILE_NAME_PATTERN), iso.try_cast("timestamp"))


def parse_event_time(text: Column | str) -> Column:
    """Client time text (UTC, no offset) to a timestamp; null if it does not parse.

    The text is read as UTC whatever the session zone: the date and time
    parts are validated by pattern, then cast with an explicit ``Z`` zone.
    Impossible dates (such as February 30) give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    iso = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), iso.try_cast("timestamp"))
