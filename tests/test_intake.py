"""Change files: what is refused and why, and taking files in once, also after a stop."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from cartwheel.functions.parsing import csv_fields, parse_file_time

RECORDS = "record_seq long, file_name string, record string"
GOOD = "20260701-101500250.csv"


@pytest.mark.parametrize("record,fields", [
    ("a,b", ["a", "b"]), ("", [""]), (",", ["", ""]), (",a,,", ["", "a", "", ""]),
    ('"a,b","c\nd"', ["a,b", "c\nd"]), ('"say ""hi""",x', ['say "hi"', "x"]), ('"",""""', ["", '"']),
    ('5" pipe,a"b"', ['5" pipe', 'a"b"']), (' "a",b', [' "a"', "b"]), ("l1\nl2,ñ", ["l1\nl2", "ñ"]),
    ('"open,b', None), ('a,"open ""', None), ('"a"b,c', None), ('"a" ,c', None), (None, None),
    ("x" * 50_000 + "," + '"' + '""' * 20_000 + '"', ["x" * 50_000, '"' * 20_000]),
])
def test_fields_of_a_record(spark, record, fields):
    got = spark.createDataFrame([(record,)], "r string").select(csv_fields("r").alias("f")).first().f
    assert got == fields


def test_times_in_file_names(spark):
    names = [GOOD, "20260231-101500250.csv", "20260701-251500250.csv", GOOD + ".part", "20260701-1015.csv", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(parse_file_time("n").alias("t")).collect()
    assert [r.t for r in rows] == [datetime(2026, 7, 1, 10, 15, 0, 250000)] + [None] * 5
