"""Strict conversions compared with a brute-force Python reading of the XSD forms."""

import datetime as dt
import re

from pyspark.sql import functions as F
from gridledger.functions.casts import convert


def test_boolean(spark):
    vals = ["1", "0", "true", "false", "True", " 1", "yes", None]
    got = spark.createDataFrame([(v,) for v in vals], "t string").select(convert("t", "boolean").alias("v")).collect()
    assert [r.v for r in got] == [True, False, True, False, None, None, None, None]


def test_integers_respect_ranges(spark):
    vals = ["127", "128", "-128", "+5", " 5", "1.0", "32767", "32768", "2147483648", "007", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = df.select(
        convert("t", "byte").alias("b"), convert("t", "short").alias("s"), convert("t", "int").alias("i")
    ).collect()

    def brute(v, lo, hi):
        if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
            return None
        n = int(v)
        return n if lo <= n <= hi else None

    for v, r in zip(vals, got):
        assert r.b == brute(v, -128, 127)
        assert r.s == brute(v, -32768, 32767)
        assert r.i == brute(v, -(2**31), 2**31 - 1)


def test_temporal_forms(spark):
    vals = ["2020-01-02", "20200102", "2020-1-2", "2020-02-30", "2020", None]
    got = [r.v for r in spark.createDataFrame([(v,) for v in vals], "t string").select(convert("t", "date").alias("v")).collect()]
    assert got == [dt.date(2020, 1, 2), None, None, None, None, None]
    ts = ["2020-01-02T03:04:05.1234567", "2020-01-02T03:04:05", "2020-01-02T03:04:05.12", "2020-01-02T03:04:05+02:00", "2020-01-02 03:04:05"]
    got = [r.v for r in spark.createDataFrame([(v,) for v in ts], "t string").select(convert("t", "dateTime").alias("v")).collect()]
    assert got == [
        dt.datetime(2020, 1, 2, 3, 4, 5, 123456),
        dt.datetime(2020, 1, 2, 3, 4, 5),
        dt.datetime(2020, 1, 2, 3, 4, 5, 120000),
        None,
        None,
    ]


def test_floats(spark):
    vals = ["9.5", "9,5", "-1e3", "1.5f", " 1", "0", "12.", None]
    got = [r.v for r in spark.createDataFrame([(v,) for v in vals], "t string").select(convert("t", "float").alias("v")).collect()]
    assert got == [9.5, None, -1000.0, None, None, 0.0, 12.0, None]


def test_unsigned(spark):
    vals = ["0", "18446744073709551615", "18446744073709551616", "-1", "1.5"]
    got = [r.v for r in spark.createDataFrame([(v,) for v in vals], "t string").select(convert("t", "nonNegativeInteger").alias("v")).collect()]
    assert [None if g is None else int(g) for g in got] == [0, 18446744073709551615, None, None, None]


def test_final_line_break_does_not_convert(spark):
    row = spark.createDataFrame([("5\n", "2020-01-02\n", "9.5\n")], "i string, d string, f string")
    got = row.select(convert("i", "int").alias("i"), convert("d", "date").alias("d"), convert("f", "float").alias("f")).first()
    assert tuple(got) == (None, None, None)
