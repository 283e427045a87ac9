"""Readers and sinks: exact round trips through files the tests write themselves."""

from __future__ import annotations

import os
import time

from quarry.functions.text import (field, field_count, leading_number, parse_decimal, strip_quotes,
                                   timestamp_text)


def test_text_functions(spark):
    df = spark.createDataFrame([('a;"b";c', "85abc", " 7.4e-01 ", "")], "l string, s string, e string, z string")
    r = df.select(field("l", ";", 2).alias("f2"), field("l", ";", 9).alias("f9"), field_count("l", ";").alias("n"),
                  field_count("z", ";").alias("n0"), strip_quotes("l").alias("q"), leading_number("s").alias("lead"),
                  leading_number("z").alias("lead0"), parse_decimal("e", exponent=True).alias("d"),
                  parse_decimal("s").alias("bad")).first()
    assert (r["f2"], r["f9"], r["n"], r["n0"], r["q"]) == ('"b"', "", 3, 0, "a;b;c")
    assert (r["lead"], r["lead0"], r["d"], r["bad"]) == (85.0, 0.0, 0.74, None)


def test_timestamp_text_is_strict(spark):
    import datetime as dt
    df = spark.createDataFrame([("2026-03-02 10:00:00",), ("2026-03-02T10:00:00",), ("2026-02-30 10:00:00",),
                                ("2026-3-2 1:2:3",), ("",)], "t string")
    got = [r[0] for r in df.select(timestamp_text("t")).collect()]
    assert got == [dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 2, 10), None, None, None]
