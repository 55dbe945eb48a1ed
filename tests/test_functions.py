"""Column functions on hand-written rows, including edge values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from quayside.functions import times as T
from quayside.functions.cleaning import clean_values
from quayside.functions.values import strip_newlines, zero_infinity


def test_clean_profiles_order(spark):
    df = spark.createDataFrame(
        [("'", ["a", "b"], 0, False), ("", [], 1, True), ("x" * 301, None, None, None), ("O'Con%n:or", ["'q'"], 2, False)],
        "t string, l array<string>, n long, b boolean")
    api = clean_values(df, "api").collect()
    assert api[0].t == "" and api[0].l == "a,b" and api[0].n == 0 and api[0].b is False
    assert api[1].t is None and api[1].l is None
    assert len(api[2].t) == 300
    assert api[3].t == "OConnor" and api[3].l == "q"
    billing = clean_values(df, "billing").collect()
    assert billing[3].t == "OCon%n:or" and len(billing[2].t) == 301


def test_strip_newlines_keeps_lone_cr(spark):
    df = spark.createDataFrame([("a\r\nb\nc\rd",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_newlines(F.col("s"))).collect()] == ["abc\rd", None]


def test_zero_infinity(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (None,), (1.5,)], "x double")
    got = [r[0] for r in df.select(zero_infinity(F.col("x"))).collect()]
    assert got[:2] == [0.0, 0.0] and math.isnan(got[2]) and got[3] is None and got[4] == 1.5


def test_epoch_millis_floors_before_epoch(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 999500), dt.date(1969, 12, 31))],
                               "ts timestamp_ntz, d date")
    r = T.columns_to(df, T.epoch_millis).first()
    assert r.ts == -1 and r.d == -86_400_000


def test_iso_text_drops_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59, 999999), dt.date(2024, 2, 29))],
                               "ts timestamp_ntz, d date")
    r = T.columns_to(df, T.iso_text).first()
    assert r.ts == "2024-02-29T23:59:59.000Z" and r.d == "2024-02-29"


def test_normalize_accepted_forms(spark):
    vals = ["2025-01-01T13:03:28.000-08:00", "2025-01-01T13:03:28Z", "2025-01-01 13:03:28", "2025-01-01",
            "2025-01-01T13:03:28+0530", "", "  ", None, "01/02/2025", "2025-01-01T10"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(T.normalize_timestamp(F.col("s"))).collect()]
    assert got == ["2025-01-01 21:03:28", "2025-01-01 13:03:28", "2025-01-01 13:03:28", "2025-01-01 00:00:00",
                   "2025-01-01 07:33:28", None, None, None, None, None]


def test_wall_clock_text_ignores_zone_word(spark):
    df = spark.createDataFrame([("2024-05-14 20:37:14 EST",), ("2024-05-14 20:37:14",), (None,), ("soon",)], "s string")
    assert [r[0] for r in df.select(T.wall_clock_text(F.col("s"))).collect()] == [
        "2024-05-14 20:37:14", "2024-05-14 20:37:14", None, None]
