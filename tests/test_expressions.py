"""Exact rounding and threshold expressions against rational arithmetic."""

from fractions import Fraction

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.functions import expressions as X


def half_away(q: Fraction) -> int:
    sign = -1 if q < 0 else 1
    return sign * int(abs(q) + Fraction(1, 2))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**9), st.integers(1, 10**6)), min_size=200, max_size=200))
def test_pct_tenths_is_exact(spark, pairs):
    pairs = pairs + [(1, 16), (23, 80), (20, 201), (-1, 16), (0, 5), (1, 2000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.t for r in df.select(X.pct_tenths("n", "d").alias("t")).collect()]
    assert got == [half_away(Fraction(1000 * n, d)) for n, d in pairs]


def test_occupancy_and_thresholds_on_edges(spark):
    rows = [(1, 16), (23, 80), (20, 201), (9, 90), (81, 90), (5, 0), (5, -3), (None, 20), (None, 0), (121, 100)]
    df = spark.createDataFrame(rows, "b int, c int")
    out = df.select(X.occupancy_pct("b", "c").alias("p"), X.is_low_unrounded("b", "c").alias("lo"),
                    X.is_high_unrounded("b", "c").alias("hi"), X.alert_type(X.occupancy_pct("b", "c")).alias("a")
                    ).collect()
    assert [r.p for r in out] == [6.3, 28.8, 10.0, 10.0, 90.0, 0.0, 0.0, None, 0.0, 121.0]
    assert [r.lo for r in out] == [True, False, True, False, False, True, True, False, True, False]
    assert [r.hi for r in out] == [False, False, False, False, False, False, False, False, False, True]
    assert [r.a for r in out] == ["QUASI_VIDE", None, None, None, None, "QUASI_VIDE", "QUASI_VIDE", None,
                                  "QUASI_VIDE", "QUASI_PLEINE"]


def test_bikes_to_move_bounds_are_tight(spark):
    """For every capacity, the least bikes reaching 10.0 and the most staying at 90.0 or below."""
    caps = list(range(1, 400))
    df = spark.createDataFrame([(c,) for c in caps], "c long")
    least = F.call_function("div", 199 * F.col("c") + 1999, F.lit(2000).cast("long"))
    most = F.call_function("div", 1801 * F.col("c") + 1999, F.lit(2000).cast("long")) - 1
    for c, lo, hi in ((r.c, r.lo, r.hi) for r in df.select("c", least.alias("lo"), most.alias("hi")).collect()):
        tenths = [half_away(Fraction(1000 * b, c)) for b in range(0, 2 * c + 2)]
        assert lo == min(b for b, t in enumerate(tenths) if t >= 100)
        assert hi == max(b for b, t in enumerate(tenths) if t <= 900)


def test_strip_matches_python(spark):
    # Names padded with assorted Unicode white space, made up for the test.
    names = [" Alpha\t", " Bravo ", "\nCharlie\r\n", "\x1cDelta\x1f", "Echo  Foxtrot", "", "   ",
             "　Golf ", "Hôtel\u0085"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.s for r in df.select(X.strip_text("n").alias("s")).collect()]
    assert got == [n.strip() for n in names]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_epoch_and_hour_truncation(spark, zone):
    import datetime as dt
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    ts = [dt.datetime(2025, 3, 30, 2, 30, 15, 123456), dt.datetime(1999, 12, 31, 23, 59, 59, 999999),
          dt.datetime(2025, 10, 26, 2, 30)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    out = df.select(X.epoch_micros("t").alias("m"), X.truncate_to_hour("t").alias("h"),
                    X.iso_seconds("t").alias("iso"), X.from_epoch_seconds(X.floor_div(X.epoch_micros("t"), 10**6)).alias("back")
                    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for t, r in zip(ts, out):
        assert r.m == (t - epoch) // dt.timedelta(microseconds=1)
        assert r.h == t.replace(minute=0, second=0, microsecond=0)
        assert r.iso == t.strftime("%Y-%m-%dT%H:%M:%S")
        assert r.back == t.replace(microsecond=0)
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_utc_wall_clock_of_an_instant(spark, zone):
    import datetime as dt
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    df = spark.createDataFrame([(1_700_000_123_456_789,), (0,), (86_399_999_999,)], "m long")
    got = [r.t for r in df.select(X.utc_wall_clock(F.timestamp_micros("m")).alias("t")).collect()]
    spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    assert got == [epoch + dt.timedelta(microseconds=m) for m in (1_700_000_123_456_789, 0, 86_399_999_999)]
