"""The learned models on small histories made up for the tests, and on held-out data."""

import datetime as dt
import math
import random

import pytest

from dockflow.functions import sequences as Seq
from dockflow.sources import tables as T

START = dt.datetime(2024, 3, 4)
STATUS = "id bigint, station_id bigint, snapshot_ts timestamp_ntz, num_bikes_available int"
STATIONS = "station_id bigint, capacity int"


def history(spark, rows):
    """``rows``: (station, minutes since the start, bikes); every station has 100 docks."""
    status = spark.createDataFrame([(i, s, START + dt.timedelta(minutes=m), b) for i, (s, m, b) in enumerate(rows)], STATUS)
    return status, spark.createDataFrame([(s, 100) for s in sorted({r[0] for r in rows})], STATIONS)


@pytest.fixture(scope="module")
def five_minutes(spark):
    """Four days polled every five minutes: a daily wave between 5 and 95 bikes, shifted per station."""
    return history(spark, [(s, m, round(50 + 45 * math.sin(2 * math.pi * (m / 1440 + s / 3))))
                           for s in range(3) for m in range(0, 4 * 1440, 5)])


def test_first_row_after_a_delay_equals_a_plain_search(spark):
    rng = random.Random(5)
    seen = {(rng.randrange(4), rng.randrange(0, 6000, 20)) for _ in range(300)}
    rows = [(k, START + dt.timedelta(minutes=m), m, rng.random() < 0.3) for k, m in sorted(seen)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, m int, flag boolean")
    for delay, among in ((60, None), (1500, None), (20, "flag")):
        got = {(r.k, r.m): r.next_m for r in Seq.with_first_after(df, "k", "t", ["m"], f"{delay} MINUTES", among).collect()}
        assert got == {(k, m): min((x for j, _, x, f in rows if j == k and x >= m + delay and (f or not among)), default=None)
                       for k, _, m, _ in rows}
