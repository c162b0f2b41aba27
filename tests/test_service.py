"""Lost trips, coverage within walking distance and the daily trend of communes."""

import datetime as dt
import math
from fractions import Fraction

import pandas as pd
import pytest
from conftest import assert_same, data_dir, duck

from dockflow.operators import service
from dockflow.plans import jobs
from dockflow.sources import tables as T


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_lost_trips_match_sql(spark, name):
    found = jobs.lost_trip_estimates(spark, data_dir(name)).toPandas().sort_values("station_id")
    expected = duck(data_dir(name), service.LOST_TRIP_ESTIMATES_SQL).sort_values("station_id")
    pd.testing.assert_frame_equal(found.reset_index(drop=True), expected.reset_index(drop=True), check_dtype=False, rtol=1e-9)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_coverage_matches_sql(spark, name):
    assert_same(jobs.walking_distance_coverage(spark, data_dir(name)), duck(data_dir(name), service.WALKING_DISTANCE_COVERAGE_SQL))


def history(spark, reports):
    """(station, minute, bikes, docks) reports of one made-up morning."""
    start = dt.datetime(2024, 1, 7, 8)
    return spark.createDataFrame([(k, s, start + dt.timedelta(minutes=m), b, d, 0, 0, True, True, True, 1, start)
                                  for k, (s, m, b, d) in enumerate(reports)], T.STATION_STATUS)


def test_lost_trips_by_hand(spark):
    status = history(spark, [
        (1, 0, 6, 4), (1, 10, 0, 10), (1, 30, 0, 10), (1, 60, 0, 10), (1, 70, 3, None),  # 6 trips in 10 minutes, then 50 empty ones
        (1, 300, 9, 0),  # after a gap
        (2, 0, 0, 0), (2, 10, 0, 0),  # never open
        (3, 0, 1, 1)])  # one report, no interval
    found = {r.station_id: r[1:] for r in service.lost_trip_estimates(status).collect()}
    assert found == {1: (3600.0, 0.0, pytest.approx(36.0), 0.0), 2: (600.0, 600.0, 0.0, 0.0)}
    assert service.lost_trip_estimates(status.limit(0)).count() == 0


def test_coverage_by_hand(spark):
    at = dt.datetime(2024, 1, 7, 8)
    places = {1: (47.0, 1.0), 2: (47.001, 1.0), 3: (47.1, 1.0), 4: (None, 1.0), 5: (47.002, 1.0)}  # 1, 2 and 5 are close; 5 never reports
    stations = spark.createDataFrame([(k, "", 10, *p, "", "", at, at) for k, p in places.items()], T.STATIONS)
    status = history(spark, [(1, 0, 0, 5), (2, 0, 1, 0), (1, 5, 0, 5), (2, 6, 3, 3), (1, 7, 0, None), (2, 7, None, 0), (3, 0, 0, 0), (4, 0, 0, 0)])
    found = sorted(map(tuple, service.walking_distance_coverage(status, stations).collect()))
    assert found == [(1, 3, 3, 2, 1, 1), (2, 3, 1, 1, 2, 1), (3, 1, 1, 1, 1, 1)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_daily_trend_of_communes_is_exact(spark, name):
    rows = duck(data_dir(name), """
        SELECT s.commune, h.snapshot_ts::DATE AS day, h.num_bikes_available AS bikes, s.capacity, count(*) AS n
        FROM station_status h JOIN stations s USING (station_id) GROUP BY ALL""")
    groups = {}
    for commune, day, bikes, capacity, n in rows.astype(object).itertuples(index=False):
        sums = groups.setdefault((None if pd.isna(commune) else commune, day.date()), [Fraction(0), 0, 0, 0, 0])
        pct = Fraction(0) if pd.isna(capacity) or capacity <= 0 else None if pd.isna(bikes) else Fraction(100 * int(bikes), int(capacity))
        if pct is not None:
            for k, value in enumerate((pct * n, n, n * (pct < 10), n * (pct > 90))):
                sums[k] += value
        sums[4] += n
    expected = {key: (math.floor(total * 10 / count + Fraction(1, 2)) / 10 if count else None, *counts)
                for key, (total, count, *counts) in groups.items()}
    assert {(r.commune, r.day): tuple(r[2:]) for r in jobs.commune_daily_trend(spark, data_dir(name)).collect()} == expected
