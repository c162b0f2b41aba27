"""Truck moves against a plain greedy search over all pairs, and opening stocks against SQL."""

import datetime as dt
import math
import random

import pytest
from conftest import assert_same, duck

from dockflow.operators import analytics, rebalancing
from dockflow.plans import jobs
from dockflow.sources import tables as T

AT = dt.datetime(2024, 1, 7, 8)


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(1, h))) + 0.5)


def plain_search(spark, status, stations, most):
    place = {r.station_id: r for r in stations.collect()}
    need = {r.station_id: r for r in analytics.bikes_to_move(status, stations).collect() if r.bikes_delta is not None}
    left = {i: abs(r.bikes_delta) for i, r in need.items()}
    known = [i for i in need if all(x is not None and math.isfinite(x) for x in (place[i].lat, place[i].lon))]
    pairs = sorted((d, a, b) for a in known if need[a].alert_type == "QUASI_PLEINE"
                   for b in known if need[b].alert_type == "QUASI_VIDE"
                   if (d := metres(place[a][3:5], place[b][3:5])) <= most)
    out = []
    for d, a, b in pairs:
        n = min(left[a], left[b])
        left[a], left[b] = left[a] - n, left[b] - n
        if n:
            out.append((a, b, place[a].name, place[b].name, d, n))
    return sorted(out)


@pytest.fixture(scope="module")
def network(spark):
    """A made-up network: a dense town, ties, the poles, the date line and stations without a place."""
    rng, places = random.Random(4), []
    places += [(47.2 + rng.randrange(40) / 2000, -1.5 + rng.randrange(40) / 2000) for _ in range(150)]
    places += [(0.0, 180.0), (0.0, -179.999), (89.9999, 0.0), (89.9999, 180.0), (None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0)]
    stations = [(i, f"s{i}", 0 if i == 7 else 20, *p, "", "", AT, AT) for i, p in enumerate(places)]
    status = [(i, i, AT, 0 if i % 2 else 20 + i % 3, 0, 0, 0, True, True, True, 1, AT) for i in range(len(places))]
    return spark.createDataFrame(status, T.STATION_STATUS), spark.createDataFrame(stations, T.STATIONS)


@pytest.mark.parametrize("most, in_task", [(0, 10), (300, 20), (1000, 0), (1000, 10 ** 6), (30_000_000, 10 ** 6)])
def test_moves_equal_a_plain_search(spark, network, tmp_path, most, in_task):
    def keep(df):
        path = str(tmp_path / str(random.random()))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    found = rebalancing.station_rebalancing_plan(*network, keep=keep, max_distance_m=most, pairs_in_task=in_task)
    expected = plain_search(spark, *network, most)
    assert sorted(map(tuple, found.collect())) == expected
    assert expected or not most


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_moves_over_the_tables(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    expected = plain_search(spark, T.station_status(spark, tables_dir), T.stations(spark, tables_dir), 1000)
    assert sorted(map(tuple, jobs.station_rebalancing_plan(spark, tables_dir).collect())) == expected


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_stock_targets_match_sql(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    assert_same(jobs.station_stock_targets(spark, tables_dir), duck(tables_dir, rebalancing.STATION_STOCK_TARGETS_SQL))
