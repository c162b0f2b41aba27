"""Queries checked against brute force: the alert replay, the exact network mean, approximations."""

import math
from fractions import Fraction

import duckdb
import pandas as pd
import pytest
from conftest import assert_same, data_dir, duck

from dockflow.plans import jobs

# Every five-minute tick, the top ten computed from scratch over the rows up to that tick.
ALERT_REPLAY_BRUTE_FORCE = """
WITH b AS (SELECT min(snapshot_ts) AS lo, max(snapshot_ts) AS hi FROM station_status),
ticks AS (
  SELECT unnest(generate_series(
    time_bucket(INTERVAL 5 MINUTE, lo) + CASE WHEN time_bucket(INTERVAL 5 MINUTE, lo) = lo THEN INTERVAL 0 MINUTE ELSE INTERVAL 5 MINUTE END,
    time_bucket(INTERVAL 5 MINUTE, hi), INTERVAL 5 MINUTE)) AS tick FROM b),
pairs AS (
  SELECT t.tick, h.station_id, h.num_bikes_available,
         row_number() OVER (PARTITION BY t.tick, h.station_id ORDER BY h.snapshot_ts DESC, h.id DESC) AS r
  FROM ticks t JOIN station_status h ON h.snapshot_ts <= t.tick),
occ AS (
  SELECT p.tick, p.station_id,
         CASE WHEN s.capacity > 0 THEN (sign(p.num_bikes_available) * ((2000 * abs(p.num_bikes_available::BIGINT) + s.capacity) // (2 * s.capacity)))::DOUBLE / 10.0 ELSE 0.0 END AS pct
  FROM pairs p JOIN stations s USING (station_id) WHERE p.r = 1),
crit AS (
  SELECT tick, station_id, pct, CASE WHEN pct < 10 THEN 'QUASI_VIDE' ELSE 'QUASI_PLEINE' END AS alert_type,
         row_number() OVER (PARTITION BY tick ORDER BY pct, station_id) AS rank
  FROM occ WHERE pct < 10 OR pct > 90)
SELECT tick, rank::INT AS rank, station_id, pct AS occupancy_pct, alert_type FROM crit WHERE rank <= 10
"""


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alert_replay_matches_brute_force(spark, name):
    tables = data_dir(name)
    assert_same(jobs.alert_replay(spark, tables), duck(tables, ALERT_REPLAY_BRUTE_FORCE))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_network_hourly_trend_exact(spark, name):
    tables = data_dir(name)
    got = {(r.day_of_week, r.hour_of_day): r for r in jobs.network_hourly_trend(spark, tables).collect()}
    rows = duck(tables, """
        SELECT dayofweek(h.snapshot_ts)::INT AS dow, hour(h.snapshot_ts)::INT AS hod, h.station_id,
               h.num_bikes_available AS b, s.capacity AS c
        FROM station_status h JOIN stations s USING (station_id)""")
    groups = {}
    for dow, hod, sid, b, c in rows.astype(object).itertuples(index=False):
        g = groups.setdefault((dow, hod), {"sum": Fraction(0), "n": 0, "rows": 0, "st": set()})
        g["rows"] += 1
        g["st"].add(sid)
        if not pd.isna(c) and c > 0:
            if pd.isna(b):
                continue
            g["sum"] += Fraction(int(b) * 100, int(c))
        g["n"] += 1
    assert got.keys() == groups.keys()
    for k, g in groups.items():
        want = None
        if g["n"]:
            t = g["sum"] * 10 / g["n"]
            want = (1 if t >= 0 else -1) * math.floor(abs(t) + Fraction(1, 2)) / 10.0
        assert got[k].avg_occupancy_pct == want, k
        assert got[k].nb_snapshots == g["rows"] and got[k].nb_stations == len(g["st"])


def test_approx_quantiles_within_rank_bound(spark):
    tables = data_dir("sf0.01")
    got = {r.station_id: r for r in jobs.approx_occupancy_quantiles(spark, tables).collect()}
    vals = duck(tables, """
        SELECT h.station_id, CASE WHEN s.capacity > 0 THEN h.num_bikes_available * 100.0 / s.capacity ELSE 0.0 END AS v
        FROM station_status h JOIN stations s USING (station_id)""").dropna()
    for sid, grp in vals.groupby("station_id"):
        v = sorted(grp["v"])
        n = len(v)
        r = got[sid]
        assert r.n_values == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            lo, hi = v[max(0, target - 1 - slack)], v[min(n - 1, target - 1 + slack)]
            assert lo - 1e-9 <= value <= hi + 1e-9, (sid, q)


def test_approx_distinct_within_five_percent(spark):
    tables = data_dir("sf0.1")
    got = {r.day: r for r in jobs.approx_distinct_stations_daily(spark, tables).collect()}
    exact = duckdb.sql(f"""SELECT snapshot_ts::DATE AS d, count(*) AS n, count(DISTINCT station_id) AS s
                           FROM '{tables}/station_status.parquet' GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for d, n, s in exact:
        assert got[d].n_rows == n
        assert math.floor(s * 0.95) <= got[d].approx_stations <= math.ceil(s * 1.05)
