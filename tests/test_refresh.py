"""A lasting warehouse: later runs load only what is new, and stored summaries equal a full computation."""

import datetime as dt

import pytest
from conftest import assert_same, duck, rows

from dockflow.operators import kpis
from dockflow.operators.ingest import FeedRecords
from dockflow.plans import jobs, views
from dockflow.sources import tables as T


@pytest.mark.parametrize("view", ["v_station_occupancy", "v_critical_stations", "v_hourly_trend", "v_critical_duration",
                                  "v_bike_type_ratio", "v_global_summary"])
def test_views_match_sql(spark, sf001, view):
    sql = {"v_station_occupancy": kpis.STATION_OCCUPANCY_SQL, "v_critical_stations": kpis.CRITICAL_STATIONS_SQL,
           "v_hourly_trend": kpis.HOURLY_TREND_SQL, "v_critical_duration": kpis.CRITICAL_DURATION_SQL,
           "v_bike_type_ratio": kpis.BIKE_TYPE_RATIO_SQL, "v_global_summary": kpis.GLOBAL_SUMMARY_SQL}[view]
    views.register_tables_dir(spark, sf001)
    assert_same(spark.sql(f"SELECT * FROM {view}"), duck(sf001, sql))


def test_dashboard_datasets_match_the_indicators(spark, sf001, tmp_path):
    root = str(tmp_path / "dashboard")
    index = {r.card: r for r in jobs.dashboard_datasets(spark, sf001, root).collect()}
    assert list(index) == views.DASHBOARD_CARDS
    written = {card: spark.read.parquet(r.path) for card, r in index.items()}
    assert all(written[card].count() == r.n_rows for card, r in index.items())
    status, stations = T.station_status(spark, sf001), T.stations(spark, sf001)
    for card, view in (("headline_numbers", kpis.global_summary), ("hourly_curve", kpis.hourly_trend),
                       ("bike_types", kpis.bike_type_ratio), ("critical_histogram", kpis.critical_duration),
                       ("critical_table", kpis.critical_stations), ("station_map", kpis.station_occupancy)):
        expected = view(status, stations).select(*written[card].columns)
        assert rows(written[card].toPandas()) == rows(expected.toPandas()), card
