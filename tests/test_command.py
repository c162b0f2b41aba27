"""Settings of the command line become a job's parameters."""

import datetime as dt

import pytest

from dockflow.__main__ import job_names, parameters
from dockflow.plans import jobs


def test_settings_take_the_types_that_jobs_declare():
    assert parameters(jobs.station_rebalancing_plan, ["max_distance_m=500"]) == {"max_distance_m": 500}
    assert parameters(jobs.refresh_indicators, ["warehouse_root=/w=1", "load_ts=2025-09-01T08:00:00"]) == {
        "warehouse_root": "/w=1", "load_ts": dt.datetime(2025, 9, 1, 8)}
    assert parameters(jobs.station_lookup, ["q=2024"]) == {"q": "2024"}


def test_unknown_settings_are_refused():
    with pytest.raises(SystemExit):
        parameters(jobs.refresh_indicators, ["root=/w"])
    assert {"refresh_indicators", "station_rebalancing_plan"} <= set(job_names())
