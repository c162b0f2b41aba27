"""Plan shapes and invariances: no Python or cartesian products in the indicator plans,
pruned scans, partial aggregation before shuffles, and results independent of the session
time zone and of the number of shuffle partitions."""

import contextlib
import io

import pytest
from conftest import data_dir, rows

from dockflow.plans import jobs

JVM_ONLY = ["latest_status", "station_occupancy", "critical_top10", "alert_messages", "hourly_trend",
            "critical_duration", "bike_type_ratio", "global_summary", "daily_report_backfill",
            "critical_episodes", "station_flow_estimates", "commune_occupancy_summary", "network_timeline",
            "station_daily_stats", "ebike_share_trend", "critical_hotspots_by_hour", "duplicate_snapshots",
            "count_inconsistencies", "orphan_statuses"]


def plan_text(df, mode: str = "extended") -> str:
    """The plan as printed by explain()."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_plan_has_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_latest_status_scan_is_pruned_and_pre_aggregated(spark):
    df = jobs.station_occupancy(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "ReadSchema: struct<id:bigint,station_id:bigint,snapshot_ts:timestamp_ntz,num_bikes_available:int" in text
    assert "ingested_at" not in text.split("station_status.parquet")[1].split("\n")[0]
    assert "partial_max" in text


@pytest.mark.parametrize("zone", ["Europe/Paris", "Asia/Kolkata"])
@pytest.mark.parametrize("name", ["hourly_trend", "daily_report_backfill", "alert_replay", "critical_episodes",
                                  "station_flow_estimates", "late_loads", "history_gaps", "station_daily_stats",
                                  "export_curated_json", "landed_file_audit"])
def test_results_ignore_session_time_zone_and_partitions(spark, name, zone):
    tables = data_dir("sf0.01")
    base = rows(getattr(jobs, name)(spark, tables).toPandas())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = rows(getattr(jobs, name)(spark, tables).toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert base == other
