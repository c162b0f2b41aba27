"""Runnable jobs: each reads the tables under ``tables_dir`` and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Parameters that
a report needs (a time, a search text, a threshold) are keyword arguments
with defaults that derive from the data where that is meaningful.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import expressions as X
from dockflow.operators import (analytics, bot, incremental, ingest, kpis, models, quality, rebalancing,
                                reconciliation, reports, service)
from dockflow.operators import warehouse as W
from dockflow.plans import state, views
from dockflow.plans.warehouse import Warehouse
from dockflow.session import apply_recommended_conf, scratch_dir
from dockflow.sources import tables as T
from dockflow.sources import zones


def _hist(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.station_status(spark, tables_dir), T.stations(spark, tables_dir)


# Indicator views

def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.latest_status(T.station_status(spark, tables_dir))


def status_with_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.status_with_station(*_hist(spark, tables_dir))


def station_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.station_occupancy(*_hist(spark, tables_dir))


def critical_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.critical_stations(*_hist(spark, tables_dir))


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_trend(*_hist(spark, tables_dir))


def critical_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.critical_duration(*_hist(spark, tables_dir))


def bike_type_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.bike_type_ratio(*_hist(spark, tables_dir))


def global_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.global_summary(*_hist(spark, tables_dir))


# Alerts and replies

def critical_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.critical_top10(*_hist(spark, tables_dir), k=k)


def alertable_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.alertable_stations(*_hist(spark, tables_dir), k=k)


def alert_messages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.alert_messages(*_hist(spark, tables_dir), k=k)


def top_critical_reply(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_critical_reply(*_hist(spark, tables_dir), k=k)


def kpi_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_reply(*_hist(spark, tables_dir))


# Default search text for the lookup job: a common word in station names.
DEFAULT_LOOKUP_TEXT = "gare"


def station_lookup(spark: SparkSession, tables_dir: str, q: str = DEFAULT_LOOKUP_TEXT) -> DataFrame:
    return reports.station_lookup(*_hist(spark, tables_dir), q=q)


def morning_of_latest_day(status: DataFrame, hour: int = 8) -> dt.datetime | None:
    """``hour``:00 on the calendar day of the newest snapshot."""
    latest = status.agg(F.max("snapshot_ts").alias("t")).first()["t"]
    if latest is None:
        return None
    return dt.datetime(latest.year, latest.month, latest.day, hour)


def daily_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    status, stations = _hist(spark, tables_dir)
    when = as_of or morning_of_latest_day(status) or dt.datetime(1970, 1, 1)
    return reports.daily_report(status, stations, when)


DAILY_REPORT_SQL = reports.daily_report_sql(
    "(SELECT date_trunc('day', max(snapshot_ts)) + INTERVAL 8 HOUR FROM station_status)")


def daily_report_backfill(spark: SparkSession, tables_dir: str, hour: int = 8) -> DataFrame:
    return reports.daily_report_backfill(*_hist(spark, tables_dir), hour=hour)


def alert_replay(spark: SparkSession, tables_dir: str, every_minutes: int = 5) -> DataFrame:
    return reports.alert_replay(*_hist(spark, tables_dir), every_minutes=every_minutes)


# History analytics

def most_critical_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.most_critical_stations(*_hist(spark, tables_dir), k=k)


def bikes_to_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.bikes_to_move(*_hist(spark, tables_dir))


def stale_stations(spark: SparkSession, tables_dir: str, max_age_minutes: int = 120) -> DataFrame:
    return analytics.stale_stations(*_hist(spark, tables_dir), max_age_minutes=max_age_minutes)


def critical_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.critical_episodes(*_hist(spark, tables_dir))


def station_flow_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.station_flow_estimates(T.station_status(spark, tables_dir))


def commune_occupancy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.commune_occupancy_summary(*_hist(spark, tables_dir))


def network_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.network_timeline(T.station_status(spark, tables_dir))


def station_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.station_daily_stats(*_hist(spark, tables_dir))


def ebike_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ebike_share_trend(T.station_status(spark, tables_dir))


def network_hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.network_hourly_trend(*_hist(spark, tables_dir))


def commune_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.commune_daily_trend(*_hist(spark, tables_dir))


def critical_hotspots_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.critical_hotspots_by_hour(*_hist(spark, tables_dir))


def station_service_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.station_service_rate(T.station_status(spark, tables_dir))


def approx_occupancy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_occupancy_quantiles(*_hist(spark, tables_dir))


def approx_distinct_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_stations_daily(T.station_status(spark, tables_dir))


# Data quality

def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constraint_violations(T.stations(spark, tables_dir), T.station_status(spark, tables_dir))


def orphan_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_statuses(T.station_status(spark, tables_dir), T.stations(spark, tables_dir),
                                   T.ingestion_runs(spark, tables_dir))


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_snapshots(T.station_status(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_reconciliation(T.station_status(spark, tables_dir), T.ingestion_runs(spark, tables_dir))


def late_loads(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    return quality.late_loads(T.station_status(spark, tables_dir), max_lag_seconds=max_lag_seconds)


def history_gaps(spark: SparkSession, tables_dir: str, max_gap_seconds: int = 600) -> DataFrame:
    return quality.history_gaps(T.station_status(spark, tables_dir), max_gap_seconds=max_gap_seconds)


def count_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_inconsistencies(*_hist(spark, tables_dir))


def verify_loaded_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each load's history rows agree with the feed documents they came from."""
    return reconciliation.verify_loaded_polls(_feed_records(spark, tables_dir), T.station_status(spark, tables_dir),
                                              T.ingestion_runs(spark, tables_dir))


def repair_repeated_loads(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the history with one load of each snapshot, and the surplus rows beside it; return the former."""
    root = out_root or scratch_dir(spark, "repaired-history")
    marked = reconciliation.repeated_loads_marked(T.station_status(spark, tables_dir))
    marked.withColumn("snapshot_date", F.to_date("snapshot_ts")).write.partitionBy("surplus", "snapshot_date").parquet(root)
    written = spark.read.schema(f"{T.STATION_STATUS}, surplus boolean, snapshot_date date").parquet(root)
    return written.where(~F.col("surplus")).select(*T.STATUS_COLUMNS)


# Rebalancing

def station_rebalancing_plan(spark: SparkSession, tables_dir: str,
                             max_distance_m: int = rebalancing.MAX_DISTANCE_M) -> DataFrame:
    """Truck moves from nearly full stations to nearly empty ones nearby."""
    def keep(df: DataFrame) -> DataFrame:
        folder = scratch_dir(spark, "moves")
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    return rebalancing.station_rebalancing_plan(*_hist(spark, tables_dir), keep=keep, max_distance_m=max_distance_m)


def station_stock_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebalancing.station_stock_targets(*_hist(spark, tables_dir))


# Where service fails

def lost_trip_estimates(spark: SparkSession, tables_dir: str, max_gap_seconds: int = service.MAX_GAP_SECONDS) -> DataFrame:
    """Trips each station lost while it was empty or full."""
    return service.lost_trip_estimates(T.station_status(spark, tables_dir), max_gap_seconds)


def walking_distance_coverage(spark: SparkSession, tables_dir: str,
                              max_distance_m: int = service.WALKING_DISTANCE_M) -> DataFrame:
    """How often riders found no bike or no free dock at a station, and none nearby either."""
    return service.walking_distance_coverage(*_hist(spark, tables_dir), max_distance_m)


# Landed feeds and zones

def _feed_records(spark: SparkSession, tables_dir: str) -> ingest.FeedRecords:
    apply_recommended_conf(spark)
    return ingest.FeedRecords.from_files(T.feed_files(spark, tables_dir))


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.landed_file_audit(T.feed_files(spark, tables_dir))


def write_raw_zone(spark: SparkSession, tables_dir: str, zones_root: str | None = None) -> DataFrame:
    apply_recommended_conf(spark)
    return zones.write_raw_zone(T.feed_files(spark, tables_dir), zones_root or scratch_dir(spark, "zones"))


def validate_feed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_records(spark, tables_dir).reasons()


def _zone(spark: SparkSession, tables_dir: str, zones_root: str | None, name: str) -> DataFrame:
    """Write all zones from the landed documents and read one of them."""
    records = _feed_records(spark, tables_dir)
    root = zones_root or scratch_dir(spark, "zones")
    zones.write_raw_zone(T.feed_files(spark, tables_dir), root)
    zones.write_zones(records, root)
    like = {"curated": records.curated, "staging_stations": records.staging_stations,
            "staging_statuses": records.staging_statuses}[name]()
    return zones.zone(spark, root, name, like.schema)


def ingest_feed_documents(spark: SparkSession, tables_dir: str, zones_root: str | None = None) -> DataFrame:
    """Raw, staging, curated and quarantine zones written; the curated zone returned."""
    return _zone(spark, tables_dir, zones_root, "curated")


def staging_stations(spark: SparkSession, tables_dir: str, zones_root: str | None = None) -> DataFrame:
    return _zone(spark, tables_dir, zones_root, "staging_stations")


def staging_statuses(spark: SparkSession, tables_dir: str, zones_root: str | None = None) -> DataFrame:
    return _zone(spark, tables_dir, zones_root, "staging_statuses")


def poll_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return ingest.poll_coverage(T.feed_files(spark, tables_dir))


def station_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return ingest.station_attribute_changes(T.feed_files(spark, tables_dir))


def unloaded_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return ingest.unloaded_polls(T.feed_files(spark, tables_dir), T.ingestion_runs(spark, tables_dir))


def latest_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return ingest.latest_curated(T.feed_files(spark, tables_dir))


def export_curated_json(spark: SparkSession, tables_dir: str, zones_root: str | None = None) -> DataFrame:
    records = _feed_records(spark, tables_dir)
    return zones.write_curated_json(records, zones_root or scratch_dir(spark, "zones"))


# Loads

def latest_landing(files: DataFrame) -> dt.datetime:
    """Default load time: the newest landing time, so a rerun over the same files is identical."""
    latest = files.agg(F.max("landed_at").alias("t")).first()["t"]
    return latest or dt.datetime(1970, 1, 1)


def load_polls(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
               load_ts: dt.datetime | None = None, source: str = W.DEFAULT_SOURCE):
    """Load every accepted, unloaded landed poll on top of the tables in ``tables_dir``."""
    wh = Warehouse(spark, warehouse_root or scratch_dir(spark, "warehouse"), base_dir=tables_dir)
    return _load_into(wh, tables_dir, load_ts, source)


def _load_into(wh: Warehouse, tables_dir: str, load_ts: dt.datetime | None, source: str = W.DEFAULT_SOURCE) -> W.LoadPlan:
    records = _feed_records(wh.spark, tables_dir)
    return wh.load(records, load_ts or latest_landing(T.feed_files(wh.spark, tables_dir)), source)


def refresh_indicators(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                       load_ts: dt.datetime | None = None) -> DataFrame:
    """One polling cycle: load what waits, then read every station's occupancy from the warehouse.

    The six indicator views read the warehouse from then on. Under a lasting
    ``warehouse_root``, a later run loads only what is new, and reads the stored state of
    each station instead of the history.
    """
    wh = Warehouse(spark, warehouse_root or scratch_dir(spark, "warehouse"), base_dir=tables_dir)
    _load_into(wh, tables_dir, load_ts)
    views.register_warehouse(spark, wh)
    return spark.table("v_station_occupancy")


def load_unloaded_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_polls(spark, tables_dir).history


def upsert_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_polls(spark, tables_dir).stations


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_polls(spark, tables_dir).ledger


# Incremental state

def midpoint_of_ingestion(status: DataFrame) -> dt.datetime:
    """Default cutoff: halfway through the ingestion period of the history."""
    r = status.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if r["lo"] is None:
        return dt.datetime(1970, 1, 1)
    return r["lo"] + (r["hi"] - r["lo"]) / 2


def latest_status_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None,
                        state_root: str | None = None) -> DataFrame:
    """The current-status table, kept under ``state_root`` and brought up to date from new rows alone.

    A first run stores the state of the rows ingested before ``cutoff``, then merges the others into it.
    """
    status = T.station_status(spark, tables_dir)
    table = state.current_status(spark, state_root or scratch_dir(spark, "latest-status"))
    return table.follow(status, X.ntz(cutoff or midpoint_of_ingestion(status))).select(
        "station_id", *[c for c in T.STATUS_COLUMNS if c != "station_id"])


def hourly_trend_incremental(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None,
                             state_root: str | None = None) -> DataFrame:
    """The hourly trend from partial sums, kept under ``state_root`` and brought up to date from new rows alone.

    A first run stores the sums of the rows ingested before ``cutoff``, then adds the others to them.
    """
    status, stations = _hist(spark, tables_dir)
    sums = state.trend_sums(spark, state_root or scratch_dir(spark, "trend-state"))
    return incremental.trend_from_state(sums.follow(status, X.ntz(cutoff or midpoint_of_ingestion(status))), stations)


# Chat bot

def parse_bot_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot.parse_bot_commands(T.bot_messages(spark, tables_dir))


def answer_bot_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot.answer_bot_commands(T.bot_messages(spark, tables_dir), *_hist(spark, tables_dir))


# Models

def occupancy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.occupancy_forecast(*_hist(spark, tables_dir))


def critical_risk_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.critical_risk_classifier(*_hist(spark, tables_dir))


def station_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.station_usage_clusters(*_hist(spark, tables_dir))


# SQL views and dashboard

def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the tables and indicator views; return the catalogue of what was registered."""
    return views.view_catalog(spark, views.register_tables_dir(spark, tables_dir))


def dashboard_datasets(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the six dashboard datasets; return an index (card, rows, path)."""
    data = views.dashboard_datasets(*_hist(spark, tables_dir))
    return views.write_dashboard(data, out_root or scratch_dir(spark, "dashboard"))


def forecast_backtest(spark: SparkSession, tables_dir: str, split_fraction: float = 0.75) -> DataFrame:
    """Held-out accuracy of the occupancy forecast against simple baselines, as one row."""
    result = models.forecast_backtest(*_hist(spark, tables_dir), split_fraction=split_fraction)
    return spark.createDataFrame(
        [(result["model_rmse"], result["persistence_rmse"], result["profile_rmse"], int(result["test_pairs"] or 0))],
        "model_rmse double, persistence_rmse double, profile_rmse double, test_pairs bigint")
