"""Named SQL views over the warehouse, and the dashboard datasets.

``register_views`` exposes the three tables and the six indicator views to
ad-hoc Spark SQL under their usual names, so analysts and the BI tool can
query them directly; the views are the same DataFrame functions the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import kpis
from dockflow.plans.warehouse import Warehouse
from dockflow.sources import tables as T

VIEW_NAMES = ["v_station_occupancy", "v_critical_stations", "v_hourly_trend", "v_critical_duration",
              "v_bike_type_ratio", "v_global_summary"]


def register_views(spark: SparkSession, stations: DataFrame, status: DataFrame, runs: DataFrame,
                   current: DataFrame | None = None, sums: DataFrame | None = None) -> list[str]:
    """Register the tables and the six indicator views as temporary views; returns their names.

    Where the newest row of every station (``current``) or the hourly trend's partial
    ``sums`` are known, the views that they suffice for don't read the history.
    """
    now = status if current is None else current
    stations.createOrReplaceTempView("stations")
    status.createOrReplaceTempView("station_status")
    runs.createOrReplaceTempView("ingestion_runs")
    views = {
        "v_station_occupancy": kpis.station_occupancy(now, stations),
        "v_critical_stations": kpis.critical_stations(now, stations),
        "v_hourly_trend": kpis.hourly_trend(status, stations) if sums is None else kpis.trend_from_sums(sums, stations),
        "v_critical_duration": kpis.critical_duration(status, stations),
        "v_bike_type_ratio": kpis.bike_type_ratio(now, stations),
        "v_global_summary": kpis.global_summary(now, stations),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return ["stations", "station_status", "ingestion_runs", *views]


def register_tables_dir(spark: SparkSession, tables_dir: str) -> list[str]:
    return register_views(spark, T.stations(spark, tables_dir), T.station_status(spark, tables_dir),
                          T.ingestion_runs(spark, tables_dir))


def register_warehouse(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Register the warehouse's tables as they now stand, and the views over them."""
    return register_views(spark, warehouse.stations(), warehouse.status(), warehouse.runs(),
                          warehouse.current_status(), warehouse.trend_sums())


def view_catalog(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per registered view: its name, row count and columns, read back through SQL."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM {n}")
             .withColumn("columns", F.lit(", ".join(spark.table(n).columns))) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DASHBOARD_CARDS = ["headline_numbers", "critical_table", "hourly_curve", "bike_types", "critical_histogram",
                   "station_map"]


def dashboard_datasets(status: DataFrame, stations: DataFrame) -> dict[str, DataFrame]:
    """The six datasets behind the dashboard cards."""
    return {
        "headline_numbers": kpis.global_summary(status, stations),
        "critical_table": kpis.critical_stations(status, stations).select(
            "station_id", "name", "commune", "occupancy_pct", "alert_type", "num_bikes_available", "capacity",
            "snapshot_ts"),
        "hourly_curve": kpis.hourly_trend(status, stations),
        "bike_types": kpis.bike_type_ratio(status, stations),
        "critical_histogram": kpis.critical_duration(status, stations),
        "station_map": kpis.station_occupancy(status, stations).select(
            "station_id", "name", "lat", "lon", "occupancy_pct", "num_bikes_available", "capacity"),
    }


def write_dashboard(datasets: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each card's dataset under ``root/<card>``; return an index of the cards."""
    spark = next(iter(datasets.values())).sparkSession
    for card, df in datasets.items():
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{card}")
    parts = [spark.read.parquet(f"{root.rstrip('/')}/{card}").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(card).alias("card"), "n_rows", F.lit(f"{root.rstrip('/')}/{card}").alias("path"))
             for card in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
