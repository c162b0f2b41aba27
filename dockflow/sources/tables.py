"""Warehouse and landing tables, read with explicit schemas.

A ``tables_dir`` holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are fixed here rather than inferred, so a job fails early on a
changed layout instead of computing on a surprise type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_FILES = "path string, landed_at timestamp_ntz, body string"

STATIONS = (
    "station_id bigint, name string, capacity int, lat double, lon double, "
    "commune string, code_insee string, first_seen_at timestamp_ntz, last_updated_at timestamp_ntz"
)

STATION_STATUS = (
    "id bigint, station_id bigint, snapshot_ts timestamp_ntz, num_bikes_available int, "
    "num_docks_available int, mechanical_available int, ebike_available int, "
    "is_installed boolean, is_renting boolean, is_returning boolean, run_id bigint, "
    "ingested_at timestamp_ntz"
)

INGESTION_RUNS = (
    "run_id bigint, source string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "status string, records_received int, records_inserted int, poll_id string"
)

BOT_MESSAGES = "message_id bigint, chat_id bigint, sent_at timestamp_ntz, text string"

SCHEMAS = {
    "feed_files": FEED_FILES,
    "stations": STATIONS,
    "station_status": STATION_STATUS,
    "ingestion_runs": INGESTION_RUNS,
    "bot_messages": BOT_MESSAGES,
}

STATUS_COLUMNS = [
    "id", "station_id", "snapshot_ts", "num_bikes_available", "num_docks_available",
    "mechanical_available", "ebike_available", "is_installed", "is_renting", "is_returning",
    "run_id", "ingested_at",
]

STATION_ATTRIBUTES = ["name", "capacity", "lat", "lon", "commune", "code_insee"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def station_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_status")


def ingestion_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingestion_runs")


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def bot_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bot_messages")
