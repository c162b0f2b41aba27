"""Data-quality checks on the warehouse tables.

The warehouse is plain Parquet with no enforced keys or constraints, so these
checks report what a database would have refused: broken keys, missing
parents, repeated snapshots, ledgers that disagree with the history, late
loads, polling gaps and counts that contradict each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import expressions as X

# Warehouse column limits, in Unicode code points.
NAME_MAX = 512
COMMUNE_MAX = 255
CODE_INSEE_MAX = 10


def _rules(df: DataFrame, table: str, key: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                     F.explode(hits).alias("rule"))


def _duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per row whose key is shared; a key repeated very often stays spread over tasks."""
    shared = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(key)
    return df.select(key).join(shared, key, "left_semi").select(
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"), F.lit("duplicate_key").alias("rule"))


def constraint_violations(stations: DataFrame, status: DataFrame) -> DataFrame:
    """Rows breaking key, not-null or length rules of the warehouse schema."""
    st_rules = [
        ("zero_key", F.col("station_id") == 0),
        ("name_too_long", X.code_points("name") > NAME_MAX),
        ("commune_too_long", X.code_points("commune") > COMMUNE_MAX),
        ("code_insee_too_long", X.code_points("code_insee") > CODE_INSEE_MAX),
        ("null_first_seen_at", F.col("first_seen_at").isNull()),
        ("null_last_updated_at", F.col("last_updated_at").isNull()),
    ]
    ss_rules = [
        ("zero_station_id", F.col("station_id") == 0),
        ("null_station_id", F.col("station_id").isNull()),
        ("null_snapshot_ts", F.col("snapshot_ts").isNull()),
        ("null_ingested_at", F.col("ingested_at").isNull()),
    ]
    return (_duplicate_keys(stations, "stations", "station_id")
            .unionByName(_rules(stations, "stations", "station_id", st_rules))
            .unionByName(_duplicate_keys(status, "station_status", "id"))
            .unionByName(_rules(status, "station_status", "id", ss_rules)))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'stations' AS table_name, station_id AS row_key, 'duplicate_key' AS rule FROM stations
WHERE station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'stations', station_id, 'zero_key' FROM stations WHERE station_id = 0
UNION ALL SELECT 'stations', station_id, 'name_too_long' FROM stations WHERE length(name) > 512
UNION ALL SELECT 'stations', station_id, 'commune_too_long' FROM stations WHERE length(commune) > 255
UNION ALL SELECT 'stations', station_id, 'code_insee_too_long' FROM stations WHERE length(code_insee) > 10
UNION ALL SELECT 'stations', station_id, 'null_first_seen_at' FROM stations WHERE first_seen_at IS NULL
UNION ALL SELECT 'stations', station_id, 'null_last_updated_at' FROM stations WHERE last_updated_at IS NULL
UNION ALL SELECT 'station_status', id, 'duplicate_key' FROM station_status
WHERE id IN (SELECT id FROM station_status WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'station_status', id, 'zero_station_id' FROM station_status WHERE station_id = 0
UNION ALL SELECT 'station_status', id, 'null_station_id' FROM station_status WHERE station_id IS NULL
UNION ALL SELECT 'station_status', id, 'null_snapshot_ts' FROM station_status WHERE snapshot_ts IS NULL
UNION ALL SELECT 'station_status', id, 'null_ingested_at' FROM station_status WHERE ingested_at IS NULL
"""


def orphan_statuses(status: DataFrame, stations: DataFrame, runs: DataFrame) -> DataFrame:
    """History rows whose station or (non-null) run is missing from its parent table."""
    cols = ["id", "station_id", "run_id"]
    no_station = (status.select(*cols).join(stations.select("station_id"), "station_id", "left_anti")
                  .select(*cols, F.lit("station").alias("missing")))
    no_run = (status.select(*cols).where(F.col("run_id").isNotNull())
              .join(runs.select("run_id"), "run_id", "left_anti")
              .select(*cols, F.lit("run").alias("missing")))
    return no_station.unionByName(no_run)


ORPHAN_STATUSES_SQL = """
SELECT id, station_id, run_id, 'station' AS missing FROM station_status h
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = h.station_id)
UNION ALL
SELECT id, station_id, run_id, 'run' FROM station_status h
WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingestion_runs r WHERE r.run_id = h.run_id)
"""

VALUE_COLUMNS = ["num_bikes_available", "num_docks_available", "mechanical_available", "ebike_available",
                 "is_installed", "is_renting", "is_returning"]


def duplicate_snapshots(status: DataFrame) -> DataFrame:
    """(station_id, snapshot_ts) pairs stored more than once, and whether the copies agree."""
    values = F.struct(*VALUE_COLUMNS)
    return (status.groupBy("station_id", "snapshot_ts")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("run_id").alias("n_runs"),
                 F.min("id").alias("min_id"), F.max("id").alias("max_id"),
                 F.min(values).alias("lo"), F.max(values).alias("hi"))
            .where(F.col("n_rows") >= 2)
            .select("station_id", "snapshot_ts", "n_rows", "n_runs", "min_id", "max_id",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("same_values")))


DUPLICATE_SNAPSHOTS_SQL = f"""
SELECT station_id, snapshot_ts, count(*)::BIGINT AS n_rows, count(DISTINCT run_id)::BIGINT AS n_runs,
       min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT ({', '.join(f"coalesce({c}::VARCHAR, '<null>')" for c in VALUE_COLUMNS)})) = 1 AS same_values
FROM station_status GROUP BY station_id, snapshot_ts HAVING count(*) >= 2
"""


def load_reconciliation(status: DataFrame, runs: DataFrame) -> DataFrame:
    """Each ledger run's inserted count against the history rows carrying its run_id."""
    per_run = status.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("history_rows"))
    rows = F.coalesce(F.col("history_rows"), F.lit(0).cast("long"))
    consistent = F.coalesce(
        (F.col("records_inserted") == rows)
        & ((F.col("status") != "success") | (F.col("records_received") == F.col("records_inserted"))),
        F.lit(False))
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "poll_id", "status", "records_received", "records_inserted",
                    rows.alias("history_rows"), consistent.alias("consistent")))


LOAD_RECONCILIATION_SQL = """
SELECT r.run_id, r.poll_id, r.status, r.records_received, r.records_inserted,
       coalesce(h.n, 0)::BIGINT AS history_rows,
       coalesce(r.records_inserted = coalesce(h.n, 0)
                AND (r.status <> 'success' OR r.records_received = r.records_inserted), false) AS consistent
FROM ingestion_runs r
LEFT JOIN (SELECT run_id, count(*) AS n FROM station_status WHERE run_id IS NOT NULL GROUP BY run_id) h USING (run_id)
"""


def late_loads(status: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Snapshot times whose first load came more than ``max_lag_seconds`` after them."""
    g = status.groupBy("snapshot_ts").agg(F.min("ingested_at").alias("first_ingested_at"),
                                          F.count(F.lit(1)).alias("n_rows"))
    lag = X.whole_seconds_between("snapshot_ts", "first_ingested_at")
    return (g.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > max_lag_seconds)
            .select("snapshot_ts", "first_ingested_at", "lag_seconds", "n_rows"))


def late_loads_sql(max_lag_seconds: int = 3600) -> str:
    return f"""
SELECT snapshot_ts, min(ingested_at) AS first_ingested_at,
       ((epoch_us(min(ingested_at)) - epoch_us(snapshot_ts)) // 1000000)::BIGINT AS lag_seconds,
       count(*)::BIGINT AS n_rows
FROM station_status GROUP BY snapshot_ts
HAVING (epoch_us(min(ingested_at)) - epoch_us(snapshot_ts)) // 1000000 > {max_lag_seconds}
"""


def history_gaps(status: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Neighbouring distinct snapshot times further apart than ``max_gap_seconds``.

    Pairs inside one calendar day come from a window per day; the pair that
    spans two days joins one day's last time to the next day's first, found by
    a window over the per-day bounds (one row per day).
    """
    times = status.select("snapshot_ts").distinct().withColumn("day", F.to_date("snapshot_ts"))
    in_day = Window.partitionBy("day").orderBy("snapshot_ts")
    within = (times.withColumn("gap_start", F.lag("snapshot_ts").over(in_day))
              .select("gap_start", F.col("snapshot_ts").alias("gap_end")))
    days = times.groupBy("day").agg(F.min("snapshot_ts").alias("first"), F.max("snapshot_ts").alias("last"))
    across = (days.withColumn("gap_start", F.lag("last").over(Window.orderBy("day")))
              .select("gap_start", F.col("first").alias("gap_end")))
    pairs = within.unionByName(across).where(F.col("gap_start").isNotNull())
    gap = X.whole_seconds_between("gap_start", "gap_end")
    return pairs.withColumn("gap_seconds", gap).where(F.col("gap_seconds") > max_gap_seconds)


def history_gaps_sql(max_gap_seconds: int = 600) -> str:
    return f"""
WITH t AS (SELECT DISTINCT snapshot_ts FROM station_status),
p AS (SELECT lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS gap_start, snapshot_ts AS gap_end FROM t)
SELECT gap_start, gap_end, ((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000)::BIGINT AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 > {max_gap_seconds}
"""


def count_inconsistencies(status: DataFrame, stations: DataFrame) -> DataFrame:
    """History rows whose counts contradict each other or the station's capacity."""
    b, d = F.col("num_bikes_available"), F.col("num_docks_available")
    m, e = F.col("mechanical_available"), F.col("ebike_available")
    rules = [
        ("types_mismatch", b.isNotNull() & ((m.cast("long") + e.cast("long")) != b)),
        ("over_capacity", (F.col("capacity") > 0) & b.isNotNull() & d.isNotNull()
         & (b.cast("long") + d.cast("long") > F.col("capacity"))),
        ("negative_count", (b < 0) | (d < 0) | (m < 0) | (e < 0)),
    ]
    hits = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return (status.select("id", "station_id", "num_bikes_available", "num_docks_available",
                          "mechanical_available", "ebike_available")
            .join(stations.select("station_id", "capacity"), "station_id", "left")
            .select("id", "station_id", F.explode(hits).alias("problem")))


COUNT_INCONSISTENCIES_SQL = """
WITH h AS (SELECT h.*, s.capacity FROM station_status h LEFT JOIN stations s USING (station_id))
SELECT id, station_id, 'types_mismatch' AS problem FROM h
WHERE num_bikes_available IS NOT NULL AND mechanical_available + ebike_available <> num_bikes_available
UNION ALL SELECT id, station_id, 'over_capacity' FROM h
WHERE capacity > 0 AND num_bikes_available::BIGINT + num_docks_available::BIGINT > capacity
UNION ALL SELECT id, station_id, 'negative_count' FROM h
WHERE num_bikes_available < 0 OR num_docks_available < 0 OR mechanical_available < 0 OR ebike_available < 0
"""
