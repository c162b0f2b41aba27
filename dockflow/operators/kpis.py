"""The six indicator views and the lookups they are built from.

History is judged against the station's current attributes (today's
capacity). Every query that needs a station's latest status reduces the
history to one row per station first and joins the small result to the
dimension afterwards, so the history is shuffled once, as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import expressions as X
from dockflow.functions import sql as S
from dockflow.sources.tables import STATUS_COLUMNS

OCCUPANCY_COLUMNS = [
    "station_id", "name", "capacity", "lat", "lon", "commune", "num_bikes_available",
    "num_docks_available", "mechanical_available", "ebike_available", "snapshot_ts", "occupancy_pct",
]

SUMMARY_COLUMNS = [
    "total_stations", "total_bikes", "total_mechanical", "total_ebike", "total_docks",
    "stations_quasi_vides", "stations_quasi_pleines", "avg_occupancy_pct",
]


def latest_status(status: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest history row of every station, however old.

    The greatest (snapshot_ts, id) wins. Written as the maximum of a struct led
    by those two fields, so each task keeps one row per station before the
    shuffle and a hot station costs no more than any other. Only ``columns``
    (default: all) are packed, so the scan reads only what the caller needs.
    """
    wanted = [c for c in (columns or STATUS_COLUMNS) if c not in ("station_id", "snapshot_ts", "id")]
    packed = F.struct("snapshot_ts", "id", *wanted)
    out = [c for c in (columns or STATUS_COLUMNS) if c != "station_id"]
    return (status.groupBy("station_id").agg(F.max(packed).alias("s"))
            .select("station_id", *[F.col(f"s.{c}").alias(c) for c in out]))


LATEST_STATUS_SQL = f"""
SELECT station_id, id, snapshot_ts, num_bikes_available, num_docks_available,
       mechanical_available, ebike_available, is_installed, is_renting, is_returning,
       run_id, ingested_at
FROM ({S.LATEST})
"""


def status_with_station(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Every history row with the current attributes of its station (inner join).

    The dimension is small; the planner broadcasts it when its size statistics
    allow and falls back to a sort-merge join otherwise.
    """
    dims = stations.select("station_id", "name", "capacity", "lat", "lon", "commune", "code_insee")
    return status.join(dims, "station_id", "inner").select(
        *STATUS_COLUMNS, "name", "capacity", "lat", "lon", "commune", "code_insee")


STATUS_WITH_STATION_SQL = """
SELECT h.*, s.name, s.capacity, s.lat, s.lon, s.commune, s.code_insee
FROM station_status h JOIN stations s USING (station_id)
"""


def occupancy_with_tenths(status: DataFrame, stations: DataFrame) -> DataFrame:
    """station_occupancy plus the integer tenths behind occupancy_pct."""
    latest = latest_status(status, ["num_bikes_available", "num_docks_available", "mechanical_available",
                                    "ebike_available", "snapshot_ts"])
    dims = stations.select("station_id", "name", "capacity", "lat", "lon", "commune")
    joined = latest.join(dims, "station_id", "inner")
    tenths = F.when(F.col("capacity") > 0, X.pct_tenths("num_bikes_available", "capacity")).otherwise(F.lit(0).cast("long"))
    return (joined.withColumn("occupancy_tenths", tenths)
            .withColumn("occupancy_pct", X.tenths_to_double(F.col("occupancy_tenths")))
            .select(*OCCUPANCY_COLUMNS, "occupancy_tenths"))


def station_occupancy(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Latest status of every station with its attributes and occupancy_pct."""
    return occupancy_with_tenths(status, stations).select(*OCCUPANCY_COLUMNS)


STATION_OCCUPANCY_SQL = S.OCCUPANCY


def critical_stations(status: DataFrame, stations: DataFrame,
                      low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """Stations whose rounded current occupancy is below ``low`` or above ``high``."""
    occ = station_occupancy(status, stations)
    return (occ.where((F.col("occupancy_pct") < low) | (F.col("occupancy_pct") > high))
            .withColumn("alert_type", X.alert_type("occupancy_pct", low, high)))


CRITICAL_STATIONS_SQL = f"""
SELECT *, CASE WHEN occupancy_pct < 10 THEN 'QUASI_VIDE' ELSE 'QUASI_PLEINE' END AS alert_type
FROM ({S.OCCUPANCY}) WHERE occupancy_pct < 10 OR occupancy_pct > 90
"""


def hourly_trend(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean occupancy per station, weekday (0 = Sunday) and hour over all history.

    Capacity is constant within a station, so the exact mean is
    sum(bikes) / (capacity * count(bikes)); the history is summed per group
    before the join, which then touches one row per group.
    """
    sums = (status.groupBy("station_id", X.day_of_week().alias("day_of_week"), X.hour_of_day().alias("hour_of_day"))
            .agg(F.sum("num_bikes_available").alias("bikes"), F.count("num_bikes_available").alias("n_bikes"),
                 F.count(F.lit(1)).alias("nb_snapshots")))
    return trend_from_sums(sums, stations)


def trend_from_sums(sums: DataFrame, stations: DataFrame) -> DataFrame:
    """Final step of the hourly trend from per-group bike sums and counts."""
    caps = stations.select("station_id", "capacity")
    cap = F.col("capacity")
    avg = (F.when(cap > 0, F.when(F.col("n_bikes") > 0, X.tenths_to_double(
        X.rounded_div(F.col("bikes") * 1000, cap.cast("long") * F.col("n_bikes")))))
        .otherwise(F.lit(0.0)))
    return (sums.join(caps, "station_id", "inner")
            .select("station_id", "day_of_week", "hour_of_day", avg.alias("avg_occupancy_pct"),
                    F.col("nb_snapshots").cast("long").alias("nb_snapshots")))


HOURLY_TREND_SQL = f"""
WITH g AS (
  SELECT station_id, (dayofweek(snapshot_ts))::INT AS day_of_week, hour(snapshot_ts)::INT AS hour_of_day,
         sum(num_bikes_available)::BIGINT AS bikes, count(num_bikes_available)::BIGINT AS n_bikes,
         count(*)::BIGINT AS nb_snapshots
  FROM station_status GROUP BY ALL)
SELECT g.station_id, g.day_of_week, g.hour_of_day,
       CASE WHEN s.capacity > 0 THEN
            CASE WHEN g.n_bikes > 0 THEN {S.rounded_div('1000 * g.bikes', 's.capacity * g.n_bikes')}::DOUBLE / 10.0 END
            ELSE 0.0 END AS avg_occupancy_pct,
       g.nb_snapshots
FROM g JOIN stations s USING (station_id)
"""


def bikes_histogram(status: DataFrame) -> DataFrame:
    """Row counts per (station_id, num_bikes_available): the history reduced to the
    only values the threshold counts depend on."""
    return status.groupBy("station_id", "num_bikes_available").agg(F.count(F.lit(1)).alias("n"))


def critical_duration(status: DataFrame, stations: DataFrame,
                      low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """Per station: snapshots below ``low``, above ``high`` (unrounded) and in total."""
    dims = stations.select("station_id", "name", "commune", "capacity")
    hist = bikes_histogram(status).join(dims, "station_id", "inner")
    lo = X.is_low_unrounded("num_bikes_available", "capacity", low)
    hi = X.is_high_unrounded("num_bikes_available", "capacity", high)
    return (hist.groupBy("station_id", "name", "commune")
            .agg(F.sum(F.when(lo, F.col("n")).otherwise(0)).cast("long").alias("snapshots_quasi_vide"),
                 F.sum(F.when(hi, F.col("n")).otherwise(0)).cast("long").alias("snapshots_quasi_pleine"),
                 F.sum("n").cast("long").alias("total_snapshots")))


CRITICAL_DURATION_SQL = """
SELECT s.station_id, s.name, s.commune,
       count(*) FILTER (WHERE CASE WHEN s.capacity > 0 THEN 100 * h.num_bikes_available::BIGINT < 10 * s.capacity::BIGINT ELSE true END)::BIGINT AS snapshots_quasi_vide,
       count(*) FILTER (WHERE CASE WHEN s.capacity > 0 THEN 100 * h.num_bikes_available::BIGINT > 90 * s.capacity::BIGINT ELSE false END)::BIGINT AS snapshots_quasi_pleine,
       count(*)::BIGINT AS total_snapshots
FROM station_status h JOIN stations s USING (station_id)
GROUP BY s.station_id, s.name, s.commune
"""


def bike_type_ratio(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Current e-bike share of the reported bike total at each station."""
    latest = latest_status(status, ["mechanical_available", "ebike_available", "num_bikes_available", "snapshot_ts"])
    names = stations.select("station_id", "name")
    pct = F.when(F.col("num_bikes_available") > 0,
                 X.ratio_pct("ebike_available", "num_bikes_available")).otherwise(F.lit(0.0))
    return latest.join(names, "station_id", "inner").select(
        "station_id", "name", "mechanical_available", "ebike_available", "num_bikes_available",
        pct.alias("ebike_pct"), "snapshot_ts")


BIKE_TYPE_RATIO_SQL = f"""
SELECT l.station_id, s.name, l.mechanical_available, l.ebike_available, l.num_bikes_available,
       CASE WHEN l.num_bikes_available > 0 THEN {S.pct('l.ebike_available', 'l.num_bikes_available')} ELSE 0.0 END AS ebike_pct,
       l.snapshot_ts
FROM ({S.LATEST}) l JOIN stations s USING (station_id)
"""


def summarize_occupancy(occ: DataFrame, low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """The one-row network summary over rows shaped like occupancy_with_tenths."""
    return occ.agg(
        F.count_distinct("station_id").alias("total_stations"),
        F.sum("num_bikes_available").cast("long").alias("total_bikes"),
        F.sum("mechanical_available").cast("long").alias("total_mechanical"),
        F.sum("ebike_available").cast("long").alias("total_ebike"),
        F.sum("num_docks_available").cast("long").alias("total_docks"),
        F.count_if(F.col("occupancy_pct") < low).alias("stations_quasi_vides"),
        F.count_if(F.col("occupancy_pct") > high).alias("stations_quasi_pleines"),
        X.mean_tenths(F.sum("occupancy_tenths"), F.count("occupancy_tenths")).alias("avg_occupancy_pct"),
    )


def global_summary(status: DataFrame, stations: DataFrame) -> DataFrame:
    """One row: stations, bikes by type, docks, critical counts and mean occupancy."""
    return summarize_occupancy(occupancy_with_tenths(status, stations))


def summary_sql(occupancy_sql: str) -> str:
    return f"""
SELECT count(DISTINCT station_id)::BIGINT AS total_stations,
       sum(num_bikes_available)::BIGINT AS total_bikes,
       sum(mechanical_available)::BIGINT AS total_mechanical,
       sum(ebike_available)::BIGINT AS total_ebike,
       sum(num_docks_available)::BIGINT AS total_docks,
       count(*) FILTER (WHERE occupancy_pct < 10)::BIGINT AS stations_quasi_vides,
       count(*) FILTER (WHERE occupancy_pct > 90)::BIGINT AS stations_quasi_pleines,
       {S.mean_tenths('sum(round(occupancy_pct * 10))::BIGINT', 'count(occupancy_pct)')} AS avg_occupancy_pct
FROM ({occupancy_sql})
"""


GLOBAL_SUMMARY_SQL = summary_sql(S.OCCUPANCY)
