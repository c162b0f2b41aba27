"""What to move where: truck moves between critical stations, and the stock a day should start with."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import expressions as X
from dockflow.operators import analytics

EARTH_RADIUS_M = 6_371_000
#: A truck's usual reach between two stops.
MAX_DISTANCE_M = 1000
#: Pairs of stations that one task may settle, at about 100 bytes each.
PAIRS_IN_TASK = 500_000

PLAN_SCHEMA = "from_station_id bigint, to_station_id bigint, distance_m bigint, bikes int"


def _position(radius: float) -> list[Column]:
    """A station's place in space, in ``radius`` units from the Earth's centre."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [radius * F.cos(lat) * F.cos(lon), radius * F.cos(lat) * F.sin(lon), radius * F.sin(lat)]


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in whole metres."""
    half_lat = F.sin((F.radians(lat2) - F.radians(lat1)) / 2)
    half_lon = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("long")


def stations_within(left: DataFrame, right: DataFrame, max_distance_m: int) -> DataFrame:
    """Every pair of a ``left`` and a ``right`` row at most ``max_distance_m`` apart, with ``distance_m``.

    Both have lat and lon; their other columns must differ in name. Space is cut into
    cubes as wide as the distance, so partners lie in the same or an adjoining cube
    and only those are compared. Cubes know no poles and no date line.
    """
    sides = ["_x", "_y", "_z"]
    cubes = [F.floor(c).alias(n) for c, n in zip(_position(EARTH_RADIUS_M / (max_distance_m + 1)), sides, strict=True)]
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    near = right.select("*", *cubes)
    for side in sides:
        near = near.withColumn("_step", F.explode(steps)).withColumn(side, F.col(side) + F.col("_step")).drop("_step")
    return (left.select("*", *cubes).join(near.withColumnsRenamed({"lat": "_lat", "lon": "_lon"}), sides)
            .withColumn("distance_m", distance_m("lat", "lon", "_lat", "_lon"))
            .where(F.col("distance_m") <= max_distance_m).drop(*sides, "lat", "lon", "_lat", "_lon"))


def _settle(pairs: pd.DataFrame) -> pd.DataFrame:
    """Go through the pairs in their order; each moves what its two stations have left."""
    pairs = pairs.sort_values(["distance_m", "from_station_id", "to_station_id"])
    gives = dict(zip(pairs["from_station_id"], pairs["gives"], strict=True))
    takes = dict(zip(pairs["to_station_id"], pairs["takes"], strict=True))
    bikes = []
    for a, b in zip(pairs["from_station_id"], pairs["to_station_id"], strict=True):
        moved = min(gives[a], takes[b])
        gives[a] -= moved
        takes[b] -= moved
        bikes.append(moved)
    return pairs.assign(bikes=bikes)[["from_station_id", "to_station_id", "distance_m", "bikes"]]


def greedy_moves(pairs: DataFrame, keep: Callable[[DataFrame], DataFrame], pairs_in_task: int = PAIRS_IN_TASK) -> DataFrame:
    """Bikes moved when the pairs are served nearest first, then by the two ids.

    ``pairs`` has from_station_id, to_station_id, distance_m, and what its stations can
    give and take at most. What a pair moves depends only on earlier pairs of its own
    stations. So all pairs that come first at both their stations are settled together,
    round by round, until few enough are left for one task. ``keep`` stores a round's
    result and reads it back.
    """
    turn = F.struct("distance_m", "from_station_id", "to_station_id")
    at_from, at_to = Window.partitionBy("from_station_id"), Window.partitionBy("to_station_id")
    pairs, settled = keep(pairs), []
    while pairs.count() > pairs_in_task:
        first = (F.col("first_from") == turn) & (F.col("first_to") == turn)
        done = keep(pairs.withColumn("first_from", F.min(turn).over(at_from)).withColumn("first_to", F.min(turn).over(at_to))
                    .withColumn("bikes", F.when(first, F.least("gives", "takes")).otherwise(0))
                    .withColumn("takes", F.col("takes") - F.sum("bikes").over(at_to))
                    .withColumn("gives", F.col("gives") - F.sum("bikes").over(at_from))
                    .drop("first_from", "first_to"))
        settled.append(done.where(F.col("bikes") > 0).select("from_station_id", "to_station_id", "distance_m", "bikes"))
        pairs = done.where((F.col("bikes") == 0) & (F.col("gives") > 0) & (F.col("takes") > 0)).drop("bikes")

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [*batches]:
            yield _settle(pd.concat(parts))

    moves = pairs.repartition(1).mapInPandas(rest, PLAN_SCHEMA).where(F.col("bikes") > 0)
    for done in settled:
        moves = moves.unionByName(done.withColumn("bikes", F.col("bikes").cast("int")))
    return moves


def station_rebalancing_plan(status: DataFrame, stations: DataFrame, keep: Callable[[DataFrame], DataFrame],
                             max_distance_m: int = MAX_DISTANCE_M, pairs_in_task: int = PAIRS_IN_TASK) -> DataFrame:
    """Truck moves from nearly full to nearly empty stations at most ``max_distance_m`` away.

    A station gives or takes just the bikes that end its critical state. Stations
    without a known place or capacity take no part.
    """
    needs = (analytics.bikes_to_move(status, stations).where(F.col("bikes_delta").isNotNull())
             .join(stations.select("station_id", "lat", "lon"), "station_id")
             .where(is_finite("lat") & is_finite("lon")))
    full, empty = (needs.where(F.col("alert_type") == kind).select(
        F.col("station_id").alias(name), F.abs("bikes_delta").alias(part), "lat", "lon")
        for kind, name, part in ((X.QUASI_PLEINE, "from_station_id", "gives"), (X.QUASI_VIDE, "to_station_id", "takes")))
    moves = greedy_moves(stations_within(full, empty, max_distance_m), keep, pairs_in_task)
    names = [stations.select(F.col("station_id").alias(f"{end}_station_id"), F.col("name").alias(f"{end}_name")) for end in ("from", "to")]
    return moves.join(names[0], "from_station_id").join(names[1], "to_station_id").select(
        "from_station_id", "to_station_id", "from_name", "to_name", "distance_m", "bikes")


def is_finite(column: str) -> Column:
    """Not null, not NaN and not infinite."""
    return F.coalesce(F.abs(column) < float("inf"), F.lit(False))  # NaN is greater than infinity


def station_stock_targets(status: DataFrame, stations: DataFrame, low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """Stock that a station should open a weekday with, to stay between ``low`` and ``high`` percent.

    A day is described by how far its stock fell below and rose above its first report.
    The worst days of each weekday set the bounds: ``min_bikes`` survives the greatest
    fall and ``max_bikes`` the greatest rise. If they cross, no opening stock lasts the
    whole day. Repeats of a snapshot are settled before anything is compared.
    """
    reports = (analytics.last_row_per_snapshot(status, ["num_bikes_available"])
               .where(F.col("num_bikes_available").isNotNull()))
    bikes = F.col("num_bikes_available").cast("long")
    days = (reports.groupBy("station_id", F.to_date("snapshot_ts").alias("day"))
            .agg(F.min_by(bikes, "snapshot_ts").alias("opening"), F.min(bikes).alias("least"), F.max(bikes).alias("most")))
    weekdays = days.groupBy("station_id", X.day_of_week("day").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("n_days"), F.max(F.col("opening") - F.col("least")).alias("max_drop"),
        F.max(F.col("most") - F.col("opening")).alias("max_rise"))
    capacity = F.col("capacity").cast("long")
    return (weekdays.join(stations.where(F.col("capacity") > 0).select("station_id", "capacity"), "station_id")
            .withColumns({"min_bikes": F.call_function("div", capacity * low + 99, F.lit(100).cast("long")) + F.col("max_drop"),
                          "max_bikes": F.call_function("div", capacity * high, F.lit(100).cast("long")) - F.col("max_rise")})
            .select("station_id", "day_of_week", "n_days", "max_drop", "max_rise", "min_bikes", "max_bikes",
                    (F.col("min_bikes") <= F.col("max_bikes")).alias("feasible")))


STATION_STOCK_TARGETS_SQL = """
WITH h AS (
  SELECT station_id, snapshot_ts, num_bikes_available::BIGINT AS bikes FROM station_status
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_ts ORDER BY id DESC) = 1),
c AS (
  SELECT station_id, snapshot_ts::DATE AS day,
         bikes - first_value(bikes) OVER (PARTITION BY station_id, snapshot_ts::DATE ORDER BY snapshot_ts) AS change
  FROM h WHERE bikes IS NOT NULL),
w AS (
  SELECT station_id, dayofweek(day)::INT AS day_of_week, count(DISTINCT day)::BIGINT AS n_days,
         -min(change) AS max_drop, max(change) AS max_rise
  FROM c GROUP BY ALL)
SELECT w.*, (capacity::BIGINT + 9) // 10 + max_drop AS min_bikes, 9 * capacity::BIGINT // 10 - max_rise AS max_bikes,
       (capacity::BIGINT + 9) // 10 + max_drop <= 9 * capacity::BIGINT // 10 - max_rise AS feasible
FROM w JOIN stations USING (station_id) WHERE capacity > 0
"""
