"""Where service fails: trips lost at empty and full stations, and what riders find within walking distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import expressions as X
from dockflow.functions import sequences as Seq
from dockflow.operators import analytics, rebalancing

#: Reports further apart than this say little about what happened between them.
MAX_GAP_SECONDS = 3600
#: How far a rider walks to another station.
WALKING_DISTANCE_M = 400


def _total(value: Column, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")


def lost_trip_estimates(status: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Trips that each station would have seen while it had no bike to take or no dock to return to.

    The time between two reports belongs to the hour of day of the first. While a
    station has bikes, an hour's departures per second give its rate; the empty time
    of that hour is priced at it. Hours that were always empty take the station's
    rate over all hours. Docks and arrivals are treated alike.
    """
    columns = ["num_bikes_available", "num_docks_available"]
    reports = (analytics.last_row_per_snapshot(status, columns).where(F.col("num_bikes_available").isNotNull())
               .select("station_id", "snapshot_ts", *columns))
    change = F.col("next_num_bikes_available").cast("long") - F.col("num_bikes_available").cast("long")
    intervals = (Seq.with_neighbor(reports, "station_id", "snapshot_ts", ["num_bikes_available"], "next")
                 .select("station_id", X.hour_of_day().alias("hour"), change.alias("change"),
                         (X.epoch_micros("next_snapshot_ts") - X.epoch_micros("snapshot_ts")).alias("micros"),
                         (F.col("num_bikes_available") <= 0).alias("empty"),
                         F.coalesce(F.col("num_docks_available") <= 0, F.lit(False)).alias("full"))
                 .where(F.col("micros") <= max_gap_seconds * 1_000_000))
    sides = {"departures": ("empty", F.greatest(-F.col("change"), F.lit(0))), "returns": ("full", F.greatest("change", F.lit(0)))}
    sums = [_total(value, condition).alias(f"{name}_{what}") for name, (closed, moved) in sides.items()
            for what, value, condition in (("lost", F.col("micros"), F.col(closed)), ("open", F.col("micros"), ~F.col(closed)),
                                           ("moved", moved, ~F.col(closed)))]
    hours = intervals.groupBy("station_id", "hour").agg(*sums)
    # At most 24 rows a station: each hour without open time takes the rate of all of them.
    stations = hours.groupBy("station_id").agg(F.collect_list(F.struct(*[c for c in hours.columns if c != "station_id"])).alias("hours"), *[
        F.sum(f"{name}_{what}").alias(f"{name}_{what}") for name in sides for what in ("lost", "open", "moved")])

    def lost(name: str) -> Column:
        overall = F.when(F.col(f"{name}_open") > 0, F.col(f"{name}_moved") / F.col(f"{name}_open")).otherwise(0.0)

        def of_hour(h: Column) -> Column:
            rate = F.when(h[f"{name}_open"] > 0, h[f"{name}_moved"] / h[f"{name}_open"]).otherwise(overall)
            return h[f"{name}_lost"] * rate

        return F.aggregate(F.array_sort("hours"), F.lit(0.0), lambda total, h: total + of_hour(h)).alias(f"lost_{name}")

    return stations.select("station_id", (F.col("departures_lost") / 1e6).alias("empty_seconds"),
                           (F.col("returns_lost") / 1e6).alias("full_seconds"), lost("departures"), lost("returns"))


LOST_TRIP_ESTIMATES_SQL = f"""
WITH r AS (
  SELECT station_id, snapshot_ts, num_bikes_available AS bikes, num_docks_available AS docks FROM station_status
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_ts ORDER BY id DESC) = 1),
n AS (
  SELECT *, epoch_us(lead(snapshot_ts) OVER w) - epoch_us(snapshot_ts) AS us, lead(bikes) OVER w - bikes AS change
  FROM r WHERE bikes IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_ts)),
i AS (
  SELECT station_id, hour(snapshot_ts) AS hour, us / 1e6 AS s, greatest(-change, 0) AS taken, greatest(change, 0) AS brought,
         bikes <= 0 AS empty, coalesce(docks <= 0, false) AS is_full
  FROM n WHERE us <= {MAX_GAP_SECONDS * 1_000_000}),
a AS (
  SELECT station_id, sum(taken) FILTER (NOT empty) / sum(s) FILTER (NOT empty) AS departures,
         sum(brought) FILTER (NOT is_full) / sum(s) FILTER (NOT is_full) AS arrivals
  FROM i GROUP BY ALL),
h AS (
  SELECT station_id, hour, coalesce(sum(s) FILTER (empty), 0) AS empty_s, coalesce(sum(s) FILTER (is_full), 0) AS full_s,
         sum(taken) FILTER (NOT empty) / sum(s) FILTER (NOT empty) AS departures,
         sum(brought) FILTER (NOT is_full) / sum(s) FILTER (NOT is_full) AS arrivals
  FROM i GROUP BY ALL)
SELECT station_id, sum(empty_s) AS empty_seconds, sum(full_s) AS full_seconds,
       sum(empty_s * coalesce(h.departures, a.departures, 0)) AS lost_departures,
       sum(full_s * coalesce(h.arrivals, a.arrivals, 0)) AS lost_returns
FROM h JOIN a USING (station_id) GROUP BY station_id
"""


def walking_distance_coverage(status: DataFrame, stations: DataFrame, max_distance_m: int = WALKING_DISTANCE_M) -> DataFrame:
    """How often a station had no bike or no free dock, and how often no other within ``max_distance_m`` had one either.

    A neighbour helps only if it offered one in the very same snapshot. Only reports
    that lack something are handed to the neighbours. Stations without a known place
    take no part.
    """
    placed = stations.where(rebalancing.is_finite("lat") & rebalancing.is_finite("lon")).select("station_id", "lat", "lon")
    columns = ["num_bikes_available", "is_renting", "num_docks_available", "is_returning"]

    def offers(count: str, in_service: str) -> Column:
        return F.coalesce((F.col(count) > 0) & F.col(in_service), F.lit(False))

    reports = (analytics.last_row_per_snapshot(status, columns)
               .select("station_id", "snapshot_ts", offers(*columns[:2]).alias("bike"), offers(*columns[2:]).alias("dock"))
               .join(placed.select("station_id"), "station_id"))
    pairs = (rebalancing.stations_within(placed, placed.withColumnRenamed("station_id", "near_id"), max_distance_m)
             .where("station_id != near_id").select("station_id", "near_id"))
    near = reports.where("bike OR dock").toDF("near_id", "snapshot_ts", "near_bike", "near_dock")
    helped = (reports.where("NOT bike OR NOT dock").join(pairs, "station_id").join(near, ["near_id", "snapshot_ts"])
              .groupBy("station_id", "snapshot_ts")
              .agg(F.bool_or(~F.col("bike") & F.col("near_bike")).alias("bike"), F.bool_or(~F.col("dock") & F.col("near_dock")).alias("dock"))
              .groupBy("station_id").agg(F.count_if("bike").alias("bike_nearby"), F.count_if("dock").alias("dock_nearby")))
    counts = reports.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_snapshots"), F.count_if(~F.col("bike")).alias("no_bike"),
                                               F.count_if(~F.col("dock")).alias("no_dock"))
    nowhere = {f"no_{x}_nearby": F.col(f"no_{x}") - F.coalesce(f"{x}_nearby", F.lit(0)) for x in ("bike", "dock")}
    return counts.join(helped, "station_id", "left").withColumns(nowhere).select(
        "station_id", "n_snapshots", "no_bike", "no_bike_nearby", "no_dock", "no_dock_nearby")


WALKING_DISTANCE_COVERAGE_SQL = f"""
WITH p AS (SELECT station_id, lat, lon FROM stations WHERE isfinite(lat) AND isfinite(lon)),
r AS (
  SELECT station_id, snapshot_ts, coalesce(num_bikes_available > 0 AND is_renting, false) AS bike,
         coalesce(num_docks_available > 0 AND is_returning, false) AS dock
  FROM station_status SEMI JOIN p USING (station_id)
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_ts ORDER BY id DESC) = 1),
near AS (
  SELECT a.station_id, b.station_id AS near_id FROM p a JOIN p b ON a.station_id != b.station_id
  WHERE round(2 * {rebalancing.EARTH_RADIUS_M} * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))) <= {WALKING_DISTANCE_M}),
o AS (
  SELECT near.station_id, r.snapshot_ts, bool_or(bike) AS bike, bool_or(dock) AS dock
  FROM near JOIN r ON r.station_id = near.near_id GROUP BY ALL)
SELECT r.station_id, count(*) AS n_snapshots, count(*) FILTER (NOT r.bike) AS no_bike,
       count(*) FILTER (NOT r.bike AND NOT coalesce(o.bike, false)) AS no_bike_nearby, count(*) FILTER (NOT r.dock) AS no_dock,
       count(*) FILTER (NOT r.dock AND NOT coalesce(o.dock, false)) AS no_dock_nearby
FROM r LEFT JOIN o USING (station_id, snapshot_ts) GROUP BY r.station_id
"""
