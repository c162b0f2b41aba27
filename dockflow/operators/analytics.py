"""History analytics: what the indicator views do not show directly.

Every query here first reduces the history with a partially aggregated
``groupBy`` (per station and snapshot, per station and bike count, per
weekday and hour, ...), so a station that reports many times per poll (a
depot) costs no more than any other before the shuffle, and joins with the
station dimension see one row per group.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import expressions as X
from dockflow.functions import sequences as Seq
from dockflow.functions import sql as S
from dockflow.operators import kpis


_DIGITS = 10 ** 9


def _share_digits(part: F.Column, total: F.Column) -> list[F.Column]:
    """The first 18 decimal digits of a share, as two integers: different shares of less than 10^9 rows differ in them."""
    first = part.cast("long") * _DIGITS
    return [F.call_function("div", first, total), F.call_function("div", (first % total) * _DIGITS, total)]


def most_critical_stations(status: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations most often critical (nearly empty or full) over the history."""
    dur = kpis.critical_duration(status, stations)
    crit = F.col("snapshots_quasi_vide") + F.col("snapshots_quasi_pleine")
    first, rest = _share_digits(crit, F.col("total_snapshots").cast("long"))
    ranked = (dur.withColumn("share_first", first).withColumn("share_rest", rest)
              .orderBy(F.desc("share_first"), F.desc("share_rest"), "station_id").limit(k))
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("share_first"), F.desc("share_rest"), "station_id")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "station_id", "name",
        "snapshots_quasi_vide", "snapshots_quasi_pleine", "total_snapshots",
        X.ratio_pct(crit, F.col("total_snapshots")).alias("critical_share"))


MOST_CRITICAL_STATIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY (snapshots_quasi_vide + snapshots_quasi_pleine)::DOUBLE / total_snapshots DESC, station_id))::INT AS rank,
       station_id, name, snapshots_quasi_vide, snapshots_quasi_pleine, total_snapshots,
       {S.pct('snapshots_quasi_vide + snapshots_quasi_pleine', 'total_snapshots')} AS critical_share
FROM ({kpis.CRITICAL_DURATION_SQL})
ORDER BY rank LIMIT 10
"""


def _ceil_div(num: F.Column, den: F.Column) -> F.Column:
    return F.call_function("div", num + den - 1, den)


def bikes_to_move(status: DataFrame, stations: DataFrame,
                  low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """Fewest bikes to add (nearly empty) or remove (nearly full) so a critical
    station's rounded occupancy reaches ``low`` or falls to ``high``.

    Rounded occupancy reaches L tenths exactly when 2000 * bikes >= (2L - 1) * capacity,
    and stays at or below H tenths exactly when 2000 * bikes < (2H + 1) * capacity.
    """
    crit = kpis.critical_stations(status, stations, low, high)
    cap = F.col("capacity").cast("long")
    bikes = F.col("num_bikes_available").cast("long")
    least = _ceil_div((2 * low * 10 - 1) * cap, F.lit(2000).cast("long"))
    most = _ceil_div((2 * high * 10 + 1) * cap, F.lit(2000).cast("long")) - 1
    delta = (F.when(F.col("capacity") > 0,
                    F.when(F.col("alert_type") == X.QUASI_VIDE, least - bikes).otherwise(most - bikes)))
    return crit.select("station_id", "alert_type", "num_bikes_available", "capacity",
                       delta.cast("int").alias("bikes_delta"))


BIKES_TO_MOVE_SQL = f"""
SELECT station_id, alert_type, num_bikes_available, capacity,
       (CASE WHEN capacity > 0 THEN
          CASE WHEN alert_type = 'QUASI_VIDE' THEN (199 * capacity::BIGINT + 1999) // 2000 - num_bikes_available
               ELSE (1801 * capacity::BIGINT + 1999) // 2000 - 1 - num_bikes_available END END)::INT AS bikes_delta
FROM ({kpis.CRITICAL_STATIONS_SQL})
"""


def stale_stations(status: DataFrame, stations: DataFrame, max_age_minutes: int = 120) -> DataFrame:
    """Stations whose latest report is more than ``max_age_minutes`` older than the
    network's newest snapshot."""
    last = status.agg(F.max("snapshot_ts").alias("t")).first()["t"]
    occ = kpis.station_occupancy(status, stations)
    if last is None:
        return occ.select("station_id", "name", "snapshot_ts", F.lit(None).cast("long").alias("age_minutes")).where(F.lit(False))
    age_micros = X.epoch_micros(X.ntz(last)) - X.epoch_micros("snapshot_ts")
    return (occ.where(age_micros > max_age_minutes * 60_000_000)
            .select("station_id", "name", "snapshot_ts", X.floor_div(age_micros, 60_000_000).alias("age_minutes")))


def stale_stations_sql(max_age_minutes: int = 120) -> str:
    return f"""
WITH o AS ({S.OCCUPANCY}), m AS (SELECT max(snapshot_ts) AS last FROM station_status)
SELECT o.station_id, o.name, o.snapshot_ts,
       (epoch_us(m.last) - epoch_us(o.snapshot_ts)) // 60000000 AS age_minutes
FROM o, m WHERE epoch_us(m.last) - epoch_us(o.snapshot_ts) > {max_age_minutes}::BIGINT * 60000000
"""


def last_row_per_snapshot(status: DataFrame, columns: list[str]) -> DataFrame:
    """For each (station_id, snapshot_ts) the row with the greatest id.

    Repeats within a poll collapse here, so the per-station windows that follow
    see one row per poll for every station, hot ones included.
    """
    return (status.groupBy("station_id", "snapshot_ts")
            .agg(F.max(F.struct("id", *columns)).alias("s"))
            .select("station_id", "snapshot_ts", *[F.col(f"s.{c}").alias(c) for c in ["id", *columns]]))


def critical_episodes(status: DataFrame, stations: DataFrame,
                      low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """Runs of consecutive snapshots in the same critical state, per station.

    A run starts where the state differs from the previous snapshot's; the run
    number is a running count of starts. Both steps work per station and day,
    so a station with a very long history is not a single task.
    """
    snaps = last_row_per_snapshot(status, ["num_bikes_available"])
    caps = stations.select("station_id", "capacity")
    pct = X.occupancy_pct("num_bikes_available", "capacity")
    rows = (snaps.join(caps, "station_id", "inner")
            .select("station_id", "snapshot_ts", X.alert_type(pct, low, high).alias("state")))
    with_prev = Seq.with_neighbor(rows, "station_id", "snapshot_ts", ["state"], "previous")
    starts = with_prev.withColumn(
        "starts", ~F.coalesce(F.col("state") == F.col("prev_state"), F.lit(False))
        | F.col("state").isNull())
    runs = Seq.running_count(starts.drop("prev_snapshot_ts", "prev_state"), "station_id", "snapshot_ts", "starts", "run")
    return (runs.where(F.col("state").isNotNull())
            .groupBy("station_id", "run")
            .agg(F.first("state").alias("alert_type"), F.min("snapshot_ts").alias("started_at"),
                 F.max("snapshot_ts").alias("ended_at"), F.count(F.lit(1)).alias("n_snapshots"))
            .drop("run"))


CRITICAL_EPISODES_SQL = f"""
WITH snaps AS (
  SELECT station_id, snapshot_ts, num_bikes_available FROM station_status
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_ts ORDER BY id DESC) = 1),
r AS (
  SELECT n.station_id, n.snapshot_ts,
         CASE WHEN {S.pct('n.num_bikes_available', 's.capacity')} < 10 THEN 'QUASI_VIDE'
              WHEN {S.pct('n.num_bikes_available', 's.capacity')} > 90 THEN 'QUASI_PLEINE' END AS state
  FROM snaps n JOIN stations s USING (station_id)),
g AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY snapshot_ts)
          - row_number() OVER (PARTITION BY station_id, state ORDER BY snapshot_ts) AS grp
  FROM r)
SELECT station_id, state AS alert_type, min(snapshot_ts) AS started_at, max(snapshot_ts) AS ended_at,
       count(*)::BIGINT AS n_snapshots
FROM g WHERE state IS NOT NULL GROUP BY station_id, state, grp
"""


def station_flow_estimates(status: DataFrame) -> DataFrame:
    """Bike departures and arrivals per station and hour from consecutive snapshots.

    The previous snapshot of each row is found per station and day (see
    ``dockflow.functions.sequences``), so a hot station is spread over its days.
    """
    snaps = (last_row_per_snapshot(status, ["num_bikes_available"])
             .where(F.col("num_bikes_available").isNotNull())
             .select("station_id", "snapshot_ts", "num_bikes_available"))
    paired = Seq.with_neighbor(snaps, "station_id", "snapshot_ts", ["num_bikes_available"], "previous")
    d = F.col("num_bikes_available").cast("long") - F.col("prev_num_bikes_available").cast("long")
    diffs = paired.withColumn("d", d).where(F.col("d").isNotNull())
    return (diffs.groupBy("station_id", X.truncate_to_hour("snapshot_ts").alias("hour"))
            .agg(F.sum(F.when(F.col("d") < 0, -F.col("d")).otherwise(0)).cast("long").alias("departures"),
                 F.sum(F.when(F.col("d") > 0, F.col("d")).otherwise(0)).cast("long").alias("arrivals"),
                 F.count(F.lit(1)).alias("changes")))


STATION_FLOW_ESTIMATES_SQL = """
WITH snaps AS (
  SELECT station_id, snapshot_ts, num_bikes_available FROM station_status
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_ts ORDER BY id DESC) = 1),
d AS (
  SELECT station_id, snapshot_ts,
         num_bikes_available - lag(num_bikes_available) OVER (PARTITION BY station_id ORDER BY snapshot_ts) AS d
  FROM snaps WHERE num_bikes_available IS NOT NULL)
SELECT station_id, date_trunc('hour', snapshot_ts) AS hour,
       sum(CASE WHEN d < 0 THEN -d ELSE 0 END)::BIGINT AS departures,
       sum(CASE WHEN d > 0 THEN d ELSE 0 END)::BIGINT AS arrivals,
       count(*)::BIGINT AS changes
FROM d WHERE d IS NOT NULL GROUP BY ALL
"""


def commune_occupancy_summary(status: DataFrame, stations: DataFrame,
                              low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """Current occupancy per commune as stored (null and '' are separate groups)."""
    occ = kpis.occupancy_with_tenths(status, stations)
    return occ.groupBy("commune").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("num_bikes_available").cast("long").alias("total_bikes"),
        F.sum("num_docks_available").cast("long").alias("total_docks"),
        F.count_if(F.col("occupancy_pct") < low).alias("n_quasi_vides"),
        F.count_if(F.col("occupancy_pct") > high).alias("n_quasi_pleines"),
        X.mean_tenths(F.sum("occupancy_tenths"), F.count("occupancy_tenths")).alias("avg_occupancy_pct"))


COMMUNE_OCCUPANCY_SUMMARY_SQL = f"""
SELECT commune, count(*)::BIGINT AS n_stations, sum(num_bikes_available)::BIGINT AS total_bikes,
       sum(num_docks_available)::BIGINT AS total_docks,
       count(*) FILTER (WHERE occupancy_pct < 10)::BIGINT AS n_quasi_vides,
       count(*) FILTER (WHERE occupancy_pct > 90)::BIGINT AS n_quasi_pleines,
       {S.mean_tenths('sum(round(occupancy_pct * 10))::BIGINT', 'count(occupancy_pct)')} AS avg_occupancy_pct
FROM ({S.OCCUPANCY}) GROUP BY commune
"""


def network_timeline(status: DataFrame) -> DataFrame:
    """Network totals at every snapshot time, over all history rows."""
    return status.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("station_id").alias("n_stations"),
        F.sum("num_bikes_available").cast("long").alias("total_bikes"),
        F.sum("mechanical_available").cast("long").alias("total_mechanical"),
        F.sum("ebike_available").cast("long").alias("total_ebike"),
        F.sum("num_docks_available").cast("long").alias("total_docks"))


NETWORK_TIMELINE_SQL = """
SELECT snapshot_ts, count(*)::BIGINT AS n_rows, count(DISTINCT station_id)::BIGINT AS n_stations,
       sum(num_bikes_available)::BIGINT AS total_bikes, sum(mechanical_available)::BIGINT AS total_mechanical,
       sum(ebike_available)::BIGINT AS total_ebike, sum(num_docks_available)::BIGINT AS total_docks
FROM station_status GROUP BY snapshot_ts
"""


def station_daily_stats(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and day: snapshot count, least, greatest and mean occupancy."""
    sums = (status.groupBy("station_id", F.to_date("snapshot_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_snapshots"), F.sum("num_bikes_available").alias("bikes"),
                 F.count("num_bikes_available").alias("n_bikes"),
                 F.min("num_bikes_available").alias("min_bikes"), F.max("num_bikes_available").alias("max_bikes")))
    cap = F.col("capacity")
    pos = cap > 0

    def pct_of(bikes_col: str) -> F.Column:
        return F.when(pos, X.tenths_to_double(X.pct_tenths(bikes_col, cap))).otherwise(F.lit(0.0))

    avg = F.when(pos, F.when(F.col("n_bikes") > 0, X.tenths_to_double(
        X.rounded_div(F.col("bikes") * 1000, cap.cast("long") * F.col("n_bikes"))))).otherwise(F.lit(0.0))
    return (sums.join(stations.select("station_id", "capacity"), "station_id", "inner")
            .select("station_id", "day", "n_snapshots", pct_of("min_bikes").alias("min_pct"),
                    pct_of("max_bikes").alias("max_pct"), avg.alias("avg_pct")))


STATION_DAILY_STATS_SQL = f"""
WITH g AS (
  SELECT station_id, snapshot_ts::DATE AS day, count(*)::BIGINT AS n_snapshots,
         sum(num_bikes_available)::BIGINT AS bikes, count(num_bikes_available)::BIGINT AS n_bikes,
         min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes
  FROM station_status GROUP BY ALL)
SELECT g.station_id, g.day, g.n_snapshots,
       CASE WHEN s.capacity > 0 THEN CASE WHEN g.min_bikes IS NOT NULL THEN {S.pct('g.min_bikes', 's.capacity')} END ELSE 0.0 END AS min_pct,
       CASE WHEN s.capacity > 0 THEN CASE WHEN g.max_bikes IS NOT NULL THEN {S.pct('g.max_bikes', 's.capacity')} END ELSE 0.0 END AS max_pct,
       CASE WHEN s.capacity > 0 THEN CASE WHEN g.n_bikes > 0 THEN {S.rounded_div('1000 * g.bikes', 's.capacity * g.n_bikes')}::DOUBLE / 10.0 END ELSE 0.0 END AS avg_pct
FROM g JOIN stations s USING (station_id)
"""


def ebike_share_trend(status: DataFrame) -> DataFrame:
    """Network e-bike share of available bikes by weekday (0 = Sunday) and hour."""
    g = status.groupBy(X.day_of_week().alias("day_of_week"), X.hour_of_day().alias("hour_of_day")).agg(
        F.sum("ebike_available").cast("long").alias("total_ebike"),
        F.sum("num_bikes_available").cast("long").alias("total_bikes"))
    pct = F.when(F.col("total_bikes") > 0, X.ratio_pct("total_ebike", "total_bikes")).otherwise(F.lit(0.0))
    return g.withColumn("ebike_pct", pct)


EBIKE_SHARE_TREND_SQL = f"""
WITH g AS (
  SELECT dayofweek(snapshot_ts)::INT AS day_of_week, hour(snapshot_ts)::INT AS hour_of_day,
         sum(ebike_available)::BIGINT AS total_ebike, sum(num_bikes_available)::BIGINT AS total_bikes
  FROM station_status GROUP BY ALL)
SELECT *, CASE WHEN total_bikes > 0 THEN {S.pct('total_ebike', 'total_bikes')} ELSE 0.0 END AS ebike_pct FROM g
"""


NETWORK_TREND_SCHEMA = "day_of_week int, hour_of_day int, avg_occupancy_pct double, nb_snapshots bigint, nb_stations bigint"


def _exact_mean(keys: list[str], totals: list[str]):
    """Exact mean of per-row percentages for one group of ``keys``, and the sums of its ``totals``.

    Input rows are per capacity: bikes summed over rows of that capacity and the
    count of rows with a percentage. Rational arithmetic keeps ties exact.
    Built as a closure so that tasks receive it by value.
    """

    def mean(pdf: pd.DataFrame) -> pd.DataFrame:
        total = Fraction(0)
        n = 0
        for cap, bikes, n_pct in zip(pdf["cap"], pdf["bikes"], pdf["n_pct"]):
            n += int(n_pct)
            if int(cap) > 0 and int(n_pct) > 0:
                total += Fraction(int(bikes) * 100, int(cap))
        avg = None
        if n > 0:
            tenths = total * 10 / n
            sign = -1 if tenths < 0 else 1
            avg = sign * int(abs(tenths) + Fraction(1, 2)) / 10.0
        return pdf[keys].head(1).assign(avg_occupancy_pct=[avg], **{c: [int(pdf[c].sum())] for c in totals})

    return mean


def network_hourly_trend(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean station occupancy across the network by weekday and hour.

    Per-row percentages have different denominators, so the exact mean is a sum
    of fractions. The history is reduced to (weekday, hour, capacity) sums in
    Spark; only those few rows per group reach the exact rational step.
    """
    per_station = (status.groupBy("station_id", X.day_of_week().alias("day_of_week"), X.hour_of_day().alias("hour_of_day"))
                   .agg(F.sum("num_bikes_available").alias("bikes"), F.count("num_bikes_available").alias("n_bikes"),
                        F.count(F.lit(1)).alias("nb_snapshots"))
                   .join(stations.select("station_id", "capacity"), "station_id", "inner"))
    pos = F.col("capacity") > 0
    per_cap = (per_station.groupBy("day_of_week", "hour_of_day",
                                   F.when(pos, F.col("capacity")).otherwise(F.lit(0)).cast("long").alias("cap"))
               .agg(F.sum(F.when(pos, F.col("bikes")).otherwise(F.lit(0))).cast("long").alias("bikes"),
                    F.sum(F.when(pos, F.col("n_bikes")).otherwise(F.col("nb_snapshots"))).cast("long").alias("n_pct"),
                    F.sum("nb_snapshots").cast("long").alias("nb_snapshots"),
                    # A station has one capacity, so its (weekday, hour) row lands in exactly one group.
                    F.count(F.lit(1)).alias("nb_stations")))
    return per_cap.groupBy("day_of_week", "hour_of_day").applyInPandas(
        _exact_mean(["day_of_week", "hour_of_day"], ["nb_snapshots", "nb_stations"]), NETWORK_TREND_SCHEMA)


COMMUNE_TREND_SCHEMA = ("commune string, day date, avg_occupancy_pct double, snapshots_quasi_vide bigint, "
                        "snapshots_quasi_pleine bigint, total_snapshots bigint")


def commune_daily_trend(status: DataFrame, stations: DataFrame, low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """Mean occupancy and critical snapshot counts per commune and day, for the morning report.

    The history is first reduced to how often each station reported each number of
    bikes in a day, then to one row per commune, day and capacity; only those reach
    the exact mean. Communes are taken as stored: null and '' are separate groups.
    """
    days = (status.groupBy("station_id", F.to_date("snapshot_ts").alias("day"), "num_bikes_available")
            .agg(F.count(F.lit(1)).alias("n"))
            .join(stations.select("station_id", "commune", "capacity"), "station_id"))
    bikes, _ = X.unrounded_pct_parts()
    is_low, is_high = X.is_low_unrounded(low=low), X.is_high_unrounded(high=high)
    sums = {"bikes": bikes * F.col("n"), "n_pct": F.when(bikes.isNotNull(), F.col("n")), "snapshots_quasi_vide": F.when(is_low, F.col("n")),
            "snapshots_quasi_pleine": F.when(is_high, F.col("n")), "total_snapshots": F.col("n")}
    per_capacity = days.groupBy("commune", "day", F.when(F.col("capacity") > 0, F.col("capacity")).otherwise(0).alias("cap")).agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in sums.items()])
    return per_capacity.groupBy("commune", "day").applyInPandas(
        _exact_mean(["commune", "day"], ["snapshots_quasi_vide", "snapshots_quasi_pleine", "total_snapshots"]), COMMUNE_TREND_SCHEMA)


def critical_hotspots_by_hour(status: DataFrame, stations: DataFrame,
                              low: int = X.LOW_PCT, high: int = X.HIGH_PCT) -> DataFrame:
    """Nearly empty and nearly full snapshot counts per commune and hour of day
    (unrounded thresholds, current capacity)."""
    hist = (status.groupBy("station_id", X.hour_of_day().alias("hour_of_day"), "num_bikes_available")
            .agg(F.count(F.lit(1)).alias("n"))
            .join(stations.select("station_id", "commune", "capacity"), "station_id", "inner"))
    lo = X.is_low_unrounded("num_bikes_available", "capacity", low)
    hi = X.is_high_unrounded("num_bikes_available", "capacity", high)
    return hist.groupBy("commune", "hour_of_day").agg(
        F.sum(F.when(lo, F.col("n")).otherwise(0)).cast("long").alias("snapshots_quasi_vide"),
        F.sum(F.when(hi, F.col("n")).otherwise(0)).cast("long").alias("snapshots_quasi_pleine"),
        F.sum("n").cast("long").alias("total_snapshots"),
        F.count_distinct("station_id").alias("n_stations"))


CRITICAL_HOTSPOTS_BY_HOUR_SQL = """
SELECT s.commune, hour(h.snapshot_ts)::INT AS hour_of_day,
       count(*) FILTER (WHERE CASE WHEN s.capacity > 0 THEN 100 * h.num_bikes_available::BIGINT < 10 * s.capacity::BIGINT ELSE true END)::BIGINT AS snapshots_quasi_vide,
       count(*) FILTER (WHERE CASE WHEN s.capacity > 0 THEN 100 * h.num_bikes_available::BIGINT > 90 * s.capacity::BIGINT ELSE false END)::BIGINT AS snapshots_quasi_pleine,
       count(*)::BIGINT AS total_snapshots, count(DISTINCT h.station_id)::BIGINT AS n_stations
FROM station_status h JOIN stations s USING (station_id)
GROUP BY ALL
"""


def station_service_rate(status: DataFrame) -> DataFrame:
    """Share of each station's snapshots with all three service flags true."""
    ok = F.coalesce(F.col("is_installed") & F.col("is_renting") & F.col("is_returning"), F.lit(False))
    g = status.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_snapshots"), F.count_if(ok).alias("in_service"))
    return g.withColumn("service_pct", X.ratio_pct("in_service", "n_snapshots"))


STATION_SERVICE_RATE_SQL = f"""
WITH g AS (
  SELECT station_id, count(*)::BIGINT AS n_snapshots,
         count(*) FILTER (WHERE coalesce(is_installed AND is_renting AND is_returning, false))::BIGINT AS in_service
  FROM station_status GROUP BY station_id)
SELECT *, {S.pct('in_service', 'n_snapshots')} AS service_pct FROM g
"""


def approx_occupancy_quantiles(status: DataFrame, stations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each station's unrounded occupancy.

    ``percentile_approx`` keeps a mergeable sketch per station in each task, so
    the history is never sorted per station; its rank error is n / accuracy.
    """
    cap = F.col("capacity")
    value = F.when(cap > 0, F.col("num_bikes_available").cast("double") * 100.0 / cap.cast("double")).otherwise(F.lit(0.0))
    rows = (status.select("station_id", "num_bikes_available")
            .join(stations.select("station_id", "capacity"), "station_id", "inner")
            .select("station_id", value.alias("v")).where(F.col("v").isNotNull()))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("station_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_stations_daily(status: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate distinct reporting stations per day (HyperLogLog++)."""
    return (status.groupBy(F.to_date("snapshot_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("station_id", rsd).cast("long").alias("approx_stations")))
