"""From landed feed documents to staging and curated rows.

``FeedRecords`` parses the landed documents once and exposes the cleaned
information and status records. Validation names every reason a poll must
not be loaded; curation joins each status record to the last information
record of its station within the same poll. A poll is rejected whole, so
one bad record never leaves a poll half loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import expressions as X
from dockflow.functions import feed_sql as FS
from dockflow.session import scratch_dir
from dockflow.sources import feeds as FD

STAGING_STATION_COLUMNS = ["poll_id", "pos", "station_id", "name", "capacity", "lat", "lon", "commune", "code_insee"]
STAGING_STATUS_COLUMNS = [
    "poll_id", "pos", "station_id", "num_bikes_available", "num_docks_available", "mechanical_available",
    "ebike_available", "is_installed", "is_renting", "is_returning",
]
CURATED_COLUMNS = [
    "poll_id", "pos", "snapshot_ts", "station_id", "has_info", "name", "capacity", "lat", "lon", "commune",
    "code_insee", "num_bikes_available", "num_docks_available", "mechanical_available", "ebike_available",
    "is_installed", "is_renting", "is_returning", "occupancy_pct",
]
ATTRIBUTES = ["name", "capacity", "lat", "lon", "commune", "code_insee"]

# Why a landed poll must not be loaded.
REASONS = [
    "missing_document", "unparseable", "null_envelope", "null_name", "bad_station_id",
    "null_bike_types", "null_capacity", "null_bikes", "too_long",
]

# Warehouse column limits, in Unicode code points.
NAME_MAX, COMMUNE_MAX, CODE_INSEE_MAX = 512, 255, 10


@dataclass
class FeedRecords:
    """Parsed documents, their cleaned records and the checks of each poll."""

    docs: DataFrame
    information: DataFrame
    status: DataFrame
    checks: DataFrame | None = None
    work_dir: str | None = None
    curated_rows: DataFrame | None = None
    typed: DataFrame | None = None

    @classmethod
    def from_files(cls, files: DataFrame, materialize: bool = True, partitions: int | None = None,
                   work_dir: str | None = None) -> "FeedRecords":
        """Parse the landed files once.

        With ``materialize`` the typed records, then the checks of every poll, are
        written as Parquet tables under ``work_dir`` (default: a new folder
        under the shared checkpoint folder) and read back. Every query derived
        from them (validation, staging, curation, coverage, loads) reads
        compact typed rows instead of parsing the JSON again, and a lost
        executor does not re-parse either.
        """
        spark = files.sparkSession
        typed = FD.typed_records(FD.parsed_documents(files, partitions))
        folder = None
        if materialize:
            folder = work_dir or scratch_dir(spark, "feed-records")
            typed.write.mode("overwrite").parquet(f"{folder}/typed")
            typed = spark.read.schema(typed.schema).parquet(f"{folder}/typed")
        docs = (typed.groupBy("poll_id", "feed")
                .agg(F.max("snapshot_ts").alias("snapshot_ts"), F.max("snapshot_date").alias("snapshot_date"),
                     F.bool_and("parses").alias("parses"), F.bool_or("null_envelope").alias("null_envelope")))
        recs = typed.where(F.col("pos").isNotNull())
        info = recs.where(F.col("feed") == FD.INFORMATION).select(
            "poll_id", "snapshot_ts", "snapshot_date", "pos", "station_id", *ATTRIBUTES, "null_name")
        status = recs.where(F.col("feed") == FD.STATUS).select(
            "poll_id", "snapshot_ts", "snapshot_date", "pos", "station_id", "num_bikes_available",
            "num_docks_available", "mechanical_available", "ebike_available", "is_installed", "is_renting",
            "is_returning", "null_bike_types")
        out = cls(docs, info, status, work_dir=folder)
        out.typed = typed
        if folder is not None:
            checks = out.poll_checks()
            checks.write.mode("overwrite").parquet(f"{folder}/poll_checks")
            out.checks = spark.read.schema(checks.schema).parquet(f"{folder}/poll_checks")
        return out

    def last_information(self) -> DataFrame:
        """Per poll and station, the last information record (greatest pos) wins."""
        return (self.information.where(F.col("station_id").isNotNull())
                .groupBy("poll_id", "station_id")
                .agg(F.max(F.struct("pos", *ATTRIBUTES)).alias("i"))
                .select("poll_id", "station_id", F.col("i.pos").alias("info_pos"),
                        *[F.col(f"i.{a}").alias(a) for a in ATTRIBUTES]))

    def matched(self) -> DataFrame:
        """Every status record with its station's matched information, if any."""
        return (self.status.join(self.last_information(), ["poll_id", "station_id"], "left")
                .withColumn("has_info", F.col("info_pos").isNotNull()))

    def poll_checks(self) -> DataFrame:
        """One row per landed poll with the array of reasons it must not be loaded (empty: accepted).

        Document- and record-level checks are one conditional aggregation per
        poll over the typed records; only the capacity checks need the join of
        each status record to its station's information.
        """
        t = self.typed
        is_info = F.col("feed") == FD.INFORMATION
        is_status = F.col("feed") == FD.STATUS
        record = F.col("pos").isNotNull()
        long_text = ((X.code_points("name") > NAME_MAX) | (X.code_points("commune") > COMMUNE_MAX)
                     | (X.code_points("code_insee") > CODE_INSEE_MAX))

        def any_of(cond):
            return F.bool_or(F.coalesce(cond, F.lit(False)))

        per_poll = t.groupBy("poll_id").agg(
            F.max("snapshot_ts").alias("snapshot_ts"), F.max("snapshot_date").alias("snapshot_date"),
            any_of(is_info).alias("has_information"), any_of(is_status).alias("has_status"),
            any_of(~F.col("parses")).alias("unparseable"), any_of(F.col("null_envelope")).alias("null_envelope"),
            any_of(is_info & record & F.col("null_name")).alias("null_name"),
            any_of(is_info & record & long_text).alias("too_long"),
            any_of(is_status & record & F.coalesce(F.col("station_id") == 0, F.lit(True))).alias("bad_station_id"),
            any_of(is_status & record & F.col("null_bike_types")).alias("null_bike_types"))
        matched = self.matched().groupBy("poll_id").agg(
            any_of(F.col("has_info") & F.col("capacity").isNull()).alias("null_capacity"),
            any_of((F.col("capacity") > 0) & F.col("num_bikes_available").isNull()).alias("null_bikes"))
        flags = per_poll.join(matched, "poll_id", "left")
        checks = {
            "missing_document": ~(F.col("has_information") & F.col("has_status")),
            "unparseable": F.col("unparseable"),
            "null_envelope": F.col("null_envelope"),
            "null_name": F.col("null_name"),
            "bad_station_id": F.col("bad_station_id"),
            "null_bike_types": F.col("null_bike_types"),
            "null_capacity": F.col("null_capacity"),
            "null_bikes": F.col("null_bikes"),
            "too_long": F.col("too_long"),
        }
        hits = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in checks.items()]))
        return flags.select("poll_id", "snapshot_ts", "snapshot_date", "has_information", "has_status",
                            "unparseable", "null_envelope", hits.alias("reasons"))

    def _checks_table(self) -> DataFrame:
        return self.checks if self.checks is not None else self.poll_checks()

    def polls(self) -> DataFrame:
        """One row per landed poll: which documents it has and whether they parse."""
        return self._checks_table().drop("reasons")

    def reasons(self) -> DataFrame:
        """One row per (poll_id, reason) for every poll that must not be loaded."""
        return self._checks_table().select("poll_id", F.explode("reasons").alias("reason"))

    def accepted_polls(self) -> DataFrame:
        """Landed polls with no reason to reject them (small: one row per poll)."""
        return self._checks_table().where(F.size("reasons") == 0).drop("reasons")

    def staging_stations(self) -> DataFrame:
        return (self.information.join(self.accepted_polls().select("poll_id"), "poll_id", "left_semi")
                .select(*STAGING_STATION_COLUMNS))

    def staging_statuses(self) -> DataFrame:
        return (self.status.join(self.accepted_polls().select("poll_id"), "poll_id", "left_semi")
                .select(*STAGING_STATUS_COLUMNS))

    def curated(self) -> DataFrame:
        """One curated row per status record of every accepted poll.

        When the records are materialized, the curated rows are written once to
        the work folder on first use, so zones, loads and exports share them.
        """
        if self.curated_rows is not None:
            return self.curated_rows
        rows = curate(self.matched().join(self.accepted_polls().select("poll_id"), "poll_id", "left_semi"))
        if self.work_dir is None:
            return rows
        rows.write.mode("overwrite").parquet(f"{self.work_dir}/curated")
        self.curated_rows = rows.sparkSession.read.schema(rows.schema).parquet(f"{self.work_dir}/curated").select(*CURATED_COLUMNS)
        return self.curated_rows


def curated_occupancy(bikes: str = "num_bikes_available", capacity: str = "capacity") -> F.Column:
    """The curated zone's percentage: a double, rounded to one decimal, ties to even."""
    return F.when(F.col(capacity) > 0, F.bround(F.col(bikes) / F.col(capacity) * 100, 1)).otherwise(F.lit(0.0))


def curate(matched: DataFrame) -> DataFrame:
    return matched.select(
        "poll_id", "pos", "snapshot_ts", "station_id", "has_info",
        *[F.when(F.col("has_info"), F.col(a)).alias(a) for a in ATTRIBUTES],
        "num_bikes_available", "num_docks_available", "mechanical_available", "ebike_available",
        "is_installed", "is_renting", "is_returning",
        curated_occupancy().cast("double").alias("occupancy_pct"))


VALIDATE_FEED_POLLS_SQL = f"{FS.FEED_CTES}\nSELECT poll_id, reason FROM reasons"

STAGING_STATIONS_SQL = f"""{FS.FEED_CTES}
SELECT poll_id, pos, station_id, name, capacity, lat, lon, commune, code_insee
FROM info WHERE poll_id IN (SELECT poll_id FROM accepted)
"""

STAGING_STATUSES_SQL = f"""{FS.FEED_CTES}
SELECT poll_id, pos, station_id, num_bikes_available, num_docks_available, mechanical_available, ebike_available,
       is_installed, is_renting, is_returning
FROM status WHERE poll_id IN (SELECT poll_id FROM accepted)
"""

CURATED_COLUMNS_SQL = """
SELECT poll_id, pos, strptime(poll_id, '%Y%m%dT%H%M%S') AS snapshot_ts, station_id, has_info,
       name, capacity, lat, lon, commune, code_insee,
       num_bikes_available, num_docks_available, mechanical_available, ebike_available,
       is_installed, is_renting, is_returning,
       CASE WHEN capacity > 0 THEN round_even(num_bikes_available::DOUBLE / capacity * 100, 1) ELSE 0.0 END AS occupancy_pct
FROM matched"""

CURATED_SQL = f"""{FS.FEED_CTES}{CURATED_COLUMNS_SQL}
WHERE poll_id IN (SELECT poll_id FROM accepted)
"""

LATEST_CURATED_SQL = f"""{FS.FEED_CTES}{CURATED_COLUMNS_SQL}
WHERE poll_id = (SELECT max(poll_id) FROM accepted)
"""


UNLOADED_POLLS_SQL = f"""{FS.FEED_CTES},
runs AS (SELECT poll_id, count(*)::BIGINT AS runs, arg_max(status, run_id) AS last_status
         FROM ingestion_runs GROUP BY poll_id)
SELECT docs.poll_id, has_info_doc AS has_information, has_status_doc AS has_status,
       docs.poll_id IN (SELECT poll_id FROM reasons) AS rejected,
       coalesce(runs.runs, 0)::BIGINT AS runs, runs.last_status
FROM docs LEFT JOIN runs USING (poll_id)
WHERE docs.poll_id NOT IN (SELECT poll_id FROM ingestion_runs WHERE status = 'success')
"""

POLL_COVERAGE_SQL = f"""{FS.FEED_CTES},
ok AS (SELECT poll_id FROM docs WHERE has_info_doc AND has_status_doc AND NOT unparseable),
pi AS (SELECT poll_id, station_id, count(*) AS n FROM info WHERE station_id IS NOT NULL GROUP BY ALL),
ps AS (SELECT poll_id, station_id, count(*) AS n FROM status GROUP BY ALL),
ni AS (SELECT poll_id, count(*) AS n FROM info GROUP BY ALL),
both_sides AS (SELECT coalesce(ps.poll_id, pi.poll_id) AS poll_id, coalesce(ps.station_id, pi.station_id) AS station_id,
                      coalesce(ps.n, 0) AS ns, pi.n AS ni
               FROM ps FULL OUTER JOIN pi ON ps.poll_id = pi.poll_id AND ps.station_id = pi.station_id),
agg AS (SELECT poll_id, sum(ns) AS status_records,
               sum(CASE WHEN ni IS NULL THEN ns ELSE 0 END) AS status_without_info,
               sum(CASE WHEN station_id IS NOT NULL AND ni > 0 AND ns = 0 THEN 1 ELSE 0 END) AS info_without_status,
               sum(CASE WHEN station_id IS NOT NULL AND ns > 1 THEN ns - 1 ELSE 0 END) AS repeated_status,
               sum(CASE WHEN station_id IS NOT NULL AND ni > 1 THEN ni - 1 ELSE 0 END) AS repeated_info
        FROM both_sides GROUP BY poll_id)
SELECT ok.poll_id, coalesce(ni.n, 0)::BIGINT AS info_records, coalesce(agg.status_records, 0)::BIGINT AS status_records,
       coalesce(agg.status_without_info, 0)::BIGINT AS status_without_info,
       coalesce(agg.info_without_status, 0)::BIGINT AS info_without_status,
       coalesce(agg.repeated_status, 0)::BIGINT AS repeated_status,
       coalesce(agg.repeated_info, 0)::BIGINT AS repeated_info
FROM ok LEFT JOIN agg USING (poll_id) LEFT JOIN ni USING (poll_id)
"""

STATION_ATTRIBUTE_CHANGES_SQL = f"""{FS.FEED_CTES},
parsed_info AS (SELECT DISTINCT poll_id FROM v WHERE feed = 'station_information' AND doc IS NOT NULL),
p AS (
  SELECT station_id, poll_id, name, capacity, lat, lon, commune, code_insee,
         lag(poll_id) OVER w AS prev_poll_id, lag(name) OVER w AS prev_name, lag(capacity) OVER w AS prev_capacity,
         lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon, lag(commune) OVER w AS prev_commune,
         lag(code_insee) OVER w AS prev_code_insee
  FROM last_info WHERE poll_id IN (SELECT poll_id FROM parsed_info)
  WINDOW w AS (PARTITION BY station_id ORDER BY poll_id)),
c AS (
  SELECT *, list_filter([
      CASE WHEN name IS DISTINCT FROM prev_name THEN 'name' END,
      CASE WHEN capacity IS DISTINCT FROM prev_capacity THEN 'capacity' END,
      CASE WHEN lat IS DISTINCT FROM prev_lat THEN 'lat' END,
      CASE WHEN lon IS DISTINCT FROM prev_lon THEN 'lon' END,
      CASE WHEN commune IS DISTINCT FROM prev_commune THEN 'commune' END,
      CASE WHEN code_insee IS DISTINCT FROM prev_code_insee THEN 'code_insee' END], lambda x: x IS NOT NULL) AS changed
  FROM p WHERE prev_poll_id IS NOT NULL)
SELECT station_id, prev_poll_id, poll_id, prev_name AS old_name, name AS new_name,
       prev_capacity AS old_capacity, capacity AS new_capacity, changed
FROM c WHERE len(changed) > 0
"""


def landed_file_audit(files: DataFrame) -> DataFrame:
    """One row per distinct path: poll, feed, copies, size, parseability and landing delay."""
    FD.accept_repeated_keys(files.sparkSession)
    per_path = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("landed_at"), F.first("body").alias("body"))
    parts = FD.with_file_parts(per_path)
    return parts.select(
        "path", "feed", "poll_id", "landed_at", "copies",
        F.octet_length("body").cast("long").alias("bytes"),
        FD.is_json("body").alias("parses"),
        X.whole_seconds_between("snapshot_ts", "landed_at").alias("delay_seconds"))


LANDED_FILE_AUDIT_SQL = r"""
WITH p AS (
  SELECT path, min(landed_at) AS landed_at, count(*)::BIGINT AS copies, any_value(body) AS body
  FROM feed_files GROUP BY path),
q AS (
  SELECT *, regexp_extract(path, '(?:^|/)(station_information|station_status)_(\d{8}T\d{6})\.json$', 1) AS f,
            regexp_extract(path, '(?:^|/)(station_information|station_status)_(\d{8}T\d{6})\.json$', 2) AS s
  FROM p)
SELECT path, nullif(f, '') AS feed, nullif(s, '') AS poll_id, landed_at, copies,
       strlen(body)::BIGINT AS bytes, json_valid(body) AS parses,
       ((epoch_us(landed_at) - epoch_us(strptime(nullif(s, ''), '%Y%m%dT%H%M%S'))) // 1000000)::BIGINT AS delay_seconds
FROM q
"""


def poll_coverage(files: DataFrame) -> DataFrame:
    """Per poll with both documents landed and parsed: how its two feeds agree."""
    fr = FeedRecords.from_files(files)
    polls = (fr.polls().where(F.col("has_information") & F.col("has_status") & ~F.col("unparseable"))
             .select("poll_id"))
    per_info = (fr.information.where(F.col("station_id").isNotNull())
                .groupBy("poll_id", "station_id").agg(F.count(F.lit(1)).alias("ni")))
    per_status = (fr.status.groupBy("poll_id", "station_id").agg(F.count(F.lit(1)).alias("ns")))
    both = per_status.join(per_info, ["poll_id", "station_id"], "full_outer")
    ns, ni = F.coalesce(F.col("ns"), F.lit(0)), F.coalesce(F.col("ni"), F.lit(0))
    keyed = F.col("station_id").isNotNull()
    agg = both.groupBy("poll_id").agg(
        F.sum(ns).cast("long").alias("status_records"),
        F.sum(F.when(F.col("ni").isNull(), ns).otherwise(0)).cast("long").alias("status_without_info"),
        F.sum(F.when(keyed & (ni > 0) & (ns == 0), 1).otherwise(0)).cast("long").alias("info_without_status"),
        F.sum(F.when(keyed & (ns > 1), ns - 1).otherwise(0)).cast("long").alias("repeated_status"),
        F.sum(F.when(keyed & (ni > 1), ni - 1).otherwise(0)).cast("long").alias("repeated_info"))
    info_counts = fr.information.groupBy("poll_id").agg(F.count(F.lit(1)).alias("info_records"))
    zero = F.lit(0).cast("long")
    return (polls.join(agg, "poll_id", "left").join(info_counts, "poll_id", "left")
            .select("poll_id",
                    F.coalesce(F.col("info_records"), zero).alias("info_records"),
                    F.coalesce(F.col("status_records"), zero).alias("status_records"),
                    F.coalesce(F.col("status_without_info"), zero).alias("status_without_info"),
                    F.coalesce(F.col("info_without_status"), zero).alias("info_without_status"),
                    F.coalesce(F.col("repeated_status"), zero).alias("repeated_status"),
                    F.coalesce(F.col("repeated_info"), zero).alias("repeated_info")))


def station_attribute_changes(files: DataFrame) -> DataFrame:
    """Renames, resizes and moves between consecutive information feeds of each station."""
    fr = FeedRecords.from_files(files)
    parsed_info = (fr.docs.where((F.col("feed") == FD.INFORMATION) & F.col("parses"))
                   .select("poll_id").distinct())
    last = fr.last_information().join(parsed_info, "poll_id", "left_semi")
    w = Window.partitionBy("station_id").orderBy("poll_id")
    prev = {a: F.lag(a).over(w) for a in ["poll_id", *ATTRIBUTES]}
    with_prev = last.select("station_id", "poll_id", *ATTRIBUTES,
                            *[e.alias(f"prev_{a}") for a, e in prev.items()])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(a).eqNullSafe(F.col(f"prev_{a}")), F.lit(a)) for a in ATTRIBUTES]))
    return (with_prev.where(F.col("prev_poll_id").isNotNull())
            .withColumn("changed", changed).where(F.size("changed") > 0)
            .select("station_id", "prev_poll_id", "poll_id",
                    F.col("prev_name").alias("old_name"), F.col("name").alias("new_name"),
                    F.col("prev_capacity").alias("old_capacity"), F.col("capacity").alias("new_capacity"),
                    "changed"))


def unloaded_polls(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed polls with no successful load, with their documents, rejection and run history."""
    fr = FeedRecords.from_files(files)
    rejected = fr.reasons().select("poll_id").distinct().withColumn("rejected", F.lit(True))
    loaded = runs.where(F.col("status") == "success").select("poll_id").distinct()
    history = runs.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("runs"), F.max(F.struct("run_id", "status")).alias("last"))
    zero = F.lit(0).cast("long")
    return (fr.polls().join(loaded, "poll_id", "left_anti")
            .join(rejected, "poll_id", "left").join(history, "poll_id", "left")
            .select("poll_id", "has_information", "has_status",
                    F.coalesce(F.col("rejected"), F.lit(False)).alias("rejected"),
                    F.coalesce(F.col("runs"), zero).alias("runs"),
                    F.col("last.status").alias("last_status")))


class NoCuratedPoll(RuntimeError):
    """Raised when no landed poll is accepted."""


def latest_curated(files: DataFrame) -> DataFrame:
    """Curated rows of the newest accepted poll only; raises when no poll is accepted."""
    fr = FeedRecords.from_files(files)
    newest = fr.accepted_polls().agg(F.max("poll_id").alias("p")).first()["p"]
    if newest is None:
        raise NoCuratedPoll("no accepted poll among the landed documents")
    return fr.curated().where(F.col("poll_id") == newest)


EXPORT_KEYS = [
    "station_id", "name", "capacity", "lat", "lon", "commune", "code_insee", "num_bikes_available",
    "num_docks_available", "mechanical_available", "ebike_available", "is_installed", "is_renting",
    "is_returning", "snapshot_ts", "occupancy_pct",
]


def curated_documents(curated: DataFrame, polls: DataFrame) -> DataFrame:
    """One JSON array document per poll, rows in pos order; an empty poll gives [].

    A poll's rows come from one landed document, so each group is bounded by
    the size of a single feed document.
    """
    obj = F.struct(*[X.iso_seconds("snapshot_ts").alias("snapshot_ts") if k == "snapshot_ts"
                     else F.col(k) for k in EXPORT_KEYS])
    per_poll = (curated.groupBy("poll_id")
                .agg(F.sort_array(F.collect_list(F.struct(F.col("pos"), obj.alias("o")))).alias("rows"))
                .select("poll_id", F.transform("rows", lambda r: r["o"]).alias("rows")))
    return (polls.select("poll_id", "snapshot_date").join(per_poll, "poll_id", "left")
            .select("poll_id", "snapshot_date",
                    F.coalesce(F.to_json(F.col("rows"), {"ignoreNullFields": "false"}), F.lit("[]")).alias("document")))
