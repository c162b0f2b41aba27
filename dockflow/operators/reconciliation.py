"""Whether the history holds what the feeds said, and putting right what was loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import expressions as X
from dockflow.functions import feed_sql as FS
from dockflow.operators.ingest import FeedRecords

#: What a history row and the feed record it came from have in common, besides the time.
REPORTED = ["station_id", "num_bikes_available", "num_docks_available", "mechanical_available", "ebike_available",
            "is_installed", "is_renting", "is_returning"]


def verify_loaded_polls(records: FeedRecords, status: DataFrame, runs: DataFrame) -> DataFrame:
    """Per successful load of an accepted poll, how its history rows agree with the poll's documents.

    Both sides are bags of rows: equal rows are counted on each side, and as many of
    them match as the smaller count says. A changed row is thus one missing and one
    surplus row. History keeps fractions of a second that file names don't have, so
    times are compared to the second.
    """
    judged = (runs.where(F.col("status") == "success")
              .join(records.accepted_polls().select("poll_id"), "poll_id", "left_semi").select("run_id", "poll_id"))
    loads = judged.distinct()
    second = X.floor_div(X.epoch_micros("snapshot_ts"), 1_000_000).alias("second")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    expected = records.curated().join(loads, "poll_id").select("run_id", second, *REPORTED, one.alias("fed"), none.alias("held"))
    found = (status.join(loads.select("run_id").distinct(), "run_id", "left_semi")
             .select("run_id", second, *REPORTED, none.alias("fed"), one.alias("held")))
    # A run id that the ledger gives to two polls is judged against each of them.
    alike = (expected.unionByName(found).groupBy("run_id", "second", *REPORTED)
             .agg(F.sum("fed").alias("fed"), F.sum("held").alias("held")))
    per_run = alike.groupBy("run_id").agg(F.sum("fed").alias("fed"), F.sum("held").alias("held"),
                                          F.sum(F.least("fed", "held")).alias("matching_rows"))
    counts = judged.join(per_run, "run_id", "left").fillna(0, ["fed", "held", "matching_rows"])
    return counts.select("run_id", "poll_id", F.col("fed").alias("expected_rows"), F.col("held").alias("history_rows"),
                         "matching_rows", (F.col("fed") - F.col("matching_rows")).alias("missing_rows"),
                         (F.col("held") - F.col("matching_rows")).alias("surplus_rows"))


VERIFY_LOADED_POLLS_SQL = f"""{FS.FEED_CTES},
judged AS (
  SELECT run_id, poll_id FROM ingestion_runs
  WHERE status = 'success' AND poll_id IN (SELECT poll_id FROM accepted)),
fed AS (
  SELECT run_id, strptime(poll_id, '%Y%m%dT%H%M%S') AS at, {', '.join(REPORTED)}, count(*) AS n
  FROM status JOIN judged USING (poll_id) GROUP BY ALL),
held AS (
  SELECT run_id, date_trunc('second', snapshot_ts) AS at, {', '.join(f'h.{c}' for c in REPORTED)}, count(*) AS n
  FROM station_status h JOIN judged USING (run_id) GROUP BY ALL),
alike AS (
  SELECT fed.run_id, sum(least(fed.n, held.n)) AS n
  FROM fed JOIN held ON fed.run_id = held.run_id AND fed.at = held.at
       AND {' AND '.join(f'fed.{c} IS NOT DISTINCT FROM held.{c}' for c in REPORTED)}
  GROUP BY ALL),
counts AS (
  SELECT run_id, poll_id, coalesce((SELECT sum(n) FROM fed WHERE fed.run_id = j.run_id), 0)::BIGINT AS expected_rows,
         coalesce((SELECT sum(n) FROM held WHERE held.run_id = j.run_id), 0)::BIGINT AS history_rows,
         coalesce((SELECT n FROM alike WHERE alike.run_id = j.run_id), 0)::BIGINT AS matching_rows
  FROM judged j)
SELECT *, expected_rows - matching_rows AS missing_rows, history_rows - matching_rows AS surplus_rows FROM counts
"""


def repeated_loads_marked(status: DataFrame) -> DataFrame:
    """The history with ``surplus``: whether a row's snapshot was loaded again later.

    Rows of one station and snapshot with the same load time belong to one load, and
    the load with the greatest id stays whole. Only snapshots with several load times
    need a decision, so the history itself is joined to those few and not sorted.
    """
    repeated = (status.groupBy("station_id", "snapshot_ts")
                .agg(F.max(F.struct("id", "ingested_at"))["ingested_at"].alias("kept_load"),
                     F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
                .where(F.col("first") < F.col("last")).select("station_id", "snapshot_ts", "kept_load"))
    return (status.join(repeated, ["station_id", "snapshot_ts"], "left")
            .withColumn("surplus", F.coalesce(F.col("ingested_at") != F.col("kept_load"), F.lit(False)))
            .select(*status.columns, "surplus"))


REPAIR_REPEATED_LOADS_SQL = """
SELECT * FROM station_status
QUALIFY ingested_at = arg_max(ingested_at, id) OVER (PARTITION BY station_id, snapshot_ts)
"""
