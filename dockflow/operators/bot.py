"""Chat commands sent to the operations bot, and their replies.

Supported commands: ``/kpi`` (network key figures), ``/top_critiques`` (the
ten stations needing action) and ``/station <text>`` (current state of the
stations whose name contains the text). A command may carry a ``@botname``
suffix and any case; repeated deliveries of a message count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import expressions as X
from dockflow.functions import feed_sql as FS
from dockflow.operators import kpis, reports

COMMANDS = ["kpi", "top_critiques", "station"]


def parse_bot_commands(messages: DataFrame) -> DataFrame:
    """One row per distinct (chat_id, message_id) whose text is a supported command."""
    text = X.strip_text("text")
    token = F.lower(F.regexp_extract(text, r"(?U)^(\S+)", 1))
    command = F.regexp_replace(token, "@.*$", "")
    rest = X.strip_text(F.regexp_extract(text, r"(?sU)^\S+(.*)$", 1))
    parsed = (messages.dropDuplicates(["chat_id", "message_id"])
              .where(F.col("text").isNotNull())
              .select("chat_id", "message_id", "sent_at", command.alias("cmd"), rest.alias("rest")))
    return (parsed.where(F.col("cmd").isin(*[f"/{c}" for c in COMMANDS]))
            .select("chat_id", "message_id", "sent_at", F.substring("cmd", 2, 100).alias("command"),
                    F.when(F.col("cmd") == "/station", F.col("rest")).alias("argument")))


PARSE_BOT_COMMANDS_SQL = rf"""
WITH m AS (SELECT DISTINCT ON (chat_id, message_id) chat_id, message_id, sent_at, text FROM bot_messages),
t AS (SELECT chat_id, message_id, sent_at, {FS.strip('text')} AS t FROM m WHERE text IS NOT NULL),
k AS (SELECT *, regexp_replace(lower(regexp_extract(t, '^([^{FS.WHITE_CHARS}]+)', 1)), '@.*$', '') AS cmd,
             {FS.strip(f"regexp_extract(t, '(?s)^[^{FS.WHITE_CHARS}]+(.*)$', 1)")} AS rest
      FROM t)
SELECT chat_id, message_id, sent_at, substr(cmd, 2) AS command, CASE WHEN cmd = '/station' THEN rest END AS argument
FROM k WHERE cmd IN ('/kpi', '/top_critiques', '/station')
"""


def _substrings_of_length(text: F.Column, k: int) -> F.Column:
    """All substrings of ``text`` of exactly ``k`` characters."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - k + 1, F.lit(0)))
    return F.transform(starts, lambda i: F.substring(text, i, k))


def _name_grams(occ: DataFrame, max_len: int = 3) -> DataFrame:
    """Every substring of length 1..max_len of each lower-cased station name."""
    name = F.lower(F.col("name"))
    grams = F.array_distinct(F.flatten(F.array(*[_substrings_of_length(name, k) for k in range(1, max_len + 1)])))
    return occ.select("*", F.explode(grams).alias("gram")).where(F.char_length("gram") > 0)


def station_matches(queries: DataFrame, occ: DataFrame, max_len: int = 3) -> DataFrame:
    """Stations whose lower-cased name contains each lower-cased query text.

    An equi-join on the query's first (up to ``max_len``) characters finds the
    candidates, and ``contains`` keeps the exact matches: no cross product.
    """
    q = F.lower(F.col("q"))
    keyed = queries.where(F.char_length("q") > 0).withColumn("gram", F.substring(q, 1, max_len))
    grams = _name_grams(occ, max_len)
    return (keyed.join(grams, "gram", "inner")
            .where(F.contains(F.lower(F.col("name")), q))
            .drop("gram").dropDuplicates(["q", "station_id"]))


def _station_line() -> F.Column:
    pct = F.coalesce(F.format_string("%.1f%%", F.col("occupancy_pct")), F.lit("n/a"))
    return F.format_string("%s : %s (%s vélos, %s places libres)", F.col("name"), pct,
                           F.coalesce(F.col("num_bikes_available").cast("string"), F.lit("?")),
                           F.coalesce(F.col("num_docks_available").cast("string"), F.lit("?")))


def answer_bot_commands(messages: DataFrame, status: DataFrame, stations: DataFrame) -> DataFrame:
    """Each parsed command with its reply text.

    The key figures and the top ten are computed once and joined to the
    commands by name; station replies list every matching station, in name
    order, computed once per distinct query text.
    """
    cmds = parse_bot_commands(messages)
    kpi = reports.kpi_reply(status, stations).select(F.lit("kpi").alias("command"), F.col("message").alias("reply"))
    top = reports.top_critical_reply(status, stations)
    top_line = F.format_string("%d. %s (%s) %.1f%% %s", F.col("rank"), F.col("name"),
                               F.coalesce(F.col("commune"), F.lit("")), F.col("occupancy_pct"), F.col("alert_type"))
    top_text = (top.agg(F.sort_array(F.collect_list(F.struct("rank", top_line.alias("line")))).alias("lines"))
                .select(F.lit("top_critiques").alias("command"),
                        F.when(F.size("lines") > 0,
                               F.concat_ws("\n", F.lit("Stations à traiter en priorité :"),
                                           F.concat_ws("\n", F.transform("lines", lambda r: r["line"]))))
                        .otherwise(F.lit("Aucune station critique.")).alias("reply")))
    fixed = kpi.unionByName(top_text)

    occ = kpis.station_occupancy(status, stations)
    queries = cmds.where(F.col("command") == "station").select(F.col("argument").alias("q")).distinct()
    matches = station_matches(queries, occ)
    per_query = (matches.groupBy("q")
                 .agg(F.sort_array(F.collect_list(F.struct("name", "station_id", _station_line().alias("line"))))
                      .alias("lines"))
                 .select("q", F.concat_ws("\n", F.transform("lines", lambda r: r["line"])).alias("found")))
    station_reply = (F.when(F.col("argument") == "", F.lit("Usage : /station <nom>"))
                     .when(F.col("found").isNull(), F.format_string("Aucune station ne correspond à « %s ».", F.col("argument")))
                     .otherwise(F.col("found")))
    stations_part = (cmds.where(F.col("command") == "station")
                     .join(per_query, cmds.argument == per_query.q, "left")
                     .select("chat_id", "message_id", "sent_at", "command", "argument", station_reply.alias("reply")))
    others = (cmds.where(F.col("command") != "station").join(fixed, "command", "left")
              .select("chat_id", "message_id", "sent_at", "command", "argument", "reply"))
    return others.unionByName(stations_part)


