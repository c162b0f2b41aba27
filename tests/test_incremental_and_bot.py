"""Incremental state equals full recomputation; bot commands parse like a plain reading."""

import datetime as dt

import pytest
from conftest import data_dir, rows

from dockflow.operators import bot
from dockflow.plans import jobs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("cutoff", [None, dt.datetime(2025, 9, 3, 12), dt.datetime(2030, 1, 1)])
def test_incremental_equals_full(spark, name, cutoff, tmp_path):
    tables = data_dir(name)
    merged = jobs.latest_status_merge(spark, tables, cutoff, str(tmp_path / "s"))
    assert rows(merged.toPandas()) == rows(jobs.latest_status(spark, tables).toPandas())
    trend = jobs.hourly_trend_incremental(spark, tables, cutoff, str(tmp_path / "t"))
    assert rows(trend.toPandas()) == rows(jobs.hourly_trend(spark, tables).toPandas())


def plain_parse(messages):
    seen, out = set(), []
    for chat, mid, sent, text in messages:
        if (chat, mid) in seen:
            continue
        seen.add((chat, mid))
        if text is None:
            continue
        t = text.strip()
        parts = t.split(None, 1)
        if not parts:
            continue
        token = parts[0].lower().split("@", 1)[0]
        if token not in ("/kpi", "/top_critiques", "/station"):
            continue
        arg = (parts[1].strip() if len(parts) > 1 else "") if token == "/station" else None
        out.append((chat, mid, sent, token[1:], arg))
    return sorted(out, key=str)


def test_parse_commands_on_made_up_messages(spark):
    sent = dt.datetime(2025, 9, 1, 8)
    # Chat messages made up for the test.
    msgs = [
        (1, 1, sent, "/kpi"), (1, 1, sent, "/kpi"), (1, 2, sent, "  /KPI@dock_bot please "),
        (1, 3, sent, "/Station   Gare  du Nord \t"), (1, 4, sent, "/station"), (1, 5, sent, "/stations gare"),
        (1, 6, sent, None), (1, 7, sent, "bonjour /kpi"), (2, 1, sent, "/top_critiques@x extra words"),
        (2, 2, sent, " /station Église "), (2, 3, sent, "/station\nQuai"), (2, 4, sent, "/start"),
    ]
    df = spark.createDataFrame(msgs, "chat_id bigint, message_id bigint, sent_at timestamp_ntz, text string")
    got = sorted([tuple(r) for r in bot.parse_bot_commands(df).collect()], key=str)
    assert got == plain_parse(msgs)


def test_parse_commands_on_table(spark):
    tables = data_dir("sf0.01")
    msgs = [tuple(r) for r in spark.read.parquet(f"{tables}/bot_messages.parquet")
            .select("chat_id", "message_id", "sent_at", "text").collect()]
    got = sorted([tuple(r) for r in jobs.parse_bot_commands(spark, tables).collect()], key=str)
    assert got == plain_parse(msgs)


def test_answers_cover_every_command(spark):
    tables = data_dir("sf0.01")
    answers = jobs.answer_bot_commands(spark, tables)
    parsed = jobs.parse_bot_commands(spark, tables)
    assert answers.count() == parsed.count()
    assert answers.where("reply IS NULL").count() == 0
    lookups = {r.argument: r.reply for r in answers.where("command = 'station' AND argument <> ''").collect()}
    for q, reply in list(lookups.items())[:5]:
        n = jobs.station_lookup(spark, tables, q=q).count()
        assert (n == 0) == reply.startswith("Aucune")
        if n:
            assert len(reply.split("\n")) == n


def test_kpi_reply_shows_every_figure(spark):
    tables = data_dir("sf0.01")
    reply = jobs.kpi_reply(spark, tables).first()
    for figure in ("total_stations", "total_bikes", "total_mechanical", "total_ebike", "total_docks",
                   "stations_quasi_vides", "stations_quasi_pleines"):
        assert str(reply[figure]) in reply.message
    assert f"{reply.avg_occupancy_pct:.1f}%" in reply.message
    answers = jobs.answer_bot_commands(spark, tables).where("command = 'kpi'").select("reply").distinct().collect()
    assert [r.reply for r in answers] == [reply.message]
