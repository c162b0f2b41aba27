"""Feed parsing, validation and curation against a brute-force reading of the same documents."""

import json

import feed_brute_force as R
import pytest
from feed_samples import EXPECTED_REASONS, FILE_COLUMNS, sample_files
from pyspark.sql import functions as F

from dockflow.operators import ingest as I
from dockflow.plans import jobs
from dockflow.sources import feeds as FD


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(sample_files(), FILE_COLUMNS)


@pytest.fixture(scope="module")
def records(files):
    return I.FeedRecords.from_files(files)


@pytest.fixture(scope="module")
def expected():
    return R.evaluate(sample_files())


def by_key(rows):
    return {(r["poll_id"], r["pos"]): r for r in rows}


def test_reasons_match_brute_force_and_expectations(records, expected):
    got = {tuple(r) for r in records.reasons().collect()}
    assert got == expected[0]
    assert got == EXPECTED_REASONS


def test_curated_rows_match_brute_force(records, expected):
    got = by_key([r.asDict() for r in records.curated().collect()])
    want = by_key(expected[1])
    assert got.keys() == want.keys()
    for k in want:
        for c, v in want[k].items():
            assert got[k][c] == v, (k, c, got[k][c], v)


@pytest.mark.parametrize("which", ["info", "status"])
def test_staging_rows_match_brute_force(records, expected, which):
    df = records.staging_stations() if which == "info" else records.staging_statuses()
    got = by_key([r.asDict() for r in df.collect()])
    want = by_key(expected[2] if which == "info" else expected[3])
    assert got.keys() == want.keys()
    for k in want:
        assert {c: got[k][c] for c in want[k]} == want[k]


def test_cleaning_rules_on_known_records(records):
    cur = {(r.poll_id, r.station_id, r.pos): r for r in records.curated().collect()}
    a = "20240107T080000"
    one = cur[(a, 1, 0)]
    assert one.name == "Alpha" and one.occupancy_pct == 50.0
    assert cur[(a, 2, 1)].name == "Bravo"                      # last information record wins
    assert cur[(a, 4, 3)].capacity == 0 and cur[(a, 4, 3)].mechanical_available == 0
    assert cur[(a, 5, 4)].name == "Echo" and cur[(a, 5, 4)].commune is None
    assert cur[(a, 5, 4)].num_docks_available is None         # explicit null stays null
    assert cur[(a, 6, 5)].code_insee == ""                     # absent key takes the default
    assert cur[(a, 8, 7)].mechanical_available == 4 and cur[(a, 8, 7)].ebike_available == 2
    assert cur[(a, 8, 6)].occupancy_pct == 120.0               # above 100 is kept
    assert not cur[(a, 9, 8)].has_info and cur[(a, 9, 8)].name is None
    b = "20240107T080500"
    assert cur[(b, 1, 0)].occupancy_pct == 6.2                 # float rounding, ties to even
    assert cur[(b, 3, 2)].occupancy_pct == 28.7
    truth = [r.is_installed for k, r in sorted(cur.items()) if k[0] == a and k[1] >= 100]
    assert truth == [True, False, True, True, False, True, True, True, True, False, False, False,
                     False, False, True, False]


def test_repeated_keys_keep_the_last_value(records):
    row = records.curated().where("poll_id = '20240107T081500'").first()
    assert row.name == "Second" and row.capacity == 20


def test_empty_status_document_is_an_accepted_poll(records):
    polls = {r.poll_id for r in records.accepted_polls().collect()}
    assert "20240107T081000" in polls
    assert records.curated().where("poll_id = '20240107T081000'").count() == 0


def test_export_documents_round_trip(records):
    docs = {r.poll_id: json.loads(r.document) for r in
            I.curated_documents(records.curated(), records.accepted_polls()).collect()}
    assert docs["20240107T081000"] == []
    first = docs["20240107T080000"][0]
    assert first["name"] == "Alpha" and first["snapshot_ts"] == "2024-01-07T08:00:00"
    blank = [d for d in docs["20240107T080000"] if d["station_id"] == 9][0]
    assert blank["name"] is None and "capacity" in blank
    assert any(d["name"] == "Hôtel Ünïcode" for d in docs["20240107T080000"])


def test_landed_file_audit_counts_copies(files):
    audit = {r.path: r for r in I.landed_file_audit(files).collect()}
    status_a = audit["2024/01/07/station_status_20240107T080000.json"]
    assert status_a.copies == 2 and status_a.parses and status_a.delay_seconds == 3
    assert not audit["2024/01/07/station_status_20240107T090500.json"].parses


def test_poll_coverage_counts(files):
    cov = {r.poll_id: r for r in I.poll_coverage(files).collect()}
    a = cov["20240107T080000"]
    assert a.info_records == 8 and a.status_records == 25
    assert a.repeated_info == 1 and a.repeated_status == 1
    assert a.status_without_info == 17 and a.info_without_status == 0
    assert "20240107T090000" not in cov and "20240107T090500" not in cov


def test_attribute_changes(files):
    ch = {(r.station_id, r.poll_id): r for r in I.station_attribute_changes(files).collect()}
    echo = ch[(5, "20240107T080500")]
    assert echo.old_capacity == 10 and echo.new_capacity == 20 and echo.changed == ["capacity", "commune"]


def test_latest_curated_fails_without_accepted_poll(spark):
    only_bad = spark.createDataFrame([r for r in sample_files() if "T09" in r[0]], FILE_COLUMNS)
    with pytest.raises(I.NoCuratedPoll):
        I.latest_curated(only_bad)


def test_landing_area_reader_gives_same_polls(spark, tmp_path, records):
    import os

    from dockflow.sources import feeds as FD
    landing = tmp_path / "landing"
    for path, landed_at, body in sample_files():
        target = landing / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(body, encoding="utf-8")
        os.utime(target, (landed_at.timestamp(), landed_at.timestamp()))
    files = FD.read_landed_files(spark, str(landing))
    assert files.count() == 33
    again = I.FeedRecords.from_files(files)
    assert {tuple(r) for r in again.reasons().collect()} == {tuple(r) for r in records.reasons().collect()}
    assert again.curated().count() == records.curated().count()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_landed_tables_match_brute_force(spark, name):
    import duckdb
    from conftest import data_dir

    from dockflow.sources import tables as T
    tables = data_dir(name)
    rows = duckdb.sql(f"SELECT path, landed_at, body FROM '{tables}/feed_files.parquet'").fetchall()
    reasons, curated, st_info, st_status = R.evaluate(rows)
    fr = I.FeedRecords.from_files(T.feed_files(spark, tables))
    assert {tuple(r) for r in fr.reasons().collect()} == reasons
    got = by_key([r.asDict() for r in fr.curated().collect()])
    want = by_key(curated)
    assert got.keys() == want.keys()
    mismatches = [(k, c) for k in want for c, v in want[k].items() if got[k][c] != v]
    assert not mismatches, mismatches[:5]
    for df, expected_rows in ((fr.staging_stations(), st_info), (fr.staging_statuses(), st_status)):
        g = by_key([r.asDict() for r in df.collect()])
        w = by_key(expected_rows)
        assert g.keys() == w.keys()
        assert all({c: g[k][c] for c in w[k]} == w[k] for k in w)


@pytest.mark.parametrize("body, valid", [
    ('{"data": {"stations": []}}', True), ('{"a": 1} x', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1}}', False),
    ('{"a": 1},{"b": 2}', False), ('[1, 2]', True), ('5', True), ('null', True), ('', False), (' ', False), (None, False),
    ("{'a': 1}", False), ("{'data': {'stations': []}}", False), ('{"a": NaN}', False),
    ('{"data": {"stations": [{"station_id": NaN}]}}', False), ('{"data": {"stations": [Infinity]}}', False),
    ("""{"data": {"stations": [{'station_id': 1}]}}""", False),
    ('{"data": 5}', True), ('{"data": {"stations": {}}}', True), ('{"data": ', False), ('{"a": 1}]', False),
    (' {"data": {"stations": [{"station_id": 1}]}}\n', True), ('{"data": {"stations": [{"station_id": 1}]}} {}', False)])
def test_a_body_is_exactly_one_json_value(spark, body, valid):
    files = spark.createDataFrame([("2024/01/07/station_status_20240107T080000.json", None, body)], FILE_COLUMNS)
    assert FD.parsed_documents(files).first()["parses"] is valid
    assert I.landed_file_audit(files).first()["parses"] is valid


def test_a_document_may_be_larger_than_a_single_variant(spark):
    # One made-up record is repeated until the document has 140 MB.
    record = '{"station_id": 7, "name": "' + "x" * 1000 + '"}'
    n = 140_000_000 // len(record)
    files = spark.range(1).selectExpr(
        "'2024/01/07/station_information_20240107T080000.json' AS path", "CAST(NULL AS timestamp_ntz) AS landed_at",
        f"""concat('{{"data": {{"stations": [', repeat('{record},', {n - 1} + CAST(id AS int)), '{record}', ']}}}}') AS body""")
    row = FD.parsed_documents(files).selectExpr("parses", "size(records) AS n").first()
    assert row["parses"] and row["n"] == n


def test_staging_has_no_rows_when_no_poll_is_accepted(spark, tmp_path):
    files = spark.createDataFrame([("2024/01/07/station_status_20240107T080000.json", None, "{")], FILE_COLUMNS)
    files.write.parquet(str(tmp_path / "feed_files.parquet"))
    assert jobs.staging_stations(spark, str(tmp_path)).count() == 0
    assert jobs.staging_statuses(spark, str(tmp_path)).count() == 0


def test_values_of_any_size_and_type_are_json(spark):
    # Made up: bodies that are no feed documents, some of them broken.
    valid = ["[]", "[1, {\"a\": [null]}]", "null", "3.5", "\"text\"", "true", "{\"data\": [1]}", "{\"data\": {\"stations\": 5}}"]
    broken = ["", " ", "[1", "1, 2", "[1] [2]", "[1],", "['a']", "[NaN]", "text", "[1,]", "{\"data\": [1}"]
    bodies = spark.createDataFrame([(b, b in valid) for b in valid + broken], "body string, valid boolean")
    assert bodies.where(FD.is_json() != F.col("valid")).collect() == []
    large = spark.range(1).select(F.concat(F.lit('["'), F.repeat(F.lit("a"), F.lit(140_000_000)), F.lit('"]')).alias("body"))
    assert large.select(FD.is_json()).first()[0]
