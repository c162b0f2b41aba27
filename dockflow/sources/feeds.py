"""Landed feed documents: file names, copies, parsing and record extraction.

A poll fetches two documents, station information and station status, named
``YYYY/MM/DD/<feed>_<yyyyMMdd'T'HHmmss>.json``; the stamp is the poll id and
its time is the snapshot time. Each record of a document becomes one value of
Spark's VARIANT type, which keeps the difference between an absent key and an
explicit JSON null that the cleaning rules depend on. Parallelism comes
from the number of documents; records are exploded with their array position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import expressions as X

INFORMATION = "station_information"
STATUS = "station_status"

# File name of a landed document: the feed, an underscore, the poll stamp, ".json".
FILE_NAME_PATTERN = r"(?:^|/)(station_information|station_status)_(\d{8}T\d{6})\.json$"
STAMP_FORMAT = "yyyyMMdd'T'HHmmss"


def poll_time(poll_id: str | Column) -> Column:
    """The snapshot time named by a poll stamp."""
    return F.to_timestamp_ntz(X.col(poll_id), F.lit(STAMP_FORMAT))


def with_file_parts(files: DataFrame) -> DataFrame:
    """Add feed, poll_id, snapshot_ts and snapshot_date read from the path."""
    feed = F.regexp_extract("path", FILE_NAME_PATTERN, 1)
    stamp = F.regexp_extract("path", FILE_NAME_PATTERN, 2)
    return (files.withColumn("feed", F.when(feed != "", feed))
            .withColumn("poll_id", F.when(stamp != "", stamp))
            .withColumn("snapshot_ts", poll_time("poll_id"))
            .withColumn("snapshot_date", F.to_date("snapshot_ts")))


def landed_documents(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per distinct landed document, copies removed, with its poll and feed.

    Rows with the same path are copies of one object, so one row per path is
    kept. The copies are removed with partial aggregation before the shuffle,
    so an object listed very many times sends at most one copy per input
    partition across the network. ``partitions`` optionally spreads the
    distinct documents over that many tasks for parsing. Files whose name is
    not a feed document are ignored.
    """
    docs = files.dropDuplicates(["path"])
    if partitions:
        docs = docs.repartition(partitions, "path")
    return with_file_parts(docs).where(F.col("poll_id").isNotNull())


def read_landed_files(spark, landing_dir: str, feed: str | None = None) -> DataFrame:
    """Landed JSON objects under ``landing_dir`` as (path, landed_at, body).

    Reads whole files (one row per document, the body as text), recursively;
    ``feed`` restricts to one feed's files. The landing time is the file's
    modification time. The result has the shape of the ``feed_files`` table.
    """
    pattern = f"{feed}_*.json" if feed else "*.json"
    return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).text(landing_dir)
            .select(F.col("_metadata.file_path").alias("path"),
                    X.utc_wall_clock("_metadata.file_modification_time").alias("landed_at"),
                    F.col("value").alias("body")))


def accept_repeated_keys(spark) -> None:
    """Parse objects with a repeated key as JSON readers commonly do: the last value wins.

    Without this setting Spark refuses such documents, which would reject a
    poll that any ordinary JSON reader accepts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# A body is wrapped as the first of two array elements. If it holds anything but one
# JSON value, the second element is not the marker, or there are more or fewer than two.
_END = "end of body"
_RECORDS = "array<struct<data: struct<stations: array<variant>>, end: string>>"
# What JSON itself allows, with strings of any length.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2 ** 31 - 1)}


def _wrapped(body: str) -> Column:
    return F.concat(F.lit("["), F.col(body), F.lit(f',{{"end":"{_END}"}}]'))


def _is_whole(parsed: Column) -> Column:
    return F.coalesce((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["end"] == _END), F.lit(False))


def is_json(body: str = "body") -> Column:
    """Whether a text is exactly one JSON value, of any size: its parts are read as text, which has no limit as a VARIANT has."""
    read = F.from_json(_wrapped(body), "array<string>", _STRICT)
    return F.coalesce((F.size(read) == 2) & (F.get(read, F.lit(1)) == f'{{"end":"{_END}"}}'), F.lit(False))


def parsed_documents(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Landed documents with ``parses`` (exactly one JSON value), ``null_envelope`` and ``records``.

    ``records`` is ``data.stations`` with one VARIANT per record, so a document may
    be larger than a VARIANT. It is null when absent, null, no array or invalid; only
    then the body is read again, to tell which.
    """
    accept_repeated_keys(files.sparkSession)
    docs = landed_documents(files, partitions).withColumn("read", F.from_json(_wrapped("body"), _RECORDS, _STRICT))
    whole = _is_whole(F.col("read"))
    docs = docs.withColumn("records", F.when(whole, F.get("read", F.lit(0))["data"]["stations"]))
    return (docs.withColumn("parses", F.when(F.col("records").isNotNull(), F.lit(True)).otherwise(is_json("body")))
            .withColumn("null_envelope", F.when(F.col("records").isNull() & F.col("parses"),
                                                F.coalesce(envelope_is_null(F.try_parse_json("body")), F.lit(False)))
                        .otherwise(F.lit(False)))
            .drop("read", "body"))


def _get(v: Column, path: str) -> Column:
    """The variant at ``path``: SQL NULL when the key is absent, a variant null when it is null."""
    return F.try_variant_get(v, path, "variant")


def _is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def envelope_is_null(doc: Column) -> Column:
    """``data`` or ``data.stations`` present but JSON null."""
    return _is_json_null(_get(doc, "$.data")) | _is_json_null(_get(doc, "$.data.stations"))


def _value_or_default(rec: Column, key: str, sql_type: str, default) -> Column:
    """Absent key: ``default``; explicit null: null; otherwise the value as ``sql_type``."""
    v = _get(rec, f"$.{key}")
    return F.when(v.isNull(), F.lit(default).cast(sql_type)).otherwise(F.try_variant_get(v, "$", sql_type))


def truthy(v: Column) -> Column:
    """JSON value truthiness: false when absent, null, false, 0, "", [] or {}; true otherwise.

    Strings are true unless empty, so "0" and "NON" are true. Read from the
    value's JSON text: a number is false only when it equals zero.
    """
    text = F.to_json(v)
    is_zero = ~text.startswith('"') & ~text.isin("true", "false") & (F.try_variant_get(v, "$", "double") == 0)
    return ~(v.isNull() | text.isin("null", "false", '""', "[]", "{}") | F.coalesce(is_zero, F.lit(False)))


def _info_exprs(r: Column) -> dict[str, Column]:
    name_v = _get(r, "$.name")
    name = F.when(name_v.isNull(), F.lit("")).otherwise(X.strip_text(F.try_variant_get(name_v, "$", "string")))
    return {
        "name": name,
        "capacity": _value_or_default(r, "capacity", "int", 0),
        "lat": F.try_variant_get(r, "$.lat", "double"),
        "lon": F.try_variant_get(r, "$.lon", "double"),
        "commune": _value_or_default(r, "nom_arrondissement_communes", "string", ""),
        "code_insee": _value_or_default(r, "code_insee_commune", "string", ""),
        "null_name": _is_json_null(name_v),
    }


def _status_exprs(r: Column) -> dict[str, Column]:
    types_v = _get(r, "$.num_bikes_available_types")
    types = F.coalesce(F.try_variant_get(r, "$.num_bikes_available_types", "array<variant>"),
                       F.array().cast("array<variant>"))
    mech = F.aggregate(types, F.lit(0), lambda acc, e: acc + _type_count(e, "mechanical"))
    ebike = F.aggregate(types, F.lit(0), lambda acc, e: acc + _type_count(e, "ebike"))
    return {
        "num_bikes_available": _value_or_default(r, "num_bikes_available", "int", 0),
        "num_docks_available": _value_or_default(r, "num_docks_available", "int", 0),
        "mechanical_available": mech.cast("int"),
        "ebike_available": ebike.cast("int"),
        "is_installed": truthy(_get(r, "$.is_installed")),
        "is_renting": truthy(_get(r, "$.is_renting")),
        "is_returning": truthy(_get(r, "$.is_returning")),
        "null_bike_types": _is_json_null(types_v) | F.exists(types, _type_count_is_null),
    }


def typed_records(docs: DataFrame) -> DataFrame:
    """Every parsed document in one pass: one row per record with the cleaned fields of its
    feed (the other feed's fields are null), plus one row with a null ``pos`` for each
    document that has no records, so the document list can be rebuilt from this alone.

    Document-level facts (``parses``, ``null_envelope``) are carried on every row.
    """
    exploded = docs.select(
        "poll_id", "feed", "snapshot_ts", "snapshot_date", "parses", "null_envelope",
        F.posexplode_outer("records").alias("pos", "rec"))
    r = F.col("rec")
    is_info = F.col("feed") == INFORMATION
    is_status = F.col("feed") == STATUS
    info = {k: F.when(is_info, e).alias(k) for k, e in _info_exprs(r).items()}
    status = {k: F.when(is_status, e).alias(k) for k, e in _status_exprs(r).items()}
    return exploded.select(
        "poll_id", "feed", "snapshot_ts", "snapshot_date", "parses", "null_envelope",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(r, "$.station_id", "bigint").alias("station_id"),
        *info.values(), *status.values())


def _type_count(e: Column, key: str) -> Column:
    return F.coalesce(F.try_variant_get(e, f"$.{key}", "int"), F.lit(0))


def _type_count_is_null(e: Column) -> Column:
    return (_is_json_null(e) | _is_json_null(_get(e, "$.mechanical")) | _is_json_null(_get(e, "$.ebike")))
