"""DuckDB SQL pieces that restate the feed cleaning rules, for the reference SQL of the feed queries.

They read the landed documents with DuckDB's JSON functions, where an absent
key is SQL NULL and an explicit null has JSON type NULL, the same distinction
the Spark operators draw with VARIANT. DuckDB reads the first of repeated keys
in an object while the rule keeps the last, so these statements describe
documents without repeated keys.
"""

from __future__ import annotations

# One row per distinct landed document (copies collapsed) with its feed and poll stamp,
# then one row per record of a parseable document whose data.stations is an array.
RECORDS = r"""
d AS (
  SELECT path, any_value(body) AS body,
         regexp_extract(path, '(?:^|/)(station_information|station_status)_(\d{8}T\d{6})\.json$', 1) AS feed,
         regexp_extract(path, '(?:^|/)(station_information|station_status)_(\d{8}T\d{6})\.json$', 2) AS poll_id
  FROM feed_files GROUP BY path HAVING poll_id <> ''),
v AS (SELECT poll_id, feed, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM d),
l AS (
  SELECT poll_id, feed, json_extract(doc, '$.data.stations[*]') AS recs
  FROM v WHERE json_type(json_extract(doc, '$.data.stations')) = 'ARRAY'),
r AS (SELECT poll_id, feed, unnest(recs) AS rec, (generate_subscripts(recs, 1) - 1)::INT AS pos FROM l)"""

# White space as Python's str.strip() and str.split() see it (a regular-expression character class body).
WHITE_CHARS = r"\s\x{0b}\x{85}\p{Z}\x{1c}-\x{1f}"
WHITE = rf"[{WHITE_CHARS}]+"


def strip(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^{WHITE}', ''), '{WHITE}$', '')"


def value_or_default(key: str, sql_type: str, default: str) -> str:
    """Absent key: default; explicit null: NULL; otherwise the value as ``sql_type``."""
    x = f"json_extract(rec, '$.{key}')"
    return f"(CASE WHEN {x} IS NULL THEN {default} WHEN json_type({x}) = 'NULL' THEN NULL ELSE ({x}->>'$')::{sql_type} END)"


def truthy(key: str) -> str:
    x = f"json_extract(rec, '$.{key}')"
    return (f"(CASE WHEN {x} IS NULL OR json_type({x}) = 'NULL' THEN false "
            f"WHEN json_type({x}) = 'BOOLEAN' THEN ({x}->>'$')::BOOLEAN "
            f"WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({x}->>'$')::DOUBLE <> 0 "
            f"WHEN json_type({x}) = 'VARCHAR' THEN ({x}->>'$') <> '' "
            f"WHEN json_type({x}) = 'ARRAY' THEN json_array_length({x}) > 0 "
            f"ELSE len(json_keys({x})) > 0 END)")


def type_total(kind: str) -> str:
    t = "json_extract(rec, '$.num_bikes_available_types')"
    return (f"coalesce(CASE WHEN json_type({t}) = 'ARRAY' THEN list_sum(list_transform(json_extract({t}, '$[*]'), "
            f"lambda e: coalesce((e->>'{kind}')::INT, 0))) END, 0)::INT")


def type_count_is_null() -> str:
    t = "json_extract(rec, '$.num_bikes_available_types')"
    return (f"(json_type({t}) = 'NULL' OR (json_type({t}) = 'ARRAY' AND list_bool_or(list_transform("
            f"json_extract({t}, '$[*]'), lambda e: json_type(e) = 'NULL' OR json_type(json_extract(e, '$.mechanical')) = 'NULL' "
            f"OR json_type(json_extract(e, '$.ebike')) = 'NULL'))))")


INFO = f"""
info AS (
  SELECT poll_id, pos, (rec->>'station_id')::BIGINT AS station_id,
         CASE WHEN json_extract(rec, '$.name') IS NULL THEN '' WHEN json_type(json_extract(rec, '$.name')) = 'NULL'
              THEN NULL ELSE {strip("rec->>'name'")} END AS name,
         {value_or_default('capacity', 'INT', '0')} AS capacity, (rec->>'lat')::DOUBLE AS lat, (rec->>'lon')::DOUBLE AS lon,
         {value_or_default('nom_arrondissement_communes', 'VARCHAR', "''")} AS commune,
         {value_or_default('code_insee_commune', 'VARCHAR', "''")} AS code_insee,
         json_type(json_extract(rec, '$.name')) = 'NULL' AS null_name
  FROM r WHERE feed = 'station_information')"""

STATUS = f"""
status AS (
  SELECT poll_id, pos, (rec->>'station_id')::BIGINT AS station_id,
         {value_or_default('num_bikes_available', 'INT', '0')} AS num_bikes_available,
         {value_or_default('num_docks_available', 'INT', '0')} AS num_docks_available,
         {type_total('mechanical')} AS mechanical_available, {type_total('ebike')} AS ebike_available,
         {truthy('is_installed')} AS is_installed, {truthy('is_renting')} AS is_renting,
         {truthy('is_returning')} AS is_returning, coalesce({type_count_is_null()}, false) AS null_bike_types
  FROM r WHERE feed = 'station_status')"""

MATCHED = """
last_info AS (
  SELECT * FROM info WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poll_id, station_id ORDER BY pos DESC) = 1),
matched AS (
  SELECT s.*, i.pos IS NOT NULL AS has_info, i.name, i.capacity, i.lat, i.lon, i.commune, i.code_insee
  FROM status s LEFT JOIN last_info i ON i.poll_id = s.poll_id AND i.station_id = s.station_id)"""

REASONS = """
docs AS (
  SELECT poll_id, bool_or(feed = 'station_information') AS has_info_doc, bool_or(feed = 'station_status') AS has_status_doc,
         bool_or(NOT json_valid(body)) AS unparseable,
         bool_or(coalesce(json_type(json_extract(CASE WHEN json_valid(body) THEN body::JSON END, '$.data')) = 'NULL'
                 OR json_type(json_extract(CASE WHEN json_valid(body) THEN body::JSON END, '$.data.stations')) = 'NULL',
                 false)) AS null_envelope
  FROM d GROUP BY poll_id),
reasons AS (
  SELECT poll_id, 'missing_document' AS reason FROM docs WHERE NOT (has_info_doc AND has_status_doc)
  UNION SELECT poll_id, 'unparseable' FROM docs WHERE unparseable
  UNION SELECT poll_id, 'null_envelope' FROM docs WHERE null_envelope
  UNION SELECT poll_id, 'null_name' FROM info WHERE null_name
  UNION SELECT poll_id, 'too_long' FROM info
        WHERE length(name) > 512 OR length(commune) > 255 OR length(code_insee) > 10
  UNION SELECT poll_id, 'bad_station_id' FROM status WHERE station_id IS NULL OR station_id = 0
  UNION SELECT poll_id, 'null_bike_types' FROM status WHERE null_bike_types
  UNION SELECT poll_id, 'null_capacity' FROM matched WHERE has_info AND capacity IS NULL
  UNION SELECT poll_id, 'null_bikes' FROM matched WHERE capacity > 0 AND num_bikes_available IS NULL),
accepted AS (SELECT poll_id FROM docs WHERE poll_id NOT IN (SELECT poll_id FROM reasons))"""

FEED_CTES = f"WITH {RECORDS},{INFO},{STATUS},{MATCHED},{REASONS}"
