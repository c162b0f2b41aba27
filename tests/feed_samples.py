"""Small landed feed documents built for the tests.

All stations, names and values are made up for the tests. Each poll
exercises one rule: defaults, truthiness, bike-type totals, last-wins
information, and every reason a poll is rejected.
"""

from __future__ import annotations

import datetime as dt
import json

FILE_COLUMNS = "path string, landed_at timestamp_ntz, body string"


def _path(feed: str, stamp: str) -> str:
    return f"{stamp[0:4]}/{stamp[4:6]}/{stamp[6:8]}/{feed}_{stamp}.json"


def _doc(stations) -> str:
    return json.dumps({"lastUpdatedOther": 0, "ttl": 60, "data": {"stations": stations}}, ensure_ascii=False)


def _landed(stamp: str, delay_s: int = 2) -> dt.datetime:
    return dt.datetime.strptime(stamp, "%Y%m%dT%H%M%S") + dt.timedelta(seconds=delay_s)


def info(sid, name="Alpha", capacity=16, **extra):
    rec = {"station_id": sid, "name": name, "lat": 48.8, "lon": 2.3, "capacity": capacity,
           "nom_arrondissement_communes": "Nord", "code_insee_commune": "75001"}
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not ...}


DEFAULT_TYPES = object()


def status(sid, bikes=8, docks=8, types=DEFAULT_TYPES, **extra):
    """A status record; ``...`` as a value leaves that key out."""
    rec = {"station_id": sid, "num_bikes_available": bikes, "num_docks_available": docks,
           "num_bikes_available_types": [{"mechanical": 5}, {"ebike": 3}] if types is DEFAULT_TYPES else types,
           "is_installed": 1, "is_renting": 1, "is_returning": 1}
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not ...}


def poll(stamp: str, info_records=None, status_records=None, info_body=None, status_body=None):
    rows = []
    if info_records is not None or info_body is not None:
        rows.append((_path("station_information", stamp), _landed(stamp),
                     info_body if info_body is not None else _doc(info_records)))
    if status_records is not None or status_body is not None:
        rows.append((_path("station_status", stamp), _landed(stamp, 3),
                     status_body if status_body is not None else _doc(status_records)))
    return rows


def sample_files():
    """Landed files: accepted polls with tricky records, and one rejected poll per reason."""
    flags = [1, 0, 2, True, False, "1", "0", "OUI", "NON", "", None, ..., [], {}, [0], 0.0]
    good_a = poll(
        "20240107T080000",
        [info(1, " Alpha\t", 16), info(2, "Old", 99), info(2, "Bravo", 20), info(3, "Charlie", 80),
         info(4, "Delta", capacity=...), info(5, " Echo\n", 10, nom_arrondissement_communes=None),
         info(6, "Foxtrot", 30, code_insee_commune=...), info(8, "Hôtel Ünïcode", 10)],
        [status(1, 8, 8), status(2, 18, 2, [{"mechanical": 10, "ebike": 8}]), status(3, 76, 4),
         status(4, 0, 0, ...), status(5, 10, docks=None), status(6, 15, ...), status(8, 12, 0),
         status(8, 11, 1, [{"mechanical": 1}, {"ebike": 2}, {"mechanical": 3}]), status(9, 1, 1),
         *[status(100 + i, 3, 3, [], is_installed=f, is_renting=f, is_returning=f) for i, f in enumerate(flags)]])
    good_b = poll(
        "20240107T080500",
        [info(1, " Alpha\t", 16), info(2, "Bravo", 20), info(3, "Charlie", 80), info(5, "Echo", 20)],
        [status(1, 1, 15), status(2, 2, 18), status(3, 23, 57), status(5, 19, 1), status(6, 15, 15)])
    empty_status = poll("20240107T081000", [info(1)], status_body='{}')
    # A made-up document whose record repeats a key; the last value counts.
    repeated_key = poll("20240107T081500",
                        info_body='{"data": {"stations": [{"station_id": 1, "name": "First", "name": "Second", '
                                  '"capacity": 16, "capacity": 20}]}}',
                        status_records=[status(1)])
    rejected = [
        poll("20240107T090000", [info(1)]),                                       # missing_document
        # A truncated body, corrupted on purpose for the test.
        poll("20240107T090500", [info(1)], status_body='{"data": {"stations": [{"station_id": 1, '),  # unparseable
        poll("20240107T091000", info_body='{"data": null}', status_records=[status(1)]),  # null_envelope
        poll("20240107T091500", [info(1, name=None)], [status(1)]),                 # null_name
        poll("20240107T092000", [info(1)], [status(0)]),                            # bad_station_id
        poll("20240107T092500", [info(1)], [status(None)]),                         # bad_station_id
        poll("20240107T093000", [info(1)], [status(1, types=None)]),                # null_bike_types
        poll("20240107T093500", [info(1)], [status(1, types=[{"mechanical": None}])]),  # null_bike_types
        poll("20240107T094000", [info(1, capacity=None)], [status(1)]),             # null_capacity
        poll("20240107T094500", [info(1, capacity=10)], [status(1, bikes=None)]),   # null_bikes
        poll("20240107T095000", [info(1, code_insee_commune="75001000000")], [status(1)]),  # too_long
        poll("20240107T095500", [info(1, name="x" * 513)], [status(1)]),            # too_long
        poll("20240107T100000", info_body='{"data": {"stations": null}}', status_records=[]),  # null_envelope
    ]
    rows = good_a + good_b + empty_status + repeated_key + [r for p in rejected for r in p]
    # A landed object listed twice.
    rows.append(good_a[1])
    return rows


EXPECTED_REASONS = {
    ("20240107T090000", "missing_document"), ("20240107T090500", "unparseable"),
    ("20240107T091000", "null_envelope"), ("20240107T091500", "null_name"),
    ("20240107T092000", "bad_station_id"), ("20240107T092500", "bad_station_id"),
    ("20240107T093000", "null_bike_types"), ("20240107T093500", "null_bike_types"),
    ("20240107T094000", "null_capacity"), ("20240107T094500", "null_bikes"),
    ("20240107T095000", "too_long"), ("20240107T095500", "too_long"),
    ("20240107T100000", "null_envelope"),
}
