"""Brute-force, single-process statement of the feed rules, for tests only.

It reads the landed files with Python's json module and applies the cleaning,
validation and curation rules record by record, so the Spark operators can
be compared with an independent reading of the same documents.
"""

from __future__ import annotations

import json
import re
from datetime import datetime

NAME_RE = re.compile(r"(?:^|/)(station_information|station_status)_(\d{8}T\d{6})\.json$")
ABSENT = object()


def truthy(v) -> bool:
    if v is ABSENT or v is None:
        return False
    return bool(v)


def parse(body):
    try:
        return json.loads(body)
    except ValueError:
        return ABSENT


def records(doc):
    if not isinstance(doc, dict):
        return []
    data = doc.get("data", ABSENT)
    if not isinstance(data, dict):
        return []
    st = data.get("stations", ABSENT)
    return st if isinstance(st, list) else []


def get(rec, key):
    return rec.get(key, ABSENT) if isinstance(rec, dict) else ABSENT


def default(v, d):
    return d if v is ABSENT else v


def clean_info(rec):
    name = get(rec, "name")
    return {
        "station_id": None if get(rec, "station_id") in (ABSENT, None) else int(get(rec, "station_id")),
        "name": "" if name is ABSENT else (None if name is None else str(name).strip()),
        "capacity": default(get(rec, "capacity"), 0),
        "lat": default(get(rec, "lat"), None),
        "lon": default(get(rec, "lon"), None),
        "commune": default(get(rec, "nom_arrondissement_communes"), ""),
        "code_insee": default(get(rec, "code_insee_commune"), ""),
        "_null_name": name is None,
    }


def clean_status(rec):
    types = get(rec, "num_bikes_available_types")
    bad = types is None
    mech = ebike = 0
    if isinstance(types, list):
        for t in types:
            if t is None:
                bad = True
                continue
            m, e = get(t, "mechanical"), get(t, "ebike")
            bad = bad or m is None or e is None
            mech += 0 if m in (ABSENT, None) else int(m)
            ebike += 0 if e in (ABSENT, None) else int(e)
    sid = get(rec, "station_id")
    return {
        "station_id": None if sid in (ABSENT, None) else int(sid),
        "num_bikes_available": default(get(rec, "num_bikes_available"), 0),
        "num_docks_available": default(get(rec, "num_docks_available"), 0),
        "mechanical_available": mech,
        "ebike_available": ebike,
        "is_installed": truthy(get(rec, "is_installed")),
        "is_renting": truthy(get(rec, "is_renting")),
        "is_returning": truthy(get(rec, "is_returning")),
        "_bad_types": bad,
    }


def polls(rows):
    """rows: iterable of (path, landed_at, body). Returns {poll_id: {feed: body}}."""
    out: dict[str, dict[str, str]] = {}
    for path, _landed, body in rows:
        m = NAME_RE.search(path)
        if m:
            out.setdefault(m.group(2), {})[m.group(1)] = body
    return out


def evaluate(rows):
    """Returns (reasons: set of (poll, reason), curated: list of dicts, staging_info, staging_status)."""
    reasons = set()
    curated, st_info, st_status = [], [], []
    for poll, feeds in polls(rows).items():
        r = set()
        if len(feeds) < 2:
            r.add("missing_document")
        docs = {f: parse(b) for f, b in feeds.items()}
        if any(d is ABSENT for d in docs.values()):
            r.add("unparseable")
        for d in docs.values():
            if isinstance(d, dict):
                data = d.get("data", ABSENT)
                if data is None or (isinstance(data, dict) and data.get("stations", ABSENT) is None):
                    r.add("null_envelope")
        info = [clean_info(x) for x in records(docs.get("station_information"))]
        status = [clean_status(x) for x in records(docs.get("station_status"))]
        for i in info:
            if i["_null_name"]:
                r.add("null_name")
            if ((i["name"] is not None and len(i["name"]) > 512) or (i["commune"] is not None and len(i["commune"]) > 255)
                    or (i["code_insee"] is not None and len(i["code_insee"]) > 10)):
                r.add("too_long")
        last = {}
        for i in info:
            if i["station_id"] is not None:
                last[i["station_id"]] = i
        rows_out = []
        for pos, s in enumerate(status):
            if s["station_id"] in (None, 0):
                r.add("bad_station_id")
            if s["_bad_types"]:
                r.add("null_bike_types")
            m = last.get(s["station_id"])
            if m is not None and m["capacity"] is None:
                r.add("null_capacity")
            cap = m["capacity"] if m is not None else None
            if cap is not None and cap > 0 and s["num_bikes_available"] is None:
                r.add("null_bikes")
            pct = 0.0
            if cap is not None and cap > 0 and s["num_bikes_available"] is not None:
                pct = round(s["num_bikes_available"] / cap * 100, 1)
            row = {"poll_id": poll, "pos": pos, "snapshot_ts": datetime.strptime(poll, "%Y%m%dT%H%M%S"),
                   "station_id": s["station_id"], "has_info": m is not None}
            for a in ["name", "capacity", "lat", "lon", "commune", "code_insee"]:
                row[a] = m[a] if m is not None else None
            for a in ["num_bikes_available", "num_docks_available", "mechanical_available", "ebike_available",
                      "is_installed", "is_renting", "is_returning"]:
                row[a] = s[a]
            row["occupancy_pct"] = pct
            rows_out.append(row)
        for x in r:
            reasons.add((poll, x))
        if not r:
            curated.extend(rows_out)
            st_info.extend({"poll_id": poll, "pos": p, **{k: v for k, v in i.items() if not k.startswith("_")}}
                           for p, i in enumerate(info))
            st_status.extend({"poll_id": poll, "pos": p, **{k: v for k, v in s.items() if not k.startswith("_")}}
                             for p, s in enumerate(status))
    return reasons, curated, st_info, st_status
