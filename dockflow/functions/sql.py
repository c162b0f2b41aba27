"""SQL text for the exact-rounding rules, used by the reference SQL beside each query.

The statements are written for DuckDB over the same tables registered as views,
and state each result independently of the DataFrame code that computes it.
"""

from __future__ import annotations


def rounded_div(num: str, den: str) -> str:
    """num / den rounded half away from zero, on integers (den > 0)."""
    return (f"(sign(({num})::BIGINT) * ((2 * abs(({num})::BIGINT) + ({den})::BIGINT) "
            f"// (2 * ({den})::BIGINT)))")


def pct(num: str, den: str) -> str:
    """100 * num / den with one decimal, halves away from zero; 0.0 unless den > 0."""
    return (f"(CASE WHEN ({den}) > 0 THEN {rounded_div(f'1000 * ({num})::BIGINT', den)}::DOUBLE / 10.0 "
            f"ELSE 0.0 END)")


def mean_tenths(sum_tenths: str, count: str) -> str:
    return f"(CASE WHEN ({count}) > 0 THEN {rounded_div(sum_tenths, count)}::DOUBLE / 10.0 END)"


LATEST = """
SELECT * FROM station_status
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_ts DESC, id DESC) = 1
"""

OCCUPANCY = f"""
SELECT l.station_id, s.name, s.capacity, s.lat, s.lon, s.commune,
       l.num_bikes_available, l.num_docks_available, l.mechanical_available, l.ebike_available,
       l.snapshot_ts,
       {pct('l.num_bikes_available', 's.capacity')} AS occupancy_pct
FROM ({LATEST}) l JOIN stations s ON s.station_id = l.station_id
"""
