"""Column expressions shared by every operator.

All are native Spark expressions, so they stay inside whole-stage code
generation. Percentages that must be exact are computed on integers: a
percentage is held as integer tenths, rounded half away from zero, and only
turned into a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occupancy thresholds in percent: below LOW is nearly empty, above HIGH nearly full.
LOW_PCT = 10
HIGH_PCT = 90

# Alert labels, as the operations team reads them.
QUASI_VIDE = "QUASI_VIDE"
QUASI_PLEINE = "QUASI_PLEINE"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_div(num: str | Column, den: str | Column) -> Column:
    """num / den rounded to the nearest integer, halves away from zero.

    Exact for long operands; ``den`` must be positive.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def pct_tenths(num: str | Column, den: str | Column) -> Column:
    """100 * num / den in integer tenths, rounded half away from zero (den > 0)."""
    return rounded_div(col(num).cast("long") * 1000, den)


def tenths_to_double(tenths: Column) -> Column:
    return (tenths / F.lit(10.0)).cast("double")


def ratio_pct(num: str | Column, den: str | Column) -> Column:
    """Exact percentage with one decimal; 0.0 unless ``den`` is positive.

    A null numerator with a positive denominator gives null.
    """
    d = col(den)
    return F.when(d > 0, tenths_to_double(pct_tenths(num, d))).otherwise(F.lit(0.0))


def occupancy_pct(bikes: str | Column = "num_bikes_available",
                  capacity: str | Column = "capacity") -> Column:
    """Rounded occupancy: bikes / capacity * 100, one decimal, halves away from zero.

    Capacity zero, negative or null gives 0.0; null bikes with a positive
    capacity gives null. Values above 100 are kept.
    """
    return ratio_pct(bikes, capacity)


def mean_tenths(sum_tenths: Column, count: Column) -> Column:
    """Exact mean of integer tenths, rounded once to one decimal; null on no values."""
    return F.when(count > 0, tenths_to_double(rounded_div(sum_tenths, count)))


def is_low_unrounded(bikes: str | Column = "num_bikes_available",
                     capacity: str | Column = "capacity", low: int = LOW_PCT) -> Column:
    """Unrounded occupancy strictly below ``low``; capacity <= 0 or null counts as 0 %."""
    b, c = col(bikes).cast("long"), col(capacity)
    return F.coalesce(F.when(c > 0, b * 100 < c.cast("long") * low).otherwise(F.lit(0 < low)), F.lit(False))


def is_high_unrounded(bikes: str | Column = "num_bikes_available",
                      capacity: str | Column = "capacity", high: int = HIGH_PCT) -> Column:
    """Unrounded occupancy strictly above ``high``; capacity <= 0 or null counts as 0 %."""
    b, c = col(bikes).cast("long"), col(capacity)
    return F.coalesce(F.when(c > 0, b * 100 > c.cast("long") * high).otherwise(F.lit(0 > high)), F.lit(False))


def alert_type(pct: str | Column = "occupancy_pct", low: int = LOW_PCT, high: int = HIGH_PCT) -> Column:
    """QUASI_VIDE below ``low``, QUASI_PLEINE above ``high``, otherwise null (strict)."""
    p = col(pct)
    return F.when(p < low, F.lit(QUASI_VIDE)).when(p > high, F.lit(QUASI_PLEINE))


def unrounded_pct_parts(bikes: str | Column = "num_bikes_available",
                        capacity: str | Column = "capacity") -> tuple[Column, Column]:
    """Numerator (bikes, or 0 at capacity <= 0) and denominator (capacity, or 1) of a
    row's unrounded percentage; the numerator is null when bikes is null and capacity > 0."""
    b, c = col(bikes).cast("long"), col(capacity)
    num = F.when(c > 0, b).otherwise(F.lit(0).cast("long"))
    den = F.when(c > 0, c.cast("long")).otherwise(F.lit(1).cast("long"))
    return num, den


def day_of_week(ts: str | Column = "snapshot_ts") -> Column:
    """0 for Sunday to 6 for Saturday, read from the zone-less timestamp."""
    return (F.dayofweek(col(ts)) - 1).cast("int")


def hour_of_day(ts: str | Column = "snapshot_ts") -> Column:
    return F.hour(col(ts)).cast("int")


def ntz(value) -> Column:
    """A zone-less timestamp literal from a datetime or 'YYYY-MM-DD HH:MM:SS[.ffffff]' text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the calendar day and the wall-clock fields, which are read
    without any time zone, so the result is the same in every session zone
    and across daylight-saving changes.
    """
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return (days * 86_400_000_000 + F.hour(t).cast("long") * 3_600_000_000
            + F.minute(t).cast("long") * 60_000_000 + seconds)


def from_epoch_seconds(seconds: str | Column) -> Column:
    """Zone-less timestamp ``seconds`` after 1970-01-01 00:00."""
    s = col(seconds).cast("long")
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div(s, 86_400).cast("int"))
    rest = F.pmod(s, F.lit(86_400).cast("long"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                floor_div(rest, 3600).cast("int"), floor_div(F.pmod(rest, F.lit(3600).cast("long")), 60).cast("int"),
                                F.pmod(rest, F.lit(60).cast("long")).cast("decimal(8,6)"))


def utc_wall_clock(instant: str | Column) -> Column:
    """A zone-aware timestamp (an instant) as zone-less UTC wall-clock time, with microseconds.

    Computed from the instant's epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(col(instant))
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div(micros, 86_400_000_000).cast("int"))
    rest = F.pmod(micros, F.lit(86_400_000_000).cast("long"))
    seconds = (F.pmod(rest, F.lit(60_000_000).cast("long")).cast("decimal(14,0)") / 1_000_000).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                floor_div(rest, 3_600_000_000).cast("int"),
                                floor_div(F.pmod(rest, F.lit(3_600_000_000).cast("long")), 60_000_000).cast("int"),
                                seconds)


def truncate_to_hour(ts: str | Column) -> Column:
    """The zone-less timestamp with minutes and seconds set to zero, read from its fields."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def iso_seconds(ts: str | Column) -> Column:
    """ISO 8601 text of a zone-less timestamp to the second (yyyy-MM-ddTHH:mm:ss), from its fields."""
    t = col(ts)
    return F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t),
                           F.hour(t), F.minute(t), F.second(t))


def floor_div(num: str | Column, den: int) -> Column:
    """Integer division rounded down (``den`` > 0)."""
    n = col(num).cast("long")
    d = F.lit(den).cast("long")
    return F.call_function("div", n - F.pmod(n, d), d)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, rounded down."""
    return floor_div(epoch_micros(end) - epoch_micros(start), 1_000_000)


# Leading and trailing characters Python's str.strip() removes: Unicode white
# space plus the four information separators U+001C..U+001F.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip()."""
    return F.regexp_replace(col(c), STRIP_PATTERN, "")


def code_points(c: str | Column) -> Column:
    """String length in Unicode code points."""
    return F.char_length(col(c))
