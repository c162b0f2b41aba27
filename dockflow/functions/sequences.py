"""Ordered operations over each key's rows, split by day so no key is one task.

A window partitioned by station alone puts all of a station's rows in one
task; a station holding a large share of the history would then be one huge
task. These helpers partition by (key, day) instead and stitch the days
together from one summary row per key and day, so the work for a hot key is
spread over as many tasks as it has days.

``order`` must be a zone-less timestamp column; rows sharing a key and
``order`` value should have been reduced to one beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_day(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn("_day", F.to_date(F.col(order)))


def with_neighbor(df: DataFrame, key: str, order: str, columns: list[str], direction: str = "previous",
                  prefix: str | None = None) -> DataFrame:
    """Add the previous (or next) row's ``order`` and ``columns`` within each key.

    New columns are ``<prefix><name>`` (default prefix ``prev_`` or ``next_``);
    they are null for the key's first (or last) row. The rows are shuffled once,
    by (key, day); each day's edge row is read from the same partitions and
    only those (one per key and day) move again to find the neighbouring day.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    fields = [order, *columns]
    shift, other = (F.lag, F.lead) if direction == "previous" else (F.lead, F.lag)
    in_day = Window.partitionBy(key, "_day").orderBy(order)
    inner = _with_day(df, order).select(
        "*", *[shift(c).over(in_day).alias(f"_in_{c}") for c in fields],
        shift(F.lit(1)).over(in_day).isNull().alias("_edge"),
        other(F.lit(1)).over(in_day).isNull().alias("_far_edge"))
    # The day's last row (looking back) or first row (looking ahead) serves the neighbouring day.
    days = inner.where("_far_edge").select(key, "_day", F.struct(*fields).alias("_edge_row"))
    over_days = Window.partitionBy(key).orderBy("_day")
    days = days.select(key, "_day", shift("_edge_row").over(over_days).alias("_other_day"))
    return (inner.join(days, [key, "_day"], "left")
            .select(*df.columns,
                    *[F.when(F.col("_edge"), F.col(f"_other_day.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}")
                      for c in fields]))


def with_first_after(df: DataFrame, key: str, order: str, columns: list[str], delay: str,
                     among: str | None = None) -> DataFrame:
    """Add the ``order`` and ``columns`` (as ``next_<name>``) of the key's first row at least ``delay`` later.

    ``delay`` is an interval such as ``60 MINUTES``. Only rows whose boolean
    column ``among`` is true are looked for, if it is given. The new columns are
    null where no such row follows.
    """
    # Each row occurs twice: as itself, and at the time from which it looks for another.
    at = F.explode(F.array(F.struct(F.col(order).alias("time"), F.lit(True).alias("itself")),
                           F.struct((F.col(order) + F.expr(f"INTERVAL {delay}")).alias("time"), F.lit(False).alias("itself"))))
    wanted = F.col("_at.itself") & (F.col(among) if among else F.lit(True))
    events = (df.select("*", at.alias("_at"))
              .select("*", F.to_date("_at.time").alias("_day"), F.when(wanted, F.struct(order, *columns)).alias("_row")))
    backwards = Window.partitionBy(key, "_day").orderBy(F.desc("_at.time"), F.desc("_at.itself"))
    inner = events.select("*", F.last("_row", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)).alias("_in"),
                          F.lead(F.lit(1)).over(backwards).isNull().alias("_earliest"))
    later = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (inner.where("_earliest")
            .select(key, "_day", F.last("_in", ignorenulls=True).over(later).alias("_other_day")))
    found = F.coalesce("_in", "_other_day")
    return (inner.where(~F.col("_at.itself")).join(days, [key, "_day"], "left")
            .select(*df.columns, *[found[c].alias(f"next_{c}") for c in [order, *columns]]))


def running_count(df: DataFrame, key: str, order: str, flag: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows with a true ``flag`` up to and including each row, per key.

    Counted per (key, day), then offset by the totals of the key's earlier days,
    which are read from the same partitions as one row per key and day.
    """
    in_day = Window.partitionBy(key, "_day").orderBy(order)
    d = _with_day(df, order).withColumn("_f", F.coalesce(F.col(flag), F.lit(False)).cast("long"))
    inner = d.select("*", F.sum("_f").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_in"),
                     F.lead(F.lit(1)).over(in_day).isNull().alias("_last"))
    days = inner.where("_last").select(key, "_day", F.col("_in").alias("_total"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.coalesce(F.sum("_total").over(before), F.lit(0).cast("long")).alias("_before"))
    return (inner.join(days, [key, "_day"], "left")
            .select(*df.columns, (F.col("_before") + F.col("_in")).alias(name)))
