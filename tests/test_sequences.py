"""Day-split sequence helpers equal plain per-key computations."""

import datetime as dt
import random

import pandas as pd

from dockflow.functions import sequences as Seq


def make_rows():
    rnd = random.Random(5)
    rows = []
    start = dt.datetime(2025, 9, 1)
    # Key 1 is hot: many rows over many days; key 2 has days with no rows; key 3 a single row.
    for i in range(600):
        rows.append((1, start + dt.timedelta(minutes=17 * i), rnd.choice([None, 1, 2, 3])))
    for d in (0, 3, 4, 9):
        for h in (1, 13, 23):
            rows.append((2, start + dt.timedelta(days=d, hours=h), rnd.choice([1, 2])))
    rows.append((3, start, 7))
    return rows


def expected(rows):
    df = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"])
    g = df.groupby("k")
    df["prev_t"], df["prev_v"] = g["t"].shift(1), g["v"].shift(1)
    df["next_t"], df["next_v"] = g["t"].shift(-1), g["v"].shift(-1)
    df["flag"] = df["v"].fillna(0) >= 2
    df["cnt"] = df.groupby("k")["flag"].cumsum()
    return df


def norm(v):
    if v is None or pd.isna(v):
        return None
    return pd.Timestamp(v).to_pydatetime() if isinstance(v, (pd.Timestamp, dt.datetime)) else int(v)


def test_previous_next_and_running_count(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, v int")
    want = expected(rows)
    prev = {(r.k, r.t): (r.prev_t, r.prev_v) for r in Seq.with_neighbor(df, "k", "t", ["v"], "previous").collect()}
    nxt = {(r.k, r.t): (r.next_t, r.next_v) for r in Seq.with_neighbor(df, "k", "t", ["v"], "next").collect()}
    cnt = {(r.k, r.t): r.cnt for r in
           Seq.running_count(df.withColumn("flag", df.v >= 2), "k", "t", "flag", "cnt").collect()}
    for r in want.itertuples():
        key = (r.k, r.t.to_pydatetime())
        assert prev[key] == (norm(r.prev_t), norm(r.prev_v)), key
        assert nxt[key] == (norm(r.next_t), norm(r.next_v)), key
        assert cnt[key] == int(r.cnt), key
