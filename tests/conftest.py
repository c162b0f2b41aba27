import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from dockflow.session import build_session

TABLES = ["stations", "station_status", "ingestion_runs", "feed_files", "bot_messages"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm_value(v):
    import datetime

    import numpy as np
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_norm_value(x) for x in v])
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return str(pd.Timestamp(v))
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark {sorted(sa - sb)[:3]}; "
                             f"only expected {sorted(sb - sa)[:3]}")
