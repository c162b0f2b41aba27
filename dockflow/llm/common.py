"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import contextlib
import shutil
import tempfile
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import scratch_dir

#: Removes the shuffle files of a finished query at once instead of whenever the
#: session happens to collect garbage; a corpus is too large to keep copies of.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Applications whose Python workers have this package.
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors once, so that it need not be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId not in _sent:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='dockflow-package-')}/dockflow-package", "zip",
                                      package.parent, package.name)
        sc.addPyFile(archive)
        _sent.add(sc.applicationId)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextlib.contextmanager
def shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Queries run within leave no shuffle files behind."""
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    This cuts the lineage: later steps never recompute ``df``, also not after
    executors are lost.
    """
    spark = df.sparkSession
    folder = scratch_dir(spark, label)
    with shuffles_cleaned(spark):
        df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads, so that other columns never clash; null text is empty."""
    send_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
