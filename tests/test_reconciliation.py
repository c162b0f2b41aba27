"""What loads wrote, checked against the feeds, and repeated loads put right."""

import pytest
from conftest import assert_same, duck, rows

from dockflow.operators import reconciliation as R
from dockflow.operators.ingest import FeedRecords
from dockflow.plans import jobs
from dockflow.sources import tables as T


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.verify_loaded_polls, R.VERIFY_LOADED_POLLS_SQL),
                                      (jobs.repair_repeated_loads, R.REPAIR_REPEATED_LOADS_SQL)])
def test_matches_sql(spark, request, dataset, job, sql):
    tables_dir = request.getfixturevalue(dataset)
    assert_same(job(spark, tables_dir), duck(tables_dir, sql))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_repairing_twice_removes_nothing(spark, request, dataset, tmp_path):
    tables_dir = request.getfixturevalue(dataset)
    root = str(tmp_path / "repaired")
    kept = jobs.repair_repeated_loads(spark, tables_dir, out_root=root)
    everything = T.station_status(spark, tables_dir)
    aside = spark.read.parquet(root).where("surplus = 'true'")
    assert aside.count() > 0 and aside.count() + kept.count() == everything.count()
    assert R.repeated_loads_marked(kept).where("surplus").count() == 0
    snapshots = ["station_id", "snapshot_ts"]
    assert kept.select(*snapshots).distinct().count() == everything.select(*snapshots).distinct().count()
    assert rows(jobs.kpis.latest_status(kept).toPandas()) == rows(jobs.latest_status(spark, tables_dir).toPandas())
