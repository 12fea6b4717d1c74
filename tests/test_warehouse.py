"""What a warehouse reads and rewrites as loads, refreshes and compactions add up."""

import datetime as dt
import re

from paddock import schemas
from paddock.operators.views import rollup_1hz
from paddock.plans import warehouse
from paddock.plans.compact import dedupe_readings
from paddock.plans.rollup import refresh_sensor_1hz
from paddock.plans.warehouse import REGISTRY, Warehouse
from tests.frames import assert_same_rows

MONDAY, TUESDAY = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
NOON = dt.time(12)


def test_compaction_rewrites_changed_days_only(spark, tmp_path):
    monday, tuesday = dt.datetime.combine(MONDAY, NOON), dt.datetime.combine(TUESDAY, NOON)
    once = [(monday, "s", "Speed", 1.0), (monday, "s", "Gear", 3.0)]
    conflict = [(tuesday, "s", "Speed", 1.0), (tuesday, "s", "Speed", None)]
    rows = spark.createDataFrame([*once, once[0], *conflict], schemas.SENSOR_READINGS)
    wh = Warehouse.create(spark, f"{tmp_path}/wh", readings=rows)
    refresh_sensor_1hz(wh)
    assert_same_rows(dedupe_readings(wh, f"{tmp_path}/review").collect(), once + conflict)
    folders = wh.state().reading_folders()
    assert folders[MONDAY][0].startswith("compact-") and folders[TUESDAY][0].startswith("seed-")
    assert [r["ts"] for r in spark.read.parquet(f"{tmp_path}/review").collect()] == [tuesday]
    assert wh.state().pending_rollup_days()[0] == [MONDAY]
    assert_same_rows(refresh_sensor_1hz(wh).collect(), rollup_1hz(wh.readings()).collect())
    for stored in (wh.readings([MONDAY]), wh.rollup()):
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[\(?concat_ws\(/", plan)
    assert wh.readings([MONDAY]).count() == 2


def test_snapshots_keep_the_log_short(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "RECORDS_PER_SNAPSHOT", 3)
    wh = Warehouse.create(spark, f"{tmp_path}/wh")
    for i in range(8):
        wh.commit(REGISTRY, version=f"v{i}", tag=f"t{i}")
        assert len(wh._records()) <= 4
    state = wh.state()
    assert state.registry_version == "v7" and len(state.commits) == 9 and len(state.tagged("t0")) == 1
