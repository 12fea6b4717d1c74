"""Approximate statistics checked against exact answers on the odd and small tables."""

import math
from collections import defaultdict

import pytest

from paddock import jobs
from paddock.sources.tables import Tables


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_quantiles_within_rank_error(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    values = defaultdict(list)
    for r in Tables(spark, tables).sensor_readings.select("session_id", "sensor_name", "value").collect():
        if r["value"] is not None and not math.isnan(r["value"]):
            values[(r["session_id"], r["sensor_name"])].append(r["value"])
    got = {(r["session_id"], r["sensor_name"]): r for r in jobs.channel_quantiles_approx(spark, tables).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert positions, (key, col, row[col])
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (key, col)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_distinct_sessions_within_error(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    sessions, readings = defaultdict(set), defaultdict(int)
    for r in Tables(spark, tables).sensor_readings.select("session_id", "sensor_name").collect():
        sessions[r["sensor_name"]].add(r["session_id"])
        readings[r["sensor_name"]] += 1
    got = {r["sensor_name"]: r for r in jobs.distinct_sessions_per_sensor_approx(spark, tables).collect()}
    assert set(got) == set(readings)
    for name, row in got.items():
        exact = len(sessions[name])
        assert row["readings"] == readings[name]
        assert abs(row["sessions_approx"] - exact) <= max(1, 0.05 * exact)
