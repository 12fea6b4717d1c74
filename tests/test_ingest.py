"""Idempotent, restart-safe ingest over the smallest table folder."""

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import ingest
from paddock.sources import exports as X
from paddock.sources.tables import Tables
from tests.frames import assert_same_rows


class Stop(RuntimeError):
    pass


def _stop_after(name):
    def hook(step):
        if step == name:
            raise Stop(step)
    return hook


def _run(spark, tables, stop=None):
    t = Tables(spark, tables)
    wh = jobs.seeded_warehouse(spark, t)
    load_time = jobs.load_time_of(t)
    if stop:
        with pytest.raises(Stop):
            ingest.ingest_exports(wh, t.logger_exports, t.spec_docs, load_time, on_step=_stop_after(stop))
    results = ingest.ingest_exports(wh, t.logger_exports, t.spec_docs, load_time)
    return t, wh, results


def _parsed(t):
    """What the parser finds in each export; its own tests check that by hand."""
    files = X.parse_files(X.scan_exports(X.spread_files(t.logger_exports))).cache()
    out = {r["path"]: {**r.asDict(), "session": None, "readings": []} for r in files.drop("text").collect()}
    for r in X.extract_sessions(files).collect():
        out[r["path"]]["session"] = r
    for r in X.unpivot_readings(files).collect():
        out[r["path"]]["readings"].append(r)
    return out


def _warehouse_rows(wh):
    return {
        "readings": wh.readings().select("ts", "session_id", "sensor_name", "value").collect(),
        "sessions": wh.sessions().drop("batch").collect(),
        "log": wh.ingestion_log().drop("batch").collect(),
        "rollup": wh.rollup().collect(),
    }


@pytest.fixture(scope="module")
def first(spark, data_root):
    return _run(spark, f"{data_root}/sf0.001")


def test_statuses_and_counts_follow_rules(first):
    t, wh, results = first
    rows = {r["path"]: r for r in results.collect()}
    models = _parsed(t)
    assert set(rows) == set(models)
    for path, r in rows.items():
        m = models[path]
        if m["reason"] is not None:
            assert (r["status"], r["error"]) == ("error", m["reason"])
        if r["status"] == "loaded":
            assert r["readings"] == len(m["readings"])
        else:
            assert (r["readings"], r["out_of_range"]) == (0, 0)
    assert {"loaded", "skipped", "error"} <= {r["status"] for r in rows.values()}


def test_second_run_skips_every_load(spark, first):
    t, wh, results = first
    before = _warehouse_rows(wh)
    loaded = {r["path"] for r in results.where(F.col("status") == "loaded").collect()}
    again = {r["path"]: r["status"] for r in
             ingest.ingest_exports(wh, t.logger_exports, t.spec_docs, jobs.load_time_of(t)).collect()}
    assert loaded and all(again[p] == "skipped" for p in loaded)
    assert "loaded" not in again.values()
    after = _warehouse_rows(wh)
    for name in ("readings", "sessions", "log"):
        assert_same_rows(after[name], before[name])


@pytest.mark.parametrize("stop", ["sessions", "readings"])
def test_restart_ends_as_one_uninterrupted_run(spark, data_root, first, stop):
    _, wh_once, results_once = first
    _, wh_twice, results_twice = _run(spark, f"{data_root}/sf0.001", stop=stop)
    assert_same_rows(results_twice.collect(), results_once.collect())
    once, twice = _warehouse_rows(wh_once), _warehouse_rows(wh_twice)
    for name in ("readings", "sessions", "log", "rollup"):
        assert_same_rows(twice[name], once[name])


def test_odd_tables_follow_rules(spark, data_root):
    t, wh, results = _run(spark, f"{data_root}/odd")
    rows = {r["path"]: r for r in results.collect()}
    models = _parsed(t)
    assert set(rows) == set(models)
    for path, r in rows.items():
        m = models[path]
        if m["reason"] is not None:
            assert (r["status"], r["error"]) == ("error", m["reason"])
        elif r["status"] == "loaded":
            assert r["readings"] == len(m["readings"])
    loaded = [r["path"] for r in rows.values() if r["status"] == "loaded"]
    stored = wh.readings().join(
        spark.createDataFrame([(models[p]["session_id"],) for p in loaded] or [("",)], "session_id string"),
        "session_id", "left_semi",
    ).count()
    assert stored >= sum(rows[p]["readings"] for p in loaded)


def test_written_rows_follow_rules(spark, first):
    t, wh, results = first
    loaded = sorted(r["path"] for r in results.collect() if r["status"] == "loaded")
    models = {path: facts for path, facts in _parsed(t).items() if path in loaded}
    load_time = jobs.load_time_of(t).replace(tzinfo=None)
    seed_log = {r["packet_id"] for r in t.ingestion_log.collect()}
    new_log = [r for r in wh.ingestion_log().drop("batch").collect() if r["packet_id"] not in seed_log]
    assert_same_rows(new_log, [
        (m["packet_id"], m["session_id"], m["source_file"], m["n_samples"], len(m["readings"]), load_time)
        for m in models.values()
    ])
    stored = {r["session_id"]: tuple(r) for r in t.sessions.collect()}
    expected = dict(stored)
    for p in loaded:
        m = models[p]
        if m["session_id"] not in expected:
            s = m["session"]
            expected[m["session_id"]] = (
                m["session_id"], m["source_file"], s["vehicle"], s["racer"], s["championship"],
                s["session_name"], s["comment"], s["started_at"], s["sample_rate_hz"], s["duration_s"],
                s["segment_times"], load_time,
            )
    assert_same_rows(wh.sessions().drop("batch").collect(), list(expected.values()))
    readings = [tuple(r) for r in t.sensor_readings.collect()] + [
        (r["ts"], r["session_id"], r["sensor_name"], r["value"]) for m in models.values() for r in m["readings"]
    ]
    assert_same_rows(wh.readings().select("ts", "session_id", "sensor_name", "value").collect(), readings)


def test_appended_readings_per_file(spark, data_root, first):
    _, _, results = first
    got = jobs.append_readings(spark, f"{data_root}/sf0.001").collect()
    loaded = results.where("status = 'loaded'").collect()
    assert loaded and {tuple(r) for r in got} == {
        (r["path"], r["source_file"].removesuffix(".csv"), r["readings"]) for r in loaded
    }


def test_linked_files_are_decided_in_path_order(spark, data_root):
    """Exports of one session in several files, against a plain loop over the files."""
    t = Tables(spark, f"{data_root}/sf0.001")
    wh = jobs.seeded_warehouse(spark, t)
    results = ingest.ingest_exports(wh, t.later_exports, t.spec_docs, jobs.load_time_of(t))
    files = X.parse_files(X.scan_exports(X.spread_files(t.later_exports))).drop("text").cache()
    readings = {}
    for r in X.unpivot_readings(files).select("path", "session_id", "sensor_name", "ts").collect():
        readings.setdefault(r["path"], []).append(tuple(r)[1:])
    held = {tuple(r) for r in t.sensor_readings.select("session_id", "sensor_name", "ts").collect()}
    logged = {r["packet_id"] for r in t.ingestion_log.collect()}
    expected = {}
    for f in sorted(files.collect(), key=lambda f: f["path"]):
        keys = readings.get(f["path"], [])
        if f["reason"]:
            outcome = ("error", f["reason"])
        elif f["packet_id"] in logged:
            outcome = ("skipped", None)
        elif len(set(keys)) < len(keys):
            outcome = ("error", "duplicate_key")
        elif held & set(keys):
            outcome = ("error", "key_collision")
        else:
            outcome = ("loaded", None)
            held |= set(keys)
            logged.add(f["packet_id"])
        expected[f["path"]] = outcome
    assert {r["path"]: (r["status"], r["error"]) for r in results.collect()} == expected
    assert {"key_collision", None} <= {error for _, error in expected.values()}


def test_stored_rollup_equals_fresh_rollup(first):
    _, wh, _ = first
    from paddock.operators import views
    fresh = views.rollup_1hz(wh.readings().select("ts", "session_id", "sensor_name", "value"))
    assert_same_rows(wh.rollup().collect(), fresh.collect())


def test_compaction_drops_exact_repeats_only(spark, first):
    from paddock.plans import compact
    _, wh, _ = first
    before = wh.readings().select("ts", "session_id", "sensor_name", "value").collect()
    after = compact.dedupe_readings(wh).collect()
    distinct = {}
    for r in before:
        v = r["value"]
        key = (r["ts"], r["session_id"], r["sensor_name"], "nan" if v is not None and v != v else v)
        distinct[key] = r
    assert_same_rows(after, list(distinct.values()))


def test_copies_and_in_batch_collisions(spark):
    """Made-up batch: one export, two byte copies of it under the same name, a
    different export of the same session overlapping its instants, and an
    unrelated export."""
    import datetime as dt

    from paddock import schemas
    from paddock.plans.warehouse import Warehouse
    from paddock.session import fresh_dir
    from tests.test_exports import export

    same = export(samples=[",1,2,3", ",4,5,6"])
    other = export(samples=[",7,8,9"])
    files = {
        "land/a/S1.csv": same,
        "land/b/S1.csv": same,
        "land/c/S1.csv": other,
        "land/d/S2.csv": other,
    }
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
    exports = spark.createDataFrame(rows, schemas.LOGGER_EXPORTS)
    docs = spark.createDataFrame([], schemas.SPEC_DOCS)
    wh = Warehouse.create(spark, fresh_dir(spark, "warehouse"))
    got = {r["path"]: (r["status"], r["error"], r["readings"])
           for r in ingest.ingest_exports(wh, exports, docs, dt.datetime(2024, 1, 2)).collect()}
    assert got == {
        "land/a/S1.csv": ("loaded", None, 6),
        "land/b/S1.csv": ("skipped", None, 0),
        "land/c/S1.csv": ("error", "key_collision", 0),
        "land/d/S2.csv": ("loaded", None, 3),
    }
    assert wh.readings().count() == 9


def test_file_facts_count_readings_and_list_days(spark):
    import datetime as dt

    day, next_day = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [
        ("a", "speed", dt.datetime(2024, 1, 1, 23), 5.0),
        ("a", "speed", dt.datetime(2024, 1, 2, 1), 50.0),
        ("a", "gear", dt.datetime(2024, 1, 2, 1), 50.0),
        ("b", "gear", dt.datetime(2024, 1, 1, 1), None),
    ]
    cand = spark.createDataFrame(rows, "path string, sensor_name string, ts timestamp, value double")
    registry = spark.createDataFrame([("speed", 0.0, 10.0)], "sensor_name string, min_range double, max_range double")
    got = {r["path"]: (r["readings"], r["out_of_range"], sorted(r["days"]))
           for r in ingest.file_facts(cand, registry).collect()}
    assert got == {"a": (3, 1, [day, next_day]), "b": (1, 0, [day])}


def test_later_load_collides_only_with_readings_of_its_own_session(spark):
    import datetime as dt

    from paddock import schemas
    from paddock.plans.warehouse import Warehouse
    from paddock.session import fresh_dir
    from tests.test_exports import export

    docs = spark.createDataFrame([], schemas.SPEC_DOCS)
    wh = Warehouse.create(spark, fresh_dir(spark, "warehouse"))

    def load(files):
        rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
        results = ingest.ingest_exports(wh, spark.createDataFrame(rows, schemas.LOGGER_EXPORTS), docs)
        return {r["path"]: (r["status"], r["error"]) for r in results.collect()}

    assert load({"a/S1.csv": export(samples=[",1,2,3"])}) == {"a/S1.csv": ("loaded", None)}
    later = export(samples=[",7,8,9"])
    assert load({"b/S1.csv": later, "b/S2.csv": later, "c/S1.csv": export(time="5:00 PM", samples=[",1,2,3"])}) == {
        "b/S1.csv": ("error", "key_collision"),
        "b/S2.csv": ("loaded", None),
        "c/S1.csv": ("loaded", None),
    }
