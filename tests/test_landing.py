"""A landing folder loads once and is served from the warehouse."""

from paddock import jobs, schemas
from paddock.plans.warehouse import Warehouse
from tests.test_exports import FILES, GOOD_READINGS


def test_load_twice(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("land/a/GOOD01.csv", "land/b/BADCELL06.csv", "land/c/notes17.txt"):
        (landing / name.split("/")[-1]).write_bytes(FILES[name])
    (landing / "COPY.csv").write_bytes(FILES["land/a/GOOD01.csv"])
    first, second = (
        {r["source_file"]: r["status"] for r in jobs.load_landing(spark, str(landing), f"{tmp_path}/wh").collect()}
        for _ in range(2)
    )
    assert first == {"COPY.csv": "loaded", "GOOD01.csv": "skipped", "BADCELL06.csv": "error"}
    assert second == {"COPY.csv": "skipped", "GOOD01.csv": "skipped", "BADCELL06.csv": "error"}
    wh = Warehouse(spark, f"{tmp_path}/wh")
    assert wh.readings().count() == len(GOOD_READINGS) and wh.rollup().count() == 3


def test_query_what_was_loaded(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "GOOD01.csv").write_bytes(FILES["land/a/GOOD01.csv"])
    registered = [(name, "", "float", "", None, None) for name in ("Speed", "Gear")]
    Warehouse.create(spark, f"{tmp_path}/wh", sensors=spark.createDataFrame(registered, schemas.SENSORS))
    jobs.load_landing(spark, str(landing), f"{tmp_path}/wh")

    request = jobs.request_readings(spark, f"{tmp_path}/wh", "GOOD01")
    assert any("sensor_1hz" in f for f in request.inputFiles())
    assert not any("sensor_readings" in f for f in request.inputFiles())
    page = request.first()
    assert page["total"] == 2 and [r["sensor_name"] for r in page["rows"]] == ["Gear", "Speed"]
    raw = jobs.request_readings(spark, f"{tmp_path}/wh", "GOOD01", downsample="raw", sensor="Speed", limit=2, offset=1)
    page = raw.first()
    assert page["total"] == 4 and page["rows"][0]["value"] == 11.0 and page["count"] == 2
    for wrong in ({"downsample": "2hz"}, {"limit": 0}, {"offset": -1}):
        assert jobs.request_readings(spark, f"{tmp_path}/wh", "GOOD01", **wrong).count() == 0
    past = jobs.request_readings(spark, f"{tmp_path}/wh", "GOOD01", offset=10).first()
    assert (past["total"], past["count"]) == (2, 0)

    jobs.register_warehouse_views(spark, f"{tmp_path}/wh")
    assert spark.sql("SELECT sum(n) FROM session_channels WHERE session_id = 'GOOD01'").first()[0] == 8
