"""Spark SQL over the registered views returns what the DataFrame operators return."""

from paddock import jobs
from paddock.operators.views import register_views
from tests.frames import assert_same_rows


def test_views_answer_sql(spark, data_root):
    tables = f"{data_root}/odd"
    names = register_views(spark, tables)
    assert {"session_catalog", "readings_enriched", "session_channels", "rollup_1hz_enriched"} <= set(names)
    assert_same_rows(spark.sql("SELECT * FROM session_channels").collect(), jobs.session_channels(spark, tables).collect())
    assert_same_rows(spark.sql("SELECT * FROM rollup_1hz").collect(), jobs.rollup_1hz(spark, tables).collect())
    busy = spark.sql(
        "SELECT session_id FROM sensor_readings GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1"
    ).first()[0]
    one = spark.sql(f"SELECT * FROM readings_enriched WHERE session_id = '{busy}'")
    assert one.count() == jobs.readings_enriched(spark, tables).where(f"session_id = '{busy}'").count()
    assert "PushedFilters: [IsNotNull(session_id), EqualTo(session_id," in one._jdf.queryExecution().executedPlan().toString()
