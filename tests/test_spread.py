"""Groupings by a key that hardly repeats are dealt over tasks by the number of rows."""

from paddock import schemas
from paddock.functions.joins import spread_by_key
from paddock.operators import quality


def test_tasks_follow_the_rows(spark):
    few = spark.sparkContext.defaultParallelism
    df = spark.range(1000).selectExpr("id % 500 k")
    assert spread_by_key(df, "k").rdd.getNumPartitions() == few
    dealt = spread_by_key(df, "k", rows_per_task=20)
    assert dealt.rdd.getNumPartitions() == 51
    assert dealt.groupBy("k").count().where("count = 2").count() == 500


def is_dealt_first(df, capsys):
    """Whether the rows are dealt by number before anything is grouped by the reading key."""
    df.explain()
    plan = capsys.readouterr().out
    dealt = plan.index("REPARTITION_BY_NUM") if "REPARTITION_BY_NUM" in plan else -1
    return dealt > 0 and "Aggregate(keys=[session_id" not in plan[dealt:].split("Scan")[0]


def test_duplicate_readings(spark, capsys):
    assert is_dealt_first(quality.duplicate_readings(spark.createDataFrame([], schemas.SENSOR_READINGS)), capsys)


def test_reconciled_counts(spark, capsys):
    log = spark.createDataFrame([], schemas.INGESTION_LOG)
    readings = spark.createDataFrame([], schemas.SENSOR_READINGS)
    assert is_dealt_first(quality.reconcile_log_counts(log, readings), capsys)


def test_constraint_violations(spark, capsys):
    names = ("SESSIONS", "SENSORS", "SENSOR_READINGS", "INGESTION_LOG")
    tables = [spark.createDataFrame([], getattr(schemas, name)) for name in names]
    assert is_dealt_first(quality.constraint_violations(*tables), capsys)
