"""Spark schemas of the stored tables and of the query results."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOGGER_EXPORTS = _schema(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

SPEC_DOCS = _schema(
    ("doc_path", StringType()),
    ("published_at", TimestampType()),
    ("text", StringType()),
)

SENSORS = _schema(
    ("sensor_name", StringType()),
    ("description", StringType()),
    ("unit", StringType()),
    ("data_type", StringType()),
    ("min_range", DoubleType()),
    ("max_range", DoubleType()),
)

SESSIONS = _schema(
    ("session_id", StringType()),
    ("source_file", StringType()),
    ("vehicle", StringType()),
    ("racer", StringType()),
    ("championship", StringType()),
    ("session_name", StringType()),
    ("comment", StringType()),
    ("started_at", TimestampType()),
    ("sample_rate_hz", IntegerType()),
    ("duration_s", IntegerType()),
    ("segment_times", StringType()),
    ("created_at", TimestampType()),
)

SENSOR_READINGS = _schema(
    ("ts", TimestampType()),
    ("session_id", StringType()),
    ("sensor_name", StringType()),
    ("value", DoubleType()),
)

INGESTION_LOG = _schema(
    ("packet_id", StringType()),
    ("session_id", StringType()),
    ("source_file", StringType()),
    ("row_count", IntegerType()),
    ("reading_count", LongType()),
    ("loaded_at", TimestampType()),
)

ROLLUP = _schema(
    ("session_id", StringType()),
    ("sensor_name", StringType()),
    ("bucket", TimestampType()),
    ("avg_value", DoubleType()),
    ("min_value", DoubleType()),
    ("max_value", DoubleType()),
)

FILE_RESULT = _schema(
    ("path", StringType()),
    ("source_file", StringType()),
    ("status", StringType()),
    ("readings", LongType()),
    ("out_of_range", LongType()),
    ("error", StringType()),
)

READING_ROW = _schema(
    ("session_id", StringType()),
    ("sensor_name", StringType()),
    ("ts", TimestampType()),
    ("t_seconds", DoubleType()),
    ("value", DoubleType()),
    ("avg_value", DoubleType()),
    ("min_value", DoubleType()),
    ("max_value", DoubleType()),
)

READING_PAGE = _schema(
    ("session_id", StringType()),
    ("sensor", StringType()),
    ("downsample", StringType()),
    ("limit", IntegerType()),
    ("offset", IntegerType()),
    ("total", LongType()),
    ("count", IntegerType()),
    ("rows", ArrayType(READING_ROW)),
)

TABLES = {
    "logger_exports": LOGGER_EXPORTS,
    "later_exports": LOGGER_EXPORTS,
    "spec_docs": SPEC_DOCS,
    "sensors": SENSORS,
    "sessions": SESSIONS,
    "sensor_readings": SENSOR_READINGS,
    "ingestion_log": INGESTION_LOG,
}

__all__ = [
    "ArrayType",
    "BooleanType",
    "FILE_RESULT",
    "INGESTION_LOG",
    "LOGGER_EXPORTS",
    "READING_PAGE",
    "READING_ROW",
    "ROLLUP",
    "SENSORS",
    "SENSOR_READINGS",
    "SESSIONS",
    "SPEC_DOCS",
    "TABLES",
]
