"""DataFrame-to-DataFrame operators over exports, readings and the registry.

Many queries also have a `<query>.sql` file in this folder: the same result
stated as plain SQL over the stored tables registered as views under their
names (`sessions`, `sensor_readings`, `sensors`, `ingestion_log`). The SQL
is the specification the Spark operators are tested against; request-style
queries pick the stored session with the most readings, as the jobs do.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL stating what query `name` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
