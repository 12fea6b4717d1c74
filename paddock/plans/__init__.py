"""Jobs that write: the warehouse, loads, registry merges, refreshes, compaction.

As in `paddock.operators`, a `<query>.sql` file here states a job's result
as plain SQL over the stored tables, for testing the job.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL stating what job `name` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
