"""Compaction of the stored readings: exact repeats dropped, conflicts kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.joins import spread_by_key
from paddock.functions.timefmt import utc_day
from paddock.operators.quality import duplicate_readings
from paddock.plans.warehouse import COMPACT, Warehouse, new_id

KEY = ["ts", "session_id", "sensor_name"]
READING_COLUMNS = [*KEY, "value"]


def dedupe_readings(wh: Warehouse, review_folder: str | None = None) -> DataFrame:
    """Rewrite the days that hold exact repeated rows without the repeats.

    Rows sharing a key but differing in value all stay; those keys go to a
    review table. The rewritten days become visible in one commit, only after
    they are completely written; other days and the old files are left untouched.
    """
    repeated = wh.path("_review", f"repeated-{new_id()}")
    duplicate_readings(wh.readings()).write.parquet(repeated)
    found = wh.spark.read.parquet(repeated)
    found.where("conflicting").write.parquet(review_folder or wh.path("_review", f"conflicts-{new_id()}"))
    changed = found.where("n_rows > n_values").select(utc_day(F.col("ts")).alias("day")).distinct()
    days = [r["day"] for r in changed.collect()]
    if days:
        old = wh.readings(days).select(*READING_COLUMNS)
        batch = f"compact-{new_id()}"
        wh.write_readings(spread_by_key(old, *KEY).distinct(), batch, rows_hint=old.count())
        wh.commit(COMPACT, batch=batch, days=days)
    return wh.readings().select(*READING_COLUMNS)
