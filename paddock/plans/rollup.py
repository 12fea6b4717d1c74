"""Keep the stored 1 Hz rollup in step with the stored readings.

A refresh recomputes only the UTC days that received readings since the last
refresh or were compacted, writes them as a new revision, and records in its commit which loads it covers. A refresh
that stops midway is never recorded, so the next one redoes it.
"""

from pyspark.sql import DataFrame

from paddock.operators.views import rollup_1hz
from paddock.plans.warehouse import ROLLUP, Warehouse, new_id


def refresh_sensor_1hz(wh: Warehouse) -> DataFrame:
    """Bring the rollup up to date; returns the stored rollup afterwards."""
    days, newest = wh.state().pending_rollup_days()
    if days:
        rev = f"r-{new_id()}"
        wh.write_rollup(rollup_1hz(wh.readings(days)), rev)
        wh.commit(ROLLUP, version=rev, days=days, covered_seq=newest)
    return wh.rollup()
