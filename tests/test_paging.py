"""Pages join up to the sorted feed, and a late page leaves out the ranges before it."""

import datetime as dt
import random

from paddock.operators.query import READING_COLUMNS, _ranges_of_page, page_readings
from tests.frames import assert_same_rows


def test_pages_join_to_the_feed(spark):
    # Made-up feed of three sensors over five hours, with ties, a null and a NaN.
    rng, rows = random.Random(5), []
    for sensor in ("Gear", "Speed", "gear"):
        for _ in range(200):
            ts = dt.datetime(2024, 5, 1) + dt.timedelta(minutes=rng.randrange(300))
            rows.append(("s", sensor, ts, 0.0, rng.choice([None, 1.0, 2.0, float("nan")]), None, None, None))
    types = "session_id string, sensor_name string, ts timestamp, t_seconds double, value double, " + ", ".join(
        f"{name} double" for name in READING_COLUMNS[5:]
    )
    feed = spark.createDataFrame(rows, types).repartition(4).cache()
    order = lambda r: (r[1], r[2], r[4] is not None, r[4] is not None and r[4] != r[4], r[4] or 0.0)
    got = [row for offset in range(0, 700, 130) for row in page_readings(feed, 130, offset).collect()]
    assert_same_rows(got, sorted(rows, key=order), ordered=True)
    part, offset = _ranges_of_page(feed, 10, 550)
    assert part.count() < 100 and 0 <= offset < 90
    assert page_readings(feed, 10, 600).count() == 0
