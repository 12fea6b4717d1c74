"""Lap splits from segment times against a brute-force placement of every reading."""

import datetime as dt
import math
import re
from collections import defaultdict

from paddock.operators import laps
from paddock.sources.tables import Tables
from tests.frames import assert_same_rows

LAP = re.compile(r"\s*(?:(?:(\d+):)?(\d+):)?(\d+(?:\.\d*)?)\s*")


def lap_list(text):
    out = []
    for part in text.split(","):
        m = LAP.fullmatch(part)
        if not m:
            break
        out.append(int(m.group(1) or 0) * 3600 + int(m.group(2) or 0) * 60 + float(m.group(3)))
    return out


def stats(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None, None
    nan = [v for v in vals if math.isnan(v)]
    num = [v for v in vals if not math.isnan(v)]
    hi = math.nan if nan else max(num)
    lo = min(num) if num else math.nan
    mean = math.nan if nan or (math.inf in num and -math.inf in num) else sum(num) / len(num)
    return mean, lo, hi


def test_lap_stats_match_brute_force(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    sessions = {r["session_id"]: r for r in t.sessions.collect() if r["segment_times"]}
    bounds = {}
    for sid, s in sessions.items():
        end = 0
        for i, secs in enumerate(lap_list(s["segment_times"])):
            start, end = end, end + round(secs * 1_000_000)
            bounds[(sid, i + 1)] = (s["started_at"] + dt.timedelta(microseconds=start),
                                    s["started_at"] + dt.timedelta(microseconds=end), secs)
    groups = defaultdict(list)
    for r in t.sensor_readings.collect():
        for (sid, lap), (lo, hi, _) in bounds.items():
            if sid == r["session_id"] and lo <= r["ts"] < hi:
                groups[(sid, lap, r["sensor_name"])].append(r["value"])
    expected = [(sid, lap, *bounds[(sid, lap)], name, len(v), *stats(v)) for (sid, lap, name), v in groups.items()]
    got = laps.lap_channel_stats(t.sessions, t.sensor_readings).collect()
    assert expected and len({(r[0], r[1]) for r in got}) > 1
    assert_same_rows(got, expected)
