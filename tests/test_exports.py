"""Export parsing against rows written out by hand.

The exports below are made up for the test: small files that hit each rule
(line-break kinds, quoted cells, empty and non-number cells, missing header,
bad preamble, invalid UTF-8, repeated channel names, daylight-saving changes).
"""

import datetime as dt
import math

import pytest

from paddock import schemas
from paddock.operators import quality
from paddock.sources import exports as X
from tests.frames import assert_same_rows

PRE = [
    '"Format","Logger CSV export"', '"Session","Practice"', '"Vehicle","7"', '"Racer","Test Driver"',
    '"Championship",""', '"Comment","made up"', '"Logger","DL-400"',
]


def export(date="Saturday, September 16, 2023", time="12:21 PM", rate="4", duration="3",
           header='"Time","Speed","Oil Temp","Gear"', units='"s","km/h","°C",""', samples=(), nl="\n",
           extra_pre=()):
    lines = PRE + [f'"Date","{date}"', f'"Time","{time}"', f'"Sample Rate","{rate}"',
                   f'"Duration","{duration}"', '"Segment Times","1:02.500,1:01.250"', *extra_pre, ""]
    if header is not None:
        lines += [header, units, ""]
    lines += list(samples)
    return (nl.join(lines) + nl).encode("utf-8")


GOOD = [',"10.5","90","3"', ',"11","","4"', '', ',"nan","91.5","inf"', ',12,-INF,5,"junk beyond names"']
FILES = {
    "land/a/GOOD01.csv": export(samples=GOOD),
    "land/a/CRLF02.csv": export(samples=GOOD, nl="\r\n"),
    "land/a/CR03.csv": export(samples=GOOD, nl="\r"),
    "land/a/USEP04.csv": export(samples=GOOD, nl=" "),
    "land/a/QUOTE05.csv": export(header='"Time","Speed, GPS","Oil ""hot"" Temp","Gear"',
                                 samples=[',"1","2","3"', ',4,"5",6']),
    "land/b/BADCELL06.csv": export(samples=[',"1","2","3"', ',"1","x2","3"']),
    "land/b/NOHEAD07.csv": export(header=None, samples=[',1,2,3']),
    "land/b/HEADLAST08.csv": (b"\n".join(export(header=None).splitlines()) + b'\n"Time","A","B"\n'),
    "land/b/UTF09.csv": export(samples=[',1,2,3']).replace(b"Practice", b"Pr\xffactice"),
    "land/b/RATE10.csv": export(rate="0", samples=[',1,2,3']),
    "land/b/DATE11.csv": export(date="16/09/2023", samples=[',1,2,3']),
    "land/b/DUR12.csv": export(duration="3.5", samples=[',1,2,3']),
    "land/c/DUPNAME13.csv": export(header='"Time","Speed","Speed","Gear"', samples=[',1,2,3']),
    "land/c/SPRING14.csv": export(date="Sunday, March 10, 2024", time="1:59 AM", rate="1", duration="",
                                  samples=[f",{i}" for i in range(70)]),
    "land/c/FALL15.csv": export(date="Sunday, November 3, 2024", time="1:30 AM", rate="3",
                                samples=[f",{i}" for i in range(6)]),
    "land/c/RATE128_16.csv": export(rate="128", samples=[f",{i},{i},{i}" for i in range(5)]),
    "land/c/notes17.txt": b"not an export\n",
    "land/c/FAST19.csv": export(rate="3000000", samples=[',1,2,3', ',4,5,6']),
    "land/c/PREREPEAT18.csv": export(extra_pre=['"Vehicle","8"'], samples=[',1,2,3']),
}


@pytest.fixture(scope="module")
def files_df(spark):
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, schemas.LOGGER_EXPORTS)


@pytest.fixture(scope="module")
def parsed(files_df):
    return X.parse_files(X.scan_exports(X.spread_files(files_df, 4)))


def at(ms):
    """Instant of a sample of the default start, 12:21 PM in Chicago's summer time."""
    return dt.datetime(2023, 9, 16, 17, 21) + dt.timedelta(milliseconds=ms)


# The same four samples under every kind of line break.
ALIKE = ["land/a/GOOD01.csv", "land/a/CRLF02.csv", "land/a/CR03.csv", "land/a/USEP04.csv"]
GOOD_CELLS = [["10.5", "90", "3"], ["11", "", "4"], ["nan", "91.5", "inf"], ["12", "-INF", "5", "junk beyond names"]]
GOOD_READINGS = [
    (0, 1, "Speed", at(0), 10.5), (0, 2, "Oil Temp", at(0), 90.0), (0, 3, "Gear", at(0), 3.0),
    (1, 1, "Speed", at(250), 11.0), (1, 3, "Gear", at(250), 4.0),
    (2, 1, "Speed", at(500), math.nan), (2, 2, "Oil Temp", at(500), 91.5), (2, 3, "Gear", at(500), math.inf),
    (3, 1, "Speed", at(750), 12.0), (3, 2, "Oil Temp", at(750), -math.inf), (3, 3, "Gear", at(750), 5.0),
]
REASONS = {
    "GOOD01": None, "CRLF02": None, "CR03": None, "USEP04": None, "QUOTE05": None, "DUPNAME13": None,
    "SPRING14": None, "FALL15": None, "RATE128_16": None, "PREREPEAT18": None, "FAST19": None,
    "BADCELL06": "bad_cell", "NOHEAD07": "no_header", "HEADLAST08": "no_header", "UTF09": "invalid_utf8",
    "RATE10": "bad_preamble", "DATE11": "bad_preamble", "DUR12": "bad_preamble",
}


def _of(df, *paths):
    return df.where(df["path"].isin(*paths)).collect()


def test_sessions(parsed):
    rows = {r["session_id"]: r for r in X.extract_sessions(parsed).collect()}
    assert tuple(rows["GOOD01"]) == (
        "land/a/GOOD01.csv", "GOOD01", "GOOD01.csv", "7", "Test Driver", "", "Practice", "made up", at(0), 4, 3,
        "1:02.500,1:01.250",
    )
    assert rows["PREREPEAT18"]["vehicle"] == "8"  # the last line of a key counts
    assert rows["SPRING14"]["duration_s"] is None
    assert not {"UTF09", "RATE10", "DATE11", "DUR12", "notes17"} & set(rows)


def test_channels_and_samples(parsed):
    assert_same_rows(_of(X.extract_channels(parsed), "land/a/QUOTE05.csv"), [
        ("land/a/QUOTE05.csv", 1, "Speed, GPS", "km/h"),
        ("land/a/QUOTE05.csv", 2, 'Oil "hot" Temp', "°C"),
        ("land/a/QUOTE05.csv", 3, "Gear", ""),
    ])
    expected = [(path, i, cells) for path in ALIKE for i, cells in enumerate(GOOD_CELLS)]
    assert_same_rows(_of(X.extract_samples(parsed), *ALIKE), expected)


def test_readings(parsed):
    readings = X.unpivot_readings(parsed).drop("check_keys")
    expected = [(path, path[7:-4], *reading) for path in ALIKE for reading in GOOD_READINGS]
    assert_same_rows(_of(readings, *ALIKE), expected)
    assert {r["session_id"] for r in readings.collect()} == {name for name, reason in REASONS.items() if not reason}


def test_reasons(parsed):
    got = {r["source_file"][:-4]: r["reason"] for r in parsed.select("source_file", "reason").collect()}
    assert got == REASONS


def test_timestamps_of_an_uneven_period(parsed):
    # 128 Hz is 7812.5 microseconds, kept as 7812.
    got = sorted(r["ts"] for r in _of(X.synthesize_timestamps(parsed), "land/c/RATE128_16.csv"))
    assert got == [at(0) + dt.timedelta(microseconds=7812 * i) for i in range(5)]


def test_scanned_text(spark):
    rows = [("a/BOM.csv", b"\xef\xbb\xbfx"), ("a/BAD.csv", b"\xff"), ("a/copy.csv.bak", b"x")]
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")
    assert {r["session_id"]: r["text"] for r in X.scan_exports(files).collect()} == {"BOM": "\ufeffx", "BAD": None}


def test_daylight_saving_changes(parsed):
    ts = {(r["path"], r["sample_idx"]): r["ts"] for r in X.synthesize_timestamps(parsed).collect()}
    spring = "land/c/SPRING14.csv"
    # 1:59 AM CST, then the skipped hour reads with the offset before the change.
    assert ts[(spring, 0)] == dt.datetime(2024, 3, 10, 7, 59)
    assert ts[(spring, 61)] - ts[(spring, 60)] == dt.timedelta(seconds=1)
    fall = "land/c/FALL15.csv"
    # 1:30 AM is ambiguous on that day; the earlier (daylight) offset applies.
    assert ts[(fall, 0)] == dt.datetime(2024, 11, 3, 6, 30)
    assert ts[(fall, 3)] - ts[(fall, 0)] == dt.timedelta(microseconds=999_999)


def test_unit_mismatches(spark, parsed):
    sensors = spark.createDataFrame(
        [("Speed", "", "km/h", "float", 0.0, 400.0), ("Oil Temp", "", "C", "float", 0.0, 150.0),
         ("Gear", "", None, "integer", 0.0, 8.0)],
        "sensor_name string, description string, unit string, data_type string, min_range double, max_range double",
    )
    got = quality.unit_mismatches(X.extract_channels(parsed), sensors)
    assert_same_rows(_of(got, "land/a/GOOD01.csv", "land/a/QUOTE05.csv", "land/c/DUPNAME13.csv"), [
        ("land/a/GOOD01.csv", 2, "Oil Temp", "°C", "C"),
        ("land/c/DUPNAME13.csv", 2, "Speed", "°C", "km/h"),
    ])


def test_instants_are_worked_out_before_cells_are_exploded(spark):
    content = export(samples=[",1,2,3", ",4,5,6"])
    rows = [("land/a/S1.csv", dt.datetime(2024, 1, 1), len(content), bytearray(content))]
    files = X.parse_files(X.scan_exports(spark.createDataFrame(rows, schemas.LOGGER_EXPORTS))).localCheckpoint()
    plan = X.unpivot_readings(files)._jdf.queryExecution().optimizedPlan().toString()
    per_cell, per_sample = plan.split("arrays_zip", 1)
    assert "convert_timezone" not in per_cell
    assert "convert_timezone" in per_sample
