"""Spec documents and the registry merge against rows written out by hand.

The documents are made up for the test: a draft with a reversed range and a bad
type, a blank unit and bound overwriting stored values, extra cells, a separator
with colons, a short row and a document without a table.
"""

import datetime as dt

import pytest

from paddock import schemas
from paddock.plans import registry
from paddock.sources import specs
from tests.frames import assert_same_rows

MADE_UP = [
    ("specs/z_draft.md", dt.datetime(2030, 1, 1),
     "| sensor_name | description | data_type | unit | min_range | max_range |\n"
     "|---|---|---|---|---|---|\n| Speed | x | float | km/h | 10 | 5 |\n| Gear | | text | | | |\n"),
    ("specs/z_blank.md", dt.datetime(2030, 1, 2),
     "Intro line.\n\n  | sensor_name | description | data_type | unit | min_range | max_range |  \n"
     "| :--- | :---: | ---: | - | | |\n| Oil Temp | Sump oil | float |  | 0 |  | extra | cells |\n"
     "|Speed|Road speed|float|km/h|0|400|\n"),
    ("specs/z_none.md", dt.datetime(2030, 1, 3), "No table in this document.\n"),
    ("specs/z_short.md", dt.datetime(2030, 1, 4), "| a | b |\n| --- | --- |\n| Gear | g |\n"),
]


DRAFT, BLANK, NONE, SHORT = (path for path, _, _ in MADE_UP)
STORED = "sensor_name string, description string, unit string, data_type string, min_range double, max_range double"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(MADE_UP, schemas.SPEC_DOCS)


@pytest.fixture(scope="module")
def sensors(spark):
    rows = [
        ("Speed", "Road speed", "mph", "float", 0.0, 300.0),
        ("Oil Temp", "Sump oil", "C", "float", 0.0, 150.0),
        ("Boost", "Manifold", "bar", "float", None, 3.0),
    ]
    return spark.createDataFrame(rows, STORED)


def test_rows(docs):
    assert_same_rows(specs.parse_sensor_specs(docs).collect(), [
        (DRAFT, 1, "Speed", "x", "float", "km/h", 10.0, 5.0, 6),
        (DRAFT, 2, "Gear", "", "text", None, None, None, 6),
        (BLANK, 1, "Oil Temp", "Sump oil", "float", None, 0.0, None, 8),
        (BLANK, 2, "Speed", "Road speed", "float", "km/h", 0.0, 400.0, 6),
        (SHORT, 1, "Gear", "g", None, None, None, None, 2),
    ])


def test_violations_and_outcomes(docs):
    assert_same_rows(specs.spec_violations(docs).collect(), [
        (DRAFT, 1, "Speed", "range_order"),
        (DRAFT, 2, "Gear", "bad_type"),
        (SHORT, 1, "Gear", "short_row"),
        (SHORT, 1, "Gear", "bad_type"),
    ])
    assert_same_rows(registry.document_outcomes(docs).collect(), [
        (DRAFT, "rejected", 2), (BLANK, "applied", 2), (NONE, "empty", 0), (SHORT, "rejected", 1),
    ])


def test_merge_and_changes(docs, sensors):
    merged = registry.upsert_sensors(sensors, docs).select("sensor_name", "unit", "min_range", "max_range")
    assert_same_rows(merged.collect(), [
        ("Speed", "km/h", 0.0, 400.0), ("Oil Temp", None, 0.0, None), ("Boost", "bar", None, 3.0),
    ])
    assert_same_rows(registry.registry_changes(sensors, docs).collect(), [
        ("Speed", "changed", ("max_range", "unit")),
        ("Oil Temp", "changed", ("max_range", "unit")),
        ("Boost", "kept", ()),
    ])
