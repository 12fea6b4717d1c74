"""Each query with a SQL statement of its result returns exactly that result."""

import pytest

import paddock.jobs as jobs
from paddock import operators, plans
from tests.frames import assert_same_rows, duck

ORDERED = {"list_channels", "list_stats", "page_readings"}
STATED = {name: module for module in (operators, plans) for name in module.reference_sql_names()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATED))
def test_query_matches_sql(spark, data_root, name, sf):
    tables = f"{data_root}/{sf}"
    df = getattr(jobs, name)(spark, tables)
    expected = duck(tables).execute(STATED[name].reference_sql(name)).fetchall()
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
