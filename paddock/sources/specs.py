"""Sensor specification documents: Markdown tables of channel specs.

A spec is a table row `| sensor_name | description | data_type | unit |
min_range | max_range |`. Lines are trimmed and only those starting with `|`
count; the first is the header. Outer pipes are stripped, cells split at `|`
and trimmed; rows of only `-` and `:` are separators. Columns are positional,
cells past six are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import text as T

SPEC_COLUMNS = ["sensor_name", "description", "data_type", "unit", "min_range", "max_range"]
SENSOR_TYPES = ("integer", "float", "boolean")

# Reasons a spec row makes its document be rejected.
SHORT_ROW = "short_row"
BAD_BOUND = "bad_bound"
BAD_TYPE = "bad_type"
RANGE_ORDER = "range_order"


def _strip(s: Column) -> Column:
    return F.regexp_replace(s, "(?U)^\\s+|\\s+$", "")


def _cells(line: Column) -> Column:
    inner = F.regexp_replace(line, "^\\|+|\\|+$", "")
    return F.transform(F.split(inner, "\\|", -1), _strip)


def spec_rows(spec_docs: DataFrame) -> DataFrame:
    """Data rows of every document with their raw cells and 1-based `row_no`."""
    pipe_lines = F.filter(
        F.transform(F.split(F.col("text"), T.LINE_BREAK, -1), _strip), lambda l: l.startswith("|")
    )
    rows = F.filter(
        F.transform(F.slice(pipe_lines, 2, F.greatest(F.size(pipe_lines) - 1, F.lit(0))), _cells),
        lambda cells: ~F.forall(cells, lambda c: c.rlike("^[-:]*$")),
    )
    return spec_docs.select(
        "doc_path", "published_at", F.posexplode(rows).alias("pos", "raw")
    ).select(
        "doc_path",
        "published_at",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        "raw",
    )


def _bound(cell: Column) -> Column:
    return F.when(T.is_number(cell), T.to_double(cell))


def parse_sensor_specs(spec_docs: DataFrame) -> DataFrame:
    """Registry rows read from the documents, in document and row order."""
    raw = F.col("raw")

    def cell(i: int) -> Column:
        return F.try_element_at(raw, F.lit(i))

    return spec_rows(spec_docs).select(
        "doc_path",
        "row_no",
        cell(1).alias("sensor_name"),
        cell(2).alias("description"),
        cell(3).alias("data_type"),
        T.nullif_empty(cell(4)).alias("unit"),
        _bound(cell(5)).alias("min_range"),
        _bound(cell(6)).alias("max_range"),
        F.size(raw).cast("int").alias("cells"),
    )


def spec_violations(spec_docs: DataFrame) -> DataFrame:
    """One row per (data row, rule broken) that would reject the row's document."""
    raw = F.col("raw")
    lo_cell, hi_cell = F.try_element_at(raw, F.lit(5)), F.try_element_at(raw, F.lit(6))
    lo, hi = _bound(lo_cell), _bound(hi_cell)
    bad_bound = ((F.coalesce(lo_cell, F.lit("")) != "") & lo.isNull()) | (
        (F.coalesce(hi_cell, F.lit("")) != "") & hi.isNull()
    )
    # NaN compares as the largest double in Spark; a NaN bound is never ordered.
    range_order = lo.isNotNull() & hi.isNotNull() & (F.isnan(lo) | F.isnan(hi) | ~(hi > lo))
    dtype = F.try_element_at(raw, F.lit(3))
    reasons = F.filter(
        F.array(
            F.when(F.size(raw) < 6, F.lit(SHORT_ROW)),
            F.when(bad_bound, F.lit(BAD_BOUND)),
            F.when(~F.coalesce(dtype.isin(*SENSOR_TYPES), F.lit(False)), F.lit(BAD_TYPE)),
            F.when(range_order, F.lit(RANGE_ORDER)),
        ),
        lambda r: r.isNotNull(),
    )
    return spec_rows(spec_docs).select(
        "doc_path",
        "row_no",
        F.try_element_at(raw, F.lit(1)).alias("sensor_name"),
        F.explode(reasons).alias("reason"),
    )
