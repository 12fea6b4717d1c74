"""Text handling for logger exports: line splitting, CSV cells, numbers.

Everything here builds Catalyst expressions, so the work runs inside
whole-stage code generation and higher-order functions rather than Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks recognised when splitting an export into lines: CRLF, LF, CR,
# vertical tab, form feed, file/group/record separators, NEL, LINE SEPARATOR
# and PARAGRAPH SEPARATOR.
LINE_BREAK = "\\r\\n|[\\n\\r\\u000b\\u000c\\u001c\\u001d\\u001e\\u0085\\u2028\\u2029]"

# One CSV cell followed by its comma: either a double-quoted cell with doubled
# quotes inside, or any run of characters other than a comma.
CELL_WITH_COMMA = '("(?:[^"]++|"")*+"|[^,]*),'

# A sample cell that is a number: optional sign, then decimal digits with an
# optional point and exponent, or nan / inf / infinity in any case, with
# optional surrounding spaces.
NUMBER = "(?i)^\\s*[+-]?(?:(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)\\s*$"

# A sample line whose cells, after one leading comma, are all numbers (as in
# NUMBER, optionally in plain quotes) or empty; possessive quantifiers keep a
# failing match linear. A line that does not match is checked cell by cell.
_NUMERIC_NUMBER = '\\s*+[+-]?+(?:(?:[0-9]++(?:\\.[0-9]*+)?|\\.[0-9]++)(?:e[+-]?+[0-9]++)?|nan|inf(?:inity)?+)\\s*+'
_NUMERIC_CELL = '(?:"(?:' + _NUMERIC_NUMBER + ')?+"|(?:' + _NUMERIC_NUMBER + ')?+)'
NUMERIC_LINE = (
    "(?i)^,?+(?:" + _NUMERIC_CELL + ")(?:,(?:" + _NUMERIC_CELL + "))*+$"
)

# A line whose cells are all either plainly quoted or unquoted, with no comma
# or quote inside a cell: removing every quote then leaves the cells.
SIMPLE_QUOTED_LINE = '^(?:"[^",]*+"|[^",]*+)(?:,(?:"[^",]*+"|[^",]*+))*+$'

# A line counts as a sample line when it holds a character that is not white
# space (Unicode white space and the information separators).
NON_BLANK = "(?U)[^\\s\\u001c-\\u001f]"

# Integer text as the preamble's rate and duration must be: sign and digits.
INTEGER = "^[+-]?[0-9]+$"


def split_lines(text: Column) -> Column:
    """Split text into lines; a final line break does not start an empty line."""
    body = F.regexp_replace(text, "(?:" + LINE_BREAK + ")\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )


def unquote(cell: Column) -> Column:
    """Remove the surrounding quotes of a quoted cell and undo doubled quotes."""
    quoted = cell.rlike('^".*"$') & (F.length(cell) >= 2)
    inner = F.regexp_replace(F.regexp_extract(cell, '^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """The CSV cells of one line; an empty line has no cells.

    A line without quotes is split at its commas directly, and so is a line
    of plainly quoted cells once its quotes are removed; only other lines go
    through the quoted-cell pattern cell by cell.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CELL_WITH_COMMA), 1)
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(~line.contains('"'), F.split(line, ",", -1))
        .when(line.rlike(SIMPLE_QUOTED_LINE), F.split(F.replace(line, F.lit('"'), F.lit("")), ",", -1))
        .otherwise(F.transform(raw, unquote))
    )


def first_cell_is_time(line: Column) -> Column:
    """Cheap prefilter for a channel row: the first cell can only be `Time`."""
    return line.startswith('"Time",') | line.startswith("Time,")


def is_sample_line(line: Column) -> Column:
    return line.rlike(NON_BLANK)


def drop_leading_comma(line: Column) -> Column:
    """Remove exactly one leading comma (the empty Time cell of a sample)."""
    return F.regexp_replace(line, "^,", "")


def is_number(cell: Column) -> Column:
    return cell.rlike(NUMBER)


def to_double(cell: Column) -> Column:
    """Parse a cell that passed `is_number`; nan and infinities in any case.

    The cast itself trims spaces and reads inf / infinity with a sign; only a
    signed nan needs its own branch.
    """
    return F.when(F.lower(cell).contains("nan"), F.lit(float("nan"))).otherwise(cell.try_cast("double"))


def is_numeric_line(line: Column) -> Column:
    """Fast test that every cell of a sample line is a number or empty."""
    return line.rlike(NUMERIC_LINE)


def to_int_strict(text: Column) -> Column:
    """Integer text (sign and digits) as int, null otherwise."""
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def nullif_empty(text: Column) -> Column:
    return F.when(text != "", text)
