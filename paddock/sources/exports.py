"""Logger CSV exports: identity, preamble, channel row, samples and readings.

An export is one row of a binary-file listing (`path`, `content`). Each file
is handled inside the task that reads it: the text is split into lines and
every per-file decision (header position, preamble keys, whether any sample
cell is not a number) is made with higher-order functions on that row, so
extraction needs no shuffle and one bad file never fails the others. Only
then are samples and cells exploded into rows.

Rules, in file order:
- only the first 13 lines form the preamble; a line with two or more cells
  sets key = first cell to value = second, the last repeat winning;
- the channel row is the first line whose first cell is `Time` and that has
  more than two cells; the very next line is the unit row, even when blank;
- sample lines are the later lines holding a non-blank character, numbered
  from 0; one leading comma (the empty Time cell) is removed before splitting;
- cells pair with channel names by position up to the shorter list; an empty
  cell gives no reading, any other non-number fails the whole file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions.timefmt import (
    DEFAULT_ZONE,
    add_wall_micros,
    local_to_instant,
    parse_local_start,
    period_micros,
)

PREAMBLE_LINES = 13
TASK_BYTES = 16 << 20

# Reasons a file cannot be loaded, in the order they are checked.
INVALID_UTF8 = "invalid_utf8"
BAD_PREAMBLE = "bad_preamble"
NO_HEADER = "no_header"
BAD_CELL = "bad_cell"
DUPLICATE_KEY = "duplicate_key"


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """List a landing folder's `*.csv` files (not recursive) as a binary-file DataFrame."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def spread_files(exports: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-distribute export rows over tasks by path.

    A listing stored as one Parquet row group arrives as one partition; the
    per-file parsing is CPU-bound, so it is spread before parsing, over as many
    tasks as keep each at about `TASK_BYTES`, and at least over all cores.
    """
    if partitions is None:
        total = exports.agg(F.sum("length")).first()[0] or 0
        partitions = max(exports.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES + 1)
    return exports.repartition(partitions, "path")


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_export(path: Column) -> Column:
    """Export files are named `*.csv` (case-sensitive)."""
    return file_name(path).endswith(".csv")


def scan_exports(exports: DataFrame, keep: tuple = ()) -> DataFrame:
    """`.csv` files with name, session id, SHA-256 packet id and strict UTF-8 text.

    Columns named in `keep` are carried along unchanged.
    """
    name = file_name(F.col("path"))
    return exports.where(is_export(F.col("path"))).select(
        "path",
        *keep,
        name.alias("source_file"),
        F.regexp_replace(name, "\\.csv$", "").alias("session_id"),
        F.sha2(F.col("content"), 256).alias("packet_id"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("text"),
    )


def _meta(preamble: Column, key: str) -> Column:
    """Value of the last preamble line whose first cell is `key`."""
    last = F.try_element_at(F.filter(preamble, lambda cells: cells[0] == F.lit(key)), F.lit(-1))
    return last.getItem(1)


def _preamble_lines(text: Column) -> Column:
    """The first PREAMBLE_LINES lines only; the rest of the text is not split."""
    head = F.split(text, T.LINE_BREAK, PREAMBLE_LINES + 1)
    return F.slice(head, 1, PREAMBLE_LINES)


def _line_has_bad_cell(line: Column, n_names: Column) -> Column:
    """A cell among the first `n_names` of a sample line is neither empty nor a number."""
    cells = T.csv_cells(T.drop_leading_comma(line))
    return F.exists(F.slice(cells, 1, n_names), lambda c: (c != "") & ~T.is_number(c))


def _any_bad_line(sample_lines: Column, n_names: Column) -> Column:
    """Whether any sample line holds a bad cell among the first `n_names`.

    Each line is first tested with one pattern; only lines failing it are
    split into cells. The channel count travels in the fold's accumulator, so
    the lambda never refers to a column of the file row (which Catalyst would
    re-evaluate, re-parsing the file, for every line).
    """
    folded = F.aggregate(
        sample_lines,
        F.struct(n_names.alias("n"), F.lit(False).alias("bad")),
        lambda acc, line: F.struct(
            acc["n"].alias("n"),
            (acc["bad"] | (~T.is_numeric_line(line) & _line_has_bad_cell(line, acc["n"]))).alias("bad"),
        ),
    )
    return folded["bad"]


def parse_files(scanned: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per scanned export with its parsed structure and first failure reason.

    Columns added: `lines_n`, `header_pos` (1-based, 0 when absent), `names`,
    `units`, `sample_lines` (the raw sample lines, null without a channel
    row) and `n_samples`, session fields (`vehicle` ... `segment_times`,
    `local_start`, `started_at`, `sample_rate_hz`, `duration_s`,
    `period_us`), `reason` (null for a good file) and `check_keys` (the file
    could hold two readings with one key).

    Cells are split only later, one sample per row (`sample_cells`).
    Consumers should select rows through generator inputs rather than
    filtering these columns: a filter on them is pushed below the spread of
    files over tasks and would parse every file a second time in the scan.
    """
    step1 = scanned.withColumn("_lines", T.split_lines(F.col("text")))
    is_header = F.transform(
        "_lines", lambda l: T.first_cell_is_time(l) & (F.size(T.csv_cells(l)) > 2)
    )
    step2 = step1.select(
        "*",
        F.size("_lines").alias("lines_n"),
        F.coalesce(F.array_position(is_header, True), F.lit(0)).cast("int").alias("header_pos"),
        F.filter(
            F.transform(_preamble_lines(F.col("text")), T.csv_cells),
            lambda cells: F.size(cells) >= 2,
        ).alias("_preamble"),
    )
    h = F.col("header_pos")
    has_header = (h > 0) & (h + 1 <= F.col("lines_n"))
    header_cells = T.csv_cells(F.element_at("_lines", F.greatest(h, F.lit(1))))
    unit_cells = T.csv_cells(F.element_at("_lines", F.least(h + 1, F.col("lines_n"))))
    names = F.slice(header_cells, 2, F.greatest(F.size(header_cells) - 1, F.lit(0)))
    sample_lines = F.filter(
        F.slice("_lines", h + 2, F.greatest(F.col("lines_n") - h - 1, F.lit(0))), T.is_sample_line
    )
    pre = F.col("_preamble")
    rate_text, dur_text = _meta(pre, "Sample Rate"), _meta(pre, "Duration")
    step3 = step2.select(
        *[c for c in scanned.columns],
        "lines_n",
        "header_pos",
        F.when(has_header, names).alias("names"),
        F.when(has_header, F.slice(unit_cells, 2, F.greatest(F.size(unit_cells) - 1, F.lit(0)))).alias(
            "units"
        ),
        F.when(has_header, sample_lines).alias("sample_lines"),
        _meta(pre, "Vehicle").alias("vehicle"),
        _meta(pre, "Racer").alias("racer"),
        _meta(pre, "Championship").alias("championship"),
        _meta(pre, "Session").alias("session_name"),
        T.nullif_empty(_meta(pre, "Comment")).alias("comment"),
        T.nullif_empty(_meta(pre, "Segment Times")).alias("segment_times"),
        parse_local_start(_meta(pre, "Date"), _meta(pre, "Time")).alias("local_start"),
        T.to_int_strict(rate_text).alias("sample_rate_hz"),
        dur_text.alias("_dur_text"),
        T.to_int_strict(dur_text).alias("duration_s"),
    ).withColumn("n_samples", F.size("sample_lines"))
    bad_preamble = (
        F.col("local_start").isNull()
        | F.col("sample_rate_hz").isNull()
        | (F.col("sample_rate_hz") == 0)
        | (F.coalesce(F.col("_dur_text"), F.lit("")) != "") & F.col("duration_s").isNull()
    )
    n_names = F.size("names")
    bad_cell = F.coalesce(_any_bad_line(F.col("sample_lines"), n_names), F.lit(False))
    reason = (
        F.when(F.col("text").isNull(), F.lit(INVALID_UTF8))
        .when(bad_preamble, F.lit(BAD_PREAMBLE))
        .when(F.col("names").isNull(), F.lit(NO_HEADER))
        .when(bad_cell, F.lit(BAD_CELL))
    )
    period = period_micros(F.col("sample_rate_hz"))
    step4 = step3.withColumn("period_us", F.when(~bad_preamble, period)).withColumn(
        "reason", reason
    ).withColumn(
        "started_at", F.when(~bad_preamble, local_to_instant(F.col("local_start"), zone))
    )
    # Two readings of one file can share a key only through a repeated channel
    # name, a rate so high that the period rounds to zero, or when the wall clock
    # crosses a skipped hour (two local times map to one instant); only such
    # files need the exact key check.
    n_samples = F.col("n_samples")
    last_local = add_wall_micros(F.col("local_start"), (n_samples - 1) * F.col("period_us"))
    utc_span = F.unix_micros(local_to_instant(last_local, zone)) - F.unix_micros(F.col("started_at"))
    check_keys = F.coalesce(
        (F.size(F.array_distinct("names")) < n_names)
        | ((n_samples > 1) & (F.col("period_us") == 0))
        | ((n_samples > 1) & (utc_span != (n_samples - 1) * F.col("period_us"))),
        F.lit(False),
    )
    return step4.withColumn("check_keys", check_keys).drop("_dur_text")


def sample_cells(line: Column) -> Column:
    """The cells of one sample line, its one leading comma (the empty Time cell) removed."""
    return T.csv_cells(T.drop_leading_comma(line))


def _explode_samples(files: DataFrame, lines: Column, *keep: str) -> DataFrame:
    """One row per element of `lines` (`sample_idx` from 0, `line`), files with null lines dropped.

    The outer form keeps Catalyst from inferring a filter on the parsed
    array and pushing it below the spread of files (see `parse_files`).
    """
    return (
        files.select(*keep, F.posexplode_outer(lines).alias("sample_idx", "line"))
        .where(F.col("sample_idx").isNotNull())
        .withColumn("sample_idx", F.col("sample_idx").cast("long"))
    )


SESSION_COLUMNS = [
    "path",
    "session_id",
    "source_file",
    "vehicle",
    "racer",
    "championship",
    "session_name",
    "comment",
    "started_at",
    "sample_rate_hz",
    "duration_s",
    "segment_times",
]


def extract_sessions(files: DataFrame) -> DataFrame:
    """One typed session row per export with a valid preamble.

    The row is chosen through the generator's input (see `parse_files`).
    """
    good = F.col("text").isNotNull() & F.col("period_us").isNotNull()
    row = F.struct(*[F.col(c) for c in SESSION_COLUMNS])
    return (
        files.select(F.inline_outer(F.when(good, F.array(row))))
        .where(F.col("path").isNotNull())
        .select(*SESSION_COLUMNS)
    )


def extract_channels(files: DataFrame) -> DataFrame:
    """Channels of each export in header order, with units from the unit row."""
    return (
        files.select("path", F.posexplode_outer("names").alias("pos", "sensor_name"), "units")
        .where(F.col("pos").isNotNull())
        .select(
            "path",
            (F.col("pos") + 1).cast("int").alias("position"),
            "sensor_name",
            F.try_element_at("units", F.col("pos") + 1).alias("unit"),
        )
    )


def extract_samples(files: DataFrame) -> DataFrame:
    """Sample lines of each export, numbered from 0, split into cells."""
    return _explode_samples(files, F.col("sample_lines"), "path").select(
        "path", "sample_idx", sample_cells(F.col("line")).alias("cells")
    )


def _sample_instant(zone: str) -> Column:
    local = add_wall_micros(F.col("local_start"), F.col("sample_idx") * F.col("period_us"))
    return local_to_instant(local, zone)


def synthesize_timestamps(files: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each sample's instant: start plus index times period on the local wall clock."""
    timed = F.when(F.col("period_us").isNotNull(), F.col("sample_lines"))
    return _explode_samples(files, timed, "path", "local_start", "period_us").select(
        "path", "sample_idx", _sample_instant(zone).alias("ts")
    )


def unpivot_readings(files: DataFrame, zone: str = DEFAULT_ZONE, loadable_only: bool = True) -> DataFrame:
    """Wide samples to long readings: one row per non-empty paired cell.

    With `loadable_only`, files with any failure reason give no rows (a
    non-number cell fails the whole file).
    """
    usable = F.col("reason").isNull() if loadable_only else F.col("period_us").isNotNull()
    samples = _explode_samples(
        files,
        F.when(usable, F.col("sample_lines")),
        "path", "session_id", "names", "local_start", "period_us", "check_keys",
    )
    # The instant is a column before the cells are exploded, so it is worked out once a sample, not once a cell.
    timed = samples.withColumn("ts", _sample_instant(zone)).select(
        "path",
        "session_id",
        "sample_idx",
        "check_keys",
        "ts",
        F.posexplode(F.arrays_zip(F.col("names").alias("name"), sample_cells(F.col("line")).alias("cell"))).alias(
            "pos", "pair"
        ),
    )
    return timed.where(F.col("pair.name").isNotNull() & (F.col("pair.cell") != "")).select(
        "path",
        "session_id",
        "sample_idx",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.name").alias("sensor_name"),
        "ts",
        T.to_double(F.col("pair.cell")).alias("value"),
        "check_keys",
    )


def duplicate_key_files(readings: DataFrame) -> DataFrame:
    """Paths of files in which two readings share sensor and instant.

    Only files flagged `check_keys` can have such pairs, so only their
    readings are grouped.
    """
    return (
        readings.where(F.col("check_keys"))
        .groupBy("path", "sensor_name", "ts")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .select("path")
        .distinct()
    )
