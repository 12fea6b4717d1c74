"""Data-quality checks over the stored tables: ranges, unknown names, keys.

None of these drop data: each returns the offending rows or counts so they
can be reviewed. Reading-level checks aggregate with map-side combining
before any shuffle, and joins against the registry broadcast it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.joins import bounded_broadcast, spread_by_key

SENSOR_TYPES = ("integer", "float", "boolean")


def bounded_specs(sensors: DataFrame) -> DataFrame:
    """Registry rows with both bounds set: the only ones a range check uses."""
    return sensors.where(F.col("min_range").isNotNull() & F.col("max_range").isNotNull()).select(
        "sensor_name", "min_range", "max_range"
    )


def below_range(value: Column, lo: Column) -> Column:
    return ~F.isnan(value) & (value < lo)


def above_range(value: Column, hi: Column) -> Column:
    # Spark orders NaN above every number, so NaN must be excluded explicitly.
    return ~F.isnan(value) & (value > hi)


def out_of_range(value: Column, lo: Column, hi: Column) -> Column:
    """Outside [lo, hi] with both bounds set; NaN and null are never out of range."""
    return lo.isNotNull() & hi.isNotNull() & (below_range(value, lo) | above_range(value, hi))


def with_bounds(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings with `min_range`, `max_range` of bounded sensors (nulls otherwise)."""
    return readings.join(bounded_broadcast(bounded_specs(sensors)), "sensor_name", "left")


def _oor() -> Column:
    return out_of_range(F.col("value"), F.col("min_range"), F.col("max_range"))


def validate_ranges(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per session: readings and how many are outside their sensor's range."""
    return (
        with_bounds(readings, sensors)
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(_oor()).alias("out_of_range"))
    )


def registered_names(sensors: DataFrame) -> DataFrame:
    return bounded_broadcast(sensors.select("sensor_name").distinct())


def unknown_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per session: sorted distinct channel names with no registry spec, and their rows."""
    unknown = readings.join(registered_names(sensors), "sensor_name", "left_anti")
    return unknown.groupBy("session_id").agg(
        F.sort_array(F.collect_set("sensor_name")).alias("unknown_sensors"),
        F.count(F.lit(1)).alias("readings"),
    )


def out_of_range_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every reading outside its sensor's advisory range, with the bounds it broke."""
    return (
        readings.join(bounded_broadcast(bounded_specs(sensors)), "sensor_name")
        .where(_oor())
        .select("session_id", "sensor_name", "ts", "value", "min_range", "max_range")
    )


def out_of_range_summary(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per session and bounded channel: rows below, above and the out-of-range share."""
    v, lo, hi = F.col("value"), F.col("min_range"), F.col("max_range")
    agg = (
        readings.join(bounded_broadcast(bounded_specs(sensors)), "sensor_name")
        .groupBy("session_id", "sensor_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(below_range(v, lo)).alias("below"),
            F.count_if(above_range(v, hi)).alias("above"),
        )
    )
    return agg.withColumn("out_of_range", F.col("below") + F.col("above")).withColumn(
        "share", F.col("out_of_range") / F.col("n").cast("double")
    )


def _key_repeats(df: DataFrame, keys: list[str]) -> Column:
    """Rows whose non-null key occurs more than once (exact repeats included)."""
    counted = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).groupBy(
        *keys
    ).agg(F.count(F.lit(1)).alias("c"))
    return counted.where("c > 1").agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_rows"))


def _rule(table: str, rule: str, counted: DataFrame) -> DataFrame:
    return counted.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("n_rows").cast("long")
    )


def _count_where(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("n_rows"))


def _any_null(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _key_rules(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """`not_null` (a key column null) and `unique_id` rows of `df` in one pass.

    One grouping by the key gives both counts, so the table is scanned and
    shuffled once for the two rules.
    """
    per_key = spread_by_key(df.select(*keys), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    has_null = _any_null(*keys)
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(has_null, F.col("c"))), F.lit(0)).alias("not_null"),
        F.coalesce(F.sum(F.when(~has_null & (F.col("c") > 1), F.col("c"))), F.lit(0)).alias("unique_id"),
    )

    def rule(name: str) -> Column:
        return F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("rule"), F.col(name).cast("long").alias("n_rows")
        )

    return totals.select(F.inline(F.array(rule("not_null"), rule("unique_id"))))


def constraint_violations(
    sessions: DataFrame, sensors: DataFrame, readings: DataFrame, log: DataFrame
) -> DataFrame:
    """Rows breaking each key, not-null, domain and reference rule, one row per rule."""
    session_ids = sessions.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    orphan_log = log.where(F.col("session_id").isNotNull()).join(
        bounded_broadcast(session_ids), "session_id", "left_anti"
    )
    lo, hi = F.col("min_range"), F.col("max_range")
    parts = [
        _rule("sessions", "not_null", _count_where(
            sessions, _any_null("session_id", "source_file", "started_at", "sample_rate_hz"))),
        _rule("sessions", "unique_id", _key_repeats(sessions, ["session_id"])),
        _rule("sessions", "unique_file", _key_repeats(sessions, ["source_file"])),
        _rule("sensors", "not_null", _count_where(sensors, _any_null("sensor_name", "data_type"))),
        _rule("sensors", "unique_id", _key_repeats(sensors, ["sensor_name"])),
        _rule("sensors", "data_type", _count_where(
            sensors, F.col("data_type").isNotNull() & ~F.col("data_type").isin(*SENSOR_TYPES))),
        _rule("sensors", "range_order", _count_where(
            sensors, lo.isNotNull() & hi.isNotNull() & ~(hi > lo))),
        _key_rules("sensor_readings", readings, ["session_id", "sensor_name", "ts"]),
        _rule("ingestion_log", "not_null", _count_where(
            log, _any_null("packet_id", "session_id", "source_file", "row_count", "reading_count"))),
        _rule("ingestion_log", "unique_id", _key_repeats(log, ["packet_id"])),
        _rule("ingestion_log", "session_fk", orphan_log.agg(F.count(F.lit(1)).alias("n_rows"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Reading keys stored more than once; conflicting when their values differ.

    Grouping by the value as well treats null as one value and NaN as one
    value (Spark normalises NaN in grouping keys). Both groupings use one shuffle by key.
    """
    by_key = spread_by_key(readings, "session_id", "sensor_name", "ts")
    per_value = by_key.groupBy("session_id", "sensor_name", "ts", "value").agg(
        F.count(F.lit(1)).alias("c")
    )
    return (
        per_value.groupBy("session_id", "sensor_name", "ts")
        .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_values") > 1)
    )


def late_readings(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Readings with no stored session, before its start or at/after its declared end."""
    windows = bounded_broadcast(
        sessions.select(
            "session_id",
            "started_at",
            "duration_s",
            F.lit(True).alias("_known"),
        ).dropDuplicates(["session_id"])
    )
    joined = readings.join(windows, "session_id", "left")
    end = F.timestamp_add("SECOND", F.col("duration_s"), F.col("started_at"))
    reason = (
        F.when(F.col("_known").isNull(), "no_session")
        .when(F.col("ts") < F.col("started_at"), "before_start")
        .when(F.col("duration_s").isNotNull() & (F.col("ts") >= end), "after_end")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("session_id", "sensor_name", "ts", "value", "reason")
    )


def normalized_name(name: Column) -> Column:
    """Lower-case, trimmed, inner white space collapsed to one space."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, "^\\s+|\\s+$", ""), "\\s+", " "))


def unregistered_channels(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Channel names missing from the registry, their spread and a likely registered match."""
    names = registered_names(sensors)
    stats = (
        readings.join(names, "sensor_name", "left_anti")
        .groupBy("sensor_name", "session_id")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .groupBy("sensor_name")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("c").alias("readings"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    candidates = (
        sensors.select(F.col("sensor_name").alias("near_match"))
        .distinct()
        .withColumn("_norm", normalized_name(F.col("near_match")))
        .groupBy("_norm")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("near_match").alias("near_match"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    return (
        stats.withColumn("_norm", normalized_name(F.col("sensor_name")))
        .join(bounded_broadcast(candidates), "_norm", "left")
        .select("sensor_name", "sessions", "readings", "first_ts", "last_ts", "near_match")
    )


def multiply_logged_sessions(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions with more than one ingestion-log row, their load times and counts."""
    stored = sessions.select("session_id", F.lit(True).alias("stored")).distinct()
    per = (
        log.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.sum("reading_count").alias("reading_count"),
        )
        .where(F.col("loads") > 1)
    )
    return per.join(stored, "session_id", "left").withColumn(
        "stored", F.coalesce(F.col("stored"), F.lit(False))
    )


def reconcile_log_counts(log: DataFrame, readings: DataFrame) -> DataFrame:
    """Per session: logged reading counts against rows actually stored."""
    keys = ["session_id", "sensor_name", "ts"]
    logged = log.groupBy("session_id").agg(F.sum("reading_count").alias("logged"))
    stored = (
        spread_by_key(readings.select(*keys), *keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("session_id")
        .agg(F.sum("c").alias("stored"), F.count(F.lit(1)).alias("distinct_keys"))
    )
    both = logged.join(stored, "session_id", "full")
    return both.select(
        "session_id",
        "logged",
        F.coalesce(F.col("stored"), F.lit(0)).cast("long").alias("stored"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("long").alias("distinct_keys"),
    ).withColumn("difference", F.col("stored") - F.col("logged")).withColumn(
        "matches", F.col("difference") == 0
    )


def empty_sessions(sessions: DataFrame, readings: DataFrame, log: DataFrame) -> DataFrame:
    """Stored sessions with no readings at all, and whether a load was logged."""
    with_readings = readings.select("session_id").distinct()
    logged = log.groupBy("session_id").agg(F.sum("reading_count").alias("logged_readings"))
    return (
        sessions.join(with_readings, "session_id", "left_anti")
        .join(logged, "session_id", "left")
        .select(
            "session_id",
            "source_file",
            "started_at",
            F.col("logged_readings").isNotNull().alias("logged"),
            "logged_readings",
        )
    )


def unit_mismatches(channels: DataFrame, sensors: DataFrame) -> DataFrame:
    """Export channels whose unit row disagrees with the registry's unit.

    A null or empty file unit and a null registry unit count as equal;
    anything else compares exactly.
    """
    units = bounded_broadcast(sensors.select("sensor_name", F.col("unit").alias("registry_unit")))
    file_unit = F.col("unit")
    same = (F.coalesce(file_unit, F.lit("")) == "") & F.col("registry_unit").isNull() | file_unit.eqNullSafe(
        F.col("registry_unit")
    )
    return (
        channels.join(units, "sensor_name")
        .where(~same)
        .select("path", "position", "sensor_name", file_unit.alias("file_unit"), "registry_unit")
    )


def _csv_exports(exports: DataFrame) -> DataFrame:
    name = F.substring_index(F.col("path"), "/", -1)
    return exports.where(name.endswith(".csv")).withColumn(
        "session_id", F.regexp_replace(name, "\\.csv$", "")
    )


def duplicate_keys(exports: DataFrame, sessions: DataFrame) -> DataFrame:
    """Session ids that landing exports repeat or share with stored sessions."""
    stored = sessions.select("session_id", F.lit(True).alias("stored")).distinct()
    per = _csv_exports(exports).groupBy("session_id").agg(F.count(F.lit(1)).alias("n_files"))
    joined = per.join(stored, "session_id", "left").withColumn(
        "stored", F.coalesce(F.col("stored"), F.lit(False))
    )
    return joined.where((F.col("n_files") > 1) | F.col("stored"))


def duplicate_exports(exports: DataFrame, log: DataFrame) -> DataFrame:
    """Groups of landing exports with identical bytes, and whether those bytes were loaded."""
    logged = log.select("packet_id", F.lit(True).alias("logged")).distinct()
    per = (
        _csv_exports(exports)
        .select("path", F.sha2(F.col("content"), 256).alias("packet_id"))
        .groupBy("packet_id")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths"))
    )
    joined = per.join(logged, "packet_id", "left").withColumn(
        "logged", F.coalesce(F.col("logged"), F.lit(False))
    )
    return joined.where((F.col("n_files") > 1) | F.col("logged")).select(
        "packet_id", "n_files", "paths", "logged"
    )


def skip_loaded(scanned: DataFrame, log: DataFrame) -> DataFrame:
    """Exports a load still has to consider: bytes not logged, first path per packet."""
    logged = log.select("packet_id").distinct()
    first = scanned.join(logged, "packet_id", "left_anti").groupBy("packet_id").agg(
        F.min("path").alias("path")
    )
    return scanned.join(first, ["packet_id", "path"], "left_semi").select(
        "path", "source_file", "session_id", "packet_id"
    )
