"""Sensor registry maintenance from specification documents.

Documents apply in `published_at` order (ties by path). A document with any
invalid row is rejected whole and changes nothing. Accepted rows upsert by
exact name: the last accepted row of a name overwrites all five attributes,
nulls included; names no document lists are kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.specs import parse_sensor_specs, spec_rows, spec_violations

ATTRIBUTES = ["description", "unit", "data_type", "min_range", "max_range"]
REGISTRY_COLUMNS = ["sensor_name", *ATTRIBUTES]


def document_outcomes(spec_docs: DataFrame) -> DataFrame:
    """Per document: `specs` (data rows) and `status` (empty, rejected or applied)."""
    rows = spec_rows(spec_docs).groupBy("doc_path").agg(F.count(F.lit(1)).alias("specs"))
    bad = spec_violations(spec_docs).select("doc_path").distinct().withColumn("_bad", F.lit(True))
    return (
        spec_docs.select("doc_path")
        .join(rows, "doc_path", "left")
        .join(bad, "doc_path", "left")
        .select(
            "doc_path",
            F.when(F.coalesce(F.col("specs"), F.lit(0)) == 0, "empty")
            .when(F.col("_bad").isNotNull(), "rejected")
            .otherwise("applied")
            .alias("status"),
            F.coalesce(F.col("specs"), F.lit(0)).cast("int").alias("specs"),
        )
    )


def accepted_specs(spec_docs: DataFrame) -> DataFrame:
    """The last accepted spec row of every name, in application order."""
    applied = document_outcomes(spec_docs).where(F.col("status") == "applied").select("doc_path")
    parsed = parse_sensor_specs(spec_docs).join(applied, "doc_path", "left_semi")
    order = spec_docs.select("doc_path", "published_at")
    ranked = parsed.join(order, "doc_path")
    key = F.struct("published_at", "doc_path", "row_no")
    return ranked.groupBy("sensor_name").agg(
        F.max_by(F.struct(*ATTRIBUTES), key).alias("_spec")
    ).select("sensor_name", *[F.col(f"_spec.{a}").alias(a) for a in ATTRIBUTES])


def upsert_sensors(current: DataFrame, spec_docs: DataFrame) -> DataFrame:
    """The registry after applying every accepted document to `current`."""
    latest = accepted_specs(spec_docs)
    kept = current.select(*REGISTRY_COLUMNS).join(latest.select("sensor_name"), "sensor_name", "left_anti")
    return kept.unionByName(latest.select(*REGISTRY_COLUMNS))


def registry_changes(current: DataFrame, spec_docs: DataFrame) -> DataFrame:
    """What applying the accepted documents would change, sensor by sensor."""
    latest = accepted_specs(spec_docs).select(
        "sensor_name", *[F.col(a).alias(f"new_{a}") for a in ATTRIBUTES], F.lit(True).alias("_listed")
    )
    old = current.select(
        "sensor_name", *[F.col(a).alias(f"old_{a}") for a in ATTRIBUTES], F.lit(True).alias("_stored")
    )
    both = old.join(latest, "sensor_name", "full")
    differs = [
        F.when(~F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}")), F.lit(a)) for a in sorted(ATTRIBUTES)
    ]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (
        F.when(F.col("_stored").isNull(), "added")
        .when(F.col("_listed").isNull(), "kept")
        .when(F.size(changed) > 0, "changed")
        .otherwise("unchanged")
    )
    return both.select(
        "sensor_name",
        change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias(
            "changed_fields"
        ),
    )
