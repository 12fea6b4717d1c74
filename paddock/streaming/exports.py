"""Continuous ingest of exports as they land.

The source is a streaming DataFrame of export files (`path,
modification_time, length, content`), such as
`spark.readStream.format("binaryFile")` over the landing folder, with its
`modificationTime` renamed. Each
micro-batch goes through the batch load (same per-file rules), with files
ordered by arrival time then path, and is committed under its epoch and the
id of the stream's checkpoint, so a replay adds nothing and a new stream is
never taken for one.
"""

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paddock.functions.timefmt import DEFAULT_ZONE
from paddock.plans.ingest import batch_results, load_batch, register_specs
from paddock.plans.rollup import refresh_sensor_1hz
from paddock.plans.warehouse import Warehouse


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a started stream keeps in its checkpoint folder, restarts included."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def ingest_exports_stream(
    wh: Warehouse,
    exports: DataFrame,
    spec_docs: DataFrame,
    checkpoint: str,
    name: str = "exports",
    load_time: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; spec documents are registered once before it starts."""
    registry = register_specs(wh, spec_docs)
    fixed_time = load_time

    def load(batch: DataFrame, epoch: int) -> None:
        tag = f"{name}:{checkpoint_id(wh.spark, checkpoint)}:{epoch}"
        if wh.state().tagged(tag):
            refresh_sensor_1hz(wh)  # a stop may have come between the commit and the refresh
            return
        when = fixed_time or datetime.now(timezone.utc)
        load_batch(wh, batch, registry, when, zone, by_arrival=True, tag=tag)
        refresh_sensor_1hz(wh)

    writer = exports.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_results(wh: Warehouse, name: str = "exports") -> DataFrame:
    """Per-file results of every committed micro-batch of the stream."""
    batches = [c["batch"] for c in wh.state().commits if (c.get("tag") or "").startswith(f"{name}:")]
    return batch_results(wh, batches)
