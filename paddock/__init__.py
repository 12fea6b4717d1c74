"""paddock: race-car logger telemetry on Spark.

Turns landing folders of data-logger CSV exports into a long-format readings
warehouse, checks readings against a sensor registry, loads idempotently while
isolating bad files, and serves session catalogs, per-channel statistics,
dead-channel detection, one-second rollups and paged reading feeds as
DataFrame functions.
"""

__all__ = ["schemas"]
