"""Structured Streaming jobs: continuous rollup, statistics, alerts and ingest.

The rollup and the statistics keep their state in Spark's own store, alerts go
to an exactly-once file sink, and each micro-batch of exports is committed to
the warehouse under its epoch. Restarts from the streaming checkpoint neither
lose nor double-count rows.
"""
