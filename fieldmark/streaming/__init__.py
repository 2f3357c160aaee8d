"""Streaming and incremental versions of the registry and nest jobs.

Each stream keeps its state in Spark's state store (restored from the query's
checkpoint after a stop) and writes every micro-batch's changed rows to an
append-only changelog folder keyed by batch id. Re-running a batch rewrites the
same folder with the same rows, so a restart never loses or repeats a batch.
Reading the current table compacts the changelog: the latest row per key.
"""
