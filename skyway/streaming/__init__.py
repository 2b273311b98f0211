"""Structured Streaming jobs: arrivals, per-airline delay, silver upsert,
failure alerts and refresh-on-arrival.

Each job reads a file source, processes micro-batches with `foreachBatch`
and keeps its progress in a checkpoint location, so a restart resumes after
the last committed batch. State that outlives a batch is stored as Parquet
versions keyed by batch id, which makes a replayed batch harmless.
"""
