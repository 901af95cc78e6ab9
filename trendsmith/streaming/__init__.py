"""Structured Streaming jobs.

Every stream writes through ``foreachBatch`` into stored tables with
idempotent upserts: points keep the greatest topic_offset per (doi, ts), and
tier windows are recomputed from the stored finer tier. A replayed batch
therefore writes nothing twice, a restart resumes from the checkpoint, and
the result does not depend on how the input was cut into batches. Tiers are
chained through append-only change logs, each tier with its own streaming
query and checkpoint.
"""
