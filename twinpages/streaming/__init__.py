"""Structured Streaming jobs: incremental near-duplicate search and XML ingest.

Both jobs deduplicate arriving rows with Spark's streaming state, process
each micro-batch in ``foreachBatch`` and write its results into a
``batch_id=N`` partition with dynamic overwrite. A batch replayed after a
failure rewrites exactly its own partitions, so a restart from the
checkpoint neither loses input nor repeats rows.
"""
