"""Structured Streaming jobs that load the warehouse from incoming Parquet files.

Every ``start_...`` function takes a stream, its target and a ``StreamRun``, and returns the running
query. A query restarted with the same checkpoint resumes where it stopped, and micro-batch replays
are idempotent. Functions taking ``(spark, data_dir)`` run a job until its feed is fully processed.
"""
