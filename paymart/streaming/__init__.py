"""Structured Streaming jobs that keep warehouse tables up to date.

Every `start_*` function returns its running query. Checkpoints are stored in the warehouse, so restarting a job on the
same warehouse resumes it. Spark replays an interrupted micro-batch, so each job's writes are idempotent.
"""
