"""Structured Streaming jobs.

Each module has a ``start_*`` function that takes a :class:`~civiscope.streaming.runner.StreamJob`
and returns the running query, and a function taking ``(spark, data_dir)`` that replays a stored
table through the same job and returns the published output.
"""
