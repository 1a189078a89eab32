"""Batch jobs over historical data, grouped by domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write take an ``output``
folder. Most have an equivalent reference query in an adjacent ``.sql`` file of the same name.
"""
