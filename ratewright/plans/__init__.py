"""Batch jobs. Each takes a Spark session and the directory of the input tables, and returns a DataFrame.

Jobs that persist tables also take ``output``, the directory of a :class:`~ratewright.sources.store.Store`.
Without it they write to scratch space that lasts for the lifetime of the Spark application.

Each ``*_sql`` module holds DuckDB SQL reference implementations of the corresponding jobs, which the tests
compare the Spark results against.
"""
