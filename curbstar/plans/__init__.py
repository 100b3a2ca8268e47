"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query applies the library's transformations, with default settings, to the input tables in a
data directory. Queries that write tables use a scratch directory; call the job directly to keep
the output. The accompanying ``.sql`` files contain the equivalent SQL (see :mod:`.plain_sql`).
"""
