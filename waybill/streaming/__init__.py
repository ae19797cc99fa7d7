"""Structured Streaming versions of the batch jobs.

Each ``start_*`` function returns running queries. By default they process all available data and
stop, and the next run resumes from the checkpoint; with ``every`` they keep running. Retrying a
micro-batch after a restart is idempotent.

None of these jobs drops late data. State bounded by the number of dates is kept in Spark's state
store; state that grows with order volume is kept in Parquet tables, which any number of tasks can read.
"""
