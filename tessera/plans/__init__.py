"""Jobs: each function takes (spark, data folder) and returns the result DataFrame.

Functions read the raw tables through ``tessera.sources.tables`` and compose the
operators of ``tessera.operators``.  SQL constants beside a job state the same
result in plain SQL over the raw tables; the test suite runs them on DuckDB and
compares.
"""
