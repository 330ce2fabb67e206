"""The named jobs and reports.

Each report is a ``DataFrame -> DataFrame`` function over unified trips (or
the landed tables it needs), plus a ``<name>_job(spark, root, ...)`` runner
that reads the landed tables under ``root`` and returns the report lazily.
Beside each report sits reference SQL (``<NAME>_SQL``) that states the same
result over the landed tables in portable SQL; the tests compare the two.
"""
