"""tripmart: a Spark-native trip-records mart.

Monthly trip files from feeds with different layouts land as raw ("bronze")
tables, one per file; the feeds are conformed into one seven-column unified
("silver") table partitioned by trip category and file month; reports,
audits, maintenance jobs and streams run over them with the DataFrame and
SQL APIs of stock Apache Spark.

Layout:

- ``tripmart.feeds``      feeds described as data, the unified schema, naming
- ``tripmart.functions``  column expressions shared by the jobs
- ``tripmart.sources``    file and table readers, catalog sinks, exports
- ``tripmart.operators``  reusable DataFrame operators (conform, bags, lookups, ranking)
- ``tripmart.plans``      the named jobs and reports
- ``tripmart.streaming``  incremental and streaming variants
"""

__version__ = "0.1.0"
