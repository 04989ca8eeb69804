"""natscope: CGNAT firewall-log analytics on Spark.

Turns raw router syslog into a day-partitioned Parquet store of network flows,
answers "which subscriber was behind this public address and port at this time",
and produces the daily traffic, ingest and audit reports around that question.

Every job is a ``DataFrame -> DataFrame`` composition of built-in Spark SQL
expressions so that Catalyst can prune partitions, push filters into the Parquet
scan and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
