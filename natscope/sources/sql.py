"""Analysts' own SQL over stored flows and audit rows.

The tables are exposed as temporary views and the address codecs as SQL
functions defined in SQL itself (``CREATE TEMPORARY FUNCTION ... RETURN``),
which Spark inlines into the plan like any built-in expression -- no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Address helpers: dotted text <-> 32-bit number, with the validity rules of
# the ingest (four parts, 0-255, no leading zeros; otherwise NULL).
ADDRESS_FUNCTIONS = [
    """
    CREATE OR REPLACE TEMPORARY FUNCTION inet_aton(addr STRING) RETURNS BIGINT RETURN
      CASE WHEN addr RLIKE '^(0|[1-9][0-9]{0,2})[.](0|[1-9][0-9]{0,2})[.](0|[1-9][0-9]{0,2})[.](0|[1-9][0-9]{0,2})\\\\z'
            AND CAST(split(addr, '[.]')[0] AS BIGINT) <= 255
            AND CAST(split(addr, '[.]')[1] AS BIGINT) <= 255
            AND CAST(split(addr, '[.]')[2] AS BIGINT) <= 255
            AND CAST(split(addr, '[.]')[3] AS BIGINT) <= 255
      THEN shiftleft(CAST(split(addr, '[.]')[0] AS BIGINT), 24)
         + shiftleft(CAST(split(addr, '[.]')[1] AS BIGINT), 16)
         + shiftleft(CAST(split(addr, '[.]')[2] AS BIGINT), 8)
         + CAST(split(addr, '[.]')[3] AS BIGINT)
      END
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION inet_ntoa(ip BIGINT) RETURNS STRING RETURN
      CASE WHEN ip BETWEEN 0 AND 4294967295
      THEN format_string('%d.%d.%d.%d', shiftright(ip, 24), shiftright(ip, 16) & 255,
                         shiftright(ip, 8) & 255, ip & 255)
      END
    """,
]


def register_address_functions(spark: SparkSession) -> None:
    for ddl in ADDRESS_FUNCTIONS:
        spark.sql(ddl)


def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run ``sql`` with ``views`` registered under their names and the address
    helpers available; ``args`` are bound as named parameters (``:name``)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_address_functions(spark)
    return spark.sql(sql, args or None)
