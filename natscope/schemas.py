"""Declared schemas of every table the library reads or writes.

Nothing is inferred: files are read with these schemas so that a malformed file
fails loudly instead of silently changing a column type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Stored flow record: one row per accepted firewall line.
FLOW_COLUMNS = [
    "ts",
    "interface_in",
    "interface_out",
    "state",
    "protocol",
    "src_ip_priv",
    "src_port_priv",
    "dst_ip",
    "dst_port",
    "nat_ip_pub",
    "nat_port_pub",
    "log_date",
]

FLOW_SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("interface_in", StringType()),
        StructField("interface_out", StringType()),
        StructField("state", StringType()),
        StructField("protocol", StringType()),
        StructField("src_ip_priv", LongType()),
        StructField("src_port_priv", IntegerType()),
        StructField("dst_ip", LongType()),
        StructField("dst_port", IntegerType()),
        StructField("nat_ip_pub", LongType()),
        StructField("nat_port_pub", IntegerType()),
        StructField("log_date", DateType()),
    ]
)

# The stored columns after ts, in the order used to break ties between rows
# that share a timestamp.
FLOW_TIE_COLUMNS = FLOW_COLUMNS[1:11]

RAW_LINE_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("landing_file", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

# Text fields extracted from one line before typing.
PARSED_COLUMNS = [
    "syslog_ts",
    "interface_in",
    "interface_out",
    "protocol",
    "src_ip_priv",
    "src_port_priv",
    "dst_ip",
    "dst_port",
    "nat_ip_pub",
    "nat_port_pub",
]

PARSED_SCHEMA = StructType(
    [StructField("value", StringType())]
    + [StructField(c, StringType()) for c in PARSED_COLUMNS]
    + [StructField("has_nat", BooleanType())]
)

INGEST_STATS_SCHEMA = StructType(
    [
        StructField("ingest_date", DateType()),
        StructField("batch_id", StringType()),
        StructField("lines_processed", LongType()),
        StructField("lines_inserted", LongType()),
        StructField("lines_filtered", LongType()),
        StructField("lines_failed", LongType()),
        StructField("last_log_seen", TimestampType()),
    ]
)

SEARCH_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("start_ts", TimestampType()),
        StructField("end_ts", TimestampType()),
        StructField("private_ip", StringType()),
        StructField("private_port", IntegerType()),
        StructField("public_ip", StringType()),
        StructField("public_port", IntegerType()),
        StructField("dest_ip", StringType()),
        StructField("dest_port", IntegerType()),
        StructField("user_id", LongType()),
        StructField("username", StringType()),
        StructField("ip_address", StringType()),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("username", StringType()),
        StructField("action", StringType()),
        StructField("details", StringType()),
        StructField("ip_address", StringType()),
        StructField("ts", TimestampType()),
        StructField("audit_date", DateType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

SYSLOG_MESSAGE_SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("sender_ip", StringType()),
        StructField("hostname", StringType()),
        StructField("program", StringType()),
        StructField("severity", IntegerType()),
        StructField("msg", StringType()),
    ]
)

ASN_RANGE_SCHEMA = StructType(
    [
        StructField("network", StringType()),
        StructField("asn", LongType()),
        StructField("org", StringType()),
        StructField("country", StringType()),
    ]
)

DIMENSION_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("id", IntegerType()),
        StructField("name", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_lines": RAW_LINE_SCHEMA,
    "flow_records": FLOW_SCHEMA,
    "search_requests": SEARCH_REQUEST_SCHEMA,
    "audit_log": AUDIT_SCHEMA,
    "syslog_messages": SYSLOG_MESSAGE_SCHEMA,
    "asn_ranges": ASN_RANGE_SCHEMA,
    "dim_values": DIMENSION_SCHEMA,
}

# Display columns of the search screen, in order.
RESULT_COLUMNS = [
    "timestamp",
    "interface_in",
    "interface_out",
    "state",
    "protocol",
    "src_ip_priv",
    "src_port_priv",
    "dst_ip",
    "dst_port",
    "nat_ip_pub",
    "nat_port_pub",
]
