"""Central syslog routing: tag each message by the first matching rule, or drop
it, and render the line that goes to the raw landing buffer; plus grep-style
search over landed raw lines.

The rule chain is one ``CASE WHEN`` over literal prefix, substring and set
tests, so routing is a single narrow projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natscope.functions.text import contains_any
from natscope.functions.timeutil import local_date, local_text
from natscope.operators.parsing import raw_log_scan

# Routers whose messages are tagged MIKROTIK by sender address.
DEFAULT_ROUTERS = ["10.255.0.1", "10.255.0.2", "10.255.0.3", "10.255.0.4"]
# Host name prefixes of MikroTik routers.
ROUTER_HOST_PREFIXES = ["mikrotik", "routeros", "rb"]
# Host name prefixes of other network gear.
NETWORK_HOST_PREFIXES = ["firewall", "fw-", "pfsense", "fortigate", "switch", "ap-", "access-point", "cisco"]
# Message texts that mark a packet-filter log line.
FIREWALL_MARKERS = ["[UFW BLOCK]", "[UFW ALLOW]", "[UFW DROP]"]
FIREWALL_PAIRS = [("IN=", "OUT="), ("SRC=", "DST="), ("MAC=", "LEN=")]
FIREWALL_WORDS = ["FIREWALL", "iptables", "REJECT", "ACCEPT"]
AUTH_PROGRAMS = ["sshd", "sudo"]
# Application programs kept untagged: exact names, and names containing these.
APP_PROGRAMS = ["nginx", "systemd"]
APP_PROGRAM_PARTS = ["gunicorn", "python"]
# Worst severity still kept untagged: 4 is warning (0 emergency ... 7 debug).
KEEP_SEVERITY_AT_MOST = 4

TAG_MIKROTIK = "MIKROTIK"
TAG_NETWORK = "NETWORK"
TAG_FIREWALL = "FIREWALL"
TAG_KERNEL = "KERNEL"
TAG_AUTH = "AUTH"
UNTAGGED = "UNTAGGED"
DROPPED = "DROPPED"


def _starts_with_any(col: Column, prefixes: Iterable[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond


def route_outcome(routers: Iterable[str] = DEFAULT_ROUTERS,
                  app_program: str | None = None) -> Column:
    """The routing outcome of a message row: a tag, ``UNTAGGED`` or ``DROPPED``."""
    host, msg, program = F.col("hostname"), F.col("msg"), F.col("program")
    firewall = contains_any(msg, FIREWALL_MARKERS) | contains_any(msg, FIREWALL_WORDS)
    for a, b in FIREWALL_PAIRS:
        firewall = firewall | (msg.contains(a) & msg.contains(b))
    app_parts = APP_PROGRAM_PARTS + ([app_program] if app_program else [])
    application = program.isin(APP_PROGRAMS) | contains_any(program, app_parts)
    return (
        F.when(F.col("sender_ip").isin(list(routers)) | _starts_with_any(host, ROUTER_HOST_PREFIXES),
               F.lit(TAG_MIKROTIK))
        .when(_starts_with_any(host, NETWORK_HOST_PREFIXES), F.lit(TAG_NETWORK))
        .when(firewall, F.lit(TAG_FIREWALL))
        .when(program == "kernel", F.lit(TAG_KERNEL))
        .when(program.isin(AUTH_PROGRAMS), F.lit(TAG_AUTH))
        .when(application, F.lit(UNTAGGED))
        .when(F.col("severity") <= KEEP_SEVERITY_AT_MOST, F.lit(UNTAGGED))
        .otherwise(F.lit(DROPPED))
    )


def render_line(outcome: Column) -> Column:
    """``MMM d HH:mm:ss host [TAG] program: msg`` as written to the raw buffer.

    Router and network-gear lines carry the sender address as host; only AUTH
    and untagged lines carry the program.
    """
    when = local_text(F.col("ts"), "UTC", "MMM d")
    host = F.when(outcome.isin(TAG_MIKROTIK, TAG_NETWORK), F.col("sender_ip")).otherwise(F.col("hostname"))
    tag = F.when(outcome != UNTAGGED, F.concat(F.lit("["), outcome, F.lit("] "))).otherwise(F.lit(""))
    program = F.when(outcome.isin(TAG_AUTH, UNTAGGED), F.concat(F.col("program"), F.lit(": "))) \
        .otherwise(F.lit(""))
    return F.concat(when, F.lit(" "), host, F.lit(" "), tag, program, F.col("msg"))


def syslog_routing(messages: DataFrame, routers: Iterable[str] = DEFAULT_ROUTERS,
                   app_program: str | None = None) -> DataFrame:
    """Kept messages: ts, sender_ip, tag (NULL when untagged) and the rendered line."""
    routed = messages.withColumn("_outcome", route_outcome(routers, app_program))
    kept = routed.where(F.col("_outcome") != DROPPED)
    return kept.select(
        "ts",
        "sender_ip",
        F.when(F.col("_outcome") != UNTAGGED, F.col("_outcome")).alias("tag"),
        render_line(F.col("_outcome")).alias("line"),
    )


def syslog_tag_counts(messages: DataFrame, routers: Iterable[str] = DEFAULT_ROUTERS,
                      app_program: str | None = None) -> DataFrame:
    """Messages per UTC day and outcome, dropped and untagged included."""
    return messages.groupBy(
        local_date(F.col("ts"), "UTC").alias("day"),
        route_outcome(routers, app_program).alias("tag"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def raw_log_search(raw: DataFrame, pattern: str) -> DataFrame:
    """Cleaned raw lines in which the regular expression finds a match.

    As in grep, only a line feed ends a line: ``.`` matches a carriage return
    or any other character, and ``^``/``$`` anchor at the line's ends.
    """
    return raw_log_scan(raw).where(F.col("value").rlike("(?d)" + pattern))
