"""Raw syslog line -> typed flow record, as column expressions over a line table.

The grammar of a MikroTik firewall flow line, in order, with any text between
the parts and the earliest, shortest match winning:

1. time: three ASCII word characters, white space, a 1-2 digit day, white
   space, ``HH:MM:SS``;
2. ``in:`` name, white space, ``out:`` name, ``,`` (names may hold spaces);
3. ``proto``, white space, one word;
4. ``src:port->dst:port`` (addresses are runs of digits and dots);
5. only for translated flows: ``NAT``, white space, ``(``, text without ``>``,
   ``->``, ``public:port``, ``)``.

Java's backtracking regex engine resolves lazy quantifiers leftmost-first, so one
pattern per grammar reproduces that rule exactly. Each line is matched once: the
pattern rewrites the whole line into its captured fields joined by a separator.

Lazy quantifiers look ahead at every character. Nearly all lines are plainer than the
grammar allows, so patterns without any choices are tried first: they take the first
place of each part, and match only where the grammar would take the same places.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natscope.functions.ipv4 import encode_ipv4
from natscope.functions.text import (
    WHITESPACE_CLASS as WS,
    contains_any,
    drop_invalid_utf8,
    strip_long_text,
    strip_whitespace,
)
from natscope.functions.timeutil import local_date, with_resolved_time
from natscope.schemas import FLOW_COLUMNS, PARSED_COLUMNS

# Substrings that mark DNS chatter to the operator's resolvers; such lines are
# dropped before parsing.
DEFAULT_NOISE = ["->10.10.10.10:53", "->8.8.8.8:53"]

_GAP = r"[^\n]*?"
TIME_PATTERN = rf"([A-Za-z0-9_]{{3}}{WS}+[0-9]{{1,2}}{WS}+[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})"
_INTERFACES = rf"in:([^\n]+?){WS}+out:([^\n]+?),"
_PROTOCOL = rf"proto{WS}+([\p{{L}}\p{{N}}_]+)"
_FLOW = r"([0-9.]+):([0-9]+)->([0-9.]+):([0-9]+)"
_NAT = rf"NAT{WS}+\([^>]+->([0-9.]+):([0-9]+)\)"

PLAIN_FLOW_PATTERN = TIME_PATTERN + _GAP + _INTERFACES + _GAP + _PROTOCOL + _GAP + _FLOW
NAT_FLOW_PATTERN = PLAIN_FLOW_PATTERN + _GAP + _NAT


def _up_to(word: str) -> str:
    """Everything up to the first ``word`` of the line and the word itself; no later one is tried."""
    return rf"(?:[^{word[0]}\n]++|{word[0]}(?!{word[1:]}))*+{word}"


def _regular(name_in: str, name_out: str) -> str:
    """The untranslated grammar for single-byte text between the parts, after a priority such as <134> if any."""
    return (
        r"(?:<[0-9]++>)?(\w{3} ++[0-9]{1,2} ++[0-9]{2}:[0-9]{2}:[0-9]{2})" + _up_to("in:") + f"({name_in}) ++out:({name_out})," + _up_to("proto")
        + r" ++(\w++)(?![^ -~])[^0-9.\n]*+([0-9.]++):([0-9]++)->([0-9.]++):([0-9]++)"
    )


_TRANSLATION = _up_to("NAT") + r" ++\((?:[^>\-]++|-(?!>))++->([0-9.]++):([0-9]++)\)"

# Names without white space or commas; then names with spaces, of which the first ends at the first "out:" after a space.
_REGULAR_PLAIN = _regular("[!-~]++", r"[!-+\--~]++")
_SPACED_PLAIN = _regular(r" *+(?!out:)[!-~]++(?: ++(?!out:)[!-~]++)*+", r"[ -+\--~]++")
_REGULAR_NAT = _REGULAR_PLAIN + _TRANSLATION
_SPACED_NAT = _SPACED_PLAIN + _TRANSLATION

# Texts that every match holds. Looking for them first is far cheaper than
# running a lazy pattern over a long line that cannot match.
_PLAIN_NEEDS = [r":[0-9]+->[0-9.]+:[0-9]", "in:", "out:", "proto", ","]
_NAT_NEEDS = [rf"NAT{WS}+\([^>]+->[0-9.]+:[0-9]", *_PLAIN_NEEDS]

_SEP = "\u0001"
_MARK = "\ufdd0"  # begins what stands for a separator that a line itself holds

OUTCOME_INSERTED = "inserted"
OUTCOME_FILTERED = "filtered"
OUTCOME_FAILED = "failed"


def raw_log_scan(raw: DataFrame) -> DataFrame:
    """Clean landed lines: drop invalid UTF-8 bytes, strip white space, skip blanks.

    Interior text (tabs, double spaces, non-ASCII letters) is left as it is.
    """
    valid = raw.withColumn("value", drop_invalid_utf8(F.col("value")))
    others = [c for c in raw.columns if c != "value"]
    return fence(valid, [strip_long_text(F.col("value")).alias("value"), *[F.col(c) for c in others]]).where(F.col("value") != "")


def noise_filter(lines: DataFrame, noise: Iterable[str] = DEFAULT_NOISE) -> DataFrame:
    """Drop lines containing any noise substring (plain, case-sensitive test)."""
    return lines.where(~contains_any(F.col("value"), noise))


def _rewrite(value: Column, quick: list[str], pattern: str, groups: int, needs: list[str]) -> Column:
    """Rewrite a matching line into ``SEP g1 SEP g2 ...``; a line that does not
    match comes back unchanged.

    The patterns in ``quick`` find the same fields as ``pattern`` in fewer lines, and are tried first.
    Lines without all of ``needs`` are not tried against ``pattern``. A dot stands for any
    character here, which is far faster than a class of all characters.
    """
    tries = range(0, groups * (len(quick) + 1), groups)  # each has its own groups; all but one are empty
    template = "".join(_SEP + "".join(f"${i + first}" for first in tries) for i in range(1, groups + 1))
    needed = "".join(f"(?=.*?{n})" for n in needs)
    return F.regexp_replace(value, rf"^(?:{'|'.join(quick)}|(?s:{needed}.*?){pattern})(?s:.*+)", template)


def _escape(text: Column) -> Column:
    """The text without the separator; :func:`_unescape` restores it, whatever it holds."""
    return F.replace(F.replace(text, F.lit(_MARK), F.lit(_MARK + "2")), F.lit(_SEP), F.lit(_MARK + "1"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(_MARK + "1"), F.lit(_SEP)), F.lit(_MARK + "2"), F.lit(_MARK))


def fence(df: DataFrame, columns: list) -> DataFrame:
    """Evaluate ``columns`` once per row behind a one-row generator.

    A filter on a column computed by a projection is pushed below it with the
    column's expression substituted, so a filter on a parsed field would run
    the line regex a second time. A filter on the output of a generator stays
    above it; ``inline(array(struct(...)))`` emits exactly one row per input
    row and keeps the whole pipeline in generated code.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def parse_fields(lines: DataFrame, skip: Column | None = None) -> DataFrame:
    """Add the ten text fields of the flow grammar, plus ``has_nat`` and ``matched``.

    A line is tried against the translated grammar first and, failing that,
    against the untranslated one, whose NAT fields are NULL. Lines where
    ``skip`` holds are not parsed at all.
    """
    value = F.col("value")
    run = F.lit(True) if skip is None else ~skip
    df = lines.withColumn("_text", F.when(value.contains(_SEP), _escape(value)).otherwise(value))
    v = F.col("_text")
    df = df.withColumn(
        "_nat", F.when(run & v.contains("NAT"), _rewrite(v, [_REGULAR_NAT, _SPACED_NAT], NAT_FLOW_PATTERN, 10, _NAT_NEEDS))
    )
    df = df.withColumn("has_nat", F.coalesce(F.col("_nat").startswith(_SEP), F.lit(False)))
    df = df.withColumn(
        "_fields",
        F.when(F.col("has_nat"), F.col("_nat"))
        .when(run & v.contains("->"), _rewrite(v, [_REGULAR_PLAIN, _SPACED_PLAIN], PLAIN_FLOW_PATTERN, 8, _PLAIN_NEEDS)),
    )
    df = df.withColumn("matched", F.coalesce(F.col("_fields").startswith(_SEP), F.lit(False)))
    # One split of the rewritten line; its parts are the captured fields. Parts that are not there are NULL.
    df = df.withColumn("_parts", F.when(F.col("matched"), F.split(F.col("_fields"), _SEP)))
    cols = {name: F.get(F.col("_parts"), i) for i, name in enumerate(PARSED_COLUMNS, start=1)}
    for name in ("interface_in", "interface_out"):  # no other field can hold the separator
        cols[name] = F.when(cols[name].contains(_MARK) & value.contains(_SEP), _unescape(cols[name])).otherwise(cols[name])
    keep = [F.col(c) for c in lines.columns if c not in PARSED_COLUMNS]
    return fence(df, [*keep, *[c.alias(name) for name, c in cols.items()], F.col("has_nat"), F.col("matched")])


def parse_nat_flows(lines: DataFrame) -> DataFrame:
    """Lines matching the translated grammar, with their ten captured texts."""
    parsed = parse_fields(lines).where(F.col("has_nat"))
    return parsed.select("value", *PARSED_COLUMNS, "has_nat", *_extra(lines))


def parse_plain_flows(lines: DataFrame) -> DataFrame:
    """Lines that only match the untranslated grammar; NAT fields are NULL."""
    parsed = parse_fields(lines).where(F.col("matched") & ~F.col("has_nat"))
    return parsed.select("value", *PARSED_COLUMNS, "has_nat", *_extra(lines))


def _extra(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c not in ("value", *PARSED_COLUMNS)]


def with_flow_columns(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Type and validate parsed fields; add the stored flow columns and ``reason``.

    ``reason`` is NULL for an acceptable row and names the first failed check
    otherwise: bad time, blank name, bad address or bad port. State is not
    captured by the grammar and is stored as ``unknown``. An invalid NAT
    address becomes NULL without rejecting the row; an absent NAT port is 0.
    Ports are not range-checked beyond fitting an INT.
    """
    timed = with_resolved_time(parsed, "syslog_ts", "landed_at", "ts", tz)
    names = ["interface_in", "interface_out", "protocol"]
    # A fence of their own keeps the generated methods smaller: Java leaves very large ones uncompiled.
    timed = fence(timed, [*[F.col(c) for c in timed.columns if c not in names], *[strip_whitespace(F.col(c)).alias(c) for c in names]])
    extra = [c for c in parsed.columns if c not in PARSED_COLUMNS]
    typed = timed.select(
        *extra,
        "syslog_ts",
        "ts",
        "interface_in",
        "interface_out",
        F.lit("unknown").alias("state"),
        "protocol",
        encode_ipv4(F.col("src_ip_priv")).alias("src_ip_priv"),
        F.col("src_port_priv").try_cast("int").alias("src_port_priv"),
        encode_ipv4(F.col("dst_ip")).alias("dst_ip"),
        F.col("dst_port").try_cast("int").alias("dst_port"),
        encode_ipv4(F.col("nat_ip_pub")).alias("nat_ip_pub"),
        F.col("nat_port_pub").try_cast("int").alias("_nat_port"),
        F.col("nat_port_pub").isNotNull().alias("_nat_port_given"),
    )
    blank = (F.col("interface_in") == "") | (F.col("interface_out") == "") | (F.col("protocol") == "")
    bad_port = (
        F.col("src_port_priv").isNull()
        | F.col("dst_port").isNull()
        | (F.col("_nat_port_given") & F.col("_nat_port").isNull())
    )
    reason = (
        F.when(F.col("ts").isNull(), "bad time")
        .when(blank, "blank name")
        .when(F.col("src_ip_priv").isNull() | F.col("dst_ip").isNull(), "bad address")
        .when(bad_port, "bad port")
    )
    return fence(typed, [
        *[F.col(c) for c in extra],
        F.col("syslog_ts"),
        *[F.col(c) for c in FLOW_COLUMNS[:10]],
        F.coalesce(F.col("_nat_port"), F.lit(0)).alias("nat_port_pub"),
        local_date(F.col("ts"), tz).alias("log_date"),
        reason.alias("reason"),
    ])


def resolve_timestamps(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """value, syslog_ts and the resolved instant ``ts`` of each parsed row."""
    return with_resolved_time(parsed, "syslog_ts", "landed_at", "ts", tz).select("value", "syslog_ts", "ts")


def normalize_flows(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed flow rows of the parsed rows that pass validation."""
    typed = with_flow_columns(parsed, tz)
    return typed.where(F.col("reason").isNull()).select(*FLOW_COLUMNS)


def classify(lines: DataFrame, noise: Iterable[str] = DEFAULT_NOISE, tz: str = "UTC") -> DataFrame:
    """Give each scanned line one outcome, tested in order: noise, no match,
    invalid, accepted; keep the typed flow columns alongside.

    Output: the line columns, ``outcome`` (``filtered``, ``failed`` or
    ``inserted``), ``reason`` (NULL unless failed) and the flow columns.
    """
    noisy = contains_any(F.col("value"), list(noise))
    flagged = lines.withColumn("_noise", noisy)
    parsed = parse_fields(flagged, skip=F.col("_noise"))
    typed = with_flow_columns(parsed, tz)
    outcome = (
        F.when(F.col("_noise"), OUTCOME_FILTERED)
        .when(~F.col("matched"), OUTCOME_FAILED)
        .when(F.col("reason").isNotNull(), OUTCOME_FAILED)
        .otherwise(OUTCOME_INSERTED)
    )
    reason = F.when(F.col("_noise"), None).when(~F.col("matched"), "no match").otherwise(F.col("reason"))
    return fence(typed, [
        *[F.col(c) for c in lines.columns], outcome.alias("outcome"), reason.alias("reason"),
        *[F.col(c) for c in FLOW_COLUMNS],
    ])


def classify_lines(lines: DataFrame, noise: Iterable[str] = DEFAULT_NOISE, tz: str = "UTC") -> DataFrame:
    """One row per line: value, landing_file, landed_at, outcome, reason."""
    return classify(lines, noise, tz).select("value", "landing_file", "landed_at", "outcome", "reason")


def without_settled_text(classified: DataFrame) -> DataFrame:
    """The same rows with their text and file only where the line failed: all that an ingest keeps of it."""
    failed = F.col("outcome") == OUTCOME_FAILED
    return classified.withColumns({c: F.when(failed, F.col(c)) for c in ("value", "landing_file")})


def accepted_flows(classified: DataFrame) -> DataFrame:
    """The stored flow rows of a classified line table."""
    return classified.where(F.col("outcome") == OUTCOME_INSERTED).select(*FLOW_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: failed lines with their reason."""
    return classified.where(F.col("outcome") == OUTCOME_FAILED).select(
        "value", "landing_file", "landed_at", "reason"
    )


def ingest_counters(classified: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per ingest day (landing date in ``tz``): processed, inserted, filtered and
    failed line counts and the latest landing time of an inserted line."""
    inserted = F.col("outcome") == OUTCOME_INSERTED
    return (
        classified.groupBy(local_date(F.col("landed_at"), tz).alias("ingest_date"))
        .agg(
            F.count(F.lit(1)).alias("lines_processed"),
            F.count_if(inserted).alias("lines_inserted"),
            F.count_if(F.col("outcome") == OUTCOME_FILTERED).alias("lines_filtered"),
            F.count_if(F.col("outcome") == OUTCOME_FAILED).alias("lines_failed"),
            F.max(F.when(inserted, F.col("landed_at"))).alias("last_log_seen"),
        )
    )


def quarantine_report(classified: DataFrame, tz: str = "UTC") -> DataFrame:
    """Failed lines per landing day and reason: where the grammar or the
    validation rejects input, for tracking parser coverage."""
    failed = classified.where(F.col("outcome") == OUTCOME_FAILED)
    return failed.groupBy(local_date(F.col("landed_at"), tz).alias("ingest_date"), "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )
