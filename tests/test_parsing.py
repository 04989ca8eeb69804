"""Line cases of the flow grammar, typing and classification.

Every line here is made up for the test: invented routers, addresses from the
documentation ranges and a base line varied one property at a time.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from natscope.functions.text import WHITESPACE, strip_long_text
from natscope.operators import parsing

BASE = (
    "Jun  5 10:20:30 gw1 firewall,info forward: in:vlan1 out:wan0, proto tcp, "
    "100.64.0.7:40001->198.51.100.9:443, NAT (100.64.0.7:40001->203.0.113.5:20002)->198.51.100.9:443"
)
AS_OF = dt.datetime(2024, 6, 15, 12, 0, 0)


def classify(spark, lines, as_of=AS_OF):
    rows = [(v, "landing/test.log", as_of) for v in lines]
    raw = spark.createDataFrame(rows, "value STRING, landing_file STRING, landed_at TIMESTAMP")
    out = parsing.classify(parsing.raw_log_scan(raw)).collect()
    return {r.value: r for r in out}, out


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def as_utc(value: dt.datetime) -> dt.datetime:
    return dt.datetime.fromtimestamp(value.timestamp(), dt.timezone.utc)


def test_base_line_is_inserted_with_all_fields(spark):
    by_value, _ = classify(spark, [BASE])
    r = by_value[BASE]
    assert r.outcome == "inserted"
    assert as_utc(r.ts) == utc(2024, 6, 5, 10, 20, 30)
    assert (r.interface_in, r.interface_out, r.state, r.protocol) == ("vlan1", "wan0", "unknown", "tcp")
    assert (r.src_ip_priv, r.src_port_priv) == (1681915911, 40001)
    assert (r.dst_ip, r.dst_port) == (3325256713, 443)
    assert (r.nat_ip_pub, r.nat_port_pub) == (3405803781, 20002)
    assert r.log_date == dt.date(2024, 6, 5)


@pytest.mark.parametrize(
    "line, field, expected",
    [
        ("<134>" + BASE, "nat_port_pub", 20002),
        (BASE.replace("Jun  5", "Jun 05"), "ts", utc(2024, 6, 5, 10, 20, 30)),
        (BASE.replace("in:vlan1", "in:LAN CLIENTS"), "interface_in", "LAN CLIENTS"),
        (BASE.replace("proto tcp,", "proto TCP (SYN),"), "protocol", "TCP"),
        (BASE.replace("forward:", "login:"), "interface_in", "in:vlan1"),
        (BASE.replace("proto tcp", "connection-state:new proto tcp"), "state", "unknown"),
        (BASE.replace("100.64.0.7:40001->198", "100.64.0.7:70000->198"), "src_port_priv", 70000),
        (BASE.replace("->203.0.113.5:", "->203.0.113.999:"), "nat_ip_pub", None),
        (BASE.replace("100.64.0.7:40001->198", "0.0.0.0:40001->198"), "src_ip_priv", 0),
        (BASE.split(", NAT")[0], "nat_port_pub", 0),
        (BASE.replace("NAT (100.64.0.7:40001->203.0.113.5:20002)",
                      "NAT 100.64.0.7:40001->(203.0.113.5:20002->1.2.3.4:5)"), "nat_ip_pub", None),
        (BASE.replace("in:vlan1", "in:vlanção"), "interface_in", "vlanção"),
        (BASE + "   \t\r", "protocol", "tcp"),
    ],
)
def test_line_variants_are_inserted(spark, line, field, expected):
    _, out = classify(spark, [line])
    assert len(out) == 1 and out[0].outcome == "inserted", out
    got = getattr(out[0], field)
    if isinstance(got, dt.datetime):
        got = as_utc(got)
    assert got == expected


@pytest.mark.parametrize(
    "line, outcome",
    [
        (BASE.replace("198.51.100.9:443, NAT", "8.8.8.8:53, NAT"), "filtered"),
        (BASE.replace("198.51.100.9:443, NAT", "8.8.8.8:5353, NAT"), "filtered"),
        ("junk ->8.8.8.8:53", "filtered"),
        (BASE.replace("198.51.100.9:443, NAT", "8.8.8.8:443, NAT"), "inserted"),
        (BASE.replace("198.51.100.9:443, NAT", "1.1.1.1:53, NAT"), "inserted"),
        (BASE.replace("100.64.0.7:40001->198", "100.64.0.999:40001->198"), "failed"),
        (BASE.replace("100.64.0.7:40001->198", "100.64.7:40001->198"), "failed"),
        (BASE.replace("100.64.0.7:40001->198", "100.064.0.7:40001->198"), "failed"),
        (BASE.replace("Jun  5 10:20:30", "2024-06-05T10:20:30"), "failed"),
        (BASE.replace("Jun", "Dez"), "failed"),
        (BASE.replace("10:20:30", "10:20:60"), "failed"),
        (BASE.replace("10:20:30", "24:20:30"), "failed"),
        (BASE.replace("Jun  5", "Jun 31"), "failed"),
        (BASE.replace("40001->198", "99999999999->198"), "failed"),
        ("Jun  5 10:20:30 gw1 system,info link up", "failed"),
        ("Jun  5 10:20:30 gw1 firewall,info forward: in:vlan1 out:wan0, proto icmp, 100.64.0.7->198.51.100.9",
         "failed"),
        ("Jun  5 10:20:30 gw1 firewall,info forward: in:vlan1 out:wan0, proto tcp, [2001:db8::1]:1->[2001:db8::2]:2",
         "failed"),
    ],
)
def test_line_outcomes(spark, line, outcome):
    _, out = classify(spark, [line])
    assert [r.outcome for r in out] == [outcome]
    if outcome == "failed":
        assert out[0].reason
    else:
        assert out[0].reason is None


def test_blank_lines_are_dropped_and_repeats_kept(spark):
    _, out = classify(spark, [BASE, BASE, "   ", "\t\r", ""])
    assert [r.outcome for r in out] == ["inserted", "inserted"]


def test_long_texts_lose_the_same_white_space(spark):
    texts = ["a b", "", "\u3000", *(f"{w}a{w}b{w}" for w in WHITESPACE), "a\u200b", "\u00e9 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", strip_long_text(F.col("t")).alias("stripped"))
    assert [r.stripped for r in rows.collect()] == [t.strip() for t in texts]


def test_an_ingest_keeps_the_text_of_failed_lines_only(spark):
    rows = [(v, "landing/test.log", AS_OF) for v in (BASE, "junk", "junk ->8.8.8.8:53")]
    raw = spark.createDataFrame(rows, "value STRING, landing_file STRING, landed_at TIMESTAMP")
    classified = parsing.classify(parsing.raw_log_scan(raw))
    kept = parsing.without_settled_text(classified)
    assert [(r.value, r.landing_file) for r in kept.collect()] == [(None, None), ("junk", "landing/test.log"), (None, None)]
    for part in (parsing.accepted_flows, parsing.rejected_lines, parsing.ingest_counters):
        assert part(kept).collect() == part(classified).collect()


def test_lines_are_not_searched_for_each_word_of_the_grammar(spark):
    raw = spark.createDataFrame([(BASE,)], "value STRING")
    plan = parsing.parse_fields(parsing.raw_log_scan(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(_text" in plan and ", out:)" not in plan


@pytest.mark.parametrize(
    "month_day, as_of, year",
    [
        ("Dec 31", dt.datetime(2025, 1, 2), 2024),
        ("Nov 30", dt.datetime(2025, 1, 2), 2025),
        ("Jan  2", dt.datetime(2025, 1, 2), 2025),
        ("Feb 29", dt.datetime(2024, 3, 1), 2024),
    ],
)
def test_year_resolution(spark, month_day, as_of, year):
    line = BASE.replace("Jun  5", month_day)
    _, out = classify(spark, [line], as_of)
    assert out[0].outcome == "inserted"
    assert as_utc(out[0].ts).year == year


def test_feb_29_in_a_common_year_fails(spark):
    _, out = classify(spark, [BASE.replace("Jun  5", "Feb 29")], dt.datetime(2025, 3, 1))
    assert out[0].outcome == "failed" and out[0].reason == "bad time"


def test_counters_add_up(spark):
    lines = [BASE, BASE, "junk ->8.8.8.8:53", "nothing to see", BASE.replace("Jun", "Dez")]
    raw = spark.createDataFrame([(v, "f", AS_OF) for v in lines],
                                "value STRING, landing_file STRING, landed_at TIMESTAMP")
    stats = parsing.ingest_counters(parsing.classify(parsing.raw_log_scan(raw))).collect()
    assert len(stats) == 1
    s = stats[0]
    assert (s.lines_processed, s.lines_inserted, s.lines_filtered, s.lines_failed) == (5, 2, 1, 2)
    assert s.lines_processed == s.lines_inserted + s.lines_filtered + s.lines_failed


def test_parse_splits_translated_and_plain_lines(spark):
    plain = BASE.split(", NAT")[0]
    raw = spark.createDataFrame([(BASE, "f", AS_OF), (plain, "f", AS_OF), ("junk", "f", AS_OF)],
                                "value STRING, landing_file STRING, landed_at TIMESTAMP")
    lines = parsing.raw_log_scan(raw)
    nat = parsing.parse_nat_flows(lines).collect()
    flat = parsing.parse_plain_flows(lines).collect()
    assert [r.value for r in nat] == [BASE] and nat[0].has_nat
    assert nat[0].syslog_ts == "Jun  5 10:20:30"
    assert [r.value for r in flat] == [plain] and not flat[0].has_nat
    assert flat[0].nat_ip_pub is None and flat[0].nat_port_pub is None


def test_regular_lines_take_the_quick_pattern_to_the_same_fields(spark):
    # Invented lines: the first is regular, the others differ from it in one part.
    line = ("Jan  5 10:00:01 bng fw: in:vlan7 out:sfp1, proto tcp (SYN), 100.64.1.2:50->8.9.9.9:443, "
            "NAT (100.64.1.2:50->203.0.113.7:1066)->8.9.9.9:443, len 60")
    others = [line.replace("vlan7", "vlan 7"), line.replace("in:vlan7", "in: in:vlan7"), line.replace("tcp", "tcpé"),
              line.replace("(SYN)", "(1.2)"), line.replace(" NAT", " NATO NAT"), "x " + line, line.replace(", len", "\nlen")]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([line, *others])], "id int, value string")
    fields = [F.regexp_extract("value", parsing.NAT_FLOW_PATTERN, i) for i in range(1, 11)]
    expected = {r.id: list(r)[1:] for r in rows.select("id", *fields).collect()}
    got = {r.id: [r[c] for c in parsing.PARSED_COLUMNS] for r in parsing.parse_fields(rows).collect()}
    assert got == expected and all(v[0] for v in got.values())
    quick = {r.id for r in rows.where(F.col("value").rlike("^" + parsing._REGULAR_NAT)).collect()}
    assert quick == {0, 7}


@pytest.mark.parametrize("start, names", [
    ("<134>Jan  5", "in:vlan1 out:wan"), ("Jan  5", "in:LAN CLIENTS out:ether1 WAN backup"), ("Jan  5", "login: in:LAN CLIENTS out:wan"),
])
def test_priorities_and_names_with_spaces_take_the_quick_pattern(start, names):
    # A made-up log line.
    line = (f"{start} 10:00:00 router firewall,info {names}, proto TCP (SYN), 100.64.0.1:1000->192.0.2.1:443, "
            "NAT (100.64.0.1:1000->203.0.113.7:2000)->192.0.2.1:443, len 60")
    quick = re.match(parsing._SPACED_NAT, line, re.ASCII)
    grammar = re.search(parsing.NAT_FLOW_PATTERN.replace(r"\p{L}\p{N}_", r"\w"), line)
    assert quick.groups() == grammar.groups()
