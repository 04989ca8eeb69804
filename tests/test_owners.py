"""Network owners at the time of a flow, from a dated catalogue of nested networks."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

import pytest

from natscope.operators.owners import CatalogueConflictError, network_owners

ENTRY = "network string, valid_from timestamp, valid_to timestamp, asn long, org string, country string"


def day(n):
    return None if n is None else dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def test_both_ends_of_a_validity_period(spark):
    entries = spark.createDataFrame([
        ("8.0.0.0/8", None, None, 1, "Outer", "US"), ("8.8.8.0/24", day(2), day(4), 2, "Tenant", None)], ENTRY)
    second = dt.timedelta(seconds=1)
    times = [day(2) - second, day(2), day(4) - second, day(4)]
    flows = spark.createDataFrame([(8 << 24 | 8 << 16 | 8 << 8, t) for t in times] + [(10 << 24, day(1)), (9 << 24, day(1))],
                                  "dst_ip long, ts timestamp")
    found = {(r.ip, r.network, r.asn, r.org, r.country, r.flows, r.first_seen.day, r.last_seen.day)
             for r in network_owners(flows, entries).collect()}
    assert found == {("8.8.8.0", "8.0.0.0/8", "AS1", "Outer", "US", 2, 2, 5), ("8.8.8.0", "8.8.8.0/24", "AS2", "Tenant", "N/A", 2, 3, 4),
                     ("10.0.0.0", None, "Privado", "Rede Privada (RFC1918)", "Local", 1, 2, 2),
                     ("9.0.0.0", None, "N/A", "IP não catalogado", "N/A", 1, 2, 2)}


def test_equals_a_search_of_all_networks(spark):
    rng = random.Random(4)
    networks = {ipaddress.ip_network((rng.choice([0x08080000, 0x0808FF00, 0x50000000, 0xFFFFFF00]) + rng.randrange(1 << 9) & 0xFFFFFFFF, n), strict=False)
                for n in range(33) for _ in range(4)}
    entries = [(str(n), day(a), day(b), i, f"o{i}", "US") for i, n in enumerate(sorted(networks)) for a, b in ((None, 3), (3, 5), (7, None))[i % 3:]]
    flows = [(rng.choice([int(n[0]), int(n[-1]), max(int(n[0]) - 1, 0)]), day(rng.randrange(9))) for n in networks for _ in range(3)]
    expected = {}
    for ip, ts in flows:
        held = [(ipaddress.ip_network(e[0]).prefixlen, e[0], e[4]) for e in entries
                if ipaddress.ip_address(ip) in ipaddress.ip_network(e[0]) and (not e[1] or e[1] <= ts) and (not e[2] or ts < e[2])]
        private = ip >> 24 in (0, 10, 127)
        owner = (None, None) if private or not held else max(held)[1:]
        key = str(ipaddress.ip_address(ip)), *owner
        expected[key] = expected.get(key, 0) + 1
    rows = network_owners(spark.createDataFrame(flows, "dst_ip long, ts timestamp"), spark.createDataFrame(entries, ENTRY)).collect()
    assert {(r.ip, r.network, r.org if r.network else None): r.flows for r in rows} == expected


@pytest.mark.parametrize("second, fails", [((2, 5), True), ((None, 1), True), ((3, None), False), ((5, 5), False)])
def test_one_owner_of_a_network_at_a_time(spark, second, fails):
    entries = spark.createDataFrame([("8.0.0.0/8", day(0), day(3), 1, "a", None),
                                     ("8.1.0.0/8", day(second[0]), day(second[1]), 2, "b", None)], ENTRY)
    flows = spark.createDataFrame([], "dst_ip long, ts timestamp")
    if fails:
        with pytest.raises(CatalogueConflictError, match="two owners"):
            network_owners(flows, entries)
    else:
        assert network_owners(flows, entries).count() == 0
    with pytest.raises(CatalogueConflictError, match="malformed"):
        network_owners(flows, entries.selectExpr("'8.0.0/8' AS network", "valid_from", "valid_to", "asn", "org", "country"))
