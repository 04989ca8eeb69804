"""IPv4 codecs agree with Python's ipaddress module on generated text."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from natscope.functions.ipv4 import decode_ipv4, encode_ipv4, ipv4_literal


def reference(text):
    try:
        return int(ipaddress.IPv4Address(text))
    except ValueError:
        return None


def candidates():
    rng = random.Random(7)
    out = ["0.0.0.0", "255.255.255.255", "256.1.1.1", "1.2.3", "1.2.3.4.5", "01.2.3.4", "1.2.3.04",
           " 1.2.3.4", "1.2.3.4 ", "", "a.b.c.d", "1..2.3", "1.2.3.4\n", "١.2.3.4", "1000.1.1.1",
           "00.1.1.1", "203.0.113.7"]
    for _ in range(400):
        parts = [str(rng.choice([rng.randint(0, 255), rng.randint(0, 999), "0" + str(rng.randint(0, 99))]))
                 for _ in range(rng.choice([3, 4, 4, 4, 5]))]
        out.append(".".join(parts))
    return out


def test_encode_matches_ipaddress(spark):
    texts = candidates()
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    got = {r.text: r.ip for r in df.select("text", encode_ipv4(F.col("text")).alias("ip")).collect()}
    for t in texts:
        assert got[t] == reference(t), t
        assert ipv4_literal(t) == reference(t), t


def test_decode_round_trips(spark):
    rng = random.Random(11)
    numbers = [0, 1, 255, 256, 4294967295, 3405803783] + [rng.randint(0, 4294967295) for _ in range(300)]
    df = spark.createDataFrame([(n,) for n in numbers] + [(None,), (-1,), (4294967296,)], "ip BIGINT")
    rows = df.select("ip", decode_ipv4(F.col("ip")).alias("d"), encode_ipv4(decode_ipv4(F.col("ip"))).alias("back")).collect()
    for r in rows:
        if r.ip is None or not 0 <= r.ip <= 4294967295:
            assert r.d is None
        else:
            assert r.d == str(ipaddress.IPv4Address(r.ip))
            assert r.back == r.ip


def test_property_batches_agree_with_ipaddress(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    part = st.one_of(st.integers(0, 300).map(str), st.text("0123456789", min_size=0, max_size=4))
    dotted = st.lists(part, min_size=2, max_size=5).map(".".join)
    texts = st.lists(st.one_of(dotted, st.text(max_size=8)), min_size=1, max_size=200)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "text STRING")
        got = df.select("text", encode_ipv4(F.col("text")).alias("ip")).collect()
        for r in got:
            assert r.ip == reference(r.text), r.text

    check()
