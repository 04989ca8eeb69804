"""Ranked search by words against a plain count over all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from natscope.llm import lexical_search
from natscope.llm.lexical_search import ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, queries, k=10):
    docs = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    docs = [(i, c, c.total()) for i, c in docs if c]
    count, total = len(docs), sum(n for _, _, n in docs)
    holding = Counter(t for _, c, _ in docs for t in c)
    out = {}
    for item, text in queries:
        asked, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for i, c, n in docs:
            m = 25 + 75 * n * count // total
            score = sum(times * math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) *
                        (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, times in asked.items() if c[t])
            if score:
                scores.append((-score, i))
        out |= {(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(spark, docs, queries, k=10):
    left = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, query_id int")
    right = spark.createDataFrame([(i, t, 3) for i, t in queries], "item_id long, text string, score int")
    rows = ranked(left.repartition(3), right, k).collect()
    assert len({(r.query_id, r["rank"]) for r in rows}) == len(rows)
    return {(r.query_id, r["rank"]): (r.doc_id, r.score) for r in rows}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    words = ["the", "Of", "AND", "a1", "ärger", "Ärger", "日本", *(f"w{i}" for i in range(300))]

    def text(n):
        return rng.choice([" ", ", ", "\n", "_"]).join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(900)]
    docs += [(900 + i, docs[7][1]) for i in range(30)] + [(5, docs[5][1])]  # ties, and a repeated row
    docs += [(2000, None), (2001, ""), (2002, "?! -"), (None, "w1 w2"), (2003, "word " * 3000)]
    queries = [(i, text(rng.choice([1, 3, 30]))) for i in range(40)] + [(50, docs[7][1]), (51, None), (52, "?"), (53, "nowhere")]
    return docs, queries


def test_equals_a_plain_count(spark, tables):
    assert found(spark, *tables) == plain(*tables)


def test_small_shards_blocks_and_pieces(spark, tables, monkeypatch):
    """Workers don't see these settings, so the functions that run there are called here."""
    for name, value in {"BLOCK": 4, "STRETCH": 100}.items():
        monkeypatch.setattr(lexical_search, name, value)
    texts = [(t or "").encode() for _, t in tables[0]]
    text, term, times = lexical_search.terms(texts)
    expected = [Counter(TERM.findall(t.decode().translate(LOWER))) for t in texts]
    assert np.bincount(text, minlength=len(texts)).tolist() == [len(c) for c in expected]
    assert np.bincount(text, times, len(texts)).tolist() == [c.total() for c in expected]
    assert sorted(zip(text.tolist(), times.tolist())) == sorted((i, n) for i, c in enumerate(expected) for n in c.values())

    rng = np.random.default_rng(2)
    impact = (rng.integers(0, 50, (500, 60)) * (rng.random((500, 60)) < 0.1)).astype(np.float32)
    weight = (rng.integers(1, 9, (60, 25)) * (rng.random((60, 25)) < 0.2)).astype(float)
    ids = rng.permutation(500)
    for q, (names, scores) in enumerate(lexical_search.search_shard(impact, ids, weight, 7)):
        all_scores = impact.astype(float) @ weight[:, q]
        best = [i for i in np.lexsort((ids, -all_scores)) if all_scores[i] > 0][:7]
        assert names.tolist() == ids[best].tolist() and scores.tolist() == all_scores[best].tolist()


def test_many_query_blocks(spark, tables, monkeypatch):
    monkeypatch.setattr(lexical_search, "TOGETHER", 1)
    assert found(spark, *tables, k=3) == plain(*tables, k=3)


def test_empty_tables(spark, tables):
    docs, queries = tables
    assert found(spark, [], queries) == found(spark, docs, []) == {}
