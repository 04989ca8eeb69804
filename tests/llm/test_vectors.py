"""Vector searches against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from natscope.llm import vector_approximation
from natscope.llm.small_world import nearest
from natscope.llm.vector_approximation import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.3, (900, 12)).astype(np.float32)
    vectors[50:60] = vectors[50]  # ties
    return vectors


@pytest.fixture(scope="module")
def table(spark, rows):
    odd = [(5000, None, 1), (5020, [], 1), (5040, [None] + [0.1] * 11, 1), (5060, [float("nan")] * 12, 1),
           (5080, [float("inf")] * 12, 1), (None, [0.1] * 12, 1), (0, rows[0].tolist(), 1)]
    return spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)] + odd, SCHEMA).repartition(3)


def all_pairs(vectors, every, k):
    out = {}
    for q in range(0, len(vectors), every):
        score = vectors @ vectors[q]
        out[q] = [(int(i), float(score[i])) for i in np.lexsort((np.arange(len(score)), -score)) if i != q][:k]
    return out


def by_query(found):
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_exact_search_equals_all_pairs(table, rows):
    found = exact_top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    assert by_query(found) == all_pairs(np.floor(rows.astype(float) * 256), 50, 5)


def test_blocks_are_merged(table, rows, monkeypatch):
    monkeypatch.setattr(vector_approximation, "BLOCK_ROWS", 100)
    found = exact_top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    assert by_query(found) == all_pairs(np.floor(rows.astype(float) * 256), 50, 5)


def test_scores_of_large_components_are_exact(spark):
    vectors = {1: [20000.0, 1.0], 2: [30000.0, 1.0], 3: [3e6, -7.0], 4: [-2.5e6, 3e6], 5: [1e6 + 1 / 256, 1e6], 6: [0.0, 1e300]}
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], "vec_id long, embedding array<double>, score int")
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in vectors.items()}
    expected = {}
    for q, asked in whole.items():
        scores = [(min(2**63 - 1, max(-(2**63), sum(a * b for a, b in zip(asked, v)))), i) for i, v in whole.items() if i != q]
        expected[q] = sorted(scores, key=lambda s: (-s[0], s[1]))
    found = by_query(exact_top_k(table, table, 5).collect())
    assert {q: [(s, i) for i, s in near] for q, near in found.items()} == expected


def test_small_world_finds_nearly_all(table, rows):
    found = by_query(nearest(table, table.where("vec_id % 20 = 0"), 20).collect())
    truth = all_pairs(rows.astype(float), 20, 20)
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in near}) for q, near in truth.items())
    assert found.keys() == truth.keys() and hits >= 0.9 * 20 * len(truth)
    assert all(s == pytest.approx(float(rows[q].astype(float) @ rows[v])) for q, near in found.items() for v, s in near)


@pytest.mark.parametrize("search", [exact_top_k, nearest])
def test_few_or_no_rows(table, search):
    few = table.where("vec_id IN (1, 2, 3, 5000)")
    assert len(search(few, few, 5).collect()) == 6
    none = table.where("vec_id < 0")
    assert search(none, none, 5).count() == 0


def test_copies_of_the_queries_do_not_pass_through_the_driver(spark):
    rows = spark.createDataFrame([(i, [i / 10, 1.0]) for i in range(20)], "vec_id long, embedding array<double>")
    found = exact_top_k(rows, rows.where("vec_id < 5"), 2)
    assert [(r.query_id, r.vec_id) for r in found.where("rank = 1").orderBy("query_id").collect()][1:] == [(i, 19) for i in range(1, 5)]
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
