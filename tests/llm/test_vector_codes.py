"""Vector codes against a plain computation with all distances."""

import hashlib

import numpy as np

from natscope.llm import vector_codes
from natscope.llm.vector_codes import codebooks_digest, compress, learn_codebooks, nearest_entries

SCHEMA = "vec_id long, embedding array<double>, row int, code string, error int"  # some names clash with the results


def plain(rows):
    """Codebooks and codes by comparing every part with every entry, in Python's whole numbers."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-max(len(v) for _, v in rows) // 4)
    units = [[int(np.floor(x * 1024)) for x in v] + [0] * (4 * width - len(v)) for _, v in rows]
    cut = [[tuple(u[p * width : (p + 1) * width]) for u in units] for p in range(4)]
    books = [list(c[:256]) for c in cut]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            near = [assign(x, books[p])[1] for x in cut[p]]
            for e in set(near):
                mine = [x for x, n in zip(cut[p], near) if n == e]
                books[p][e] = tuple(sum(c) // len(mine) for c in zip(*mine))
    coded = []
    for i, (name, _) in enumerate(rows):
        found = [assign(cut[p][i], books[p]) for p in range(4)]
        coded.append((name, bytes(n for _, n in found), min(sum(d for d, _ in found), 2**63 - 1)))
    return books, coded


def check(spark, rows, odd=()):
    df = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in [*rows, *odd]], SCHEMA).repartition(3)
    books = learn_codebooks(df)
    expected, coded = plain(rows)
    assert [[tuple(e) for e in b] for b in books.tolist()] == expected
    text = ",".join(str(x) for b in expected for e in b for x in e)
    assert codebooks_digest(books) == hashlib.sha256(text.encode()).hexdigest()
    got = [(r.row.vec_id, bytes(r.code), r.error) for r in compress(df, books).collect()]
    assert sorted(got, key=repr) == sorted(coded, key=repr)


def test_equals_all_distances(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(0, 0.02, (700, 8)), 2)  # few distinct values, so many ties and common beginnings
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist()), (None, vectors[9].tolist())]
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("-inf")] + [0.0] * 7)]
    check(spark, rows, odd)


def test_few_rows_uneven_lengths_and_huge_components(spark):
    check(spark, [(1, [0.5, -0.25, 1.0]), (2, [20000.0, -30000.0, 0.1, 0.2, 0.3]), (5, [3e12, 1.0, -2e12]), (7, [1e9, 1.0])])


def test_subtrees_of_a_large_trie(monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 3)
    rng = np.random.default_rng(6)
    parts, entries = np.unique(rng.integers(-3, 3, (400, 5)), axis=0), rng.integers(-3, 3, (20, 5))
    chosen, distance = nearest_entries(parts, entries)
    all_pairs = ((parts[:, None] - entries) ** 2).sum(2)
    assert (chosen == all_pairs.argmin(1)).all() and (distance == all_pairs.min(1)).all()


def test_no_usable_rows(spark):
    for rows in ([], [(1, None, 1, "x", 2)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert compress(df, learn_codebooks(df)).collect() == []
