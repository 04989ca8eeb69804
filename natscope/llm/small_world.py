"""Approximate nearest neighbours by inner product: one hierarchical small-world graph per shard.

A shard is a bounded block of vectors. Its graph has several layers; each holds a
fixed share of the nodes of the one below, and is stored as a flat array of
neighbour numbers. A search walks greedily through the upper layers and keeps a
beam of the best nodes in the lowest. Building and searching treat many vectors
at once. The best results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from natscope.llm.vectors import BLOCK, best_rows, blocks, fit_width, matrix, search_blocks, usable

SHARD_ROWS = 16_384
LINKS = 32  # of a node in each layer
LAYER_SHARE = 16  # nodes of a layer for each one in the next
BUILD_BEAM, SEARCH_BEAM = 64, 160
TOGETHER = 256  # vectors that walk at once


def walk(points: np.ndarray, links: np.ndarray, asked: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes met from ``entry`` on, for each row of ``asked``: numbers (-1: none) and products."""
    rows = np.arange(len(asked))
    found = np.full((len(asked), beam), -1, np.int32)
    score = np.full((len(asked), beam), -np.inf, np.float32)
    ready = np.full((len(asked), beam), -np.inf, np.float32)  # of nodes whose neighbours are still to see
    found[:, 0] = entry
    score[:, 0] = ready[:, 0] = np.einsum("ad,ad->a", points[entry], asked)
    seen = np.zeros((len(asked), len(links)), bool)
    seen[rows, entry] = True
    while len(rows):
        pick = ready[rows].argmax(1)
        going = ready[rows, pick] > -np.inf
        rows, pick = rows[going], pick[going]
        if not len(rows):
            break
        ready[rows, pick] = -np.inf
        near = links[found[rows, pick]]
        new = (near >= 0) & ~seen[rows[:, None], near]
        row, place = np.nonzero(new)
        seen[rows[row], near[row, place]] = True
        value = np.matmul(points[near], asked[rows][:, :, None])[:, :, 0]
        value[~new] = -np.inf
        every = np.concatenate([score[rows], value], 1)
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        found[rows] = np.take_along_axis(np.concatenate([found[rows], near], 1), top, 1)
        ready[rows] = np.take_along_axis(np.concatenate([ready[rows], value], 1), top, 1)
        score[rows] = np.take_along_axis(every, top, 1)
    found[score == -np.inf] = -1
    return found, score


def choose(points: np.ndarray, near: np.ndarray, value: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` neighbours for each row: close ones, but in different directions first.

    A candidate that is closer to a chosen one than to the node itself waits; what
    is still free then goes to the closest of those. ``distance``: squared, to the node.
    """
    order = np.argsort(np.where(near < 0, np.inf, distance), axis=1, kind="stable")
    near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
    there = points[near]
    square = np.einsum("acd,acd->ac", there, there)
    apart = square[:, :, None] + square[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    real = near >= 0
    real[:, 1:] &= near[:, 1:] != near[:, :-1]
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        blocked = (chosen & (apart[:, c] < distance[:, c, None])).any(1)
        chosen[:, c] = real[:, c] & ~blocked & (chosen.sum(1) < LINKS)
    rank = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :LINKS]
    links = np.full((len(near), LINKS), -1, np.int64)
    links[:, : rank.shape[1]] = np.where(np.take_along_axis(real, rank, 1), np.take_along_axis(near, rank, 1), -1)
    return links


def _descend(points: np.ndarray, upper: list[np.ndarray], asked: np.ndarray) -> np.ndarray:
    entry = np.zeros(len(asked), np.int64)
    for links in upper:
        entry = walk(points, links, asked, entry, 1)[0][:, 0]
    return entry


def _distance(points: np.ndarray, a: np.ndarray, near: np.ndarray) -> np.ndarray:
    gap = points[near] - points[a][:, None]
    return np.einsum("acd,acd->ac", gap, gap)


def build(points: np.ndarray) -> list[np.ndarray]:
    """Layers of neighbour arrays, the smallest first. Layer l covers the first ``len(layer)`` points."""
    sizes = [len(points)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(-(-sizes[-1] // LAYER_SHARE))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(2 * done, 2 * LINKS), done + TOGETHER))
            among = np.where(new[:, None] == new, -1, new[None, :].repeat(len(new), 0))
            if len(new) > 2 * LINKS:  # of those that come together, the closest
                inside = _distance_all(points[new])
                np.fill_diagonal(inside, np.inf)
                among = new[np.argpartition(inside, LINKS, axis=1)[:, :LINKS]]
            if done:
                before = walk(points, links[:done], points[new], _descend(points, layers, points[new]) % done, BUILD_BEAM)[0]
                among = np.concatenate([among, before], 1)
            links[new] = _chosen(points, new, among)
            _answer(points, links, new)
            done = new[-1] + 1
        layers.append(links)
    return layers


def _distance_all(points: np.ndarray) -> np.ndarray:
    square = (points**2).sum(1)
    return square[:, None] + square - 2 * points @ points.T


def _chosen(points: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    return choose(points, near, near, _distance(points, nodes, near))


def _answer(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of new nodes link back, each keeping the best choice."""
    source, target = np.repeat(new, LINKS), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    for start in range(0, len(nodes), TOGETHER):
        some = slice(start, start + TOGETHER)
        back = np.full((len(nodes[some]), count[some].max()), -1, np.int64)
        place = np.arange(back.shape[1])
        inside = place < count[some][:, None]
        back[inside] = source[(first[some][:, None] + place)[inside]]
        links[nodes[some]] = _chosen(points, nodes[some], np.concatenate([links[nodes[some]], back], 1))


def _index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            ids, vectors = matrix(row)
            order = np.random.default_rng(len(ids)).permutation(len(ids))  # any prefix is a sample
            ids, vectors = ids[order], vectors[order]
            layers = build(_points(vectors))
            yield pd.DataFrame({"ids": [ids.tobytes()], "width": [row.width], "vectors": [vectors.tobytes()],
                                "sizes": [[len(x) for x in layers]], "links": [b"".join(x.tobytes() for x in layers)]})


def _points(vectors: np.ndarray) -> np.ndarray:
    """One more dimension gives all vectors the same length; then near means a large inner product."""
    length = (vectors**2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(length.max() - length, 0))]).astype(np.float32)


def _search(k: int):
    def search(shard, queries: np.ndarray, vectors: np.ndarray):
        ids, own = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.vectors).reshape(-1, shard.width)
        points, flat, layers = _points(own), np.frombuffer(shard.links, np.int32).reshape(-1, LINKS), []
        for size in shard.sizes:
            layers.append(flat[:size])
            flat = flat[size:]
        asked, out = fit_width(vectors, shard.width), []
        for at in range(0, len(asked), TOGETHER):
            q = asked[at : at + TOGETHER]
            name = queries[at : at + TOGETHER]
            unit = np.column_stack([q / np.sqrt((q**2).sum(1, keepdims=True)), np.zeros(len(q))]).astype(np.float32)
            found, _ = walk(points, layers[-1], unit, _descend(points, layers[:-1], unit), max(SEARCH_BEAM, 2 * k))
            score = np.einsum("acd,ad->ac", own[found], q)
            hit = np.where((found < 0) | (ids[found] == name[:, None]), -1, ids[found])
            out.append(best_rows(name, hit, score, k))
        return tuple(np.concatenate(c) for c in zip(*out))

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` rows of ``vectors`` with the largest inner products.

    ``score`` is the exact product in double precision. A query never finds its
    own id; ties go to the smaller id. Rows without an id, or with a vector that is
    null, empty or zero or holds a null or non-finite number, take no part; a
    repeated id counts once, with the least of its vectors; vectors of fewer
    dimensions end in zeros.
    """
    def some(df: DataFrame) -> DataFrame:
        return usable(df, id_col, vector_col).where("exists(vector, x -> x <> 0)")

    shards = blocks(some(vectors), SHARD_ROWS).mapInPandas(_index, BLOCK + ", sizes array<int>, links binary")
    return search_blocks(shards, some(queries), _search(k), k, "double")
