"""Links between vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from burnrate.llm import similar_vectors as sv

SCHEMA = "vec_id long, embedding array<double>, id string, n string, near string"


def _frame(spark, vectors, first=0):
    return spark.createDataFrame([(i + first, None if v is None else [None if x is None else float(x) for x in v], "a", "b", "c")
                                  for i, v in enumerate(vectors)], SCHEMA)


def _brute(vectors, limit=0.95):
    m = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = m @ m.T >= limit
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(m))
    while ((lower := np.minimum(lowest, np.where(linked, lowest, len(m)).min(axis=1))) != lowest).any():
        lowest = lower
    return linked.sum(axis=1), lowest


def _turned(rng, base, cosine):
    """Vectors at a given cosine from ``base``, each in a random direction."""
    base = base / np.linalg.norm(base, axis=1, keepdims=True)
    side = rng.normal(size=base.shape)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    return cosine * base + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)


@pytest.mark.parametrize("block", [30, sv.BLOCK])
def test_links_of_separate_groups_are_exact(spark, block):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 24))
    group = _turned(rng, np.repeat(base[:1], 120, axis=0), 0.98)  # one hot group, not all of it linked
    vectors = np.concatenate([base, group, _turned(rng, base[5:60], 0.99), base[100:110]])
    rows = {r["vec_id"]: r for r in sv.similar_vectors(_frame(spark, vectors), block=block).collect()}
    links, lowest = _brute(vectors)
    assert [rows[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert [rows[i]["component_id"] for i in range(len(vectors))] == lowest.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows.values())


def test_recall_at_the_limit(spark):
    """Pairs just above the limit are the hardest to find; nearly all are."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(3000, 48))
    vectors = np.concatenate([base, _turned(rng, base[:1500], 0.9505)])
    found = sv.similar_vectors(_frame(spark, vectors)).agg({"n_links": "sum"}).first()[0]
    links, _ = _brute(vectors)
    assert 0.95 * links.sum() <= found <= links.sum()


def test_odd_vectors(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 1.0, 1.0],
           [1.0, 2.0], [1e200, 2e200], [1e-200, 2e-200], [1.0, 2.0], [2.0, -1.0]]
    rows = {r["vec_id"]: tuple(r)[1:] for r in sv.similar_vectors(_frame(spark, odd)).collect()}
    alone = {i: (0, i, True) for i in [*range(7), 11]}
    assert rows == alone | {7: (3, 7, True), 8: (3, 7, False), 9: (3, 7, False), 10: (3, 7, False)}
    assert sv.similar_vectors(_frame(spark, [])).count() == 0
    repeated = _frame(spark, [[1.0, 0.0]]).union(_frame(spark, [[1.0, 0.0]]))
    assert [tuple(r) for r in sv.similar_vectors(repeated).collect()] == [(0, 1, 0, True)] * 2
