"""Vectors linked by cosine, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rentwise.llm import vector_join
from rentwise.llm.vector_join import linked_vectors


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors: groups around centres, chains, copies, odd ones and other numbers of components."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 12))
    near = centres[rng.integers(0, 40, 700)] + rng.normal(size=(700, 12)) * rng.choice([0.05, 0.15, 0.3], (700, 1))
    angles = np.arange(60) * 0.3
    chain = np.column_stack([np.cos(angles / 3), np.sin(angles / 3), *np.zeros((10, 60))])
    found = [*(near * rng.uniform(0.1, 9, (700, 1))), *chain, *[near[3]] * 30, *[near[3] * 2] * 3, *rng.normal(size=(20, 3))]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(found)]
    odd = [None, [], [0.0] * 12, [-0.0] * 12, [float("nan")] * 12, [float("inf"), *[1.0] * 11], [None, *[1.0] * 11],
           [1e-200] * 12, [1.0] * 12, [1e200] * 12]
    return [*rows, *((1000 + i, v) for i, v in enumerate(odd)), (None, [1.0] * 12), (5, rows[5][1])]


def plain_links(rows) -> dict:
    """Links of every row, and the least id that they reach."""
    sound = [i for i, (key, v) in enumerate(rows) if key is not None and v and None not in v
             and np.isfinite(v).all() and np.any(v)]
    units = {i: np.array(rows[i][1]) / np.abs(rows[i][1]).max() for i in sound}
    units = {i: v / np.linalg.norm(v) for i, v in units.items()}
    near = {i: [j for j in sound if j != i and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.95] for i in sound}
    least = {i: rows[i][0] for i in sound}
    changed = True
    while changed:
        changed = False
        for i in sound:
            low = min([least[i], *(least[j] for j in near[i])])
            changed |= low != least[i]
            least[i] = low
    return sorted(((key, len(near.get(i, ())), least.get(i, key)) for i, (key, _) in enumerate(rows)), key=str)


def test_linked_vectors_equal_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 64)
    monkeypatch.setattr(vector_join, "PIECE_ROWS", 16)
    # The extra columns have names that the operator uses inside.
    table = spark.createDataFrame([(*x, 1, "y") for x in rows], "vec_id long, embedding array<double>, node int, id string")
    got = linked_vectors(table.repartition(3)).collect()
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in got), key=str) == plain_links(rows)
    assert all(r["kept"] == (None if r["vec_id"] is None else r["vec_id"] == r["component_id"]) for r in got)


def test_no_vectors(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
