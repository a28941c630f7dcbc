"""Near-duplicate vectors against comparing all pairs."""

import numpy as np
import pytest

from lakeloom.llm import near_vectors
from lakeloom.llm.near_vectors import projections

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, component_id int"


def all_pairs(rows, least=0.93):
    """id -> (number of links, smallest id reached); rows: (id, vector, label)."""
    found = {i: (0, i) for i, _, _ in rows}
    for label in {label for _, _, label in rows if label is not None}:
        same = sorted((i, v) for i, v, own in rows if own == label)
        units = np.array([np.float32(v).astype(float) for _, v in same])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        linked = units @ units.T >= least
        lowest = np.arange(len(same))
        for _ in same:
            lowest = np.where(linked, lowest, len(same)).min(axis=1)
        for (i, _), low, n in zip(same, lowest, linked.sum(axis=1) - 1):
            found[i] = int(n), same[low][0]
    return found


def found(spark, rows):
    got = near_vectors.near_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in got}


@pytest.mark.parametrize("split", [False, True])
def test_links_match_all_pairs(spark, monkeypatch, split):
    if split:  # large lists and groups in several blocks, lists by two directions
        monkeypatch.setattr(near_vectors, "BLOCK", 20)
        monkeypatch.setattr(near_vectors, "LIST", 1)
    rng = np.random.default_rng(4)
    vectors = list(rng.standard_normal((150, 24)))
    for size, noise in ((60, 0.15), (60, 0.25), (3, 0.2), (2, 0.05)):
        centre = rng.standard_normal(24)
        vectors += list(centre + noise * rng.standard_normal((size, 24)))
    vectors += [vectors[0]] * 3 + [2 * vectors[1], -vectors[2]]
    chain = np.eye(24)
    vectors += [np.cos(a) * chain[0] + np.sin(a) * chain[1] for a in np.arange(0, 3, 0.3)]
    ids = rng.permutation(len(vectors)) - 40
    rows = [(int(i), v.tolist(), int(i) % 50 // 49) for i, v in zip(ids, vectors)]
    assert found(spark, rows) == all_pairs(rows)


def test_vectors_without_direction_group_or_id_link_with_nothing(spark):
    one = [1.0, 2.0]
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(20, one, None), (21, one, None), (None, one, 2)]
    rows += [(30, one, 2), (31, one, 2), (32, [1.0, 2.0, 0.0], 2), (33, [3.0], 2), (34, [5.0], 2), (35, [-5.0], 2)]
    same = {30: (1, 30), 31: (1, 30), 33: (1, 33), 34: (1, 33)}
    assert found(spark, rows) == {i: same.get(i, (0, i)) for i, _, _ in rows}
    assert found(spark, []) == {}


def test_pairs_at_the_least_similarity_are_found():
    known = projections(64, 0.93, 2)
    rng = np.random.default_rng(9)
    first, other = rng.standard_normal((2, 5000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(axis=1, keepdims=True) * first
    second = 0.93 * first + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    together = np.zeros(len(first), bool)
    for group in range(len(known.groups)):
        (lists, values), (others, near) = known.entries(first, group), known.entries(second, group)
        together |= (lists == others) & (abs(values - near) <= known.window)
    enough = known.collisions(known.codes(first), known.codes(second)) >= known.least_count
    assert np.mean(together & enough) > 0.99
    apart = known.collisions(known.codes(first), known.codes(np.roll(first, 1, axis=0)))
    assert np.mean(apart >= known.least_count) < 0.01
