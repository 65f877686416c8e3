"""Near-duplicate vectors against a comparison of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from twinpages.llm import vector_dedup
from twinpages.llm.vector_dedup import near_duplicate_vectors


def made_up_vectors():
    """Loose vectors, a dense group, copies, scaled copies and odd rows."""
    rng = np.random.default_rng(5)
    rows = [*rng.normal(size=(60, 16))]
    centre = rng.normal(size=16)
    rows += [centre + rng.normal(size=16) * 0.08 for _ in range(40)]
    rows += [rows[3], rows[3], rows[4] * 1e-30, rows[5] * 1e30, rows[6] + 0.15 * rng.normal(size=16)]
    lists = [r.tolist() for r in rows]
    return lists + [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), *[0.0] * 15], [None, *[1.0] * 15], lists[0][:8]]


def brute_force(lists, least):
    n = len(lists)
    usable = [bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v) for v in lists]
    unit = [np.array(v) / np.abs(v).max() if ok else None for v, ok in zip(lists, usable, strict=True)]

    def linked(i, j):
        a, b = unit[i], unit[j]
        return i != j and a is not None and b is not None and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= least

    near = [[j for j in range(n) if linked(i, j)] for i in range(n)]
    component = list(range(n))
    for _ in range(n):
        component = [min([component[i], *(component[j] for j in near[i])]) for i in range(n)]
    return {i: (len(near[i]), component[i], component[i] == i) for i in range(n)}


@pytest.mark.parametrize("slice_rows", [500, 6])
def test_links_and_components_equal_comparison_of_all_pairs(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(vector_dedup, "SLICE_ROWS", slice_rows)
    lists = made_up_vectors()
    vectors = spark.createDataFrame([(i, v, "x") for i, v in enumerate(lists)], "vec_id bigint, embedding array<double>, n_links string")
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(vectors).collect()}
    assert got == brute_force(lists, 0.95)


def test_an_empty_table_and_null_ids(spark):
    vectors = spark.createDataFrame([(None, [1.0, 2.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, None)], "vec_id bigint, embedding array<float>")
    got = sorted((tuple(r) for r in near_duplicate_vectors(vectors).collect()), key=repr)
    assert got == [(7, 2, 7, True), (7, 2, 7, True), (None, 0, None, True), (None, 2, 7, False)]
    assert near_duplicate_vectors(vectors.limit(0)).collect() == []
