"""Nearest vectors against brute force on small random vectors."""

import numpy as np

from pagepulse.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, node long"


def _brute_force(vectors, asked, count):
    """Each query's greatest inner products, ties to the smaller id."""
    ids = np.array(list(vectors))
    table = np.array([vectors[k] for k in ids], np.float64)
    out = {}
    for query in asked:
        scores = (table * np.array(vectors[query], np.float64)).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:count]
        out[query] = [(int(ids[k]), scores[k]) for k in order]
    return out


def _answers(found):
    out = {}
    for row in sorted(found.collect()):
        out.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(out[row["query_id"]])
    return out


def test_a_table_of_one_leaf_is_searched_whole(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 8)).astype(np.float32) * rng.uniform(0.1, 9, size=(60, 1)).astype(np.float32)
    vectors = {k: base[k % 60 if k < 100 else 3] for k in range(160)}  # copies, one vector 62 times
    rows = [(k, v.tolist(), 0, 5) for k, v in vectors.items()]
    odd = [(200, None), (220, [0.0] * 8), (240, [float("nan")] * 8), (260, [1.0, None]), (280, []), (None, [1.0] * 8), (300, [float("inf")])]
    table = spark.createDataFrame(rows + rows[:30] + [(*x, None, 1) for x in odd], SCHEMA).repartition(4)
    got = _answers(vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 7))
    want = _brute_force(vectors, range(0, 160, 20), 7)
    assert got == want


def test_shorter_vectors_count_as_filled_up_with_zeros(spark):
    rows = [(0, [1.0, 1.0], 0, 0), (1, [2.0], 0, 0), (2, [1.0, 3.0, 9.0], 0, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert _answers(vector_search.nearest_vectors(table, table, 5)) == {
        0: [(2, 4.0), (1, 2.0)], 1: [(0, 2.0), (2, 2.0)], 2: [(0, 4.0), (1, 2.0)],
    }
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
    assert vector_search.nearest_vectors(table, table.limit(0)).count() == 0
    assert vector_search.nearest_vectors(table.where("vec_id = 1"), table.where("vec_id = 1")).count() == 0


def test_forest_finds_most_neighbours_and_scores_them_exactly(spark, monkeypatch):
    for name, value in {"LEAF_ROWS": 40, "BLOCK_ROWS": 300, "SAMPLE_ROWS": 1_000}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    vectors = (centres[rng.integers(30, size=4_000)] + rng.normal(size=(4_000, 24)) * 0.5) * rng.uniform(0.5, 1.5, size=(4_000, 1))
    vectors = dict(enumerate(vectors.astype(np.float32)))
    table = spark.createDataFrame([(k, v.tolist(), 0, 0) for k, v in vectors.items()], SCHEMA).repartition(4)
    got = _answers(vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 10))
    want = _brute_force(vectors, range(0, 4_000, 20), 10)
    assert got.keys() == want.keys() and all(len(x) == 10 for x in got.values())
    assert np.mean([len(set(got[k]) & set(want[k])) / 10 for k in want]) >= 0.93
