"""Vector links against brute force, with invalid and repeated vectors."""

import numpy as np
import pyarrow as pa

from pagepulse.llm import vector_dedup
from pagepulse.llm.graph import components


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 150)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(200, 16))
    vectors = np.vstack([base, base[:60] + rng.normal(size=(60, 16)) * 0.1, base[:20]]).astype(np.float32)
    rows = [(k, v.tolist(), k % 20 % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    label = np.array([x[2] for x in rows])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    want = {k: int(n) - 1 for k, n in enumerate(links.sum(axis=1))} | {k: 0 for k, _, _ in odd}
    got = vector_dedup.near_vector_groups(table).collect()
    assert len(got) == len(want)
    assert sum(min(x["n_links"], want[x["vec_id"]]) for x in got) >= 0.97 * sum(want.values())
    assert all(x["n_links"] <= want[x["vec_id"]] and x["kept"] == (x["vec_id"] == x["component_id"]) for x in got)


def _brute_force(vectors, least=0.93):
    """Links of each vector, all of one label."""
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    return (unit @ unit.T >= least).sum(axis=1) - 1


def _one_label(spark, vectors):
    return spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")


def test_dense_groups_larger_than_a_cell_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 50)
    rng = np.random.default_rng(2)
    centres = np.repeat(np.eye(16)[:2], [90, 70], axis=0)
    vectors = np.vstack([centres + rng.normal(size=(160, 16)) * 0.02, rng.normal(size=(3, 16))]).astype(np.float32)
    got = {x["vec_id"]: x["n_links"] for x in vector_dedup.near_vector_groups(_one_label(spark, vectors)).collect()}
    assert got == dict(enumerate(_brute_force(vectors)))


def test_pairs_are_found_across_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 150)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 32))
    hot = rng.normal(size=32) + rng.normal(size=(100, 32)) * 0.05
    vectors = np.vstack([base, base + rng.normal(size=base.shape) * 0.3, hot]).astype(np.float32)
    want = _brute_force(vectors)
    got = {x["vec_id"]: x["n_links"] for x in vector_dedup.near_vector_groups(_one_label(spark, vectors)).collect()}
    share = [min(got[k], n) / n for k, n in enumerate(want[:1200]) if n]
    assert len(share) > 500 and np.mean(share) >= 0.97
    assert all(got[k] <= n for k, n in enumerate(want))


def test_recall_counts_every_vector_the_same(spark):
    pair, hot = [[1.0, 0.0, 0.0], [1.0, 0.01, 0.0]], [[0.0, 1.0, k / 1000] for k in range(18)]
    nodes = [(k, 1, x, 0) for k, x in enumerate(pair + hot)]
    found = [(k, 0 if k < 2 else 17) for k in range(20)]  # the pair's links are missing
    recall = vector_dedup.audit_recall(
        spark.createDataFrame(nodes, "node long, copies long, vector array<float>, label int"),
        spark.createDataFrame(found, "node long, links long"), 0.93,
    )
    assert recall == 0.9


def test_vectors_of_different_lengths_and_an_empty_table(spark):
    rows = [(1, [1.0, 0.0, 0.0], 1), (2, [2.0], 1), (3, [1.0, 0.1], 1), (4, [0.0, 0.0, 1.0], 1), (5, [1.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {x["vec_id"]: (x["n_links"], x["component_id"]) for x in vector_dedup.near_vector_groups(table).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5)}
    assert vector_dedup.near_vector_groups(table.limit(0)).count() == 0


def test_a_chain_is_one_component(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {x["node"]: x["component"] for x in components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_vectors_that_differ_in_the_sign_of_a_zero_are_equal(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, -0.0], 1), (3, [-0.0, 1.0], 1), (3, [0.0, 1.0], 1), (4, None, 1)]
    found = vector_dedup.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    # An id that comes twice gets the rows of both.
    assert sorted(tuple(x) for x in found.collect()) == [(1, 1, 1, True), (2, 1, 1, False), *[(3, 1, 3, True)] * 4, (4, 0, 4, True)]
    # Vectors are joined by a hash first: sorted by their components, they take many times as long to compare.
    assert "Join [key#" in found._jdf.queryExecution().executedPlan().toString()


def test_vectors_are_read_from_slices_and_chunks():
    vectors = pa.array([[1.0, 0.0], [3.0, 4.0], [0.0, 2.0]], pa.list_(pa.float32()))
    for column in (vectors[1:], pa.chunked_array([vectors[1:2], vectors[2:]])):
        assert vector_dedup._matrix(column).tolist() == [[0.6, 0.8], [0.0, 1.0]]


def test_neighbours_are_the_same_for_few_and_many_nodes_to_go_on_from(monkeypatch):
    rng = np.random.default_rng(4)
    adjacency = rng.random((50, 50)) < 0.1
    lists = [np.flatnonzero(x) for x in adjacency]
    for share in (0, 0.02, 0.9):
        front = rng.random((30, 50)) < share
        want = [adjacency[x].any(axis=0).tolist() for x in front]
        for followed in (0, 1 << 40):
            monkeypatch.setattr(vector_dedup, "FOLLOWED", followed)
            assert vector_dedup._reached(front, adjacency, lists).tolist() == want
