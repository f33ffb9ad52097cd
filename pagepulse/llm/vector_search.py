"""Nearest vectors by inner product, searched in a forest of random-projection trees.

Each tree splits the vectors by hyperplanes fitted on a bounded sample; every
vector is then placed in one leaf of every tree. A query walks all trees at
once through one priority queue, nearest side first, until the leaves it has
opened hold a set number of vectors. These are compared exactly. The number is
measured: true neighbours of sampled queries tell how far a search must go.

Vectors also get one more coordinate that makes them all equally long, so the
largest inner product is the smallest angle. A query is compared with its own
surroundings in the first tree before all others. Of the rest, only vectors
that are nearer than the last one needed so far are passed on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.llm.corpus import read_corpus, stored

TREES = 4
LEAF_ROWS = 200  # vectors in a leaf, as long as the sample has LEAF_SAMPLE of them
LEAF_SAMPLE = 12
SAMPLE_ROWS = 30_000  # vectors that the hyperplanes are fitted on
BLOCK_ROWS = 4_096  # vectors, and queries, that one task compares at a time
AUDITED = 100  # queries whose true neighbours are found by brute force
ROUNDING = 1e-12  # relative, between two ways to add up one inner product
RECALL = 0.96  # share of the audited neighbours that a search must reach


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column; missing components at the end are zero."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows with finite components that are not all zero; of rows with one id, the least vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector"))


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """(node, vector, ids): each different vector once, with its ``copies`` least ids, the least one as ``node``.

    No search needs more copies. Tasks keep only these before the shuffle, so
    a very frequent vector moves few rows.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("place", place).where(F.col("place") <= copies)
    nodes = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return nodes.select(F.col("ids")[0].alias("node"), "vector", "ids")


class Forest:
    """Projection trees over vectors scaled to at most length 1.

    Inner nodes of all trees share the arrays; a child below zero is the leaf
    of number ``~child``. A branch is a subtree of leaves that are stored and
    compared together.
    """

    def __init__(self, sample: np.ndarray, rows: int, longest: float, trees: int = TREES, seed: int = 7):
        self.width, self.longest = sample.shape[1], longest
        self._random = np.random.default_rng(seed)
        self._points = self._lift(sample)
        self._leaf = max(LEAF_SAMPLE, LEAF_ROWS * len(sample) / rows)
        self._branch = max(self._leaf, BLOCK_ROWS * len(sample) / rows)
        self._planes: list[tuple] = []
        self.branches: list[int] = []  # of each leaf
        self._count = 0
        self.roots = [self._grow(np.arange(len(sample)), None)]
        self.first = self._count  # branches of the first tree, numbered before all others
        self.roots += [self._grow(np.arange(len(sample)), None) for _ in range(trees - 1)]
        none = np.zeros(self.width + 1)
        self.normals = np.array([x[0] for x in self._planes] or [none])
        self.offsets = np.array([x[1] for x in self._planes] or [0.0])
        self.children = [x[2] for x in self._planes]
        self.branches = np.array(self.branches)
        del self._points, self._planes, self._random

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors.astype(np.float64) / self.longest
        rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([scaled, rest])

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, float, np.ndarray] | None:
        """A plane between two random points, moved to the means of their sides and to the median."""
        few = self._points[rows if len(rows) <= 256 else self._random.choice(rows, 256, replace=False)]
        a, b = few[self._random.choice(len(few), 2, replace=False)]
        for _ in range(4):
            side = few @ (a - b) > (a @ a - b @ b) / 2
            if side.all() or not side.any():
                break
            a, b = few[side].mean(axis=0), few[~side].mean(axis=0)
        length = np.linalg.norm(a - b)
        if not length:
            return None
        normal = (a - b) / length
        place = self._points[rows] @ normal
        above = place > (offset := float(np.median(place)))
        return (normal, offset, above) if above.any() else None

    def _grow(self, rows: np.ndarray, branch: int | None) -> int:
        if branch is None and len(rows) <= self._branch:
            branch, self._count = self._count, self._count + 1
        plane = self._split(rows) if len(rows) > self._leaf else None
        if plane is None:
            if branch is None:
                branch, self._count = self._count, self._count + 1
            self.branches.append(branch)
            return ~(len(self.branches) - 1)
        at = len(self._planes)
        self._planes.append(None)
        normal, offset, above = plane
        self._planes[at] = normal, offset, (self._grow(rows[above], branch), self._grow(rows[~above], branch))
        return at

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        points = self._lift(vectors)
        out, children = np.tile(self.roots, (len(points), 1)), np.array(self.children)
        for at in out.T:
            while len(rows := np.flatnonzero(at >= 0)):
                node = at[rows]
                above = np.einsum("ij,ij->i", points[rows], self.normals[node]) > self.offsets[node]
                at[rows] = children[node, np.where(above, 0, 1)]
        return ~out

    def search(self, query: np.ndarray, sizes: np.ndarray, budget: float) -> Iterator[tuple[int, int]]:
        """Leaves by nearness, with the vectors opened up to and including each, until they are ``budget`` or more.

        All trees share the queue. A leaf's distance adds up the squares by
        which the query lies on the other side of the planes above it.
        """
        away = (self.normals[:, :-1] @ (query / np.linalg.norm(query)) - self.offsets).tolist()
        queue, opened = [(0.0, root) for root in self.roots], 0
        while queue and opened < budget:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                margin, (above, below) = away[node], self.children[node]
                near, far = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (distance + margin * margin, far))
                node = near
            opened += sizes[~node]
            yield ~node, opened


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the greatest scores of each row, in no order."""
    if scores.shape[1] <= count:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


def _exact(queries: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Inner products in double precision, always added up in the same order."""
    return (queries[:, None, :].astype(np.float64) * found.astype(np.float64)).sum(axis=2)


def true_neighbours(nodes: DataFrame, queries: np.ndarray, asked: np.ndarray, count: int) -> dict[int, list]:
    """For a few queries, the leaves of their ``count`` nearest nodes but themselves, from all nodes."""
    width = queries.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = matrix(batch.column("vector"), width), batch.column("node").to_numpy()
            scores = queries.astype(np.float64) @ vectors.T.astype(np.float64)
            scores[asked[:, None] == ids] = -np.inf
            best = _best(scores, count)
            row = np.repeat(np.arange(len(queries)), best.shape[1])
            leaves = batch.column("leaves").take(pa.array(best.ravel()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(scores[row, best.ravel()]), leaves], ["query", "score", "leaves"]
            )

    found = nodes.mapInArrow(run, "query long, score double, leaves array<long>").where("score > double('-inf')")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    out: dict[int, list] = {}
    for query, leaves in found.withColumn("place", place).where(F.col("place") <= count).select("query", "leaves").collect():
        out.setdefault(query, []).append(leaves)
    return out


def needed_budget(forest: Forest, sizes: np.ndarray, queries: np.ndarray, truth: dict[int, list], recall: float) -> float:
    """How many vectors searches must open to find the share ``recall`` of the true neighbours."""
    needed = []
    for query, wanted in truth.items():
        opened = dict(forest.search(queries[query], sizes, np.inf))
        needed += [min(opened[leaf] for leaf in leaves) for leaves in wanted]
    return float(np.quantile(needed, recall, method="higher")) if needed else np.inf


def _place(nodes: DataFrame, forest: Forest) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column("vector"), forest.width))
            yield batch.append_column("leaves", pa.array(leaves.tolist(), pa.list_(pa.int64())))

    kind = nodes.schema["vector"].dataType.simpleString()
    return nodes.mapInArrow(run, f"node long, vector {kind}, ids array<long>, leaves array<long>")


def _ask(queries: DataFrame, forest: Forest, sizes: np.ndarray, budget: float) -> DataFrame:
    """(node, vector, branch, leaves, home): what each query has to be compared with, one row per branch.

    ``home`` marks the branch of the first tree that the query itself falls into.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, branches, lists, homes = [], [], [], []
            for row, query in enumerate(matrix(batch.column("vector"), forest.width).astype(np.float64)):
                leaves = np.array([leaf for leaf, _ in forest.search(query, sizes, budget)])
                home = next((x for x in forest.branches[leaves] if x < forest.first), -1)
                leaves = leaves[np.argsort(forest.branches[leaves], kind="stable")]
                of = forest.branches[leaves]
                for part in np.split(leaves, np.flatnonzero(np.diff(of)) + 1):
                    rows.append(row)
                    branches.append(int(forest.branches[part[0]]))
                    lists.append(part)
                    homes.append(bool(branches[-1] == home))
            took = batch.select(["node", "vector"]).take(pa.array(rows, pa.int64()))
            columns = [*took.columns, pa.array(branches, pa.int64()), pa.array(lists, pa.list_(pa.int64())), pa.array(homes, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "vector", "branch", "leaves", "home"])

    kind = queries.schema["vector"].dataType.simpleString()
    schema = f"node long, vector {kind}, branch long, leaves array<long>, home boolean"
    return queries.select("node", "vector").mapInArrow(run, schema)


def _compare(asks: DataFrame, nodes: DataFrame, forest: Forest, count: int) -> DataFrame:
    """(asked, node, ids, score) of the ``count`` nearest nodes of each query in each branch.

    A node whose score is below the query's ``bar`` (NULL: none) is left out.
    A branch, or its queries, with more than ``BLOCK_ROWS`` rows is cut into
    blocks, and each block of one side meets each of the other.
    """
    branches = nodes.sparkSession.createDataFrame(list(enumerate(forest.branches.tolist())), "leaf long, branch long")
    placed = nodes.select("node", "vector", "ids", F.explode("leaves").alias("leaf"))
    placed = placed.join(F.broadcast(branches), "leaf")  # bounded by the sample, as the sizes below
    blocks = lambda name: F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name)
    sizes = stored(placed.groupBy("branch").agg(blocks("blocks")).join(asks.groupBy("branch").agg(blocks("parts")), "branch"))
    sizes = F.broadcast(sizes)
    own = lambda size: F.pmod(F.xxhash64("node"), F.col(size)).cast("int")
    each = lambda size: F.explode(F.sequence(F.lit(0), F.col(size) - 1))
    keys = ["branch", "block", "part"]
    placed = placed.join(sizes, "branch").withColumn("block", own("blocks")).withColumn("part", each("parts"))
    asks = asks.join(sizes, "branch").withColumn("part", own("parts")).withColumn("block", each("blocks"))
    width = forest.width

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf")
        leaf, vectors = rows.column("leaf").to_numpy(), matrix(rows.column("vector"), width)
        wide = vectors.T.astype(np.float64)
        out = []
        for start in range(0, len(asked) if len(rows) else 0, 512):
            some = asked.slice(start, 512)
            queries = matrix(some.column("vector"), width)
            lists = some.column("leaves").combine_chunks()
            wanted, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy())
            order = np.argsort(wanted, kind="stable")
            wanted, row = wanted[order], row[order]
            scores = np.full((len(some), len(rows)), -np.inf)
            for one in np.unique(wanted):
                at = slice(*np.searchsorted(leaf, [one, one + 1]))
                who = row[slice(*np.searchsorted(wanted, [one, one + 1]))]
                scores[who, at] = queries[who].astype(np.float64) @ wide[:, at]
            best = _best(scores, count)
            bar = pc.fill_null(some.column("bar"), np.finfo(np.float64).min / 2).to_numpy()
            bar = bar - ROUNDING * np.abs(bar)
            found = np.take_along_axis(scores, best, axis=1) >= bar[:, None]
            exact = _exact(queries, vectors[best])[found]
            asker = some.column("node").to_numpy()[np.nonzero(found)[0]]
            ids = rows.column("ids").take(pa.array(best[found]))
            node = rows.column("node").take(pa.array(best[found]))
            out.append(pa.table({"asked": asker, "node": node, "ids": ids, "score": exact}))
        kind = {"asked": pa.int64(), "node": pa.int64(), "ids": pa.list_(pa.int64()), "score": pa.float64()}
        return pa.concat_tables(x.cast(pa.schema(kind)) for x in out) if out else pa.schema(kind).empty_table()

    pairs = asks.drop("blocks", "parts").groupBy(keys).cogroup(placed.drop("blocks", "parts").groupBy(keys))
    return pairs.applyInArrow(run, "asked long, node long, ids array<long>, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the nearest vectors found, greatest inner product first.

    Both tables hold vec_id and embedding. A query never finds its own id; of
    equal scores the smaller vec_id comes first. Rows without id, and vectors
    that are NULL, empty, all zero or hold a NULL or non-finite component,
    take no part. Of repeated ids the least vector counts. Where lengths
    differ, missing components count as zero. Other columns are not used.
    ``recall`` is measured on up to ``AUDITED`` queries; a table of one leaf
    is searched whole.
    """
    spark, copies = vectors.sparkSession, neighbours + 1
    nodes = stored(distinct_vectors(valid_vectors(vectors), copies))
    rows = stored(valid_vectors(queries.select("vec_id", F.col("embedding").cast(nodes.schema["vector"].dataType))))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest, width = nodes.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("vector"))).first()
    width = max(width or 0, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(count)) < SAMPLE_ROWS)
    sample = matrix(drawn.select("vector").toArrow().column("vector"), width)
    forest = Forest(sample, count, longest)
    nodes = stored(_place(nodes, forest))
    sizes = np.zeros(len(forest.branches))
    for leaf, size in nodes.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[leaf] = size
    asked = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("node")))
    audited = asked.orderBy(F.xxhash64("node", F.lit(1))).limit(AUDITED)
    audited = audited.join(nodes.select("vector", F.col("node").alias("own")), "vector", "left").toArrow()
    audited_vectors = matrix(audited.column("vector"), width)
    truth = true_neighbours(nodes, audited_vectors, audited.column("own").to_numpy(), neighbours)
    budget = needed_budget(forest, sizes, audited_vectors, truth, recall)
    asks = stored(_ask(asked, forest, sizes, budget))
    near = stored(_compare(asks.where("home").withColumn("bar", F.lit(None).cast("double")), nodes, forest, copies))
    scores = F.sort_array(F.collect_list("score"), asc=False)
    bars = near.groupBy(F.col("asked").alias("node")).agg(F.get(scores, F.lit(copies - 1)).alias("bar"))
    rest = _compare(asks.where("NOT home").join(bars, "node", "left"), nodes, forest, copies)
    found = near.unionByName(rest).dropDuplicates(["asked", "node"])
    place = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "node"))
    found = found.withColumn("place", place).where(F.col("place") <= copies)
    hits = found.select("asked", F.explode("ids").alias("vec_id"), (-F.col("score")).alias("distance"))
    lists = hits.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("distance", "vec_id"))).alias("hits"))
    lists = lists.join(asked, F.col("asked") == F.col("node")).select("vector", "hits")
    others = F.slice(F.filter("hits", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    answers = rows.withColumnRenamed("vec_id", "query_id").join(lists, "vector").select("query_id", F.posexplode(others))
    return answers.select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.distance")).alias("score"))


def nearest_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth id, over all vectors."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
