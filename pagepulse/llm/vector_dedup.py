"""Links between near-equal vectors with equal labels, found with proximity graphs.

Vectors are dealt to overlapping cells around well separated centres until a
cell fits one task. Each cell gets a flat graph whose neighbour lists are
pruned robustly: a neighbour is left out if another one is clearly closer to
it. A vector in several cells has a list in each, which joins their graphs. A
search starts at the vector itself, keeps the best nodes, goes on from every
node within the range, and follows the nearest ones into their other cells;
what it finds is verified in double precision. Recall is audited against
brute force. Cells overlap more if it is too low, and in the end all vectors
of a label are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.corpus import read_corpus, stored
from pagepulse.llm.graph import components

CELL_ROWS = 2_500  # vectors that one task compares
DEALT_ROWS = 20_000  # vectors of one cell that one task deals to smaller cells
CENTRES = 64  # sampled for each cell that is split
SEPARATION = 0.8  # greatest cosine between two centres, so that one dense group has one centre
BORDER = 0.1  # a vector also goes to a further cell if its cosine to that centre is less than its best one by at most this
NEIGHBOURS, BEAM, DETOUR = 24, 64, 1.2
PAIRS = 1 << 12  # pairs of vectors multiplied at a time: they fit a core's cache
FOLLOWED = 1 << 15  # multiplications of a matrix product that take as long as following one neighbour list
CROSSING = 1  # nearest nodes of a search whose lists in other cells it follows, besides all within the range
NODES = "node long, copies long, vector array<float>, label int, cell string, parent_size long"
GRAPH = "cell string, node long, copies long, vector array<float>, cells array<string>, home boolean, near array<long>"
# What a search found in one cell, or, with a cell, where it goes on: from which entry, and how near its nearest nodes are.
FOUND = "node long, links long, linked long, cell string, entry long, cosine float, bar float"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    matrix = pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that can be linked: a label, finite components, not all of them zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<float>").alias("vector"))


def _separate(sample: np.ndarray) -> np.ndarray:
    """Centres no two of which are closer than ``SEPARATION``."""
    centres = sample[:1]
    for vector in sample[1:]:
        if (centres @ vector).max() < SEPARATION:
            centres = np.vstack([centres, vector])
    return centres


def _deal(nodes: DataFrame, overlap: int) -> DataFrame:
    """Deal the nodes to cells of at most ``CELL_ROWS``, those near a border to up to ``overlap`` cells at every split.

    A group too dense for two centres stays one cell, marked by a final "!".
    So does a large cell with over half the rows of the one it came from:
    splitting it on would copy rows without saving comparisons.
    """
    columns = ["node", "copies", "vector", "label"]

    def split(_: tuple, rows: pa.Table, sampled: pa.Table) -> pa.Table:
        if not len(rows) or not len(sampled):
            return rows.select([*columns, "cell", "size"]).rename_columns([*columns, "cell", "parent_size"])
        centres = _separate(_matrix(pa.array(sampled.column("sample").to_pylist()[0])))
        if len(centres) == 1:
            cells = [x + "!" for x in rows.column("cell").to_pylist()]
            return rows.select(columns).append_column("cell", pa.array(cells)).append_column("parent_size", rows.column("size"))
        cosine = _matrix(rows.column("vector")) @ centres.T
        order = np.argsort(-cosine, axis=1, kind="stable")[:, :overlap]
        near = np.take_along_axis(cosine, order, axis=1)
        row, rank = np.nonzero(near >= near[:, :1] - BORDER)
        names = rows.column("cell").to_pylist()
        dealt = rows.select([*columns, "size"]).take(pa.array(row))
        cells = pa.array([f"{names[r]}.{c}" for r, c in zip(row, order[row, rank])], pa.string())
        return dealt.select(columns).append_column("cell", cells).append_column("parent_size", dealt.column("size"))

    done, rest = [], nodes.select(*columns, F.col("label").cast("string").alias("cell"), F.lit(None).cast("long").alias("parent_size"))
    while True:
        sizes = rest.groupBy("cell").agg(F.count("*").alias("size"))
        stuck = (F.col("size") > CELL_ROWS) & (F.col("size") * 2 > F.col("parent_size")) & ~F.col("cell").endswith("!")
        named = F.when(stuck, F.concat("cell", F.lit("!"))).otherwise(F.col("cell"))
        sized = stored(rest.join(sizes, "cell").withColumn("cell", named))
        small = (F.col("size") <= CELL_ROWS) | F.col("cell").endswith("!")
        done.append(sized.where(small).select(*columns, "cell"))
        large = sized.where(~small)
        if not large.limit(1).count():
            break
        parts = F.ceil(F.col("size") / DEALT_ROWS).cast("int")
        picked = F.pmod(F.xxhash64("node", F.lit(7)), F.col("size")) < CENTRES
        samples = large.where(picked).groupBy("cell").agg(F.collect_list("vector").alias("sample"), F.max(parts).alias("parts"))
        samples = samples.select("cell", "sample", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        parted = large.withColumn("part", F.pmod("node", parts).cast("int"))
        rest = parted.groupBy("cell", "part").cogroup(samples.groupBy("cell", "part")).applyInArrow(split, NODES)
    cells = done[0]
    for more in done[1:]:
        cells = cells.union(more)
    return stored(cells)


def _prune(vectors: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Adjacency (nodes x nodes) with up to ``NEIGHBOURS`` of the nodes seen from each node, spread over directions."""
    count = len(vectors)
    width = min(4 * NEIGHBOURS, count)
    near = np.argpartition(-seen, width - 1, axis=1)[:, :width]
    cosine = np.take_along_axis(seen, near, axis=1)
    every, alive = np.arange(count), cosine > -2
    candidates = vectors[near]
    adjacency = np.zeros((count, count), bool)
    for _ in range(NEIGHBOURS):
        best = np.argmax(np.where(alive, cosine, -3), axis=1)
        chosen = near[every, best]
        taken = alive[every, best]
        adjacency[every[taken], chosen[taken]] = True
        between = np.matmul(candidates, vectors[chosen][:, :, None])[:, :, 0]
        # Squared distances are 2 - 2 cosine.
        alive &= (1 - between) * DETOUR**2 > 1 - cosine
        alive[every, best] = False
    return adjacency | adjacency.T


def _reached(front: np.ndarray, adjacency: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    """Which nodes are neighbours of the nodes that each query goes on from."""
    query, node = np.nonzero(front)
    if len(query) * FOLLOWED > front.size * len(lists):
        return front.astype(np.float32) @ adjacency.astype(np.float32) > 0
    reached = np.zeros(front.shape, bool)
    for at in range(0, len(query), PAIRS):
        near = [lists[x] for x in node[at : at + PAIRS]]
        reached[np.repeat(query[at : at + PAIRS], [len(x) for x in near]), np.concatenate(near)] = True
    return reached


def _search(vectors: np.ndarray, adjacency: np.ndarray, reach: float, queries: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Cosines of each query to the nodes that its search saw (-2: not seen), all searches in step.

    Searches start at the medoid and at the node in ``starts``, if that is not negative.
    """
    count = len(vectors)
    seen = np.full((len(queries), count), -2, np.float32)
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    seen[:, medoid] = queries @ vectors[medoid]
    given = np.flatnonzero(starts >= 0)
    seen[given, starts[given]] = np.einsum("ij,ij->i", queries[given], vectors[starts[given]])
    lists, expanded = [np.flatnonzero(x) for x in adjacency], np.zeros(seen.shape, bool)
    while True:
        bar = np.partition(seen, count - BEAM, axis=1)[:, count - BEAM, None] if count > BEAM else -2
        front = ~expanded & (seen > -2) & ((seen >= bar) | (seen >= reach))
        if not front.any():
            return seen
        expanded |= front
        query, node = np.nonzero(_reached(front, adjacency, lists) & (seen == -2))
        for at in range(0, len(query), PAIRS):
            part = slice(at, at + PAIRS)
            seen[query[part], node[part]] = np.einsum("ij,ij->i", queries[query[part]], vectors[node[part]])


def neighbour_lists(vectors: np.ndarray) -> np.ndarray:
    """Adjacency (nodes x nodes) of the graph of a cell's unit vectors."""
    count = len(vectors)
    rng = np.random.default_rng(count)
    adjacency = np.zeros((count, count), bool)
    adjacency[np.arange(count)[:, None], rng.integers(0, count, (count, NEIGHBOURS))] = True
    for _ in range(2):
        seen = _search(vectors, adjacency | adjacency.T, 2.0, vectors, np.arange(count))
        np.fill_diagonal(seen, -2)
        adjacency = _prune(vectors, seen)
    return adjacency


def _graphs(cells: DataFrame) -> DataFrame:
    """The nodes of each cell with their neighbour lists in it, all cells they are in, and whether this one counts them.

    A dense cell too large for one task becomes several, its blocks. They
    have no lists, as their nodes are compared directly, and each node is
    listed in all of them.
    """
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("blocks"))
    dense = F.col("cell").endswith("!")
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.concat("cell", k.cast("string")))
    own = F.concat("cell", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("string"))
    placed = cells.join(sizes, "cell").select(
        "node", "copies", "vector", F.when(dense, own).otherwise(F.col("cell")).alias("place"),
        F.when(dense, every).otherwise(F.array("cell")).alias("every"),
    )
    listed = placed.groupBy("node").agg(F.flatten(F.collect_set("every")).alias("cells"), F.min("place").alias("first"))
    rows = placed.join(listed, "node").withColumn("home", F.col("place") == F.col("first")).withColumnRenamed("place", "cell")

    def build(key: tuple, table: pa.Table) -> pa.Table:
        nodes, near = table.column("node").to_numpy(), [[]] * len(table)
        if "!" not in key[0].as_py():
            near = [nodes[x] for x in neighbour_lists(_matrix(table.column("vector")).astype(np.float32))]
        return table.append_column("near", pa.array(near, pa.list_(pa.int64())))

    return rows.select("cell", "node", "copies", "vector", "cells", "home").groupBy("cell").applyInArrow(build, GRAPH)


def _positions(nodes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted node is in ``nodes``, or -1."""
    order = np.argsort(nodes)
    at = order[np.minimum(np.searchsorted(nodes, wanted, sorter=order), len(nodes) - 1)]
    return np.where(nodes[at] == wanted, at, -1)


def _close(queries: np.ndarray, vectors: np.ndarray, seen: np.ndarray, least: float) -> np.ndarray:
    """Pairs seen whose cosine in double precision is at least ``least``."""
    query, node = np.nonzero(seen >= least - 1e-4)
    sure = np.zeros(seen.shape, bool)
    for at in range(0, len(query), PAIRS):
        a, b = query[at : at + PAIRS], node[at : at + PAIRS]
        sure[a, b] = np.einsum("ij,ij->i", queries[a], vectors[b]) >= least
    return sure


def _least_linked(ids: np.ndarray, nodes: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For queries and nodes the least id that links lead to."""
    none = np.iinfo(np.int64).max
    of_query, of_node = ids, nodes
    while True:
        query = np.minimum(of_query, np.where(linked, of_node, none).min(axis=1))
        node = np.minimum(of_node, np.where(linked, query[:, None], none).min(axis=0))
        if (query == of_query).all() and (node == of_node).all():
            return query, node
        of_query, of_node = query, node


def _search_cells(asked: DataFrame, graphs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Search the cells that ``asked`` (node, cell, entry, bar) names for each node."""

    def run(key: tuple, asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(asked) or not len(rows):
            return pa.table({name: [] for name in names}).cast(types)
        cell, exact, wanted = key[0].as_py(), _matrix(rows.column("vector")), _matrix(asked.column("vector"))
        ids, found = asked.column("node").to_numpy(), rows.column("node").to_numpy()
        vectors, queries = exact.astype(np.float32), wanted.astype(np.float32)
        if "!" in cell:
            seen = queries @ vectors.T
        else:
            near = rows.column("near").combine_chunks()
            adjacency = np.zeros((len(found), len(found)), bool)
            adjacency[np.repeat(np.arange(len(found)), near.value_lengths().to_numpy()), _positions(found, near.flatten().to_numpy())] = True
            seen = _search(vectors, adjacency, least - 0.05, queries, _positions(found, asked.column("entry").to_numpy()))
        itself = ids[:, None] == found
        seen[itself] = -2
        linked = _close(wanted, exact, seen, least)
        home, copies = rows.column("home").to_numpy(), rows.column("copies").to_numpy()
        links = (linked & home).astype(np.float64) @ copies
        of_query, of_node = _least_linked(ids, found, linked | itself)
        hung = np.flatnonzero(of_node < found)
        parts = [(ids, links.astype(np.int64), of_query), (found[hung], np.zeros(len(hung), np.int64), of_node[hung])]
        tables = [pa.table({"node": a, "links": b, "linked": c}) for a, b, c in parts]

        bar = asked.column("bar").to_numpy()
        if len(found) > CROSSING:
            bar = np.maximum(bar, np.partition(seen, -CROSSING, axis=1)[:, -CROSSING])
        followed = np.where(seen >= np.minimum(bar, least - 0.05)[:, None], seen, -2)
        members: dict[str, list[int]] = {}
        for row, cells in enumerate(rows.column("cells").to_pylist()):
            for other in cells:
                if other != cell:
                    members.setdefault(other, []).append(row)
        onward = []
        for at in members.values():
            best = np.array(at)[followed[:, at].argmax(axis=1)]
            cosine = followed[np.arange(len(ids)), best]
            go = np.flatnonzero(cosine > -2)
            onward.append((ids[go], found[best[go]], cosine[go], bar[go]))
        if onward:
            others = np.repeat(np.arange(len(onward)), [len(x[0]) for x in onward])
            node, entry, cosine, bar = map(np.concatenate, zip(*onward))
            cells = pa.array(list(members)).take(pa.array(others))
            tables.append(pa.table({"node": node, "cell": cells, "entry": entry, "cosine": cosine, "bar": bar}))
        return pa.concat_tables([pa.table({n: t.column(n) if n in t.column_names else pa.nulls(len(t)) for n in names}).cast(types) for t in tables])

    types = pa.schema([
        ("node", pa.int64()), ("links", pa.int64()), ("linked", pa.int64()), ("cell", pa.string()),
        ("entry", pa.int64()), ("cosine", pa.float32()), ("bar", pa.float32()),
    ])
    names = types.names
    parts = asked.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts"))
    queries = asked.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node", F.lit(5)), "parts").cast("int"))
    queries = queries.join(nodes.select("node", "vector"), "node").select("cell", "part", "node", "vector", "entry", "bar")
    places = graphs.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return queries.groupBy("cell", "part").cogroup(places.groupBy("cell", "part")).applyInArrow(run, FOUND)


def _compare(cells: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """(node, links, linked): how many vectors each node is linked to, and one of them that leads to its component.

    Rows of a node add up: each node found is counted in one of its cells
    only. A search enters a cell once, and ends when the nodes it follows lead
    to no further cell.
    """
    graphs = stored(_graphs(cells))
    asked = graphs.where("home").select("node", F.explode("cells").alias("cell"), F.col("node").alias("entry"), F.lit(-2).cast("float").alias("bar"))
    asked, entered = stored(asked), None
    found = graphs.limit(0).select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("linked"))
    while asked.limit(1).count():
        entered = asked.select("node", "cell") if entered is None else entered.union(asked.select("node", "cell"))
        step = stored(_search_cells(asked, graphs, nodes, least))
        links = step.where("cell IS NULL").select("node", "links", "linked")
        found = found.union(links)
        onward = step.where("cell IS NOT NULL")
        # One bar for a search over all cells that it has seen: only nodes above it lead on.
        bars = onward.groupBy("node").agg(F.max("bar").alias("bar"))
        near = F.col("cosine") >= F.least("bar", F.lit(least - 0.05))
        onward = onward.drop("bar").join(bars, "node").where(near)
        onward = onward.groupBy("node", "cell").agg(F.max_by("entry", "cosine").alias("entry"), F.max("bar").alias("bar"))
        asked = stored(onward.join(entered, ["node", "cell"], "left_anti"))
    return found


def audit_recall(nodes: DataFrame, found: DataFrame, least: float, sample: int = 1_000) -> float:
    """Mean share of its links that were found for a node, over those of about ``sample`` nodes that have any.

    These are compared with all nodes. Each counts the same, so that a group
    with many links does not hide what others lack.
    """
    total = max(nodes.count(), 1)
    chosen = nodes.where(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(total)) < sample).collect()
    if not chosen:
        return 1.0
    queries, labels = _matrix(pa.array([x["vector"] for x in chosen])), np.array([x["label"] for x in chosen])
    ids = np.array([x["node"] for x in chosen])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch.column("vector")) @ queries.T >= least
                near &= batch.column("label").to_numpy()[:, None] == labels
                near &= batch.column("node").to_numpy()[:, None] != ids
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(batch.column("copies").to_numpy() @ near)], ["node", "true"])

    true = nodes.select("node", "copies", "vector", "label").mapInArrow(run, "node long, true long")
    linked = true.groupBy("node").agg(F.sum("true").alias("true")).where(F.col("true") > 0)
    share = F.least(F.coalesce("links", F.lit(0)), "true") / F.col("true")
    recall = linked.join(found, "node", "left").agg(F.avg(share)).first()[0]
    return 1.0 if recall is None else recall


def near_vector_groups(vectors: DataFrame, least: float = 0.93, least_recall: float = 0.97) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Vectors are linked if their labels are equal and their cosine is at least
    ``least``. NULL and zero vectors, and those with NULL or non-finite
    components or no label, are linked with nothing. Where lengths differ,
    missing components count as zero. A group keeps its least vec_id.
    """
    valid = stored(valid_vectors(vectors))
    shortest, longest = valid.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        rest = F.array_repeat(F.lit(0.0).cast("float"), F.lit(longest) - F.size("vector"))
        valid = stored(valid.withColumn("vector", F.concat("vector", rest)))
    # Equal vectors are one node; each of them is linked to the others.
    same = valid.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(same.select("node", "copies", "vector", "label"))
    for overlap in (2, 4, 8, None):
        # Without an overlap, each label is one dense cell, so every pair is compared.
        whole = nodes.withColumn("cell", F.concat(F.col("label").cast("string"), F.lit("!")))
        found = _compare(_deal(nodes, overlap) if overlap else whole, nodes, least)
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        if overlap is None or audit_recall(nodes, links, least) >= least_recall:
            break
    groups = components(found.where("node != linked").select("node", "linked"))
    known = nodes.join(links, "node").join(groups, "node", "left")
    # Rows are sorted for the join: a hash tells most apart, so that few are compared by their components.
    key = F.xxhash64("label", "vector")
    of = valid.withColumn("key", key).join(known.withColumn("key", key), ["key", "label", "vector"]).select(
        F.col("vec_id").alias("_of"), (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    every = vectors.select(F.col("vec_id").cast("long"))
    linked = every.join(of, F.col("vec_id") == F.col("_of"), "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Link counts and groups of all rows of the embeddings table."""
    return near_vector_groups(read_corpus(spark, folder, "embeddings"))
