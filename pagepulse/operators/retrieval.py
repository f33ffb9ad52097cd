"""Batch vector retrieval: the k nearest index chunks for every searchable question.

Exact search is a blocked all-pairs scan that never materialises pairs as
rows. Questions are hashed into Q blocks and chunks into C blocks; each
question row is sent to the C chunk blocks and each chunk row to the Q
question blocks, so block (q, c) meets in one cogroup. There numpy scores
the block as a matrix product in sub-batches and keeps only each question's
k best (distance, chunk_id); a final window keeps the global k best. Block
sizes are set from the row counts so every group fits a task's memory and
shuffle volume grows as rows x blocks, not rows x rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.session import shared_dir

HITS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("chunk_id", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]
)

L2 = "l2"
COSINE = "cosine"

# Chunks that one task compares at a time: vectors of so many bytes in double precision, and so many rows.
BLOCK_BYTES = 64 << 20
MOST_BLOCK_ROWS = 65_536
LEAST_BLOCK_ROWS = 4_096
MOST_SCORES = 1 << 20


def run_rows(vectors: DataFrame, run_id: str) -> DataFrame:
    """All stored rows of one run, copies included."""
    return vectors.where(F.col("run_id") == run_id)


def run_index(vectors: DataFrame, run_id: str) -> DataFrame:
    """One row per distinct chunk of a run (copies within a run are equal)."""
    return run_rows(vectors, run_id).dropDuplicates(["chunk_id"])


def run_signature(index: DataFrame) -> DataFrame:
    """The run's embedder and its vector lengths: one row per embedder (a run has one).

    Copies do not change it, so it can be taken from the run's raw rows; only
    sizes reach the aggregation, never the vectors.
    """
    return index.select("embedder", F.size("embedding").alias("_dims")).groupBy("embedder").agg(
        F.collect_set("_dims").alias("dims")
    )


def classify_questions(questions: DataFrame, index: DataFrame) -> DataFrame:
    """Questions with ``reason``: NULL when searchable, else ``not_embedded`` or
    ``embedder_mismatch``.

    The run signature has one row per embedder of the run, so broadcasting it
    is bounded by the number of models, not by the data.
    """
    sig = run_signature(index).withColumnRenamed("embedder", "_run_embedder")
    joined = questions.join(F.broadcast(sig), questions["embedder"] == sig["_run_embedder"], "left")
    reason = (
        F.when(F.col("embedding").isNull(), F.lit("not_embedded"))
        .when(
            F.col("_run_embedder").isNull() | ~F.array_contains("dims", F.size("embedding")),
            F.lit("embedder_mismatch"),
        )
    )
    return joined.select(*questions.columns, reason.alias("reason"))


def searchable_questions(questions: DataFrame, index: DataFrame) -> DataFrame:
    """Questions that can be searched against the run."""
    return classify_questions(questions, index).where(F.col("reason").isNull()).drop("reason")


def question_rejects(questions: DataFrame, index: DataFrame) -> DataFrame:
    """Questions that cannot be searched against the run, with the reason."""
    return classify_questions(questions, index).where(F.col("reason").isNotNull()).select("query_id", "reason")


def page_titles(run: DataFrame) -> DataFrame:
    """(full_page_url, title) of an index run: each distinct pair whose title can be asked, with a ``query_id`` per title."""
    titles = run.select("full_page_url", "title").where(F.col("title").rlike(r"[\p{L}\p{N}]")).distinct()
    return titles.withColumn("query_id", F.xxhash64("title"))


def title_ranks(titles: DataFrame, questions: DataFrame, run: DataFrame, k: int = 10) -> DataFrame:
    """Where each page's title, asked as a question, finds the page among the ``k`` nearest passages of a run.

    ``questions`` holds one embedded question per ``query_id`` of ``titles``,
    so a title that many pages share is searched once.
    """
    hits = nearest_chunks(questions, run, k=k, decimals=6).join(run.select("chunk_id", "full_page_url"), "chunk_id")
    found = F.sort_array(F.collect_list(F.struct("rank", "full_page_url", "distance"))).alias("found")
    own = F.filter("found", lambda x: x["full_page_url"] == F.col("full_page_url"))
    return titles.join(hits.groupBy("query_id").agg(found), "query_id", "left").select(
        "full_page_url",
        "title",
        F.get(own, F.lit(0))["rank"].alias("rank"),
        F.get("found", F.lit(0))["full_page_url"].alias("nearest_url"),
        F.get("found", F.lit(0))["distance"].alias("nearest_distance"),
    )


def share_found(ranks: DataFrame) -> DataFrame:
    """One row for ``title_ranks``: pages asked for, the shares found first and at all, and the mean reciprocal rank."""
    return ranks.agg(
        F.count("*").alias("pages"),
        F.avg(F.coalesce(F.col("rank") == 1, F.lit(False)).cast("int")).alias("found_first"),
        F.avg(F.col("rank").isNotNull().cast("int")).alias("found"),
        F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mean_reciprocal_rank"),
    )


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def _exact(q: np.ndarray, c: np.ndarray, metric: str) -> np.ndarray:
    """Distances of one question to candidate chunks, elementwise in double precision."""
    if metric == L2:
        diff = c - q
        return np.einsum("ij,ij->i", diff, diff)
    dots = np.einsum("ij,j->i", c, q)
    norms = np.sqrt(np.einsum("ij,ij->i", c, c)) * math.sqrt(float(np.dot(q, q)))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(norms > 0, 1.0 - dots / norms, np.nan)


def block_top_k(qids, qmat, cids, cmat, k: int, metric: str, sub_batch: int | None = None, decimals: int | None = None):
    """For each question, its k best (distance, chunk_id) among the block's chunks.

    ``sub_batch`` questions are compared at a time; by default at most 256, and
    fewer with many chunks, so that there are at most ``MOST_SCORES`` distances.
    With ``decimals``, distances are rounded before they are ranked.
    """
    out_q, out_c, out_d = [], [], []
    if len(qids) == 0 or len(cids) == 0:
        return out_q, out_c, out_d
    sub_batch = sub_batch or min(256, max(1, MOST_SCORES // len(cids)))
    cids = np.asarray(cids, dtype=object)
    c_sq = np.einsum("ij,ij->i", cmat, cmat)
    c_norm = np.sqrt(c_sq)
    for lo in range(0, len(qids), sub_batch):
        qb = qmat[lo:lo + sub_batch]
        dots = qb @ cmat.T
        if metric == L2:
            q_sq = np.einsum("ij,ij->i", qb, qb)
            approx = q_sq[:, None] + c_sq[None, :] - 2.0 * dots
            # the expansion's rounding error grows with the norms, not with the distance
            scale = 1.0 + q_sq + c_sq.max()
        else:
            denom = np.sqrt(np.einsum("ij,ij->i", qb, qb))[:, None] * c_norm[None, :]
            with np.errstate(divide="ignore", invalid="ignore"):
                approx = np.where(denom > 0, 1.0 - dots / denom, np.inf)
            scale = np.full(qb.shape[0], 2.0)
        kk = min(k, approx.shape[1])
        kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
        for row in range(qb.shape[0]):
            if not np.isfinite(kth[row]):
                cand = np.flatnonzero(np.isfinite(approx[row]))
            else:
                tol = 1e-9 * (scale[row] + abs(kth[row])) + (0 if decimals is None else 10.0**-decimals)
                cand = np.flatnonzero(approx[row] <= kth[row] + tol)
            if cand.size == 0:
                continue
            exact = _exact(qb[row], cmat[cand], metric)
            if decimals is not None:
                exact = np.round(exact, decimals)
            keep = ~np.isnan(exact)
            cand, exact = cand[keep], exact[keep]
            order = np.lexsort((cids[cand], exact))[:k]
            qid = qids[lo + row]
            for j in order:
                out_q.append(qid)
                out_c.append(cids[cand[j]])
                out_d.append(float(exact[j]))
    return out_q, out_c, out_d


def _scorer(k: int, metric: str, decimals: int | None = None):
    def score(questions: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        q, c, d = block_top_k(
            questions["query_id"].to_numpy(),
            _matrix(questions["embedding"]),
            chunks["chunk_id"].to_numpy(),
            _matrix(chunks["embedding"]),
            k,
            metric,
            decimals=decimals,
        )
        return pd.DataFrame(
            {
                "query_id": pd.Series(q, dtype="int64"),
                "chunk_id": pd.Series(c, dtype="object"),
                "distance": pd.Series(d, dtype="float64"),
            }
        )

    return score


def nearest_chunks(
    questions: DataFrame,
    index: DataFrame,
    k: int = 2,
    metric: str = L2,
    question_block: int = 4096,
    chunk_block: int | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Exact k nearest chunks per question: (query_id, rank, chunk_id, distance).

    A block holds ``chunk_block`` chunks; by default as many as ``BLOCK_BYTES``
    of vectors allow, and fewer where that leaves cores idle. With
    ``decimals``, distances are rounded before they are ranked.

    ``questions`` has (query_id, embedding) and ``index`` (chunk_id, embedding),
    with equal vector lengths. Ties are broken by chunk_id; chunks without a
    defined distance (zero vectors under cosine) are never returned.
    """
    # Rows without a vector have no distance to anything.
    questions = questions.where(F.col("embedding").isNotNull())
    index = index.where(F.col("embedding").isNotNull())
    # Both sides' block numbers are ints: equal longs and ints hash to different partitions.
    q = questions.select("query_id", "embedding")
    c = index.select("chunk_id", "embedding")
    # Block sizing needs only row counts; counting the id columns keeps vectors out of those jobs.
    n_blocks_q = max(1, math.ceil(questions.select("query_id").count() / question_block))
    nc, dims = index.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if chunk_block is None:
        spread = math.ceil(nc / index.sparkSession.sparkContext.defaultParallelism)
        chunk_block = min(MOST_BLOCK_ROWS, max(1, BLOCK_BYTES // (8 * max(dims or 0, 1))), max(spread, LEAST_BLOCK_ROWS))
    n_blocks_c = max(1, math.ceil(nc / chunk_block))
    q = q.select(
        F.pmod(F.xxhash64("query_id"), F.lit(n_blocks_q)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks_c - 1))).alias("cb"),
        "query_id",
        "embedding",
    )
    c = c.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks_q - 1))).alias("qb"),
        F.pmod(F.xxhash64("chunk_id"), F.lit(n_blocks_c)).cast("int").alias("cb"),
        "chunk_id",
        "embedding",
    )
    hits = q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInPandas(_scorer(k, metric, decimals), HITS)
    # Each chunk block sends at most k per question; the global k best are ranked here.
    ranked = Window.partitionBy("query_id").orderBy("distance", "chunk_id")
    hits = hits.withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k)
    return hits.select("query_id", "rank", "chunk_id", "distance")


def retrieve(questions: DataFrame, vectors: DataFrame, run_id: str, k: int = 2, metric: str = L2) -> DataFrame:
    """Nearest chunks of one index run for every question searchable against it."""
    return nearest_chunks(searchable_questions(questions, run_rows(vectors, run_id)), run_index(vectors, run_id), k, metric)


def answer_context(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Per question: retrieved chunk ids, source pages and texts in rank order.

    ``context`` joins the texts with a blank line; ``answer`` is NULL here and
    filled by a generator when one is given.
    """
    chunks = index.select("chunk_id", "full_page_url", "text")
    ranked = hits.join(chunks, "chunk_id").groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "chunk_id", "full_page_url", "text"))).alias("_hits")
    )
    return ranked.select(
        "query_id",
        F.transform("_hits", lambda h: h["chunk_id"]).alias("chunk_ids"),
        F.transform("_hits", lambda h: h["full_page_url"]).alias("sources"),
        F.array_join(F.transform("_hits", lambda h: h["text"]), "\n\n").alias("context"),
        F.lit(None).cast("string").alias("answer"),
    )


def answer_sources(hits: DataFrame, index: DataFrame, traffic: DataFrame) -> DataFrame:
    """Pages that retrieved chunks come from: how often they answer, and the traffic they get.

    One row per source page of any retrieved chunk: ``retrieved`` (hits),
    ``questions`` (distinct questions served), ``top_hits`` (hits at rank 1),
    and the page's page_view ``views`` and ``sessions`` (0 when it has none),
    so well-used answers on little-read pages stand out. Traffic is reduced
    per URL before it meets the (small) per-page hit counts.
    """
    sources = hits.join(index.select("chunk_id", "full_page_url"), "chunk_id").groupBy("full_page_url").agg(
        F.count(F.lit(1)).alias("retrieved"),
        F.count_distinct("query_id").alias("questions"),
        F.count_if(F.col("rank") == 1).alias("top_hits"),
    )
    views = (
        traffic.where(F.col("event_name") == "page_view")
        .groupBy("full_page_url")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("sessions").alias("sessions"))
    )
    return sources.join(views, "full_page_url", "left").select(
        "full_page_url", "retrieved", "questions", "top_hits",
        F.coalesce("views", F.lit(0)).alias("views"), F.coalesce("sessions", F.lit(0)).alias("sessions"),
    )


_PAIR_SQL = """
WITH idx AS (
  SELECT chunk_id, any_value(embedding) AS embedding
  FROM vectors WHERE run_id = '0529' GROUP BY chunk_id),
sig AS (SELECT DISTINCT embedder, len(embedding) AS dims FROM vectors WHERE run_id = '0529'),
q AS (
  SELECT query_id, embedding FROM questions
  WHERE embedding IS NOT NULL
    AND embedder IN (SELECT embedder FROM sig) AND len(embedding) IN (SELECT dims FROM sig)),
scored AS (
  SELECT q.query_id, idx.chunk_id, {distance} AS distance
  FROM q CROSS JOIN idx),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS rank
  FROM scored WHERE distance IS NOT NULL AND NOT isnan(distance))
"""

_L2_DISTANCE = (
    "list_sum(list_transform(list_zip(q.embedding, idx.embedding), "
    "lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ** 2))"
)
_COSINE_DISTANCE = (
    "CASE WHEN list_sum(list_transform(idx.embedding, lambda x: CAST(x AS DOUBLE) ** 2)) > 0 THEN "
    "1 - list_sum(list_transform(list_zip(q.embedding, idx.embedding), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE)))"
    " / (sqrt(list_sum(list_transform(q.embedding, lambda x: CAST(x AS DOUBLE) ** 2)))"
    " * sqrt(list_sum(list_transform(idx.embedding, lambda x: CAST(x AS DOUBLE) ** 2)))) END"
)

# Every chunk of run 0529 ranked for each searchable question by squared L2, as ``ranked``; a query follows.
RANKED_CHUNKS_SQL = _PAIR_SQL.format(distance=_L2_DISTANCE)

# Brute-force nearest two chunks of run 0529 per searchable question, squared L2.
RETRIEVE_SQL = RANKED_CHUNKS_SQL + """
SELECT query_id, CAST(rank AS INTEGER) AS rank, chunk_id, distance FROM ranked WHERE rank <= 2
"""

# Brute-force nearest two chunks of run 0529 per searchable question, cosine distance.
RETRIEVE_COSINE_SQL = _PAIR_SQL.format(distance=_COSINE_DISTANCE) + """
SELECT query_id, CAST(rank AS INTEGER) AS rank, chunk_id, distance FROM ranked WHERE rank <= 2
"""

# Context of the two nearest chunks (squared L2) of run 0529 per searchable question.
ANSWER_CONTEXT_SQL = _PAIR_SQL.format(distance=_L2_DISTANCE) + """,
top AS (
  SELECT ranked.query_id, ranked.rank, ranked.chunk_id, v.full_page_url, v.text
  FROM ranked JOIN (SELECT chunk_id, any_value(full_page_url) AS full_page_url, any_value(text) AS text
                    FROM vectors WHERE run_id = '0529' GROUP BY chunk_id) v USING (chunk_id)
  WHERE rank <= 2)
SELECT query_id,
       list(chunk_id ORDER BY rank) AS chunk_ids,
       list(full_page_url ORDER BY rank) AS sources,
       string_agg(text, chr(10) || chr(10) ORDER BY rank) AS context,
       CAST(NULL AS VARCHAR) AS answer
FROM top GROUP BY query_id
"""

QUESTION_REJECTS_SQL = """
WITH sig AS (SELECT DISTINCT embedder, len(embedding) AS dims FROM vectors WHERE run_id = '0529')
SELECT query_id,
       CASE WHEN embedding IS NULL THEN 'not_embedded' ELSE 'embedder_mismatch' END AS reason
FROM questions
WHERE embedding IS NULL
   OR NOT EXISTS (SELECT 1 FROM sig WHERE sig.embedder = questions.embedder AND sig.dims = len(questions.embedding))
"""



def _nearest_cells(mat: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """Indices of the ``n`` nearest centroids (squared L2) for each row of ``mat``."""
    d = np.einsum("ij,ij->i", mat, mat)[:, None] + np.einsum("ij,ij->i", centroids, centroids)[None, :] - 2.0 * mat @ centroids.T
    n = min(n, centroids.shape[0])
    part = np.argpartition(d, n - 1, axis=1)[:, :n]
    order = np.take_along_axis(d, part, axis=1).argsort(axis=1)
    return np.take_along_axis(part, order, axis=1)


def _search_cells(mat: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) pairs: each row's ``n`` nearest cells, and further ones until they hold ``k`` chunks; none is empty."""
    used = np.flatnonzero(sizes)
    order = used[_nearest_cells(mat, centroids[used], len(used))]
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    rows, places = np.nonzero((np.arange(len(used)) < n) | (before < k))
    return rows, order[rows, places]


def _assign(df: DataFrame, id_col: str, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Rows of (id, cell, embedding) for the (row, cell) pairs that ``choose`` names for each batch of vectors."""
    schema = T.StructType([df.schema[id_col], T.StructField("cell", T.IntegerType()), df.schema["embedding"]])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                rows, cells = choose(_matrix(pdf["embedding"]))
                chosen = pdf.iloc[rows]
                yield pd.DataFrame(
                    {
                        id_col: chosen[id_col].to_numpy(),
                        "cell": cells.astype("int32"),
                        "embedding": chosen["embedding"].to_numpy(),
                    }
                )

    return df.select(id_col, "embedding").mapInPandas(run, schema)


def train_centroids(vectors: DataFrame, n_lists: int, iterations: int = 3, seed: int = 7) -> np.ndarray:
    """At most ``n_lists`` different k-means centroids of distinct vectors (column ``embedding``), computed with Spark.

    Starts from vectors chosen by a seeded hash. Each Lloyd step assigns every
    vector to its nearest centroid inside tasks, sums vectors per cell per
    partition, and adds the partial sums per cell, so the driver only ever
    receives ``n_lists`` rows.
    """
    sample = vectors.select("embedding").orderBy(F.xxhash64(F.lit(seed), "embedding"), "embedding").limit(n_lists)
    centroids = np.stack([np.asarray(r[0], dtype=np.float64) for r in sample.collect()])
    partial_schema = T.StructType(
        [
            T.StructField("cell", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("total", T.ArrayType(T.DoubleType())),
        ]
    )
    for _ in range(iterations):
        current = centroids

        def partial_sums(batches: Iterator[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
            sums = np.zeros_like(current)
            counts = np.zeros(current.shape[0], dtype=np.int64)
            for pdf in batches:
                if len(pdf):
                    mat = _matrix(pdf["embedding"])
                    cells = _nearest_cells(mat, current, 1)[:, 0]
                    np.add.at(sums, cells, mat)
                    np.add.at(counts, cells, 1)
            used = np.flatnonzero(counts)
            if len(used):  # partitions without vectors have no sums
                yield pd.DataFrame({"cell": used.astype("int32"), "n": counts[used], "total": list(sums[used])})

        def add(pdf: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(
                {"cell": [pdf["cell"].iloc[0]], "n": [int(pdf["n"].sum())], "total": [np.sum(np.stack(pdf["total"].to_numpy()), axis=0)]}
            )

        totals = (
            vectors.select("embedding").mapInPandas(partial_sums, partial_schema)
            .groupBy("cell").applyInPandas(add, partial_schema)
            .collect()
        )
        centroids = current.copy()
        for row in totals:
            centroids[row["cell"]] = np.asarray(row["total"]) / row["n"]
        centroids = np.unique(centroids, axis=0)
    return centroids


def approx_nearest_chunks(
    questions: DataFrame,
    index: DataFrame,
    k: int = 10,
    n_lists: int | None = None,
    n_probe: int | None = None,
    chunk_block: int = 65536,
    question_block: int = 4096,
) -> DataFrame:
    """Approximate k nearest chunks (squared L2) with an inverted-file index.

    Chunks are assigned to their nearest of ``n_lists`` k-means cells (by
    default the square root of their number); each question is searched in its
    ``n_probe`` nearest cells, and in further ones until these hold k chunks,
    so every question gets k rows if the index has them. A cell with more than
    ``chunk_block`` chunks or ``question_block`` questions is split by both,
    so a hot cell or question never lands in one task. Distances returned are
    exact for their chunks; a true neighbour is missed only when it lies
    outside the searched cells. Rows without a vector are left out.
    """
    spark = index.sparkSession
    shared_dir(spark)
    questions = questions.where(F.col("embedding").isNotNull())
    # Read for training, for the sizes of cells and for the search: computed once.
    index = index.where(F.col("embedding").isNotNull()).select("chunk_id", "embedding").checkpoint()
    nc = index.count()
    if nc == 0:
        return spark.createDataFrame([], "query_id long, rank int, chunk_id string, distance double")
    n_lists = n_lists or max(16, round(math.sqrt(nc)))
    n_probe = n_probe or max(4, math.ceil(2 * math.sqrt(n_lists)))
    distinct = index.select("embedding").distinct().persist()
    centroids = train_centroids(distinct, n_lists)
    distinct.unpersist()

    def per_cell(assigned: DataFrame) -> np.ndarray:
        counts = np.zeros(len(centroids), np.int64)
        for row in assigned.groupBy("cell").count().collect():
            counts[row["cell"]] = row["count"]
        return counts

    chunks = _assign(index, "chunk_id", lambda mat: (np.arange(len(mat)), _nearest_cells(mat, centroids, 1)[:, 0]))
    sizes = per_cell(chunks)
    probes = _assign(questions, "query_id", lambda mat: _search_cells(mat, centroids, sizes, n_probe, k))
    parts = [
        (cell, max(1, math.ceil(held / chunk_block)), max(1, math.ceil(asked / question_block)))
        for cell, (held, asked) in enumerate(zip(sizes.tolist(), per_cell(probes).tolist()))
    ]
    # One row per cell.
    splits = F.broadcast(spark.createDataFrame(parts, "cell int, chunk_parts int, question_parts int"))
    chunks = chunks.join(splits, "cell").select(
        "cell",
        F.pmod(F.xxhash64("chunk_id"), F.col("chunk_parts")).cast("int").alias("sub"),
        F.explode(F.sequence(F.lit(0), F.col("question_parts") - 1)).alias("qb"),
        "chunk_id",
        "embedding",
    )
    probes = probes.join(splits, "cell").select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("chunk_parts") - 1)).alias("sub"),
        F.pmod(F.xxhash64("query_id"), F.col("question_parts")).cast("int").alias("qb"),
        "query_id",
        "embedding",
    )
    keys = ["cell", "sub", "qb"]
    hits = probes.groupBy(*keys).cogroup(chunks.groupBy(*keys)).applyInPandas(_scorer(k, L2), HITS)
    ranked = Window.partitionBy("query_id").orderBy("distance", "chunk_id")
    best = hits.withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "chunk_id", "distance")


def approx_retrieve(questions: DataFrame, vectors: DataFrame, run_id: str, k: int = 10, **cells) -> DataFrame:
    """Up to k near chunks of a run per searchable question, squared L2, distances exact; may miss a few neighbours."""
    searchable = searchable_questions(questions, run_rows(vectors, run_id))
    return approx_nearest_chunks(searchable, run_index(vectors, run_id), k, **cells)


def release_check(questions: DataFrame, vectors: DataFrame, old_run: str, new_run: str, k: int = 10) -> DataFrame:
    """How the pages found for each question differ between two runs.

    One row per question searchable against both: the pages of its k nearest
    chunks in each run by best rank, how many both share, and the distance of
    the nearest chunk in each.
    """
    asked = searchable_questions(questions, run_rows(vectors, old_run))
    asked = searchable_questions(asked, run_rows(vectors, new_run))

    def found(run_id: str, name: str) -> DataFrame:
        index = run_index(vectors, run_id)
        hits = nearest_chunks(asked, index, k).join(index.select("chunk_id", "full_page_url"), "chunk_id")
        pages = hits.groupBy("query_id", "full_page_url").agg(F.min("rank").alias("rank"), F.min("distance").alias("distance"))
        ranked = F.array_sort(F.collect_list(F.struct("rank", "full_page_url")))
        return pages.groupBy("query_id").agg(
            ranked["full_page_url"].alias(f"{name}_pages"), F.min("distance").alias(f"{name}_distance")
        )

    return found(old_run, "old").join(found(new_run, "new"), "query_id").select(
        "query_id", "old_pages", "new_pages",
        F.size(F.array_intersect("old_pages", "new_pages")).alias("shared_pages"),
        "old_distance", "new_distance",
    )


_FOUND_PAGES_SQL = _PAIR_SQL.format(distance=_L2_DISTANCE) + """,
pages AS (
  SELECT query_id, full_page_url, min(rank) AS rank, min(distance) AS distance
  FROM ranked JOIN (SELECT DISTINCT chunk_id, full_page_url FROM vectors WHERE run_id = '0529') USING (chunk_id)
  WHERE rank <= 10 GROUP BY query_id, full_page_url)
SELECT query_id, list(full_page_url ORDER BY rank) AS pages, min(distance) AS distance FROM pages GROUP BY query_id
"""

# Pages of the ten nearest chunks in runs 0508 and 0529, for questions searchable against both.
INDEX_RELEASE_CHECK_SQL = f"""
SELECT query_id, o.pages AS old_pages, n.pages AS new_pages,
       CAST(len(list_intersect(o.pages, n.pages)) AS INTEGER) AS shared_pages,
       o.distance AS old_distance, n.distance AS new_distance
FROM ({_FOUND_PAGES_SQL.replace("0529", "0508")}) o JOIN ({_FOUND_PAGES_SQL}) n USING (query_id)
"""

# Source pages of the two nearest chunks (squared L2) of run 0529, with their page_view traffic.
ANSWER_SOURCES_SQL = _PAIR_SQL.format(distance=_L2_DISTANCE) + """,
top AS (
  SELECT ranked.query_id, ranked.rank, v.full_page_url
  FROM ranked JOIN (SELECT chunk_id, any_value(full_page_url) AS full_page_url
                    FROM vectors WHERE run_id = '0529' GROUP BY chunk_id) v USING (chunk_id)
  WHERE rank <= 2),
s AS (
  SELECT full_page_url, count(*) AS retrieved, count(DISTINCT query_id) AS questions,
         count(*) FILTER (WHERE rank = 1) AS top_hits
  FROM top GROUP BY full_page_url),
t AS (
  SELECT fullPageUrl AS full_page_url, count(*) AS views, CAST(sum(sessions) AS BIGINT) AS sessions
  FROM traffic_raw WHERE eventName = 'page_view' GROUP BY fullPageUrl)
SELECT s.full_page_url, retrieved, questions, top_hits, coalesce(views, 0) AS views,
       CAST(coalesce(t.sessions, 0) AS BIGINT) AS sessions
FROM s LEFT JOIN t USING (full_page_url)
"""
