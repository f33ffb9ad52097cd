import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pagepulse.operators import index, retrieval
from pagepulse.plans import index_jobs
from pagepulse.sources.tables import read_table
from tests.oracle import assert_same


def brute_force(qs, cs, k, metric):
    out = []
    for qid, q in qs:
        scored = []
        for cid, c in cs:
            q64, c64 = np.asarray(q, dtype=np.float64), np.asarray(c, dtype=np.float64)
            if metric == "l2":
                d = float(np.sum((q64 - c64) ** 2))
            else:
                n = np.linalg.norm(q64) * np.linalg.norm(c64)
                if n == 0:
                    continue
                d = 1.0 - float(np.dot(q64, c64)) / n
            scored.append((d, cid))
        scored.sort()
        out += [(qid, r + 1, cid, d) for r, (d, cid) in enumerate(scored[:k])]
    return sorted(out)


def _frames(spark, qs, cs):
    q = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in qs], "query_id bigint, embedding array<float>")
    c = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in cs], "chunk_id string, embedding array<float>")
    return q, c


def _check(spark, qs, cs, k, metric, **blocks):
    q, c = _frames(spark, qs, cs)
    got = sorted(tuple(r) for r in retrieval.nearest_chunks(q, c, k, metric, **blocks).collect())
    # brute force over the same float32 values Spark stores
    qs32 = [(i, np.asarray(v, dtype=np.float32)) for i, v in qs]
    cs32 = [(i, np.asarray(v, dtype=np.float32)) for i, v in cs]
    want = brute_force(qs32, cs32, k, metric)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-9, atol=1e-12)


def test_ties_zero_vectors_and_blocks(spark):
    qs = [(1, [1, 0]), (2, [0, 0]), (3, [0.5, 0.5])]
    cs = [("c", [1, 0]), ("a", [1, 0]), ("z", [0, 0]), ("y", [0, 0]), ("b", [0, 1]), ("d", [-1, 0])]
    for metric in ("l2", "cosine"):
        _check(spark, qs, cs, 3, metric)
        _check(spark, qs, cs, 3, metric, question_block=1, chunk_block=2)


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_blocked_search_equals_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    qs = [(i, rng.normal(size=4).round(1)) for i in range(7)]
    cs = [(f"c{i:02d}", rng.normal(size=4).round(1)) for i in range(23)]
    _check(spark, qs, cs, 4, "l2", question_block=3, chunk_block=5)
    _check(spark, qs, cs, 2, "cosine", question_block=2, chunk_block=7)


def test_approx_recall_on_real_index(spark, sf001):
    exact = index_jobs.retrieve(spark, sf001)
    approx = index_jobs.approx_retrieve(spark, sf001)
    top2 = approx.where("rank <= 2").select("query_id", "rank", "chunk_id")
    assert sorted(map(tuple, top2.collect())) == sorted(map(tuple, exact.select("query_id", "rank", "chunk_id").collect()))


def test_documents_and_chunks(spark, sf001):
    docs = index_jobs.index_documents(spark, sf001)
    row = docs.first()
    assert row["rendered"] == (
        f"Metadata: \nfull_page_url=>{row['full_page_url']}::\ntitle=>{row['title'] if row['title'] is not None else 'None'}"
        f"\n-----\nContent: {row['text']}"
    )
    pairs = docs.select("doc_id", "full_page_url", "title", "text").distinct()
    assert pairs.count() == pairs.select("doc_id").distinct().count()
    chunks = index.chunk_documents(docs)
    assert chunks.select("chunk_id").distinct().count() == chunks.count()
    assert chunks.where(F.col("text") == "").count() == 0


def test_corpus_counts_dims(spark, sf001):
    counts = {r["run_id"]: r for r in index_jobs.corpus_counts(spark, sf001).collect()}
    assert counts["0417"]["dims"] == 48 and counts["0529"]["embedder"] == "embedder-b"
    vectors = read_table(spark, sf001, "vectors")
    assert sum(r["nodes"] for r in counts.values()) == vectors.count()


def test_inverted_file_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 8)) * 4
    cs = [(f"c{i:04d}", (centers[i % 12] + rng.normal(size=8)).astype(np.float32)) for i in range(1200)]
    qs = [(i, (centers[i % 12] + rng.normal(size=8)).astype(np.float32)) for i in range(60)]
    q, c = _frames(spark, qs, cs)
    approx = retrieval.approx_nearest_chunks(q, c, k=10, n_lists=24, n_probe=6, chunk_block=40, question_block=16)
    got = {}
    for r in approx.collect():
        got.setdefault(r["query_id"], set()).add(r["chunk_id"])
    exact = brute_force(qs, cs, 10, "l2")
    want = {}
    for qid, _, cid, _ in exact:
        want.setdefault(qid, set()).add(cid)
    recall = np.mean([len(got.get(qid, set()) & want[qid]) / len(want[qid]) for qid in want])
    assert recall >= 0.95 and all(qid in got for qid in want)
    distances = {(r["query_id"], r["chunk_id"]): r["distance"] for r in approx.collect()}
    exact_d = {(qid, cid): d for qid, _, cid, d in exact}
    assert all(abs(distances[key] - d) < 1e-9 for key, d in exact_d.items() if key in distances)


def test_document_metadata_map(spark):
    row = spark.range(1).select(index.document_metadata(F.lit("u"), F.lit(None).cast("string")).alias("m")).first()
    assert row["m"] == {"full_page_url": "u", "title": None}


def test_fetch_pages_with_injected_fetcher(spark):
    from pagepulse.sources.fetch import fetch_pages

    class FakeFetcher:  # made up for the test: answers from a dict instead of the network
        pages = {"https://x.example/docs/a": (200, "<main>a</main>")}

        def fetch(self, urls):
            return [self.pages.get(u, (404, "")) for u in urls]

    urls = spark.createDataFrame([("https://x.example/docs/a",), ("https://x.example/gone",), ("https://x.example/docs/a",)], "url string")
    got = sorted(tuple(r) for r in fetch_pages(urls, FakeFetcher, 2).collect())
    assert got == [("https://x.example/docs/a", 200, "<main>a</main>")] * 2 + [("https://x.example/gone", 404, "")]


def test_distinct_documents_equal_deduplicated_mart_documents(spark, sf001, odd):
    from pagepulse.operators.engagement import page_engagement
    from pagepulse.plans.common import pages, traffic

    for folder in (sf001, odd):
        t, p = traffic(spark, folder), pages(spark, folder)
        direct = sorted(map(tuple, index.distinct_documents(t, p).collect()))
        via_mart = sorted(map(tuple, index.to_documents(page_engagement(t, p)).dropDuplicates(["doc_id"]).collect()))
        assert direct == via_mart


def test_large_norm_vectors_keep_exact_order(spark):
    # made up for the test: large, nearly equal vectors where the norm expansion loses precision
    base = np.array([1000.0, 2000.0, 3000.0])
    cs = [(f"c{i}", base + np.array([i * 1e-3, 0.0, 0.0])) for i in range(6)]
    qs = [(1, base + np.array([2.4e-3, 0.0, 0.0]))]
    _check(spark, qs, cs, 3, "l2")


def test_every_question_gets_a_row(spark, sf001):
    answered = index_jobs.answer_questions(spark, sf001)
    questions = read_table(spark, sf001, "questions")
    assert answered.count() == questions.count()
    rejected = {r[0] for r in index_jobs.question_rejects(spark, sf001).collect()}
    for row in answered.collect():
        if row["query_id"] in rejected:
            assert row["chunk_ids"] == [] and row["answer"] is None
        else:
            assert len(row["chunk_ids"]) == 2


def test_embed_chunks_one_unit_vector_per_chunk(spark, sf001):
    vectors = index_jobs.embed_chunks(spark, sf001).collect()
    chunks = index_jobs.chunk_documents(spark, sf001)
    assert len(vectors) == chunks.select("chunk_id").distinct().count()
    norms = [np.linalg.norm(np.asarray(r["embedding"], dtype=np.float64)) for r in vectors]
    assert all(abs(n - 1.0) < 1e-5 or n == 0.0 for n in norms)
    assert {r["embedder"] for r in vectors} == {"hashed-words-64"}


def test_index_build_reuses_vectors_of_unchanged_chunks(spark, sf001):
    first = {r["chunk_id"]: list(r["embedding"]) for r in index_jobs.transform_and_index(spark, sf001, "build-1").collect()}
    second = {r["chunk_id"]: list(r["embedding"]) for r in index_jobs.transform_and_index(spark, sf001, "build-2").collect()}
    assert first == second and len(first) > 0


def test_index_ask_answers_from_its_nearest_chunks(spark, sf001):
    row = index_jobs.index_ask(spark, sf001).collect()
    assert len(row) == 1 and len(row[0]["chunk_ids"]) == 2
    assert row[0]["context"] and (row[0]["answer"] is None or row[0]["answer"] in row[0]["context"])


def test_inverted_file_recall_on_the_real_index(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.1")
    questions, vectors = read_table(spark, folder, "questions"), read_table(spark, folder, "vectors")
    exact = retrieval.retrieve(questions, vectors, "0529", k=10).collect()
    approx = retrieval.approx_retrieve(questions, vectors, "0529", k=10).collect()
    want, got = {}, {}
    for r in exact:
        want.setdefault(r["query_id"], set()).add(r["chunk_id"])
    for r in approx:
        got.setdefault(r["query_id"], set()).add(r["chunk_id"])
    recall = np.mean([len(got.get(q, set()) & ids) / len(ids) for q, ids in want.items()])
    assert recall >= 0.95 and set(got) == set(want)


def test_rows_without_vectors_are_skipped(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0]), (2, None)], "query_id bigint, embedding array<float>")
    c = spark.createDataFrame([("a", [1.0, 0.0]), ("b", None), ("c", [0.0, 1.0])], "chunk_id string, embedding array<float>")
    rows = [tuple(r)[:3] for r in retrieval.nearest_chunks(q, c, k=3).collect()]
    assert sorted(rows) == [(1, 1, "a"), (1, 2, "c")]


def test_approximate_search_answers_every_question_when_most_vectors_are_equal(spark):
    rng = np.random.default_rng(3)
    vectors = [[1.0, 0.0, 0.0]] * 900 + rng.normal(size=(100, 3)).tolist()
    chunks = spark.createDataFrame([(f"{i:04}", v) for i, v in enumerate(vectors)], "chunk_id string, embedding array<float>")
    asked = [(i, v) for i, v in enumerate(rng.normal(size=(5, 3)).tolist())]
    questions = spark.createDataFrame(asked, "query_id long, embedding array<float>")
    found = retrieval.approx_nearest_chunks(questions, chunks, k=10, chunk_block=200, question_block=2)
    assert {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()} == dict.fromkeys(range(5), 10)
    assert retrieval.approx_nearest_chunks(questions, chunks.limit(0)).count() == 0


def test_release_check_matches_sql(spark, sf001):
    assert_same(index_jobs.index_release_check(spark, sf001), sf001, retrieval.INDEX_RELEASE_CHECK_SQL)


def test_asking_a_built_index_finds_the_passages_nearest_the_question_text(spark, sf0001):
    rows = index_jobs.index_and_ask(spark, sf0001).collect()
    questions = {r["query_id"]: r["question"] for r in index_jobs._questions(spark, sf0001).collect()}
    by_text = {}
    for row in rows:
        text = questions[row["query_id"]].strip().lower()
        place = by_text.setdefault((text, row["rank"]), (row["chunk_id"], row["distance"]))
        assert place == (row["chunk_id"], row["distance"]) and set(row["metadata"]) == {"full_page_url", "title"}
    wordy = {i for i, q in questions.items() if any(c.isalnum() for c in q)}
    assert {r["query_id"] for r in rows} == wordy and len(rows) == 2 * len(wordy)


def test_blocks_meet_however_many_partitions_there_are(spark):
    rng = np.random.default_rng(8)
    qs, cs = list(enumerate(rng.normal(size=(40, 4)))), [(f"c{k}", x) for k, x in enumerate(rng.normal(size=(60, 4)))]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        _check(spark, qs, cs, 3, "l2", question_block=10, chunk_block=15)
        near = retrieval.approx_nearest_chunks(*_frames(spark, qs, cs), k=3, n_lists=4, n_probe=4, chunk_block=5, question_block=5)
        exact = retrieval.nearest_chunks(*_frames(spark, qs, cs), 3)
        assert sorted(x[:3] for x in near.collect()) == sorted(x[:3] for x in exact.collect())
    finally:
        spark.conf.set(coalesce, before)


def test_titles_are_ranked_by_where_they_find_their_own_page(spark):
    rows = [
        ("c1", "u1", "One", [1.0, 0.0]), ("c2", "u1", "One", [0.0, 1.0]), ("c3", "u2", "Two", [0.6, 0.8]),
        ("c4", "u3", "One", [0.8, 0.6]), ("c5", "u4", None, [0.9, 0.1]), ("c6", "u5", "--", [0.9, 0.1]),
    ]
    run = spark.createDataFrame(rows, "chunk_id string, full_page_url string, title string, embedding array<float>")
    titles = retrieval.page_titles(run)
    vector = F.when(F.col("title") == "One", F.array(F.lit(1.0), F.lit(0.0))).otherwise(F.array(F.lit(-1.0), F.lit(0.0)))
    questions = titles.dropDuplicates(["query_id"]).select("query_id", vector.alias("embedding"))
    ranks = retrieval.title_ranks(titles, questions, run, k=4)
    got = {x["full_page_url"]: tuple(x)[1:] for x in ranks.collect()}
    assert got == {"u1": ("One", 1, "u1", 0.0), "u3": ("One", 4, "u1", 0.0), "u2": ("Two", 2, "u1", 2.0)}
    assert tuple(retrieval.share_found(ranks).first()) == (3, 1 / 3, 1.0, (1 + 1 / 4 + 1 / 2) / 3)
