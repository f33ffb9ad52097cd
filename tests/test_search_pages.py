"""Related pages and hybrid search against brute force."""

import numpy as np
import pytest

from pagepulse.operators import keywords, related, retrieval
from pagepulse.plans import index_jobs
from pagepulse.sources.tables import read_table
from tests.oracle import assert_same

CHUNKS = "chunk_id string, full_page_url string, text string, embedding array<float>"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hybrid_search_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(index_jobs.hybrid_retrieve(spark, folder), folder, keywords.HYBRID_RETRIEVE_SQL)


def test_keyword_search_does_not_depend_on_blocks(spark, sf001, monkeypatch):
    questions = read_table(spark, sf001, "questions")
    index = retrieval.run_index(read_table(spark, sf001, "vectors"), "0529")
    whole = sorted(keywords.keyword_hits(questions, index, 3).collect())
    monkeypatch.setattr(keywords, "QUESTION_BLOCK", 7)
    monkeypatch.setattr(keywords, "CHUNK_BLOCK", 11)
    assert whole and sorted(keywords.keyword_hits(questions, index, 3).collect()) == whole


def test_keyword_search_without_words_or_chunks_finds_nothing(spark):
    questions = spark.createDataFrame([(1, ""), (2, None), (3, "install")], "query_id long, question string")
    empty = spark.createDataFrame([], CHUNKS)
    assert keywords.keyword_hits(questions, empty).collect() == []
    chunks = spark.createDataFrame([("a", "p", None, None), ("b", "p", "Install, install!", None)], CHUNKS)
    assert [(x["query_id"], x["chunk_id"]) for x in keywords.keyword_hits(questions, chunks).collect()] == [(3, "b")]


def test_related_pages_are_the_most_similar_ones(spark, data_root):
    folder = f"{data_root}/sf0.1"
    index = retrieval.run_index(read_table(spark, folder, "vectors"), index_jobs.CURRENT_RUN).toPandas()
    means = {url: np.stack(x).astype(float).mean(axis=0) for url, x in index.groupby("full_page_url")["embedding"]}
    unit = {url: x / np.linalg.norm(x) for url, x in means.items() if x.any()}
    found = {}
    for row in index_jobs.related_pages(spark, folder).collect():
        assert row["related_url"] != row["full_page_url"]
        assert row["similarity"] == pytest.approx(unit[row["full_page_url"]] @ unit[row["related_url"]], abs=1e-12)
        found.setdefault(row["full_page_url"], set()).add(row["related_url"])
    shares = []
    for url, vector in unit.items():
        best = sorted((-round(vector @ x, 12), other) for other, x in unit.items() if other != url)[:5]
        shares.append(len(found[url] & {other for _, other in best}) / len(best))
    assert np.mean(shares) >= 0.95


def test_pages_without_content_have_no_relations(spark):
    rows = [("a", "p", "", [1.0, 0.0]), ("b", "p", "", [0.0, 0.0]), ("c", "q", "", [1.0, 1.0]), ("d", "none", "", [0.0, 0.0]), ("e", "null", "", None)]
    got = related.related_pages(spark.createDataFrame(rows, CHUNKS)).collect()
    assert {(x["full_page_url"], x["rank"], x["related_url"]) for x in got} == {("p", 1, "q"), ("q", 1, "p")}
    assert related.related_pages(spark.createDataFrame([], CHUNKS)).collect() == []
