"""Each stage of corpus preparation on small made-up documents, and on none."""

import random

import corpus_pipeline
import pytest

from pagepulse.llm import bpe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "This made-up notice stands in several documents."


def _docs(spark, texts):
    rows = [(doc_id, text, "en", "made up", len(text or "")) for doc_id, text in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


def _prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(words))


def _texts(stage, docs):
    assert stage.columns == docs.columns
    return {x["doc_id"]: x["text"] for x in stage.collect()}


def test_rejected_texts_go_and_nothing_else_changes(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = _texts(corpus_pipeline.keep_good_texts(spark, docs, sf001), docs)
    before = {x["doc_id"]: x["text"] for x in docs.collect()}
    assert kept.items() <= before.items()
    labels = {x["doc_id"]: x["quality"] for x in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    right = [(doc_id in kept) == (quality == 1) for doc_id, quality in labels.items() if doc_id in before]
    assert sum(right) >= 0.95 * len(right)


def test_shared_lines_stay_in_one_document(spark, sf0001):
    texts = {k: f"{_prose(k)}\n{SHARED}\n{_prose(-k)}" for k in (1, 2, 3)} | {4: None, 5: "short\nshort"}
    docs = _docs(spark, texts)
    got = _texts(corpus_pipeline.drop_repeated_lines(spark, docs, sf0001), docs)
    assert got == {1: f"{_prose(1)}\n{_prose(-1)}", 2: f"{_prose(2)}\n{_prose(-2)}", 3: texts[3], 4: "", 5: "short\nshort"}


def test_one_of_each_group_of_copies_stays(spark, sf0001):
    docs = _docs(spark, {7: _prose(1), 3: _prose(1), 9: _prose(1).upper(), 4: _prose(2), 5: _prose(3)})
    assert set(_texts(corpus_pipeline.keep_one_of_near_copies(spark, docs, sf0001), docs)) == {3, 4, 5}


def test_documents_with_a_benchmark_passage_go(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first()["text"]
    docs = _docs(spark, {1: f"{_prose(1)} {item} {_prose(2)}", 2: _prose(3), 3: item, 4: None})
    assert set(_texts(corpus_pipeline.drop_benchmark_leaks(spark, docs, sf0001), docs)) == {2, 4}


def test_tokens_decode_to_the_texts(spark, sf0001):
    texts = {1: _prose(1), 2: "", 3: None, 4: "ä\n\n  b"}
    tokens = corpus_pipeline.encode_tokens(spark, _docs(spark, texts), sf0001)
    assert {x["doc_id"]: bytes(x["decoded"]).decode() for x in bpe.decode_ids(tokens).collect()} == {k: x or "" for k, x in texts.items()}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_no_documents_give_no_documents(spark, sf0001, name, stage):
    assert stage(spark, _docs(spark, {}), sf0001).collect() == []
