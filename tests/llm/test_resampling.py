"""Importance resampling against a plain version on small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from pagepulse.llm import resampling

TEXTS = {
    1: None, 2: "", 3: " -- ", 4: "Alpha beta", 5: "ÄÖ straße 12x", 6: "word " * 500, 7: "x" * 70_000 + " tail",
} | {k: " ".join(f"w{(k * j) % 17}{'é' * (j % 3)}" for j in range(k % 45)) for k in range(8, 400)}
TARGET = [None, "w1 w2 w3é w4", "alpha BETA gamma", "word word"]
SCHEMA = "doc_id long, text string, score string, rank int"


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    runs = [" ".join(words[a : a + n]) for n in (1, 2, 3) for a in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(x.encode()) % 10_000 for x in runs)


def _plain(rows, percent=5):
    corpus, target = Counter(), Counter()
    for _, text in rows:
        corpus += _features(text)[1]
    for text in TARGET:
        target += _features(text)[1]
    size, aimed = corpus.total(), target.total()
    out, drawable = {}, []
    for doc_id, text in rows:
        words, buckets = _features(text)
        weight = sum(
            n * math.floor(1000 * math.log((target[b] + 1) * (size + 10_000) / ((corpus[b] + 1) * (aimed + 10_000))))
            for b, n in buckets.items()
        )
        share = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        out[doc_id] = [buckets.total(), weight, score, None]
        if words >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[: percent * len(drawable) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("sorted_rows", [100_000, 40])
def test_draw_equals_the_plain_version(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(resampling, "SORTED_ROWS", sorted_rows)
    docs = spark.createDataFrame([(k, x, "clash", 0) for k, x in TEXTS.items()], SCHEMA).repartition(5)
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    got = resampling.resample(docs, target, percent=20).collect()
    assert {x["doc_id"]: tuple(x)[1:] for x in got} == _plain(TEXTS.items(), 20) and len(got) == len(TEXTS)


def test_repeated_rows_ids_without_value_and_empty_tables(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(7, text, "", 0)] * 30 + [(None, text, "", 0)], SCHEMA)
    target = spark.createDataFrame([], "text string")
    got = resampling.resample(docs, target, percent=50).collect()
    assert sorted(x["rank"] for x in got if x["rank"]) == list(range(1, 16)) and len(got) == 31
    assert [x["score"] for x in got if x["doc_id"] is None] == [None]
    assert resampling.resample(docs.limit(0), target).count() == 0


def test_kth_greatest_among_frequent_values(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 60)
    values = [1] * 400 + [2] * 300 + [5, 9, -3] + [10**15] * 40
    rows = spark.createDataFrame([(x,) for x in values], "x long").repartition(4)
    for k in (41, 42, 343, 743):
        assert resampling.kth_greatest(rows, "x", k) == sorted(values, reverse=True)[k - 1]
