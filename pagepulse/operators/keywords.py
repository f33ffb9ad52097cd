"""Keyword search over index chunks, and its combination with vector search.

Scores weigh how often a chunk has a question's words against how common
they are in the index and how long the chunk is (BM25). As in vector search,
questions and chunks meet in blocks: a task scores its chunks for its
questions and passes on only each question's best, so a word that most
chunks have makes no rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.embedding import split_words
from pagepulse.operators.retrieval import RANKED_CHUNKS_SQL, nearest_chunks, run_index, run_rows, searchable_questions
from pagepulse.session import shared_dir

SATURATION = 1.2  # how soon further occurrences of a word stop counting
LENGTH_SHARE = 0.75  # how much a chunk's length counts
FUSION = 60  # added to ranks before their reciprocals are summed
DECIMALS = 9  # scores are rounded before they are ranked
QUESTION_BLOCK = 4_096
CHUNK_BLOCK = 16_384


def _word_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, size, words): number of words, and each different one with its count."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [Counter(split_words(x)) for x in batch[text]]
            words = [[{"word": w, "count": n} for w, n in sorted(c.items())] for c in counts]
            yield pd.DataFrame({key: batch[key], "size": [sum(c.values()) for c in counts], "words": words})

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInPandas(run, f"{key} {kind}, size long, words array<struct<word:string,count:long>>")


def _best(questions: pd.DataFrame, chunks: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best chunks of a block for each question of a block."""
    asked = {x["word"] for words in questions["words"] for x in words}
    postings = defaultdict(lambda: ([], []))
    for at, words in enumerate(chunks["words"]):
        for x in words:
            if x["word"] in asked:
                places, weights = postings[x["word"]]
                places.append(at)
                weights.append(x["weight"])
    ids, rows = chunks["chunk_id"].to_numpy(object), []
    lists = {word: (np.array(places), np.array(weights)) for word, (places, weights) in postings.items()}
    for query_id, words in zip(questions["query_id"], questions["words"]):
        scores = np.zeros(len(ids))
        for x in sorted(words, key=lambda x: x["word"]):
            if x["word"] in lists:
                places, weights = lists[x["word"]]
                scores[places] += x["rarity"] * weights
        scores = np.round(scores, DECIMALS)
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        found = np.flatnonzero((scores > 0) & (scores >= least))
        found = found[np.lexsort((ids[found], -scores[found]))[:k]]
        rows += [(query_id, ids[at], scores[at]) for at in found]
    return pd.DataFrame(rows, columns=["query_id", "chunk_id", "score"])


def keyword_hits(questions: DataFrame, index: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` chunks that best match each question's words: (query_id, rank, chunk_id, score).

    ``questions`` has (query_id, question) and ``index`` one row per chunk
    with (chunk_id, text). Chunks without any of the words are not returned;
    ties go by chunk_id.
    """
    shared_dir(index.sparkSession)
    # Read for the index's totals, for the words' rarity and for the search: computed once.
    chunks = _word_counts(index, "chunk_id", "text").checkpoint()
    asked = _word_counts(questions, "query_id", "question").select("query_id", F.explode("words.word").alias("word"))
    total, mean = chunks.agg(F.count("*"), F.avg("size")).first()
    n_questions = questions.select("query_id").count()
    common = chunks.select(F.explode("words.word").alias("word")).join(asked.select("word").distinct(), "word", "left_semi")
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity")
    rare = common.groupBy("word").agg(F.count("*").alias("n")).select("word", rarity)
    asked = asked.join(rare, "word").groupBy("query_id").agg(F.collect_list(F.struct("word", "rarity")).alias("words"))
    length = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / (mean or 1.0))
    weighted = F.transform("words", lambda x: F.struct(x["word"], (SATURATION + 1) * x["count"] / (x["count"] + length)))
    weighted = weighted.cast("array<struct<word:string,weight:double>>")
    # Both sides' block numbers are ints: equal longs and ints hash to different partitions.
    q_blocks, c_blocks = math.ceil(n_questions / QUESTION_BLOCK) or 1, math.ceil(total / CHUNK_BLOCK) or 1
    own = lambda key, blocks: F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    q = asked.select(own("query_id", q_blocks).alias("qb"), every(c_blocks).alias("cb"), "query_id", "words")
    c = chunks.select(every(q_blocks).alias("qb"), own("chunk_id", c_blocks).alias("cb"), "chunk_id", weighted.alias("words"))
    hits = q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInPandas(
        lambda questions, chunks: _best(questions, chunks, k), "query_id long, chunk_id string, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "chunk_id")
    hits = hits.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return hits.select("query_id", "rank", "chunk_id", "score")


def hybrid_retrieve(questions: DataFrame, vectors: DataFrame, run_id: str, k: int = 5, depth: int = 20) -> DataFrame:
    """The ``k`` best chunks of a run per question, by their ranks among the ``depth`` best of vector and keyword search.

    A chunk scores 1 / (60 + rank) in each list that has it. Questions that
    cannot be searched by vector are answered by their words alone.
    """
    index = run_index(vectors, run_id)
    near = nearest_chunks(searchable_questions(questions, run_rows(vectors, run_id)), index, depth)
    none = F.lit(None).cast("int")
    near = near.select("query_id", "chunk_id", F.col("rank").alias("vector_rank"), none.alias("keyword_rank"))
    worded = keyword_hits(questions, index, depth)
    worded = worded.select("query_id", "chunk_id", none.alias("vector_rank"), F.col("rank").alias("keyword_rank"))
    both = near.union(worded).groupBy("query_id", "chunk_id").agg(
        F.max("vector_rank").alias("vector_rank"), F.max("keyword_rank").alias("keyword_rank")
    )
    share = lambda rank: F.coalesce(1 / (FUSION + F.col(rank)), F.lit(0.0))
    both = both.withColumn("score", F.round(share("vector_rank") + share("keyword_rank"), DECIMALS))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "chunk_id")
    ranked = both.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "chunk_id", "score", "vector_rank", "keyword_rank")


# Five best chunks of run 0529 per question, from the twenty best by vector and by words.
HYBRID_RETRIEVE_SQL = RANKED_CHUNKS_SQL + r""",
texts AS (
  SELECT chunk_id, any_value(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS words
  FROM vectors WHERE run_id = '0529' GROUP BY chunk_id),
counts AS (
  SELECT chunk_id, word, size, count(*) AS f
  FROM (SELECT chunk_id, len(words) AS size, unnest(words) AS word FROM texts) GROUP BY ALL),
rare AS (
  SELECT word, ln(1 + ((SELECT count(*) FROM texts) - count(*) + 0.5) / (count(*) + 0.5)) AS rarity
  FROM counts GROUP BY word),
asked AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}_]+')) AS word FROM questions),
matches AS (
  SELECT query_id, chunk_id,
         round(sum(rarity * 2.2 * f / (f + 0.3 + 0.9 * size / (SELECT avg(len(words)) FROM texts))), 9) AS score
  FROM asked JOIN rare USING (word) JOIN counts USING (word) GROUP BY ALL),
worded AS (
  SELECT query_id, chunk_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id) AS keyword_rank
  FROM matches WHERE score > 0 QUALIFY keyword_rank <= 20),
near AS (SELECT query_id, chunk_id, rank AS vector_rank FROM ranked WHERE rank <= 20),
fused AS (
  SELECT *, round(coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0), 9) AS score
  FROM near FULL JOIN worded USING (query_id, chunk_id))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id) AS INTEGER) AS rank,
       chunk_id, score, CAST(vector_rank AS INTEGER) AS vector_rank, CAST(keyword_rank AS INTEGER) AS keyword_rank
FROM fused QUALIFY rank <= 5
"""
