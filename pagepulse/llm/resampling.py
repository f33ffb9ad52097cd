"""Draw the documents whose wording is most like a target's, by hashed n-gram importance weights.

Every run of one to three words falls into one of a fixed number of buckets.
A bucket's gain compares how often the target and the corpus use it; a
document's weight is the sum of its gains. Gumbel noise, fixed by the
document's id, turns the greatest scores into a weighted draw without
replacement. The cutoff score is bracketed by a quantile sketch; exact counts
outside the bracket confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.llm.corpus import read_corpus, stored, text_slices
from pagepulse.llm.words import Words, lower_ascii, split_words, text_bytes

BUCKETS = 10_000
LONGEST = 3  # words of the longest feature
SORTED_ROWS = 100_000  # a bracket of at most this many rows is sorted
SKETCH_ERROR = 0.001  # rank error of the first quantile sketch, as a share of the rows
COLUMN_BYTES = 48  # longer words are hashed one by one
_ONES = np.uint32(0xFFFFFFFF)

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@functools.cache
def _crc_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """The byte table of CRC-32, and for each k four tables that append 2**k zero bytes to a checksum."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    one = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    steps = [table[one & 255] ^ (one >> np.uint32(8))]
    while len(steps) < 32:
        steps.append(_append(steps[-1], steps[-1]))
    return table, steps


def _append(step: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Checksums after the zero bytes that ``step`` stands for; CRC is linear, so each of four bytes adds its share."""
    out = step[0][sums & 255]
    for k in range(1, 4):
        out = out ^ step[k][(sums >> np.uint32(8 * k)) & 255]
    return out


def _continue(sums: np.ndarray, added: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of texts followed by others, of which the plain checksums and lengths are given."""
    sums = sums.copy()
    for k, step in enumerate(_crc_tables()[1]):
        rows = np.flatnonzero(lengths >> k & 1)
        if len(rows):
            sums[rows] = _append(step, sums[rows])
        if not (lengths >> (k + 1)).any():
            break
    return sums ^ added


def _plain_sums(words: Words) -> np.ndarray:
    """Each word's CRC-32 with neither its first nor its last inversion."""
    table, _ = _crc_tables()
    lengths = words.ends - words.starts
    sums = np.zeros(len(lengths), np.uint32)
    order = np.argsort(-np.minimum(lengths, COLUMN_BYTES + 1), kind="stable")
    long = int((lengths > COLUMN_BYTES).sum())
    for row in order[:long]:
        sums[row] = zlib.crc32(words.data[words.starts[row] : words.ends[row]], 0xFFFFFFFF) ^ 0xFFFFFFFF
    order = order[long:]
    starts, left, state = words.starts[order], lengths[order], np.zeros(len(order), np.uint32)
    for at in range(int(left[0]) if len(left) else 0):
        active = len(left) - int(np.searchsorted(left[::-1], at, side="right"))
        now = state[:active]
        state[:active] = table[(now ^ words.data[starts[:active] + at]) & 255] ^ (now >> np.uint32(8))
    sums[order] = state
    return sums


def plain_words(texts: pa.Array) -> Words:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    data, bounds = text_bytes(texts)
    data = lower_ascii(data)
    data[_SEPARATOR[data]] = 32
    offsets, data = pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)
    return split_words(pa.LargeStringArray.from_buffers(len(bounds) - 1, offsets, data))


def feature_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the index of each run's last word, and its bucket."""
    plain = _plain_sums(words)
    lengths = words.ends - words.starts
    spaced = _continue(np.full(len(plain), _crc_tables()[0][32]), plain, lengths)  # a space and the word
    place = np.arange(len(plain)) - np.repeat(words.first[:-1], words.counts)
    sums = _continue(np.full(len(plain), _ONES), plain, lengths)
    last = np.arange(len(plain))
    for size in range(1, LONGEST + 1):
        if size > 1:
            keep = place[last] >= size - 1
            before = np.flatnonzero(keep) - 1  # the run one shorter that ends a word earlier
            last, sums = last[keep], sums[before]
            sums = _continue(sums, spaced[last], lengths[last] + 1)
        yield last, (sums ^ _ONES).astype(np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task sends one row per bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches):
            for _, buckets in feature_buckets(plain_words(batch.column("text"))):
                counts += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "features"])

    rows = texts.select("text").mapInArrow(run, "bucket long, features long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, features in rows.groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target uses each bucket; one is added to every count."""
    ratio = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = plain_words(batch.column("text"))
            totals = np.zeros(len(words.starts) + 1, np.int64)
            for last, buckets in feature_buckets(words):
                totals[last + 1] += gains[buckets]
            totals = np.cumsum(totals)
            counts = words.counts
            features = sum(np.maximum(counts - k, 0) for k in range(LONGEST))
            weights = totals[words.first[1:]] - totals[words.first[:-1]]
            columns = [batch.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (counts, features, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise from a document's id, so that every run draws the same."""
    text = F.concat(F.lit(f"{seed}:"), doc_id.cast("string"))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _bracket(rows: DataFrame, column: str, k: int, count: int) -> tuple[int, int, int, int]:
    """Bounds around the ``k``-th greatest of ``count`` values, and how many values are above and between them.

    A quantile sketch proposes the bounds. Exact counts tell whether the value
    lies between them; if not, they are widened, in the end to all values.
    """
    value, error, place = F.col(column), SKETCH_ERROR, 1 - k / count
    while True:
        shares = [max(place - 2 * error, 0.0), min(place + 2 * error, 1.0)]
        low, high = (int(x) for x in rows.approxQuantile(column, shares, error))
        above, between = rows.agg(F.count_if(value > high), F.count_if(value.between(low, high))).first()
        if above < k <= above + between:
            return low, high, above, between
        error *= 4


def kth_greatest(rows: DataFrame, column: str, k: int) -> int:
    """The ``k``-th greatest of a column of longs, which has at least ``k`` values and no NULL.

    At most ``SORTED_ROWS`` rows are sorted: a bracket with more is bracketed
    again, and if a few frequent values fill it, its range is halved. Rows of
    one value need no sorting, however many they are.
    """
    value = F.col(column)
    count, low, high = rows.agg(F.count("*"), F.min(column), F.max(column)).first()
    while count > SORTED_ROWS and low < high:
        inside = rows.where(value.between(low, high))
        start, end, above, between = _bracket(inside, column, k, count)
        if between == count:
            start, end = (low + high) // 2 + 1, high
            above, between = 0, inside.where(value >= start).count()
            if k > between:
                start, end, above, between = low, start - 1, between, count - between
        low, high, k, count = start, end, k - above, between
    if low == high:
        return low
    return rows.where(value.between(low, high)).select(column).orderBy(F.desc(column)).offset(k - 1).limit(1).first()[0]


def _ranked(drawn: DataFrame) -> DataFrame:
    """Number rows by score and doc_id: tasks get ranges of them, and each numbers its own from where the last one ended."""
    order = [F.desc("score"), F.asc("doc_id")]
    parts = stored(drawn.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sizes = sorted(parts.groupBy("part").count().collect())  # one row per task
    ends = itertools.accumulate(size for _, size in sizes)
    starts = drawn.sparkSession.createDataFrame([(part, end - size) for (part, size), end in zip(sizes, ends)], "part int, start long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    numbered = parts.withColumn("place", place).join(F.broadcast(starts), "part")
    return numbered.withColumn("rank", F.col("start") + F.col("place")).drop("part", "place", "start")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42
) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the ``percent`` drawn.

    Returns doc_id, n_features, weight, score and rank (from 1; NULL if not
    drawn), one row per row of ``docs``. Only documents of ``least_words``
    words or more can be drawn; ties go to the smaller doc_id. A NULL or
    empty text has no features and weight 0. Repeated rows are documents of
    their own, ranked next to each other. A row without doc_id has no score
    and is not drawn. Columns other than doc_id and text are not used.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    draw = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not draw:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    candidates = scored.where(eligible)
    cut = kth_greatest(candidates, "score", draw)
    ties = candidates.where(F.col("score") == cut).select((-F.col("doc_id")).alias("place"))
    last = -kth_greatest(ties, "place", draw - candidates.where(F.col("score") > cut).count())
    chosen = eligible & ((F.col("score") > cut) | ((F.col("score") == cut) & (F.col("doc_id") <= last)))
    rank = F.when(F.col("rank") <= draw, F.col("rank")).cast("long").alias("rank")  # copies of the last one may exceed it
    drawn = _ranked(scored.where(chosen).select(*columns)).select(*columns, rank)
    return drawn.unionByName(scored.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the 5 % of documents whose wording is most like the benchmark texts."""
    return resample(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
