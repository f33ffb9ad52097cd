"""Remove passages of words that occurred earlier in a corpus, found by recompression.

Rounds of pairing shrink each document: a symbol on the "left" side joins a
following symbol on the "right" side, where its side depends on its name
only, and the new symbol's name on the two names. Names are hashes of the
words they stand for, so all tasks give equal runs of words equal names
without asking each other, except near the ends of the run. The borders that
are left after the rounds therefore fall at the same places in every copy of
a passage. One border of every window, named by the words around it, is
counted over the corpus; only windows around names that occur again are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.corpus import read_corpus, stored, text_slices
from pagepulse.llm.repeats import listed_values, one_for_each, with_repeated_names
from pagepulse.llm.words import RangeHash, Words, mix, sliding, split_words

ROUNDS = 3
# A border after all rounds depends on this many words at either side, and no two borders are further apart than twice that.
CONTEXT = 2 ** (ROUNDS - 1)
LEAST_WINDOW = 4 * CONTEXT - 1
WINDOWS = "doc_id long, name long, check int"
KEPT = "doc_id long, text string, n_words long, n_removed long"


def _borders(names: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Indices of the words at which a symbol starts after all rounds."""
    starts = np.arange(len(names))
    for turn in range(ROUNDS):
        left = mix(names + np.uint64(turn)) >> np.uint64(63) == 1
        joins = np.zeros(len(names), bool)
        joins[:-1] = left[:-1] & ~left[1:] & (row[starts[:-1]] == row[starts[1:]])
        joined = np.flatnonzero(joins)
        names = names.copy()
        names[joined] = mix(names[joined] * np.uint64(3) + names[joined + 1])
        kept = np.ones(len(names), bool)
        kept[joined + 1] = False
        names, starts = names[kept], starts[kept]
    return starts


class Windows:
    """The windows of ``size`` words of a slice of texts: where they start, and the border name that marks each."""

    def __init__(self, texts: pa.Array, size: int):
        self.words, self.size = split_words(texts), size
        self.row, left = self.words.row, self.words.runs_left()
        hashes = self.words.hashes()
        self._ranges = RangeHash(hashes)
        self.starts = np.flatnonzero(left >= size)
        since = np.arange(len(self.row)) - self.words.first[self.row]
        borders = _borders(hashes, self.row)
        # Borders whose words at either side are cut off by the text's ends lie inside no window.
        self.borders = borders[(since[borders] >= CONTEXT) & (left[borders] >= CONTEXT)]
        self.names = self._ranges(self.borders - CONTEXT, self.borders + CONTEXT) >> np.uint64(1)
        named = np.full(len(self.row), np.iinfo(np.uint64).max, np.uint64)
        named[self.borders] = self.names
        self.marks = np.empty(0, np.uint64)
        if len(self.starts):
            self.marks = sliding(named, size - 2 * CONTEXT + 1, np.minimum)[self.starts + CONTEXT]

    def marking(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, name, whether at two places) of the borders that mark a window."""
        text = self.row[self.borders]
        spread = np.uint64(0x9E3779B97F4A7C15)
        used = np.isin(
            self.names + text.astype(np.uint64) * spread, self.marks + self.row[self.starts].astype(np.uint64) * spread
        )
        return one_for_each(text[used], self.names[used])

    def identify(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """96 bits that stand for the words of each chosen window."""
        starts, half = self.starts[chosen], self.size // 2
        whole = self._ranges(starts, starts + self.size)
        parts = self._ranges(starts, starts + half) * np.uint64(3) ^ self._ranges(starts + half, starts + self.size)
        return whole.view(np.int64), (mix(parts) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _repeatable(found: Windows, batch: pa.RecordBatch) -> np.ndarray:
    """Windows marked by a name that occurs again somewhere."""
    return np.flatnonzero(np.isin(found.marks.view(np.int64), listed_values(batch, "names")))


def repeatable_windows(docs: DataFrame, size: int) -> DataFrame:
    """Windows of each document around its listed ``names``; a document's equal windows come once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = Windows(batch.column("text"), size)
            chosen = _repeatable(found, batch)
            name, check = found.identify(chosen)
            text = found.row[found.starts[chosen]]
            first = _first_of_each(text, name, check)
            ids = batch.column("doc_id").to_numpy()[text[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(name[first]), pa.array(check[first])], ["doc_id", "name", "check"]
            )

    return docs.mapInArrow(run, WINDOWS)


def _first_of_each(text: np.ndarray, name: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Which windows are the first with their words in their text."""
    order = np.lexsort((check, name, text))
    same = np.zeros(len(order), bool)
    for column in (text, name, check):
        same[1:] |= np.diff(column[order]) != 0
    same[:1] = True
    first = np.zeros(len(order), bool)
    first[order[same]] = True
    return first


def remove_earlier_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """Take out every word covered by a window of ``size`` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the
    same one. Returns ``doc_id``, the words left as ``text``, joined by one
    space, ``n_words`` and ``n_removed``. NULL texts have no words. Rows with
    the same doc_id count as one document; those without one are left out.
    ``size`` is at least ``LEAST_WINDOW``.
    """
    if size < LEAST_WINDOW:
        raise ValueError(f"windows need at least {LEAST_WINDOW} words")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_repeated_names(docs, lambda texts: Windows(texts, size).marking())
    windows = stored(repeatable_windows(docs.where("names IS NOT NULL"), size))
    earliest = windows.groupBy("name", "check").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
    later = windows.join(earliest.where("docs > 1"), ["name", "check"]).where("doc_id > first")
    later = later.groupBy("doc_id").agg(F.collect_list("name").alias("later"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = Windows(batch.column("text"), size)
            chosen = _repeatable(found, batch)
            name, check = found.identify(chosen)
            text = found.row[found.starts[chosen]]
            gone = ~_first_of_each(text, name, check) | _in_own_list(batch, "later", text, name)
            cover = np.zeros(len(found.row) + 1, np.int64)
            np.add.at(cover, found.starts[chosen[gone]], 1)
            np.add.at(cover, found.starts[chosen[gone]] + size, -1)
            yield _kept(batch.column("doc_id"), found.words, np.cumsum(cover[:-1]) == 0)

    def keep_or_drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            dropped = batch.column("copied").to_numpy(zero_copy_only=False) & (words.counts >= size)
            yield _kept(batch.column("doc_id"), words, np.repeat(~dropped, words.counts))

    partly = docs.where("names IS NOT NULL").join(later, "doc_id", "left").mapInArrow(cut, KEPT)
    return partly.union(docs.where("names IS NULL").mapInArrow(keep_or_drop, KEPT))


def _in_own_list(batch: pa.RecordBatch, column: str, text: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Whether each name is in the list of its own text."""
    lists = batch.column(column)
    sizes = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
    listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    spread = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(name.view(np.uint64) + text.astype(np.uint64) * spread, listed + owner * spread)


def _kept(ids: pa.Array, words: Words, keep: np.ndarray) -> pa.RecordBatch:
    """The kept words of each text, joined by one space."""
    data, texts, removed = words.data.tobytes(), [], []
    for first, end in zip(words.first[:-1], words.first[1:]):
        own = keep[first:end]
        starts, ends = words.starts[first:end][own].tolist(), words.ends[first:end][own].tolist()
        texts.append(b" ".join([data[a:b] for a, b in zip(starts, ends)]))
        removed.append(int(end - first - own.sum()))
    columns = [ids, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(removed, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])


def earlier_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of words, number of removed ones, and a digest of the words that are left."""
    kept = remove_earlier_passages(read_corpus(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
