"""Find passages of a benchmark in documents.

Windows as long as a benchmark item slide over the places where a document
shares a shingle with an item. A window and the items of its length are
compared by SimHash over their words: fingerprints are cut into blocks of
which one differs in at most one bit if all of them differ in ``MOST_BITS``,
so looking up every block with each bit flipped finds all items within that
distance. The weighted shingles of window and item then decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.corpus import read_corpus, stored, text_slices
from pagepulse.llm.words import RangeHash, split_words

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit and width
MOST_BITS = 2 * len(BLOCKS) - 1
# Items that one pass over the documents compares; more take further passes.
ITEMS_PER_PASS = 20_000
MATCHES = "doc_id long, item_id long, similarity double, first_word long"


def _simhash(words: np.ndarray) -> np.ndarray:
    """SimHash of each row of word hashes."""
    found = np.empty(len(words), np.uint64)
    step = max(1, (1 << 17) // max(words.shape[1], 1))
    for at in range(0, len(words), step):
        part = np.ascontiguousarray(words[at : at + step])
        bits = np.unpackbits(part.view(np.uint8).reshape(*part.shape, 8), axis=2, bitorder="little")
        most = bits.sum(axis=1, dtype=np.int32) * 2 > part.shape[1]
        found[at : at + step] = np.packbits(most.reshape(len(part), 64), axis=1, bitorder="little").view("<u8")[:, 0]
    return found


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, in one array."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class ItemsOfLength:
    """The items with one number of words, found by fingerprint."""

    def __init__(self, items: list[int], words: np.ndarray):
        self.items, self.prints = np.array(items), _simhash(words)
        self._blocks = []
        for at, width in BLOCKS:
            flips = np.array([0, *(1 << k for k in range(width))], np.uint64)
            values = self._block(self.prints, at, width)[:, None] ^ flips
            order = np.argsort(values, axis=None, kind="stable")
            self._blocks.append((values.ravel()[order], order // len(flips)))

    @staticmethod
    def _block(prints: np.ndarray, at: int, width: int) -> np.ndarray:
        return prints >> np.uint64(at) & np.uint64((1 << width) - 1)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (position in ``prints``, item) at most ``MOST_BITS`` apart."""
        pairs = []
        for (at, width), (values, owners) in zip(BLOCKS, self._blocks):
            wanted = self._block(prints, at, width)
            low, high = np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right")
            pairs.append(np.repeat(np.arange(len(prints)), high - low) * len(self.items) + owners[_spread(low, high - low)])
        window, owner = np.divmod(np.unique(np.concatenate(pairs)), len(self.items))
        close = np.bitwise_count(prints[window] ^ self.prints[owner]) <= MOST_BITS
        return window[close], self.items[owner[close]]


class Benchmark:
    """Items prepared for comparison; those without words match nothing."""

    def __init__(self, texts: list[str]):
        words = split_words(pa.array(texts, pa.string()), plain=True)
        hashes = words.hashes()
        ranges = RangeHash(hashes)
        self.shingles: list[Counter] = []
        by_length: dict[int, list[int]] = {}
        lengths: dict[int, dict[int, set[int]]] = {}  # by words of a shingle, then shingle: lengths of the items with it
        for item, (start, count) in enumerate(zip(words.first, words.counts)):
            size = min(SHINGLE_WORDS, int(count))
            starts = start + np.arange(count - size + 1) if size else np.empty(0, int)
            own = ranges(starts, starts + size).tolist()
            self.shingles.append(Counter(own))
            if size:
                by_length.setdefault(int(count), []).append(item)
                for shingle in own:
                    lengths.setdefault(size, {}).setdefault(shingle, set()).add(int(count))
        self.by_length = {
            n: ItemsOfLength(items, np.stack([hashes[words.first[i] : words.first[i] + n] for i in items]))
            for n, items in by_length.items()
        }
        self._known = {}
        for size, found in lengths.items():
            listed = sorted((shingle, n) for shingle, every in found.items() for n in every)
            self._known[size] = (np.array([x[0] for x in listed], np.uint64), np.array([x[1] for x in listed]))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of the best window for each text and similar item."""
        words = split_words(texts, plain=True)
        hashes, left, row = words.hashes(), words.runs_left(), words.row
        ranges, best = RangeHash(hashes), {}
        for size, (known, lengths) in self._known.items():
            starts = np.flatnonzero(left >= size)
            shingles = ranges(starts, starts + size)
            low = np.searchsorted(known, shingles)
            hit = known[np.minimum(low, len(known) - 1)] == shingles
            starts, low = starts[hit], low[hit]
            count = np.searchsorted(known, shingles[hit], "right") - low
            at, wanted = np.repeat(starts, count), lengths[_spread(low, count)]
            for length in np.unique(wanted):
                self._compare(int(length), size, at[wanted == length], words, hashes, ranges, row, best)
        for (text, item), (similarity, first) in sorted(best.items()):
            yield text, item, similarity, first

    def _compare(self, length, size, hits, words, hashes, ranges, row, best) -> None:
        """Try every window of ``length`` words that holds a shared shingle; a shorter text is one window."""
        first, end = words.first[row[hits]], words.first[row[hits] + 1]
        low = np.maximum(hits - length + size, first)
        high = np.maximum(np.minimum(hits, end - length), first)
        low = np.minimum(low, high)
        windows = np.unique(_spread(low, high - low + 1))
        ends = np.minimum(windows + length, words.first[row[windows] + 1])
        items = self.by_length[length]
        for count in np.unique(ends - windows):
            same = windows[ends - windows == count]
            for at in range(0, len(same), 4096):
                part = same[at : at + 4096]
                near, found = items.near(_simhash(hashes[part[:, None] + np.arange(count)]))
                for start, item in zip(part[near].tolist(), found.tolist()):
                    shingles = start + np.arange(max(count - size + 1, 0))
                    own, theirs = Counter(ranges(shingles, shingles + size).tolist()), self.shingles[item]
                    shared = (own & theirs).total()
                    similarity = shared / (own.total() + theirs.total() - shared)
                    text = int(row[start])
                    if similarity >= LEAST_SIMILARITY and similarity > best.get((text, item), (0.0, 0))[0]:
                        best[text, item] = similarity, start - int(words.first[text])


def _one_pass(docs: DataFrame, ids: list[int | None], texts: list[str]) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(texts)
        for batch in text_slices(batches):
            found = list(benchmark.matches(batch.column("text")))
            if found:
                text, item, similarity, first = zip(*found)
                columns = [
                    batch.column("doc_id").take(pa.array(text)), pa.array([ids[x] for x in item], pa.int64()),
                    pa.array(similarity, pa.float64()), pa.array(first, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity", "first_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, MATCHES)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for each document with a passage like a benchmark item.

    Similarity is the weighted Jaccard index of shingles of five words, case
    and punctuation ignored, from ``LEAST_SIMILARITY`` on; an item of fewer
    words is one shingle. NULL texts and texts without words match nothing.
    Repeated rows of either table give repeated rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator()
    found = None
    while part := list(islice(items, ITEMS_PER_PASS)):
        matches = _one_pass(docs, [x["item_id"] for x in part], [x["text"] for x in part])
        if found is None and len(part) < ITEMS_PER_PASS:
            return matches
        matches = stored(matches)
        found = matches if found is None else found.union(matches)
    return found if found is not None else docs.sparkSession.createDataFrame([], MATCHES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark table, with the item and the place."""
    return find_benchmark_passages(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
