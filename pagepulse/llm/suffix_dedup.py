"""Remove byte strings that occurred earlier in a corpus, found with suffix arrays.

Every window of 100 bytes is marked by one of the places in it, chosen by
content, so equal windows are marked alike. Only places whose name comes
again can belong to repeated windows; the bytes around them are the
fragments that are sorted. Where one name has more fragments than a task
should sort, longer places name their windows anew, until each name has few.
Fragments are dealt to tasks by name, equal ones once, and each task sorts
the suffixes of its fragments by the difference-cover method: triples at two
of three positions are sorted and named, names are sorted in the same way
until all differ, the remaining suffixes are merged in, and neighbours with
an equal prefix are repeats.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.corpus import discard, read_corpus, stored, text_slices
from pagepulse.llm.repeats import listed_values, one_for_each, with_repeated_names
from pagepulse.llm.words import RangeHash, byte_codes, sliding, text_bytes

PLACE_BYTES = 32  # bytes that name a place at first
SLICE_BYTES = 1 << 20  # text whose windows a task holds at a time
SHARD_BYTES = 1 << 20  # fragments that one task sorts at a time
NAME_BYTES = 1 << 18  # different fragments of one name that are sorted together
FRAGMENTS = "name long, fragment binary, doc_id long, at long"
FIRSTS = "doc_id long, at long, length int"
KEPT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; codes are integers from 1 to 2**21 - 2, at most 2**21 - 4 of them."""
    n, bits = len(codes), 21
    if n < 3:
        return np.array(sorted(range(n), key=lambda k: codes[k:].tolist()), np.int64)
    padded = np.concatenate([codes.astype(np.int64), np.zeros(3, np.int64)])
    # One extra place, past the end, keeps the halves of the recursion apart where n % 3 is 1.
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = padded[sampled] << 2 * bits | padded[sampled + 1] << bits | padded[sampled + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    order = np.argsort(names) if len(distinct) == len(sampled) else suffix_array(names + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    sampled = sampled[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(padded[rest] << bits | rank[rest + 1], kind="stable")]
    # How many of the remaining suffixes come before each sampled one; the compared ranks are all of sampled suffixes.
    before = np.empty(len(sampled), np.int64)
    one = sampled % 3 == 1
    before[one] = np.searchsorted(padded[rest] << bits | rank[rest + 1], padded[sampled[one]] << bits | rank[sampled[one] + 1])

    def pair(at: np.ndarray) -> np.ndarray:
        return padded[at] << 2 * bits | padded[at + 1] << bits | rank[at + 2]

    before[~one] = np.searchsorted(pair(rest), pair(sampled[~one]))
    merged = np.empty(n, np.int64)
    places = np.arange(len(sampled)) + before
    merged[places] = sampled
    free = np.ones(n, bool)
    free[places] = False
    merged[free] = rest
    return merged


def _equal_prefixes(data: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` (8 or more) bytes at each pair of places are equal."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = np.ascontiguousarray(words).view(np.uint64)[:, 0]
    equal = np.ones(len(left), bool)
    for at in [*range(0, size - 8, 8), size - 8]:
        equal &= words[left + at] == words[right + at]
    return equal


class Places:
    """The windows of ``size`` bytes of a slice of texts, each with the place of ``width`` bytes that marks it."""

    def __init__(self, texts: pa.Array, size: int, width: int = PLACE_BYTES):
        self.data, self.bounds = text_bytes(texts)
        self.size, self.width, total = size, width, len(self.data)
        self.row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.bounds))
        self.starts = self.marks = np.empty(0, np.int64)
        if total < size:
            return
        self.names = RangeHash(byte_codes(self.data)).each(width) >> np.uint64(1)
        self.marks = sliding(self.names, size - width + 1, np.minimum)
        self.starts = np.flatnonzero(self.row[: total - size + 1] == self.row[size - 1 :])
        self.marks = self.marks[self.starts]

    def marking(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, name, whether at two places) of the places that mark a window."""
        if not len(self.starts):
            return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
        # The greatest mark among the windows over a place is its own name if it marks one of them.
        marks = np.zeros(len(self.data) + self.size, np.uint64)
        marks[self.starts + self.size - self.width] = self.marks
        most = sliding(marks, self.size - self.width + 1, np.maximum)[: len(self.names)]
        places = np.flatnonzero((most == self.names) & (self.row[: len(self.names)] == self.row[self.width - 1 :]))
        return one_for_each(self.row[places].astype(np.int64), self.names[places])

    def repeatable(self, batch: pa.RecordBatch) -> np.ndarray:
        """Windows (places in ``starts``) marked by a name that comes again somewhere."""
        opens = np.ones(len(self.marks), bool)
        opens[1:] = self.marks[1:] != self.marks[:-1]
        again = np.isin(self.marks[opens].astype(np.int64), listed_values(batch, "names"))
        return np.flatnonzero(again[np.cumsum(opens) - 1])

    def fragments(self, chosen: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        """The bytes under each run of chosen windows with one mark; equal ones of a text once, at their first place.

        ``ids`` and ``offsets`` tell which document each text is from, and where in it the text starts.
        """
        starts, marks = self.starts[chosen], self.marks[chosen]
        # Runs are at most as long as a window has places, so a fragment has fewer than two windows' bytes.
        opens = np.ones(len(starts), bool)
        opens[1:] = (np.diff(starts) != 1) | (marks[1:] != marks[:-1])
        begin = np.flatnonzero(opens)
        since = np.arange(len(starts)) - np.repeat(begin, np.diff(np.append(begin, len(starts))))
        opens |= since % (self.size - self.width + 1) == 0
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        data, seen, rows = self.data.tobytes(), set(), []
        for a, b, name in zip(starts[first].tolist(), (starts[last] + self.size).tolist(), marks[first].tolist()):
            text, part = int(self.row[a]), data[a:b]
            if (text, part) not in seen:
                seen.add((text, part))
                rows.append((name, part, int(ids[text]), int(offsets[text]) + a - int(self.bounds[text])))
        names, parts, docs, at = zip(*rows) if rows else ((), (), (), ())
        columns = [pa.array(names, pa.int64()), pa.array(parts, pa.binary()), pa.array(docs, pa.int64()), pa.array(at, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["name", "fragment", "doc_id", "at"])


def _fragments(docs: DataFrame, size: int) -> DataFrame:
    """Different fragments of all documents, each with the document and place of the first one equal to it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most_bytes=SLICE_BYTES):
            found = Places(batch.column("text"), size)
            yield found.fragments(found.repeatable(batch), batch.column("doc_id").to_numpy(), np.zeros(batch.num_rows, np.int64))

    same = docs.mapInArrow(run, FRAGMENTS).groupBy("name", "fragment")
    return same.agg(F.min("doc_id").alias("doc_id"), F.min_by("at", "doc_id").alias("at"))


def _renamed(fragments: DataFrame, size: int, width: int) -> DataFrame:
    """The windows of fragments under the names of longer places, as smaller fragments."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Places(batch.column("fragment"), size, width)
            yield found.fragments(np.arange(len(found.starts)), batch.column("doc_id").to_numpy(), batch.column("at").to_numpy())

    same = fragments.mapInArrow(run, FRAGMENTS).groupBy("name", "fragment")
    return same.agg(F.min(F.struct("doc_id", "at")).alias("first")).select("name", "fragment", "first.*")


def _sortable(fragments: DataFrame, size: int) -> list[DataFrame]:
    """Stored fragments of which no name has more than ``NAME_BYTES``, in tables by the length of their places.

    A place as long as a window names equal windows only, of which one is left.
    """
    tables, width = [], PLACE_BYTES
    while width < size:
        many = fragments.groupBy("name").agg(F.sum(F.length("fragment")).alias("bytes")).where(F.col("bytes") > NAME_BYTES)
        many = stored(many.select("name"))
        if many.isEmpty():
            break
        tables.append(fragments.join(many, "name", "left_anti"))
        width = (width + size + 1) // 2
        fragments = stored(_renamed(fragments.join(many, "name", "left_semi"), size, width))
    return [*tables, fragments]


def _first_windows(rows: pa.Table, size: int) -> pa.Table:
    """Runs of windows (document, place, length) that no earlier window equals, among the fragments of one shard."""
    parts = rows.column("fragment").to_pylist()
    sizes = np.array([len(x) for x in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(parts)), sizes)
    inside = np.arange(len(data)) - (ends - sizes)[owner]
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[inside[order] + size <= sizes[owner[order]]]
    new = np.ones(len(order), bool)
    new[1:] = ~_equal_prefixes(data, order[:-1], order[1:], size)
    _, doc = np.unique(rows.column("doc_id").to_numpy(), return_inverse=True)
    place = rows.column("at").to_numpy()[owner[order]] + inside[order]
    earliest = np.lexsort((place, doc[owner[order]], np.cumsum(new)))
    first = order[earliest[np.flatnonzero(new)]]
    first.sort()
    opens = np.ones(len(first), bool)
    opens[1:] = (np.diff(first) != 1) | (np.diff(owner[first]) != 0)
    begin = np.flatnonzero(opens)
    length = np.diff(np.append(begin, len(first))).astype(np.int32)
    of = owner[first[begin]]
    at = rows.column("at").to_numpy()[of] + inside[first[begin]]
    return pa.table({"doc_id": rows.column("doc_id").to_numpy()[of], "at": at, "length": length})


def remove_earlier_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """Take out every UTF-8 byte covered by a string of ``size`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the
    same one; strings never cross documents. Returns ``doc_id``, the ``kept``
    bytes, ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed
    runs. NULL texts are empty. Rows with the same doc_id count as one
    document; those without one are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_repeated_names(docs, lambda texts: Places(texts, size).marking(), SLICE_BYTES)
    again = docs.where("names IS NOT NULL")
    # Equal fragments need sorting once; only the earliest can hold first windows.
    fragments = stored(_fragments(again, size))
    dealt = functools.reduce(DataFrame.union, _sortable(fragments, size))
    shards = int((dealt.agg(F.sum(F.length("fragment"))).first()[0] or 0) // SHARD_BYTES * 2 + 1)
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("name"), F.lit(shards)))
    first = dealt.groupBy("shard").applyInArrow(lambda rows: _first_windows(rows, size), FIRSTS)
    first = stored(first.groupBy("doc_id").agg(F.collect_list(F.struct("at", "length")).alias("first")))
    discard(dealt)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most_bytes=SLICE_BYTES):
            found = Places(batch.column("text"), size)
            gone = np.zeros(len(found.data) + 1, bool)
            gone[found.starts[found.repeatable(batch)]] = True
            for start, listed in zip(found.bounds, batch.column("first")):
                if listed.is_valid:
                    at, length = (listed.values.field(k).to_numpy() for k in (0, 1))
                    for a, b in zip((start + at).tolist(), (start + at + length).tolist()):
                        gone[a:b] = False
            cover = gone[:-1].astype(np.int64)
            cover[size:] -= gone[:-1][:-size] if len(cover) > size else 0
            yield _kept(batch.column("doc_id"), found.data, found.bounds, np.cumsum(cover) > 0)

    def keep_or_drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most_bytes=SLICE_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            dropped = batch.column("copied").to_numpy(zero_copy_only=False) & (np.diff(bounds) >= size)
            yield _kept(batch.column("doc_id"), data, bounds, np.repeat(dropped, np.diff(bounds)))

    partly = again.join(first, "doc_id", "left").mapInArrow(cut, KEPT)
    return partly.union(docs.where("names IS NULL").mapInArrow(keep_or_drop, KEPT))


def _kept(ids: pa.Array, data: np.ndarray, bounds: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
    """The bytes of each text that are not removed."""
    texts, counts, spans = [], [], []
    for start, end in zip(bounds[:-1], bounds[1:]):
        gone = removed[start:end]
        texts.append(data[start:end][~gone].tobytes())
        counts.append(int(gone.sum()))
        spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
    columns = [ids, pa.array(texts, pa.binary()), pa.array(np.diff(bounds)), pa.array(counts, pa.int64()), pa.array(spans, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def earlier_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs, and a digest of the bytes that are left."""
    kept = remove_earlier_bytes(read_corpus(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
