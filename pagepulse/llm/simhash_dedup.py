"""Near-duplicate documents by SimHash fingerprints at most three bits apart.

A fingerprint is cut into three segments. The perfect Golay code puts every
23-bit word within three bits of exactly one codeword, so two segments that
differ in one bit have the same nearest codeword or each other's among the
next nearest. Three differing bits leave a segment without one and another
with at most one, or one in each; keys made of segments and codewords for
these cases bring every such pair together, and the bits are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.corpus import read_corpus, stored, text_slices
from pagepulse.llm.graph import components

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # polynomial of the (23, 12) Golay code


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned 64-bit number.

    A bit is set if more than half of the shingles' XXH64 hashes (seed 42)
    have it. Fewer words make one shingle; no words give 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    counts, total = np.zeros(64, np.int64), len(words) - shingle_words + 1
    for start in range(0, total, 1 << 16):  # bounds the memory for very long texts
        part = words[start : start + (1 << 16) + shingle_words - 1]
        hashes = [digest(join(x), 42) for x in zip(*(part[k:] for k in range(shingle_words)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's bits as a signed long; NULL texts are empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(x, shingle_words) for x in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class GolayCode:
    """Codewords near 23-bit words, by tables over the 2,048 remainders."""

    def __init__(self):
        unit = [self._remainder(1 << k) for k in range(23)]
        self._bytes = [np.array([self._remainder(b << s) for b in range(256)], np.int64) for s in (0, 8, 16)]
        self.nearest = np.zeros(2048, np.int64)  # the at most three bits to flip
        following: list[list[int]] = [[] for _ in range(2048)]  # four bits to flip, where three are needed at least
        for weight in range(5):
            for places in itertools.combinations(range(23), weight):
                rest, flips = 0, 0
                for k in places:
                    rest, flips = rest ^ unit[k], flips | 1 << k
                if weight < 4:
                    self.nearest[rest] = flips
                elif bin(self.nearest[rest]).count("1") == 3:
                    following[rest].append(flips)
        # Five others or none; rows without any repeat the nearest.
        self.near = np.array([[self.nearest[k], *(f or [self.nearest[k]] * 5)] for k, f in enumerate(following)])

    @staticmethod
    def _remainder(word: int) -> int:
        for k in range(23, 10, -1):
            if word >> k & 1:
                word ^= GENERATOR << (k - 11)
        return word

    def _rest(self, words: np.ndarray) -> np.ndarray:
        low, middle, high = self._bytes
        return low[words & 255] ^ middle[words >> 8 & 255] ^ high[words >> 16]

    def codeword(self, words: np.ndarray) -> np.ndarray:
        """The nearest codeword, as a column."""
        return (words ^ self.nearest[self._rest(words)])[:, None]

    def codewords(self, words: np.ndarray) -> np.ndarray:
        """The nearest codeword and the five next ones, if any; repeats fill the row."""
        return words[:, None] ^ self.near[self._rest(words)]


def _keys(prints: np.ndarray, code: GolayCode) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(side, row, key): a pair within three bits shares a key between either one's side 0 and the other's side 1."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    one, some = [code.codeword(x) for x in parts], [code.codewords(x) for x in parts]
    every = np.arange(len(prints))

    def combined(table: int, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grid = np.full((len(prints), 1), table, np.uint64)
        for column in columns:
            grid = (grid[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + column[:, None, :].astype(np.uint64)).reshape(len(prints), -1)
            grid ^= grid >> np.uint64(29)
        rows, keys = np.repeat(every, grid.shape[1]), grid.ravel()
        order = np.lexsort((keys, rows))
        rows, keys = rows[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        return rows[new], keys[new].view(np.int64)

    for table, (same, close) in enumerate(itertools.permutations(range(3), 2)):
        yield 0, *combined(table, parts[same][:, None], one[close])
        yield 1, *combined(table, parts[same][:, None], some[close])
    yield 0, *combined(6, some[0], one[1], one[2])
    yield 1, *combined(6, one[0], some[1], some[2])


def fingerprint_links(distinct: DataFrame, most_bits: int = 3) -> DataFrame:
    """All pairs (a, b) of different fingerprints at most ``most_bits`` (0 to 3) apart.

    ``distinct`` holds each fingerprint once.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the keys find pairs up to three bits apart")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = GolayCode()
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                prints = batch.column(0).slice(start, 4096).to_numpy().view(np.uint64)
                for side, rows, keys in _keys(prints, code):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), side, np.int8)), pa.array(keys), pa.array(prints[rows].view(np.int64))],
                        ["side", "key", "fingerprint"],
                    )

    keyed = stored(distinct.select("fingerprint").mapInArrow(run, "side byte, key long, fingerprint long"))
    left = keyed.where("side = 0").select("key", F.col("fingerprint").alias("a"))
    right = keyed.where("side = 1").select("key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    return left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): the least doc_id reachable over links between fingerprints.

    Equal fingerprints are linked, and so are those at most ``most_bits``
    apart. NULL and empty texts have fingerprint 0. Repeated doc_ids are
    nodes with several fingerprints only in so far as each row is linked for
    itself; rows without a doc_id take part but never name a group.
    """
    printed = stored(fingerprints(docs, shingle_words))
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    groups = components(fingerprint_links(distinct, most_bits))
    joined = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    of = joined.join(named, "component").select("fingerprint", "component_id")
    return printed.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
