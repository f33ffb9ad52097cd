"""Find stretches of words that repeat with a fixed period, and keep one period of each.

The suffixes of a text are classes of equal beginnings. They are united from
the longest common prefix (LCP) down, as in Kruskal's algorithm, each class
with its positions in order. Two positions that become neighbours at a
distance within the LCP start a run: the text repeats itself at that distance.
Only texts in which four words come twice are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.corpus import text_slices
from pagepulse.llm.words import SPACES, Words, split_words

RUN = "struct<start: long, length: long, period: long>"
_SPACE = np.isin(np.arange(256), list(SPACES))


def _word_codes(words: Words) -> np.ndarray:
    """A number for each word, equal only for equal words."""
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    letters = words.data[~_SPACE[words.data]]
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Place of each key among the different ones, from 1."""
    return np.unique(keys, return_inverse=True)[1] + 1


def _double(ranks: np.ndarray, width: int, left: np.ndarray) -> np.ndarray:
    """Ranks of stretches twice as wide; ``left`` counts the words up to the end of each text."""
    after = np.zeros(len(ranks), np.int64)
    inside = np.flatnonzero(left > width)
    after[inside] = ranks[inside + width]
    return _ranks(ranks * (len(ranks) + 1) + after)


def suffix_neighbours(codes: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted suffixes of every text: two positions and their LCP, if it is ``least`` or more.

    ``text`` numbers the text of each word, in order. Takes about 100 bytes a
    word, more if very long passages repeat.
    """
    sizes = np.bincount(text)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    levels = [_ranks(text * (codes.max(initial=0) + 1) + codes)]
    while levels[-1].max(initial=0) < len(text):
        levels.append(_double(levels[-1], 1 << (len(levels) - 1), left))
    order = np.empty(len(text), np.int64)
    order[levels[-1] - 1] = np.arange(len(text))
    a, b = order[:-1], order[1:]
    same = text[a] == text[b]
    a, b = a[same], b[same]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        rows = np.flatnonzero(common < np.minimum(left[a], left[b]))
        at = common[rows]
        common[rows[levels[k][a[rows] + at] == levels[k][b[rows] + at]]] += 1 << k
    keep = common >= least
    return a[keep], b[keep], common[keep]


def _new_neighbours(few: list[int], many: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs that stand side by side in the union of two ordered sets, but in neither of them."""
    places = [bisect_left(many, x) for x in few]
    for k, (x, at) in enumerate(zip(few, places)):
        if at and (not k or places[k - 1] != at):
            yield many[at - 1], x
        if at < len(many) and (k + 1 == len(few) or places[k + 1] != at):
            yield x, many[at]


def _unite(few: list[int], many: list[int]) -> None:
    if len(few) * 16 > len(many):
        many.extend(few)
        many.sort()  # merges the two ordered parts
    else:
        for x in few:
            many.insert(bisect_left(many, x), x)


def least_common(least_words: int, least_repeats: int) -> int:
    """The least LCP of two positions that start a run."""
    return -(-least_words * (least_repeats - 1) // least_repeats)


def runs(codes: np.ndarray, text: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run in the words of texts, by start and period.

    A position starts a run of smallest period q and length n exactly if its
    LCP with the position q on is n - q; no position between them shares as
    much, so the two become neighbours when their classes unite.
    """
    a, b, common = suffix_neighbours(codes, text, least_common(least_words, least_repeats))
    order = np.argsort(-common, kind="stable")
    classes: dict[int, list[int]] = {}
    found = []
    for x, y, size in zip(a[order].tolist(), b[order].tolist(), common[order].tolist()):
        few, many = classes.setdefault(x, [x]), classes.setdefault(y, [y])
        if len(few) > len(many):
            few, many = many, few
        for start, other in _new_neighbours(few, many):
            period = other - start
            if size + period >= max(least_words, least_repeats * period):
                found.append((start, size + period, period))
        _unite(few, many)
        for position in few:
            classes[position] = many
    return sorted(
        run for run in found
        if not run[0] or text[run[0] - 1] != text[run[0]] or codes[run[0] - 1] != codes[run[0] - 1 + run[2]]
    )


def collapse_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """(doc_id, text, runs): texts with only the first period of each run left, and the runs as they were.

    A run is a stretch of at least ``least_words`` words and ``least_repeats``
    (two or more) smallest periods that no neighbouring word continues; it is
    given as start (word number from 0), length and period, by start and
    period. A word goes if any run holds it after its first period. Words are
    what white space of ASCII separates; those left are joined by one space. A
    NULL or empty text has no words. Every row is handled on its own, repeated
    ids too; other columns are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            column = batch.column("text")
            words = split_words(column)
            found, gone = _slice_runs(words, least_words, least_repeats)
            texts, lists = [], [[] for _ in range(len(column))]
            for row, one in found:
                lists[row].append(one)
            for row, text in enumerate(column.cast(pa.large_binary())):
                kept = text.as_py().split()
                if lists[row]:
                    kept = [w for w, g in zip(kept, gone[words.first[row] : words.first[row + 1]].tolist()) if not g]
                texts.append(b" ".join(kept))
            kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
            starts = [[dict(zip(("start", "length", "period"), one)) for one in x] for x in lists]
            columns = [batch.column("doc_id"), pc.cast(pa.array(texts, pa.binary()), pa.string()), pa.array(starts, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "runs"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, f"doc_id long, text string, runs array<{RUN}>")


def _slice_runs(words: Words, least_words: int, least_repeats: int) -> tuple[list[tuple[int, tuple[int, int, int]]], np.ndarray]:
    """The runs of each text with its row, word numbers counted within the text; and which words of all go."""
    codes, row = _word_codes(words), words.row
    gone = np.zeros(len(codes) + 1, np.int64)
    place = np.arange(len(codes))
    if least_common(least_words, least_repeats) >= 4:
        left = words.runs_left()
        ranks = _ranks(row * (codes.max(initial=0) + 1) + codes)
        for width in (1, 2):
            ranks = _double(ranks, width, left)
        repeating = np.zeros(len(words.counts), bool)
        repeating[row[np.bincount(ranks)[ranks] > 1]] = True
        place = np.flatnonzero(repeating[row])
    text = np.unique(row[place], return_inverse=True)[1]
    found = []
    for start, length, period in runs(codes[place], text, least_words, least_repeats):
        at = int(place[start])
        found.append((int(row[at]), (at - int(words.first[row[at]]), length, period)))
        gone[at + period] += 1
        gone[at + length] -= 1
    return found, np.cumsum(gone)[:-1] > 0


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the text that is left.

    Of equally long runs the one that starts first counts, then the one of the
    least period. A text without runs has NULLs there.
    """
    order = F.transform("runs", lambda x: F.struct(x["length"], (-x["start"]).alias("start"), (-x["period"]).alias("period")))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    return (
        collapse_runs(docs)
        .withColumn("longest", F.array_max(order))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2(F.col("text"), 256).alias("collapsed_sha256"),
        )
    )
