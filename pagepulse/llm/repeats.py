"""Which texts may share a passage, found by counting names of places over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.corpus import SLICE_BYTES, discard, stored, text_slices

NAMES = "text_id long, name long, twice boolean"
# From a column of texts to (row, name, whether the text has it at two places), each row and name once.
Marking = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def listed_values(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """All different values in a column of lists of longs."""
    return np.unique(batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64))


def one_for_each(text: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different (text, name) pairs, and whether each came more than once."""
    order = np.lexsort((names, text))
    text, names = text[order], names[order]
    new = np.ones(len(text) + 1, bool)
    new[1:-1] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    return text[new[:-1]], names[new[:-1]], ~new[1:][new[:-1]]


def _names(docs: DataFrame, marking: Marking, slice_bytes: int) -> DataFrame:
    """The names that mark each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most_bytes=slice_bytes):
            text, names, twice = marking(batch.column("text"))
            ids = batch.column("text_id").to_numpy()[text]
            columns = [pa.array(ids), pa.array(names.view(np.int64)), pa.array(twice)]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "name", "twice"])

    return docs.select("text", F.xxhash64("text").alias("text_id")).mapInArrow(run, NAMES)


def with_repeated_names(docs: DataFrame, marking: Marking, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Find the texts that may share a passage: rows (doc_id, text, copied, names), stored.

    ``marking`` names places of each text by the content around them, so
    that any passage long enough has a name that all its copies share.
    ``copied`` tells whether a document with a smaller doc_id has the same
    text; other rows list in ``names`` those of their names that come again
    in another text or place, NULL if none does.
    """
    names = stored(_names(docs, marking, slice_bytes))
    places = names.groupBy("name").agg(
        F.min("text_id").alias("least"), F.max("text_id").alias("most"), F.max("twice").alias("twice")
    )
    again = places.where("least < most OR twice").select("name")
    listed = stored(names.join(again, "name").groupBy("text_id").agg(F.collect_set("name").alias("names")))
    discard(names)
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.md5("text").alias("digest"))
    first = ids.groupBy("digest").agg(F.min("doc_id").alias("first"))
    known = ids.join(first, "digest").select("doc_id", "text_id", (F.col("doc_id") > F.col("first")).alias("copied"))
    known = known.dropDuplicates(["doc_id"])
    # Copies need no names, and without them their text_id matches nothing.
    own = known.where("NOT copied").join(listed, "text_id", "left").select("doc_id", "copied", "names")
    rest = known.where("copied").select("doc_id", "copied", F.lit(None).cast("array<long>").alias("names"))
    found = stored(docs.join(own.union(rest), "doc_id"))
    discard(listed)
    return found
