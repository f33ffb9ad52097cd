"""Remove lines that many documents share, keeping each in one document.

An index in a shared folder holds exact references (which document has
which line), the number of documents of every repeated line, and cuckoo
filters, split into shards, with the repeated lines. Documents can be added
and deleted; counts and filters follow, so a line that is no longer repeated
is kept again. Lines to be cleaned pass the filters first, and only the few
that may be repeated are looked up in the exact table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.llm import cuckoo
from pagepulse.llm.corpus import read_corpus, text_slices
from pagepulse.llm.words import SPACES
from pagepulse.plans.common import table_dir
from pagepulse.sources.sinks import CODEC, path_exists

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
KEY = ["key", "check"]  # 128 bits of a line's hash
TABLES = {
    "references": "key long, check long, doc_id long",
    "deletions": "doc_id long",
    # ``since``: the batch whose filters hold the line, and the batch of a filter
    "repeated": "key long, check long, docs long, last_doc long, since int",
    "filters": "shard int, since int, cells binary",
}
# References that one task probes at a time; a shard with more, for a line that very many documents have, is split.
PROBED = 500_000


def line_hashes(text: str, least_chars: int) -> list[bytes | None]:
    """For each line the hash of its key, or None where the key is shorter than ``least_chars``.

    A key is the line without white space at its ends and with A-Z in lower case.
    """
    hashes = []
    for line in text.encode().translate(_LOWER).split(b"\n"):
        line = line.strip(SPACES)
        long = len(line) >= least_chars and (line.isascii() or len(line.decode()) >= least_chars)
        hashes.append(xxhash.xxh3_128_digest(line) if long else None)
    return hashes


def line_references(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row for each document and different line key; documents without an id have none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            own = [set(line_hashes(text, least_chars)) - {None} for text in batch.column("text").to_pylist()]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in own])
            halves = np.frombuffer(b"".join(h for x in own for h in x), "<i8").reshape(-1, 2)
            columns = [pa.array(np.ascontiguousarray(halves[:, k])) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.int64())], [*KEY, "doc_id"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    return rows.mapInArrow(run, TABLES["references"])


def _hashes(table: pa.Table) -> np.ndarray:
    return np.unique(table.column("key").to_numpy().astype(np.int64).view(np.uint64))


def _tables(filters: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16).reshape(-1, cuckoo.SLOTS) for x in filters.column("cells").to_pylist()]


class RepeatedLines:
    """The index under ``path``: lines of ``least_chars`` code points that ``least_docs`` documents have.

    Batches are numbered upwards from 0. Each writes folders of its own, so
    committing the latest one again replaces it. One filter holds the
    repeated lines of one shard and batch; take a shard for every million.
    """

    def __init__(self, spark: SparkSession, path: str, least_chars: int = 20, least_docs: int = 3, shards: int = 64):
        self.spark, self.path, self.shards = spark, path, shards
        self.least_chars, self.least_docs = least_chars, least_docs

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").option("compression", CODEC).parquet(f"{self.path}/{name}/batch={batch}")

    def _read(self, name: str, batches: str) -> DataFrame:
        """Rows of the batches that a condition on ``batch`` picks."""
        schema = f"{TABLES[name]}, batch int"
        if not path_exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").where(batches)

    def references(self, batch: int) -> DataFrame:
        """Lines of all documents held after ``batch``; a deletion ends what earlier batches added."""
        rows = self._read("references", f"batch <= {batch}")
        if not path_exists(self.spark, f"{self.path}/deletions"):
            return rows.drop("batch")
        gone = self._read("deletions", f"batch <= {batch}").groupBy("doc_id").agg(F.max("batch").alias("until"))
        held = rows.join(gone, "doc_id", "left").where("until IS NULL OR batch >= until")
        return held.select(*KEY, "doc_id")

    def commit(self, batch: int, added: DataFrame | None = None, deleted: DataFrame | None = None) -> None:
        """Delete the documents with the ids in ``deleted``, then add those in ``added`` (doc_id, text)."""
        if added is None:
            added = self.spark.createDataFrame([], "doc_id long, text string")
        self._write(line_references(added, self.least_chars), "references", batch)
        touched = self._read("references", f"batch = {batch}").select(*KEY)
        if deleted is None:  # written all the same, in place of those of an earlier attempt
            deleted = self.spark.createDataFrame([], "doc_id long")
        ids = deleted.select(F.col("doc_id").cast("long")).distinct()
        touched = touched.union(self.references(batch - 1).join(ids, "doc_id", "left_semi").select(*KEY))
        self._write(ids, "deletions", batch)
        held = self.references(batch)
        before = self._read("repeated", f"batch = {batch - 1}").drop("batch")
        if batch:  # counts are taken anew for the lines that this batch touches, and others stay
            touched = touched.distinct()
            held = held.join(touched, KEY, "left_semi")
        # Rows and batches may repeat a document.
        counts = held.select(*KEY, "doc_id").distinct().groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        now = counts.where(F.col("docs") >= self.least_docs).withColumn("since", F.lit(batch))
        if batch:
            known = before.select(*KEY, F.col("since").alias("held_since"))
            now = now.join(known, KEY, "left").withColumn("since", F.coalesce("held_since", "since")).drop("held_since")
            now = now.unionByName(before.join(touched, KEY, "left_anti"))
        self._write(now, "repeated", batch)
        now = self._read("repeated", f"batch = {batch}")
        self._write(self._filters(batch, now, before), "filters", batch)

    def _filters(self, batch: int, now: DataFrame, before: DataFrame) -> DataFrame:
        """The filters after a batch: the earlier ones without lost lines, and new ones for the lines gained.

        Each lost line is taken out of the filter that holds it. Another one may
        seem to hold it too, but would lose the mark of a line that stays.
        """
        shard = F.pmod("key", F.lit(self.shards)).cast("int").alias("shard")

        def build(key: tuple, rows: pa.Table) -> pa.Table:
            cells = cuckoo.build(_hashes(rows)).tobytes()
            numbers = [pa.array([x], pa.int32()) for x in (key[0].as_py(), batch)]
            return pa.Table.from_arrays([*numbers, pa.array([cells], pa.binary())], ["shard", "since", "cells"])

        def forget(filters: pa.Table, lost: pa.Table) -> pa.Table:
            if not len(lost) or not len(filters):
                return filters
            cells = [cuckoo.remove(table, _hashes(lost)).tobytes() for table in _tables(filters)]
            return filters.set_column(filters.column_names.index("cells"), "cells", pa.array(cells, pa.binary()))

        gained = now.where(F.col("since") == batch).select("key", shard).groupBy("shard").applyInArrow(build, TABLES["filters"])
        if not batch:
            return gained
        lost = before.join(now, KEY, "left_anti").select("key", "since", shard)
        earlier = self._read("filters", f"batch = {batch - 1}").drop("batch")
        kept = earlier.groupBy("shard", "since").cogroup(lost.groupBy("shard", "since"))
        return kept.applyInArrow(forget, TABLES["filters"]).unionByName(gained)

    def lines_to_drop(self, references: DataFrame, batch: int) -> DataFrame:
        """(doc_id, lines): hashes of the lines that each document loses, as the index stands after ``batch``.

        A repeated line stays only in the greatest doc_id that has it.
        """
        shard = F.pmod("key", F.lit(self.shards)).cast("int")
        rows = references.withColumn("shard", shard)
        parts = {row["shard"]: -(-row["count"] // PROBED) for row in rows.groupBy("shard").count().collect()}
        split = F.array(*(F.lit(parts.get(k, 1)) for k in range(self.shards)))[F.col("shard")]

        def probe(_: tuple, rows: pa.Table, filters: pa.Table) -> pa.Table:
            hashes, maybe = rows.column("key").to_numpy().view(np.uint64), np.zeros(len(rows), bool)
            for table in _tables(filters):
                maybe |= cuckoo.contains(table, hashes)
            return rows.select([*KEY, "doc_id"]).filter(pa.array(maybe))

        filters = self._read("filters", f"batch = {batch}").select(
            "shard", "cells", F.explode(F.sequence(F.lit(0), split - 1)).alias("part")
        )
        parted = rows.withColumn("part", F.pmod("doc_id", split).cast("int"))
        found = parted.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part"))
        repeated = self._read("repeated", f"batch = {batch}")
        lines = found.applyInArrow(probe, TABLES["references"]).join(repeated, KEY).where("doc_id < last_doc")
        return lines.groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("lines"))


def drop_lines(docs: DataFrame, dropped: DataFrame, least_chars: int) -> DataFrame:
    """``docs`` with cleaned texts plus ``n_lines`` and ``n_dropped``; NULL texts become empty, one empty line."""
    names = [x for x in docs.columns if x not in ("n_lines", "n_dropped")]
    counts = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    text_at = names.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, lines, cut = [], [], []
            for text, listed in zip(batch.column("text").to_pylist(), batch.column("_lines")):
                split = text.split("\n")
                lines.append(len(split))
                if listed.is_valid:
                    halves = [listed.values.field(k).to_numpy() for k in (0, 1)]
                    gone = {x.tobytes() for x in np.stack(halves, axis=1).astype("<i8")}
                    split = [x for x, h in zip(split, line_hashes(text, least_chars)) if h not in gone]
                    text = "\n".join(split)
                texts.append(text)
                cut.append(lines[-1] - len(split))
            columns = [batch.column(x) for x in names]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(cut, pa.int64())], schema.names)

    schema = T.StructType([docs.schema[x] for x in names] + counts)
    dropped = dropped.select(F.col("doc_id").alias("_of"), F.col("lines").alias("_lines"))
    joined = docs.select(*names).join(dropped, docs["doc_id"] == F.col("_of"), "left").drop("_of")
    return joined.mapInArrow(run, schema)


def remove_repeated_lines(docs: DataFrame, path: str, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Index all of ``docs`` anew under ``path`` and drop their repeated lines.

    Rows with the same doc_id count as one document. Rows without one keep
    all their lines.
    """
    index = RepeatedLines(docs.sparkSession, path, least_chars, least_docs)
    index.commit(0, docs)
    return drop_lines(docs, index.lines_to_drop(index.references(0), 0), least_chars)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of lines, number of dropped ones, and a digest of the text that is left."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeated_lines(docs, table_dir(spark, folder, "line_index"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
