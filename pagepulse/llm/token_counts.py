"""Token totals by source, language and tokenizer version, maintained by signed deltas.

Each batch of inserted, revised or deleted documents writes two folders of
its own: a ledger with one signed row for each count that it adds or takes
back, and the ledger's sums per group. Totals are the sum of all deltas,
so no batch rereads the texts of another, and committing a batch again
replaces its folders instead of counting it twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.bpe import encoder, rank_path
from pagepulse.llm.corpus import read_corpus, text_slices
from pagepulse.plans.common import table_dir
from pagepulse.sources.sinks import CODEC, path_exists

GROUP = ["source", "lang", "tokenizer"]
LEDGER = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Number of tokens of each document's whole text (NULL: 0), without moving the ids out of the task."""
    path = rank_path(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in text_slices(batches):
            tokens = pa.array([len(encode(text)) for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("lang"), tokens],
                ["doc_id", "source", "lang", "tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
    return rows.mapInArrow(run, "doc_id long, source string, lang string, tokens long")


class TokenTotals:
    """The totals kept under ``path``.

    Batches are numbered; each new one must have a greater number than all
    before it, and only the latest may be committed again.
    """

    def __init__(self, spark: SparkSession, path: str, ranks: str | None = None):
        self.spark, self.path, self.ranks = spark, path, ranks
        self.tokenizer = os.path.splitext(os.path.basename(rank_path(ranks)))[0]

    def _read(self, table: str) -> DataFrame:
        schema = LEDGER if table == "ledger" else LEDGER.removeprefix("doc_id long, ")
        if not path_exists(self.spark, f"{self.path}/{table}"):
            return self.spark.createDataFrame([], f"{schema}, batch long")
        return self.spark.read.schema(f"{schema}, batch long").parquet(f"{self.path}/{table}")

    def commit(self, batch: int, docs: DataFrame | None = None, deleted: DataFrame | None = None) -> None:
        """Count ``docs`` (new or revised) and take back the ids in ``deleted``.

        A revised document's earlier count is taken back first, under the
        source and language it had. A document that comes twice in a batch
        counts once, with its most tokens; one that is also in ``deleted``
        is deleted. Rows without a doc_id are left out.
        """
        before = self._read("ledger")
        if before.where(F.col("batch") > batch).limit(1).count():
            raise ValueError(f"a batch after {batch} is already committed")
        before = before.where(F.col("batch") < batch)
        new = self.spark.createDataFrame([], LEDGER)
        if docs is not None:
            best = F.max(F.struct("tokens", "source", "lang")).alias("best")
            counted = count_tokens(docs, self.ranks).where("doc_id IS NOT NULL").groupBy("doc_id").agg(best)
            new = counted.select(
                "doc_id", "best.source", "best.lang", F.lit(self.tokenizer).alias("tokenizer"),
                F.lit(1).cast("long").alias("docs"), "best.tokens",
            )
        if deleted is not None:
            new = new.join(deleted.select("doc_id"), "doc_id", "left_anti")
        path = f"{self.path}/ledger/batch={batch}"
        new.write.mode("overwrite").option("compression", CODEC).parquet(path)
        if before.limit(1).count():
            touched = self.spark.read.schema(LEDGER).parquet(path).select("doc_id")
            if deleted is not None:
                touched = touched.union(deleted.select(F.col("doc_id").cast("long")))
            held = before.where(F.col("tokenizer") == self.tokenizer).join(touched.distinct(), "doc_id", "left_semi")
            held = held.groupBy("doc_id", *GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            back = held.where("docs > 0").withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")})
            back.write.mode("append").option("compression", CODEC).parquet(path)
        ledger = self.spark.read.schema(LEDGER).parquet(path)
        sums = ledger.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        sums.write.mode("overwrite").option("compression", CODEC).parquet(f"{self.path}/deltas/batch={batch}")

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version; groups without documents are left out."""
        sums = self._read("deltas").groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return sums.where("docs > 0")


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Commit the documents table as one batch (a rerun replaces it) and return the totals."""
    kept = TokenTotals(spark, table_dir(spark, folder, "token_totals"))
    kept.commit(0, read_corpus(spark, folder, "documents"))
    return kept.totals()
