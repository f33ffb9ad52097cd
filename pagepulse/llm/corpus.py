"""Corpus tables, bounded slices of Arrow batches, and tables written between the steps of one job."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pagepulse.session import workspace
from pagepulse.sources.sinks import CODEC
from pagepulse.sources.tables import table_path

# Text bytes that one step of a task holds as arrays; a single longer text is a slice of its own.
SLICE_BYTES = 4 << 20
# Folders that ``stored`` wrote in this process; their names are random.
_WRITTEN: set[str] = set()


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back.

    The new frame has no lineage, so a lost executor costs a reread of its
    files and nothing is computed twice. Shuffle files of the finished write
    are deleted once the driver's JVM collects its plan, so it is asked to;
    otherwise large jobs would keep those of all their steps.
    """
    path = workspace(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.option("compression", CODEC).parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    _WRITTEN.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a frame that ``stored`` returned in this process, once nothing reads it any more."""
    for path in {file.rpartition("/")[0] for file in df.inputFiles()}:
        own = next((x for x in _WRITTEN if x.rpartition("/")[2] == path.rpartition("/")[2]), None)
        if own:
            _WRITTEN.remove(own)
            spark = df.sparkSession
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts add up to about ``most_bytes``; NULL texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        sizes = pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False)
        start = total = 0
        for row, size in enumerate(sizes):
            if total and total + size > most_bytes:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)
