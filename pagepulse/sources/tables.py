"""Read the source tables with declared schemas.

A table is a Parquet file or folder named ``<name>.parquet`` under a
folder. The declared schema is applied at the scan, so column pruning and
filter pushdown reach the Parquet reader and no type is inferred.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Path of a source table: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one source table by name with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream; the query's checkpoint tracks which files are done.

    A table that is a folder of part files is streamed as that folder.
    Otherwise every file named ``<name>*.parquet`` landed in ``folder``
    (``report_responses.parquet``, ``report_responses-20260602.parquet``, ...)
    belongs to it.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if any(is_folder for _, _, is_folder in _entries(spark, path)):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _entries(spark: SparkSession, pattern: str) -> list[tuple[str, str, bool]]:
    """(path, size and time, whether a folder) of what a path or pattern names, on any file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return [(x.getPath().toString(), f"{x.getLen()} {x.getModificationTime()}", x.isDirectory()) for x in found or []]


def _files(spark: SparkSession, folder: str, name: str) -> list[tuple[str, str, bool]]:
    path = table_path(folder, name)
    entries = _entries(spark, path)
    return _entries(spark, f"{path}/[!._]*") if any(is_folder for _, _, is_folder in entries) else entries


def table_files(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """The files of a source table: path by ``file_key``, which changes whenever a file is replaced."""
    return {f"{path.rpartition('/')[2]} {state}": path for path, state, _ in _files(spark, folder, name)}


def file_key() -> Column:
    """The key in ``table_files`` of the file that a scanned row comes from."""
    time = F.unix_millis("_metadata.file_modification_time")
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return F.concat_ws(" ", name, "_metadata.file_size", time)


def table_version(spark: SparkSession, folder: str, *names: str) -> str:
    """A short key that changes whenever a file of one of the tables is added, removed or replaced."""
    listed = [f"{name} {path.rpartition('/')[2]} {state}" for name in names for path, state, _ in _files(spark, folder, name)]
    return hashlib.sha1("\n".join(sorted(listed)).encode()).hexdigest()[:12]
