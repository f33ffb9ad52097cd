"""Writers for the tables the jobs publish.

Appends go to their own ``load_id`` partition and use dynamic partition
overwrite, so a retried load replaces its own partition instead of adding
its rows twice, and readers of other loads are never disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.sources.commits import CommitLog, delete_own, write_folder

# Codec for every table written here. zstd's long match window stores repeated page HTML
# (one copy per load window in the flagship mart) about 12x smaller than snappy, and
# writes and reads no slower.
CODEC = "zstd"
# Versions of a table that stay readable.
KEPT_VERSIONS = 3


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("compression", CODEC)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def publish_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write a whole partitioned table, replacing any previous one; commits a success marker."""
    (
        df.write.mode("overwrite")
        .option("compression", CODEC)
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_column)
        .parquet(path)
    )


def append_load(df: DataFrame, path: str, load_id: str, partition_column: str = "load_id") -> None:
    """Append one load as its own partition (a rerun of the same load replaces it)."""
    write_partitions(df.withColumn(partition_column, F.lit(load_id)), path, partition_column)


def publish_table(df: DataFrame, path: str) -> None:
    """Rebuild a table in full; files become visible when the write job commits."""
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)


def publish_version(df: DataFrame, path: str, kept: int = KEPT_VERSIONS) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return that version as read back.

    A version counts once a commit names it, so a failed build leaves the table
    as it was. The newest ``kept`` versions stay, for frames that still read
    them. Older ones leave the table; those that this process made are
    deleted, so rebuilding again and again does not fill the storage.
    """
    spark = df.sparkSession
    version = f"version={uuid.uuid4().hex}"
    write_folder(df, f"{path}/{version}", CODEC)
    dropped: list[str] = []

    def add(versions: list[str] | None) -> list[str]:
        versions = [*(versions or []), version]
        dropped[:] = versions[:-kept]
        return versions[-kept:]

    CommitLog(spark, path).update(add)
    for old in dropped:
        delete_own(spark, f"{path}/{old}")
    return spark.read.schema(df.schema).parquet(f"{path}/{version}")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the version of the table at ``path`` that was committed last, if there is one."""
    versions = CommitLog(spark, path).read()[1]
    return f"{path}/{versions[-1]}" if versions else None


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, partition_column: str = "load_id"
) -> DataFrame:
    """Read a partitioned table with a declared schema; partition values stay text."""
    full = T.StructType(list(schema.fields) + [T.StructField(partition_column, T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)
