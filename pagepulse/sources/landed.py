"""Readers for raw landed files: report responses as JSON, sitemap XML files, a Markdown tree.

They produce the same columns as the corresponding tables, so every job
downstream works on either. Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.schemas import REPORT_RESPONSES


def scan_reports(spark: SparkSession, path: str) -> DataFrame:
    """Landed report responses stored as JSON lines, one response per line."""
    return spark.read.schema(REPORT_RESPONSES).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)


def scan_sitemap_files(spark: SparkSession, path: str) -> DataFrame:
    """Fetched sitemap documents stored as files: one row per file, in the sitemaps table's columns.

    ``sitemap_id`` is a stable hash of the file path, ``sitemap_url`` the path,
    ``fetched_at`` the file's modification time.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("xml"),
        F.col("_metadata.file_path").alias("sitemap_url"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
    )
    return files.select(F.xxhash64("sitemap_url").alias("sitemap_id"), "sitemap_url", "fetched_at", "xml")


def scan_markdown(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files under ``root`` as (path relative to root, text, modified_at), like the markdown table.

    Files are read whole; names are filtered by ``glob`` at listing time.
    Spark's file listing skips names starting with ``_`` or ``.`` (it treats
    them as metadata), so such files are not part of the tree.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root, wholetext=True)
    )
    prefix = root.rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    relative = F.regexp_replace(full, r"^.*?" + _escape(prefix.split(":", 1)[-1].lstrip("/")), "")
    return files.select(
        relative.alias("path"),
        F.col("value").alias("text"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    )


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
