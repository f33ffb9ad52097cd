"""Shared plumbing for jobs: source reads and per-source working folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators.staging import stage_pages, stage_traffic
from pagepulse.session import workspace
from pagepulse.sources.sinks import publish_version
from pagepulse.sources.tables import read_table


# The documentation site: origin of relative links in its pages and of Markdown page URLs.
SITE_ORIGIN = "https://learn.orbitcrew.example"


def source_key(folder: str) -> str:
    """Short stable key for a source folder, so tables built from different sources never mix."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def table_dir(spark: SparkSession, folder: str, *parts: str) -> str:
    """A folder for one of this library's tables, under the shared folder and keyed by source."""
    return workspace(spark, source_key(folder), *parts)


def traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Staged traffic over the raw traffic table."""
    return stage_traffic(read_table(spark, folder, "traffic_raw"))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Staged page rows over the raw pages table."""
    return stage_pages(read_table(spark, folder, "pages_raw"))


def publish_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the newest version of the table at ``path`` and return it as read back."""
    return publish_version(df, path)
