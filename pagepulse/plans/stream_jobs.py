"""Streaming jobs run to completion over everything landed so far (trigger availableNow)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators.engagement import PAGE_ENGAGEMENT_COLUMNS, PAGE_ENGAGEMENT_SQL
from pagepulse.operators.reports import TRAFFIC_DAILY_LOAD_SQL
from pagepulse.plans.common import table_dir
from pagepulse.plans.traffic_jobs import page_engagement
from pagepulse.sources.sinks import latest_version
from pagepulse.sources.tables import read_table, stream_table, table_version
from pagepulse.streaming.ingest import ingested_pages, ingested_traffic, start_crawl_ingest, start_report_ingest
from pagepulse.streaming.refresh import start_refresh_on_arrival


# Streaming every landed response appends exactly the rows of one batch load of all of them.
REPORT_STREAM_INGEST_SQL = TRAFFIC_DAILY_LOAD_SQL

# The flagship mart over the raw traffic plus every row loaded from the landed responses.
REFRESH_ON_ARRIVAL_SQL = PAGE_ENGAGEMENT_SQL.replace(
    "FROM traffic_raw t", "FROM (SELECT * FROM traffic_raw UNION ALL (" + TRAFFIC_DAILY_LOAD_SQL + ")) t"
)


def report_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed report responses into the traffic table; returns all rows appended."""
    base = table_dir(spark, folder, "streams", "reports")
    query = start_report_ingest(spark, stream_table(spark, folder, "report_responses"), base, f"{base}/_checkpoint")
    query.awaitTermination()
    return ingested_traffic(spark, base)


def crawl_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fetched pages through extraction into the pages table; returns all rows appended."""
    base = table_dir(spark, folder, "streams", "crawl")
    query = start_crawl_ingest(
        spark, stream_table(spark, folder, "site_pages"), read_table(spark, folder, "sitemaps"), base, f"{base}/_checkpoint"
    )
    query.awaitTermination()
    return ingested_pages(spark, base)


def refresh_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed responses onto the traffic table, rebuilding the flagship mart per batch."""
    # Changed traffic or pages start the stream anew; otherwise it goes on from what it has loaded.
    base = table_dir(spark, folder, "streams", "refresh", table_version(spark, folder, "traffic_raw", "pages_raw"))
    mart = f"{base}/page_engagement"
    query = start_refresh_on_arrival(
        spark,
        stream_table(spark, folder, "report_responses"),
        read_table(spark, folder, "traffic_raw"),
        read_table(spark, folder, "pages_raw"),
        base,
        mart,
        f"{base}/_checkpoint",
    )
    query.awaitTermination()
    latest = latest_version(spark, mart)
    if latest is None:
        return page_engagement(spark, folder)
    return spark.read.schema(PAGE_ENGAGEMENT_COLUMNS).parquet(latest)
