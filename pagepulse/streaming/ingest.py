"""Checkpointed incremental loads of landed report responses and fetched pages.

Each stream reads its landed files with a declared schema and hands every
micro-batch to ``foreachBatch``. A batch writes its rows to the partition
named after its batch id with dynamic partition overwrite, so a batch that is
replayed after a failure replaces its own output instead of adding it twice;
the file source's checkpoint makes a rerun after completion a no-op.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators import reports
from pagepulse.plans.loads import write_scrape
from pagepulse.schemas import PAGES_RAW, TRAFFIC_RAW
from pagepulse.sources.sinks import append_load, read_partitioned

LOADED_REQUESTS = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("response_id", T.LongType())])


def batch_load_id(batch_id: int) -> str:
    """Partition value of one micro-batch's output; sorts in batch order."""
    return f"batch-{batch_id:010d}"


def load_report_batch(
    spark: SparkSession, responses: DataFrame, batch_id: int, traffic_path: str, rejects_path: str, requests_path: str
) -> None:
    """Load one micro-batch of responses; requests loaded by earlier batches are repeats."""
    load_id = batch_load_id(batch_id)
    earlier = read_partitioned(spark, requests_path, LOADED_REQUESTS).where(F.col("load_id") < load_id)
    status = reports.classify_responses(responses)
    repeated = status.join(earlier.select("request_id").distinct(), "request_id", "left_semi").select("response_id")
    status = status.join(repeated.withColumn("_repeat", F.lit(True)), "response_id", "left").select(
        "response_id",
        "request_id",
        F.when(F.col("reason").isNull() & F.col("_repeat"), F.lit("repeat_request")).otherwise(F.col("reason")).alias("reason"),
        "bad_rows",
    )
    status = status.persist()
    try:
        kept = status.where(F.col("reason").isNull())
        rows = reports.typed_rows(responses.join(kept.select("response_id"), "response_id", "left_semi"))
        append_load(rows.select([f.name for f in TRAFFIC_RAW.fields]), traffic_path, load_id)
        append_load(status.where(F.col("reason").isNotNull()), rejects_path, load_id)
        append_load(kept.select("request_id", "response_id"), requests_path, load_id)
    finally:
        status.unpersist()


def start_report_ingest(
    spark: SparkSession, stream: DataFrame, base: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the report ingest; tables go under ``base`` (traffic, rejects, loaded requests)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_report_batch(spark, batch, batch_id, f"{base}/traffic", f"{base}/report_rejects", f"{base}/loaded_requests")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Every traffic row the report ingest has appended."""
    return read_partitioned(spark, f"{base}/traffic", TRAFFIC_RAW).drop("load_id")


def start_crawl_ingest(
    spark: SparkSession, stream: DataFrame, sitemaps: DataFrame, base: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the page ingest: extract each batch of fetched pages and append the rows.

    ``sitemaps`` is a static side input; every batch gets one scrape time.
    Rejected fetches are quarantined next to the pages table.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        scrape_ts = datetime.now(timezone.utc).replace(tzinfo=None)
        write_scrape(batch, sitemaps, scrape_ts, f"{base}/pages", f"{base}/page_rejects", batch_load_id(batch_id))

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page row the crawl ingest has appended."""
    return read_partitioned(spark, f"{base}/pages", PAGES_RAW).drop("load_id")
