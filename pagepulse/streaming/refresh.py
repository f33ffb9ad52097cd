"""Keep the flagship engagement mart current as batches of traffic land.

Each micro-batch is loaded onto the traffic table, its own rows are reduced to
per-window statistics stored under the batch id, and the mart is rebuilt from
the merged statistics and the page snapshots. No batch rescans the traffic
already loaded: the statistics table holds one row per (url, load window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators.engagement import engagement_from_stats, merge_window_stats, window_stats
from pagepulse.operators.index import (
    chunk_documents,
    documents_for_urls,
    embed_with_reuse,
    latest_run,
    load_run,
    publish_run,
    read_index,
)
from pagepulse.operators.staging import stage_pages, stage_traffic
from pagepulse.schemas import TRAFFIC_RAW
from pagepulse.sources.commits import TieredTable
from pagepulse.sources.sinks import publish_version, read_partitioned
from pagepulse.streaming.ingest import batch_load_id, load_report_batch


def _stats_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], TRAFFIC_RAW)
    return window_stats(stage_traffic(empty)).schema


def start_refresh_on_arrival(
    spark: SparkSession,
    stream: DataFrame,
    base_traffic: DataFrame,
    pages_raw: DataFrame,
    base: str,
    mart_path: str,
    checkpoint: str,
    available_now: bool = True,
    index_path: str | None = None,
    embedder_factory=None,
    embedder_name: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch of responses, then replace the mart over all traffic.

    Statistics of the traffic loaded before the stream are stored once under
    ``base``, as the first batch; each batch adds statistics of its own rows,
    and a replayed one adds nothing. Small batches are merged into larger ones,
    so the n-th batch reads a number of folders that grows with log n.

    With ``index_path`` and an embedder, each batch also publishes an index run
    named after the batch: the distinct documents of the viewed pages are
    chunked, and only chunks without a vector from an earlier run are embedded.
    """
    stored = TieredTable(spark, f"{base}/window_stats", _stats_schema(spark), merge_window_stats)
    if stored.last_batch() < 0:
        stored.add(window_stats(stage_traffic(base_traffic)), 0)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        traffic_path = f"{base}/traffic"
        load_report_batch(spark, batch, batch_id, traffic_path, f"{base}/report_rejects", f"{base}/loaded_requests")
        load_id = batch_load_id(batch_id)
        loaded = read_partitioned(spark, traffic_path, TRAFFIC_RAW).where(F.col("load_id") == load_id).drop("load_id")
        stored.add(window_stats(stage_traffic(loaded)), batch_id + 1)
        stats = merge_window_stats(stored.read())
        mart = engagement_from_stats(stats, stage_pages(pages_raw))
        publish_version(mart, mart_path)
        if index_path is not None:
            run_id = load_id
            docs = documents_for_urls(stats.select("full_page_url"), stage_pages(pages_raw))
            latest = latest_run(spark, index_path, exclude=run_id)
            previous = load_run(spark, index_path, latest) if latest else read_index(spark, index_path).limit(0)
            vectors = embed_with_reuse(chunk_documents(docs), previous, embedder_factory, embedder_name, run_id)
            publish_run(vectors, index_path)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
