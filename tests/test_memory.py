"""Jobs hold little at a time: batches are handed over in parts, and rows are not sorted or shuffled more than needed."""

import itertools
import os
import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pagepulse.operators import crawl, dedup, engagement, index, retrieval
from pagepulse.plans import loads
from pagepulse.schemas import TRAFFIC_RAW


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_markup_windows_leave_in_parts():
    class Pages:
        def select(self, *_):
            return self

        def mapInPandas(self, run, _):
            return run

    run = crawl.markup_features(Pages(), window=2)
    pages = pd.DataFrame({"fetch_id": range(50), "html": ["<p>one two three four</p>"] * 50})
    sizes = [len(frame) for frame in run(iter([pages]))]
    assert sum(sizes) == 100 and max(sizes) <= crawl.WINDOW_BATCH


def test_documents_are_split_in_parts():
    texts = pd.Series(["<p>one</p><p>two</p>"] * (2 * index.DOCUMENT_BATCH + 1))
    parts = list(index._html_nodes(("p",)).func(iter([texts])))
    assert [len(part) for part in parts] == [index.DOCUMENT_BATCH, index.DOCUMENT_BATCH, 1]


def test_scores_of_many_chunks_take_limited_memory():
    random = np.random.default_rng(1)
    chunks, questions = random.normal(size=(40_000, 4)), random.normal(size=(256, 4))
    ids = np.array([f"{n:05d}" for n in range(40_000)], dtype=object)
    tracemalloc.start()
    found = retrieval.block_top_k(np.arange(256), questions, ids, chunks, 2, retrieval.L2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
    assert found == retrieval.block_top_k(np.arange(256), questions, ids, chunks, 2, retrieval.L2, sub_batch=256)


def test_mart_keeps_the_copies_of_a_snapshot_together(spark):
    start = datetime(2026, 1, 1)
    views = [("u", "page_view", start + timedelta(n), start + timedelta(n + 1), 1.0 * n, 0.5, 0.5, n) for n in range(30)]
    columns = (
        "full_page_url string, event_name string, api_query_start_date timestamp_ntz, api_query_end_date timestamp_ntz,"
        " average_session_duration double, engagement_rate double, bounce_rate double, sessions long"
    )
    pages = [("u", f"text {n}", "title", start + timedelta(n), None) for n in range(5)]
    pages = spark.createDataFrame(pages, "full_page_url string, content string, title string, scrape_date timestamp_ntz, published_date string")
    rows = engagement.page_engagement(spark.createDataFrame(views, columns), pages).collect()
    assert len(rows) == 150
    assert len(list(itertools.groupby(rows, key=lambda row: row.content))) == 5
    assert [row.ga_query_start_date for row in rows[:30]] == [view[2] for view in views]


def test_a_run_is_stored_in_few_files(spark, scratch):
    names = [field.name for field in TRAFFIC_RAW.fields]
    rows = [tuple(f"2026-01-0{n % 3 + 1} 00:00:00" if name == "api_query_date" else None for name in names) for n in range(60)]
    loads.store_by_run(spark.createDataFrame(rows, TRAFFIC_RAW).repartition(6), f"{scratch}/runs")
    runs = [os.path.join(scratch, "runs", x) for x in os.listdir(f"{scratch}/runs") if x.startswith("run=")]
    assert len(runs) == 3
    assert all(len([x for x in os.listdir(run) if x.endswith(".parquet")]) == 1 for run in runs)
    assert spark.read.parquet(f"{scratch}/runs").count() == 60


def test_equal_documents_follow_each_other(spark):
    start = datetime(2026, 1, 1)
    views = [("u", "page_view", start + timedelta(n), start, 1.0, 0.5, 0.5, 1) for n in range(30)]
    columns = (
        "full_page_url string, event_name string, api_query_start_date timestamp_ntz, api_query_end_date timestamp_ntz,"
        " average_session_duration double, engagement_rate double, bounce_rate double, sessions long"
    )
    pages = [("u", f"text {n}", "title", start, None) for n in range(5)]
    pages = spark.createDataFrame(pages, "full_page_url string, content string, title string, scrape_date timestamp_ntz, published_date string")
    documents = index.to_documents(engagement.page_engagement(spark.createDataFrame(views, columns), pages)).collect()
    assert [len(list(copies)) for _, copies in itertools.groupby(documents, key=lambda row: row.doc_id)] == [30] * 5


def test_a_partition_of_the_mart_holds_little_different_text(spark):
    start = F.lit("2026-01-01").cast("timestamp_ntz")
    url = F.col("id").cast("string").alias("full_page_url")
    measures = [F.lit(1.0).alias(x) for x in ("average_session_duration", "engagement_rate", "bounce_rate")]
    dates = [start.alias("api_query_start_date"), start.alias("api_query_end_date")]
    views = spark.range(1200).select(url, F.lit("page_view").alias("event_name"), *dates, *measures, F.lit(1).alias("sessions"))
    text = F.repeat(F.sha2(F.col("id").cast("string"), 256), 160).alias("content")
    pages = spark.range(1200).select(url, text, F.lit("t").alias("title"), start.alias("scrape_date"), F.lit("d").alias("published_date"))
    mart = engagement.page_engagement(views, pages)
    sizes = mart.groupBy(F.spark_partition_id()).agg(F.sum(F.length("content"))).collect()
    assert sum(size for _, size in sizes) == 1200 * 64 * 160
    assert max(size for _, size in sizes) < 1 << 20


def test_latest_rows_are_found_without_hash_tables(spark):
    rows = [("a", 1, 1.0), ("a", 2, 2.0), ("a", 2, 2.0), ("a", 2, 3.0), (None, 1, None), (None, 1, None), (None, 0, 1.0), ("b", None, 1.0)]
    rows = spark.createDataFrame(rows * 3, "name string, load int, value double").repartition(5)
    latest = dedup.latest_rows(rows, ["name"], "load")
    assert "Aggregate" not in plan(latest)
    assert sorted(map(str, latest.collect())) == sorted(
        map(str, spark.createDataFrame([("a", 2, 2.0), ("a", 2, 3.0), (None, 1, None)], rows.schema).collect())
    )
