"""Jobs that keep tables between runs: sources in folders, and sources that change."""

import os

from pyspark.sql import functions as F

from pagepulse.functions.markup import TAGS, HashedWordTokenizer, markup_windows, tag_id
from pagepulse.operators.engagement import page_engagement
from pagepulse.operators.staging import stage_pages, stage_traffic
from pagepulse.plans import index_jobs, loads, stream_jobs
from pagepulse.plans.common import publish_and_read
from pagepulse.sources.sinks import latest_version
from pagepulse.sources.tables import read_table, table_path

TABLES = ["traffic_raw", "pages_raw", "report_responses", "site_pages", "sitemaps", "vectors"]


def _in_folders(spark, source, scratch):
    for name in TABLES:
        read_table(spark, source, name).repartition(3).write.parquet(table_path(scratch, name))
    return scratch


def _rows(df):
    return sorted(map(repr, df.drop("load_id", "scrape_date").collect()))


def test_streams_read_tables_that_are_folders(spark, sf0001, scratch):
    folder = _in_folders(spark, sf0001, scratch)
    for job in (stream_jobs.report_stream_ingest, stream_jobs.crawl_stream_ingest):
        want = _rows(job(spark, sf0001))
        assert want and _rows(job(spark, folder)) == want
        assert _rows(job(spark, folder)) == want  # a restart adds nothing


def test_results_follow_changed_sources(spark, sf0001, scratch):
    folder = _in_folders(spark, sf0001, scratch)
    run = "2026-01-05 06:00:00"
    loads.history_backfill(spark, folder).count()
    index_jobs.publish_index(spark, folder).count()
    before = stream_jobs.refresh_on_arrival(spark, folder)
    sessions = before.agg(F.sum("sum_sessions")).first()[0]
    traffic = read_table(spark, sf0001, "traffic_raw").where("eventName = 'page_view'")
    traffic.withColumn("api_query_date", F.lit(run)).write.mode("append").parquet(table_path(folder, "traffic_raw"))
    added = read_table(spark, sf0001, "vectors").limit(5).withColumn("run_id", F.lit("0700"))
    added.write.mode("append").parquet(table_path(folder, "vectors"))
    assert loads.history_backfill(spark, folder).where(F.col("api_query_date") == run).count() == traffic.count()
    assert index_jobs.publish_index(spark, folder).where("run_id = '0700'").count() == 5
    after = stream_jobs.refresh_on_arrival(spark, folder).agg(F.sum("sum_sessions")).first()[0]
    pages = stage_pages(read_table(spark, sf0001, "pages_raw"))
    mart = page_engagement(stage_traffic(traffic), pages)
    assert after == sessions + mart.agg(F.sum("sum_sessions")).first()[0]
    assert before.count() > 0  # the earlier result can still be read


def test_a_failed_build_leaves_the_table(spark, scratch):
    path = os.path.join(scratch, "mart")
    first = publish_and_read(spark, spark.range(3), path)
    kept = latest_version(spark, path)
    try:
        publish_and_read(spark, spark.range(3).select(F.raise_error(F.lit("made up")).alias("id")), path)
    except Exception:
        pass
    assert latest_version(spark, path) == kept
    publish_and_read(spark, spark.range(5), path)
    assert first.count() == 3 and spark.read.parquet(latest_version(spark, path)).count() == 5


def test_tags_have_ids_of_their_own_and_deep_paths_are_whole():
    assert len({tag_id(tag) for tag in [*TAGS, "unknown"]}) == len(TAGS) + 1
    window = markup_windows("<div>" * 60 + "deep" + "</div>" * 60, HashedWordTokenizer())[0]
    assert window["xpath_tags_seq"][0] == [tag_id("div")] * 60
