"""Jobs that update what an earlier run stored: the engagement mart, the index, and the crawl of a site."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pagepulse.operators import crawl
from pagepulse.operators.engagement import PAGE_ENGAGEMENT_SQL
from pagepulse.plans import index_jobs, loads
from pagepulse.schemas import PAGES_RAW, TRAFFIC_RAW
from pagepulse.sources.tables import read_table, table_path
from tests.oracle import assert_same, spark_rows

DAY = datetime(2026, 5, 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_mart_equals_the_full_one(spark, request, which):
    folder = request.getfixturevalue(which)
    for _ in range(2):
        assert_same(loads.page_engagement_incremental(spark, folder), folder, PAGE_ENGAGEMENT_SQL)


def _view(load, duration, sessions=1, url="https://x.example/docs/a"):
    return ("b", "c", "r", "k", "202605010000", "d", "page_view", url, None, 1, duration, 0.5, 0.5, sessions, load, DAY, DAY)


def test_incremental_mart_follows_new_and_grown_loads(spark, scratch):
    def add(*rows):
        spark.createDataFrame(rows, TRAFFIC_RAW).write.mode("append").parquet(table_path(scratch, "traffic_raw"))

    def measured():
        mart = loads.page_engagement_incremental(spark, scratch)
        return [tuple(x) for x in mart.select("average_session_duration", "stddev_average_session_duration", "sum_sessions").collect()]

    page = ("t", "<p>x</p>", "https://x.example/docs/a", None, None, "", "", "", None, DAY)
    spark.createDataFrame([page], PAGES_RAW).write.parquet(table_path(scratch, "pages_raw"))
    add(_view("2026-05-02 06:00:00", 0.1))
    assert measured() == [(0.1, None, 1)]
    add(_view("2026-05-03 06:00:00", 0.1), _view("2026-05-03 06:00:00", 0.1))
    assert measured() == [(0.1, 0.0, 3)]
    add(_view("2026-05-02 06:00:00", 0.5, 4))
    assert measured() == measured() == [(pytest.approx(0.2), pytest.approx(0.2), 7)]


def test_incremental_mart_follows_revised_loads(spark, scratch):
    def measured(duration):
        row = _view("2026-05-02 06:00:00", duration)
        spark.createDataFrame([row], TRAFFIC_RAW).write.mode("overwrite").parquet(table_path(scratch, "traffic_raw"))
        return loads.page_engagement_incremental(spark, scratch).first()["average_session_duration"]

    page = ("t", "<p>x</p>", "https://x.example/docs/a", None, None, "", "", "", None, DAY)
    spark.createDataFrame([page], PAGES_RAW).write.parquet(table_path(scratch, "pages_raw"))
    assert [measured(0.1), measured(0.5)] == [0.1, 0.5]


def test_refreshed_index_reuses_passages_of_the_old_one(spark, scratch):
    def page(url, content, scraped):
        return ("t", content, url, None, None, "", "", "", None, scraped)

    old, new = DAY, datetime(2026, 5, 27)
    rows = [
        page("a", "<h2>one</h2><p>two</p>", old), page("a", "<h2>new</h2><p>two</p>", new), page("b", "<p>one</p>", old),
        page("c", None, new), page("d", "", new), page("e", "<p>one</p>", new), page("e", "<p>one</p>", new),
    ]
    spark.createDataFrame(rows, PAGES_RAW).write.parquet(table_path(scratch, "pages_raw"))
    first = index_jobs.index_refresh(spark, scratch)
    status = {(x["full_page_url"], x["text"]): x["status"] for x in first.collect()}
    assert status == {("a", "new"): "embedded", ("a", "two"): "reused", ("b", "one"): "reused", ("e", "one"): "embedded"}
    before = spark_rows(first)
    assert spark_rows(index_jobs.index_refresh(spark, scratch)) == before


def test_crawl_reports_every_listed_entry(spark):
    listing = "<urlset xmlns='http://www.sitemaps.org/schemas/sitemap/0.9'>{}</urlset>"
    urls = [f"https://x.example/docs/{name}" for name in ("good", "good", "untitled", "missing")]
    locs = "".join(f"<url><loc>{url}</loc></url>" for url in urls)
    sitemaps = [(1, "m", DAY, listing.format(locs)), (2, "m", DAY, listing.format(locs)), (3, "broken", DAY, "<urlset><url>")]
    head = "<meta property='og:description' content='d'><link rel='canonical' href='c'><link rel='alternate' href='a'>"
    web = spark.createDataFrame(
        [(urls[0], f"<head><meta property='og:title' content='T'>{head}</head><main>x</main>"), (urls[2], f"<head>{head}</head><main>x</main>")],
        "url string, html string",
    )
    newest = crawl.newest_fetches(
        spark.createDataFrame(sitemaps, "sitemap_id long, sitemap_url string, fetched_at timestamp_ntz, xml string"), "sitemap_url", "sitemap_id"
    )
    rows = crawl.crawl_site(newest, lambda asked: asked.join(web, "url", "left")).orderBy("position").collect()
    assert [(x["sitemap_id"], x["position"], x["outcome"], x["title"]) for x in rows] == [
        (2, 1, "ok", "T"), (2, 2, "ok", "T"), (2, 3, "og:title", None), (2, 4, "no_response", None),
    ]
    assert all(x["content"] is None for x in rows[2:])


def test_crawl_appends_its_good_pages(spark, sf0001):
    report = loads.site_crawl(spark, sf0001)
    listed = crawl.sitemap_urls(crawl.newest_fetches(read_table(spark, sf0001, "sitemaps"), "sitemap_url", "sitemap_id"))
    assert report.count() == listed.where("kept").count() > 0
    fetched = {x["url"]: x["title"] for x in crawl.extract_pages(read_table(spark, sf0001, "site_pages")).collect()}
    good = report.where(F.col("outcome") == "ok").select("url", "title").collect()
    assert good and all(fetched[x["url"]] == x["title"] for x in good)
