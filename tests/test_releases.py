"""Releases of the index after each scrape, on made-up pages."""

import os
from datetime import date, datetime

from pagepulse.plans import index_jobs
from pagepulse.plans.common import table_dir
from pagepulse.schemas import PAGES_RAW
from pagepulse.sources.tables import table_path


def _page(url, content, day, hour=6):
    return ("t", content, url, None, None, "", "", "", None, datetime(2026, 5, day, hour))


def test_each_scrape_day_is_released_once(spark, scratch):
    def scrape(*rows):
        spark.createDataFrame(rows, PAGES_RAW).write.mode("append").parquet(table_path(scratch, "pages_raw"))

    def releases():
        return [(x["release"], x["scrape_day"].day, *tuple(x)[2:]) for x in index_jobs.index_releases(spark, scratch).orderBy("release").collect()]

    scrape(_page("a", "<h2>one</h2><p>two</p>", 1), _page("b", "<p>one</p>", 1), _page("b", "<p>one</p>", 1))
    scrape(_page("a", "<h2>two</h2><p>new</p>", 2), _page("c", None, 2))
    first = [(1, 1, 3, 0, 3, 0, True), (2, 2, 3, 2, 1, 1, True)]
    assert releases() == first and releases() == first
    scrape(_page("a", "<p>one</p>", 3), _page("a", "<h2>one</h2><p>two</p>", 3, hour=9))
    grown = [(1, 1, 3, 0, 3, 0, False), (2, 2, 3, 2, 1, 1, True), (3, 3, 3, 2, 1, 1, True)]
    assert releases() == grown  # "one" of page a comes back and is embedded again
    folder = table_dir(spark, scratch, "index_releases")
    assert len([x for x in os.listdir(folder) if x.startswith("release-")]) == 2
    scrape(_page("d", "<p>late</p>", 1))  # a late row of the first day
    assert [x[2] for x in releases()] == [4, 4, 4]


def test_no_pages_no_releases(spark, scratch):
    spark.createDataFrame([], PAGES_RAW).write.parquet(table_path(scratch, "pages_raw"))
    assert index_jobs.index_releases(spark, scratch).count() == 0


def test_releases_count_all_their_chunks(spark, sf0001):
    rows = index_jobs.index_releases(spark, sf0001).collect()
    assert rows and all(x["chunks"] == x["reused"] + x["embedded"] for x in rows) and rows[0]["scrape_day"] > date(2026, 1, 1)


def test_releases_made_together_equal_those_made_one_by_one(spark, scratch, monkeypatch):
    days = [
        [_page("a", "<p>one</p>", 1), _page("b", "<p>two</p>", 1), _page(None, "<p>none</p>", 1), _page("e", "<p>five</p>", 1)],
        [_page("a", "<p>new</p>", 2), _page("a", "<p>one</p>", 2, hour=9), _page("a", "<p>more</p>", 2, hour=9), _page("b", None, 2), _page("c", "<p>three</p>", 2)],
        [_page(None, "<p>other</p>", 3), _page("c", "", 3), _page("b", "<p>two</p>", 3), _page("b", "<p>two</p>", 3)],
    ]
    read, latest = [], index_jobs.latest_scrape_pages
    monkeypatch.setattr(index_jobs, "latest_scrape_pages", lambda rows: read.append(rows.count()) or latest(rows))

    def chunks(folder):
        path = table_dir(spark, folder, "index_releases")
        newest = index_jobs.CommitLog(spark, path).read()[1][-1]["folder"]
        return sorted(tuple(x) for x in spark.read.parquet(f"{path}/{newest}").select("chunk_id", "text", "run_id").collect())

    together, one_by_one = f"{scratch}/together", f"{scratch}/one_by_one"
    for day in days:
        for folder in (together, one_by_one):
            spark.createDataFrame(day, PAGES_RAW).write.mode("append").parquet(table_path(folder, "pages_raw"))
        rows = index_jobs.index_releases(spark, one_by_one).collect()
    assert read == [4, 9, 13]
    read.clear()
    assert index_jobs.index_releases(spark, together).collect() == rows
    assert read == [4, 4 + 5, 6 + 4]  # the latest rows so far, and those of the day
    assert chunks(together) == chunks(one_by_one)
    assert sorted(x[1] for x in chunks(together)) == ["five", "more", "one", "other", "two"]
