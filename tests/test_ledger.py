"""A crawl that is interrupted, resumed and repeated, against made-up answers."""

import pytest
from pyspark.sql import functions as F

from pagepulse.operators.history import PAGE_VERSION_ENGAGEMENT_SQL
from pagepulse.plans import loads, traffic_jobs
from pagepulse.sources.ledger import crawl_with_ledger, landed_answers, spread_by_host
from tests.oracle import assert_same

ANSWERS = {"https://x/ok": [200], "https://x/late": [503, 500, 200], "https://y/gone": [503, 404], "https://y/down": [503] * 2, "https://x/none": []}
WANTED = {
    "https://x/ok": ("done", 1, 0, 200), "https://x/late": ("done", 3, 12, 200), "https://y/gone": ("gone", 2, 21, 404),
    "https://y/down": ("failed", 4, 31, 503), "https://x/none": ("failed", 4, None, None),
}


def test_an_interrupted_crawl_asks_only_for_unfinished_urls(spark, scratch):
    rows = [(url, k * 10 + at, status, at) for k, (url, answers) in enumerate(ANSWERS.items()) for at, status in enumerate(answers)]
    web = spark.createDataFrame(rows, "url string, fetch_id long, status int, fetched_at int")
    urls = spark.createDataFrame([(url,) for url in [*ANSWERS, *ANSWERS, None]], "url string")
    asked, broken = [], []

    def fetch(requests):
        listed = [tuple(x) for x in requests.select("url", "request").collect()]
        if len(broken) < 4 and len(asked) > 2 * len(broken):
            broken.append(listed)
            raise ConnectionError("made up for the test")
        asked.extend(listed)
        return landed_answers(requests, web)

    while len(broken) < 4:
        with pytest.raises(ConnectionError):
            crawl_with_ledger(urls, fetch, scratch, portion=2)
    got = crawl_with_ledger(urls, fetch, scratch, portion=2)
    assert {x["url"]: tuple(x)[1:] for x in got.collect()} == WANTED
    assert sorted(asked) == sorted((url, n + 1) for url, (_, requests, _, _) in WANTED.items() for n in range(requests))
    asked.clear()
    assert crawl_with_ledger(urls, fetch, scratch).count() == 5 and not asked


def test_few_tasks_ask_one_host(spark):
    urls = spark.range(500).select(F.concat(F.lit("https://Host.example/"), "id").alias("url"))
    tasks = spread_by_host(urls, 3).select(F.spark_partition_id().alias("task")).distinct().count()
    assert 1 <= tasks <= 3


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_the_site_crawl_ends_every_listed_url(spark, request, which):
    folder = request.getfixturevalue(which)
    first = loads.resumable_crawl(spark, folder)
    assert {x["url"] for x in first.collect()} == {x["url"] for x in loads.site_crawl(spark, folder).select("url").collect()}
    assert first.where("state IS NULL OR requests NOT BETWEEN 1 AND 4").count() == 0
    assert sorted(first.collect()) == sorted(loads.resumable_crawl(spark, folder).collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_views_count_for_the_version_live_at_their_minute(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(traffic_jobs.page_version_engagement(spark, folder), folder, PAGE_VERSION_ENGAGEMENT_SQL)
