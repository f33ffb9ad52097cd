"""Crawl with retries and a ledger of requests, so that an interrupted crawl goes on where it stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.session import shared_dir
from pagepulse.sources.commits import TieredTable

LEDGER = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("requests", T.IntegerType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
    ]
)
REQUESTS = 4  # of one URL: the first and three more
PER_HOST = 4  # tasks that ask one host at the same time
PORTION = 100_000  # requests whose answers are recorded together; an interruption loses at most so many

# Asks for pages: from (url, request) to (url, fetch_id, status), without a row or with NULL status for no answer.
Fetcher = Callable[[DataFrame], DataFrame]


def request_state(status: Column, requests: Column, most: int = REQUESTS) -> Column:
    """``done`` for status 200, ``gone`` for 404, ``failed`` after the last request, NULL if the URL is to be asked again."""
    return F.when(status == 200, "done").when(status == 404, "gone").when(requests >= most, "failed")


def latest_requests(ledger: DataFrame) -> DataFrame:
    """The last request of each URL."""
    rest = [name for name in LEDGER.fieldNames() if name not in ("url", "requests")]
    last = F.max_by(F.struct(*rest), "requests").alias("last")
    rows = ledger.groupBy("url").agg(F.max("requests").alias("requests"), last)
    return rows.select("url", "last.state", "requests", "last.fetch_id", "last.status")


def spread_by_host(requests: DataFrame, per_host: int = PER_HOST) -> DataFrame:
    """Deal requests to tasks so that at most ``per_host`` of them ask the same host."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    return requests.repartition(host, F.pmod(F.xxhash64("url"), F.lit(per_host)))


def crawl_with_ledger(
    urls: DataFrame, fetch: Fetcher, path: str, most: int = REQUESTS, per_host: int = PER_HOST, portion: int = PORTION
) -> DataFrame:
    """Request every URL until it has a state; returns (url, state, requests, fetch_id, status) of all ``urls``.

    Answers are committed to the ledger at ``path`` in portions. A crawl that
    is started again after an interruption asks only for URLs without a state
    there, and counts the requests made before. A URL listed twice is asked
    once; NULL is left out.
    """
    spark: SparkSession = urls.sparkSession
    shared_dir(spark)
    ledger = TieredTable(spark, path, LEDGER, latest_requests)
    urls = urls.select("url").where("url IS NOT NULL").distinct().checkpoint()
    for _ in range(most):
        known = latest_requests(ledger.read())
        open_urls = urls.join(known, "url", "left").where("state IS NULL")
        # Cut from the ledger, whose folders may be merged while this round goes on.
        asked = open_urls.select("url", (F.coalesce("requests", F.lit(0)) + 1).alias("request")).checkpoint()
        parts = -(-asked.count() // portion)
        for part in range(parts):
            some = asked.where(F.pmod(F.xxhash64("url", F.lit(1)), F.lit(parts)) == part)
            answers = fetch(spread_by_host(some, per_host)).select("url", "fetch_id", "status")
            answered = some.join(answers, "url", "left").withColumn("state", request_state(F.col("status"), F.col("request"), most))
            ledger.add(answered.withColumnRenamed("request", "requests"))
        if not parts:
            break
    return urls.join(latest_requests(ledger.read()), "url")


def landed_answers(requests: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Landed fetches as a fetcher: the n-th request of a URL gets its n-th fetch, or its last one if there are fewer."""
    in_order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    few = site_pages.select("url", "fetched_at", "fetch_id", "status").withColumn("at", F.row_number().over(in_order))
    found = requests.join(few.where(F.col("at") <= REQUESTS), "url").where("at <= request")
    answer = F.max_by(F.struct("fetch_id", "status"), "at").alias("answer")
    return found.groupBy("url").agg(answer).select("url", "answer.*")
