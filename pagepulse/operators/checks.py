"""Load and coverage checks over the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.dates import minute_day
from pagepulse.operators.staging import STAGED_DIMENSIONS


def load_window_check(traffic: DataFrame) -> DataFrame:
    """Per load: rows inside, before and after its requested window, and unparsable minutes."""
    day = minute_day(F.col("date_hour_minute"))
    start = F.to_date("api_query_start_date")
    end = F.to_date("api_query_end_date")
    return (
        traffic.select("api_query_date", day.alias("_day"), start.alias("_start"), end.alias("_end"))
        .groupBy("api_query_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_day").between(F.col("_start"), F.col("_end"))).alias("in_window"),
            F.count_if(F.col("_day") < F.col("_start")).alias("before_window"),
            F.count_if(F.col("_day") > F.col("_end")).alias("after_window"),
            F.count_if(F.col("_day").isNull()).alias("unparsable"),
        )
    )


def load_overlap(traffic: DataFrame) -> DataFrame:
    """Per traffic day: loads that carried it, its rows, and its distinct combinations.

    Two single-key aggregations joined on the (small) day key, instead of one
    aggregate with two DISTINCTs that would expand every row twice.
    """
    dated = traffic.select(minute_day(F.col("date_hour_minute")).alias("day"), "api_query_date", *STAGED_DIMENSIONS)
    dated = dated.where(F.col("day").isNotNull())
    combos = (
        dated.groupBy("day", *STAGED_DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("day")
        .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("combinations"))
    )
    loads = dated.groupBy("day").agg(F.count_distinct("api_query_date").alias("loads"))
    return loads.join(combos, "day").select("day", "loads", "rows", "combinations")


def unmatched_traffic_urls(traffic: DataFrame, pages_raw: DataFrame) -> DataFrame:
    """page_view URLs whose exact text matches no scraped page, with rows and sessions.

    Traffic is reduced per URL before the anti-join, so the join sees one row
    per URL instead of every traffic row.
    """
    per_url = (
        traffic.where((F.col("event_name") == "page_view") & F.col("full_page_url").isNotNull())
        .groupBy("full_page_url")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("sessions").alias("sessions"))
    )
    page_urls = pages_raw.select(F.col("url").alias("full_page_url")).distinct()
    return per_url.join(page_urls, "full_page_url", "left_anti")


def plain_url(url: Column) -> Column:
    """A URL without letter case, http scheme, query, fragment and closing slashes: equal for variants of one page."""
    return F.regexp_replace(
        F.regexp_replace(F.regexp_replace(F.lower(url), r"^https?://", ""), r"(?s)[?#].*", ""), r"/+\z", ""
    )


def resolve_traffic_urls(traffic: DataFrame, pages_raw: DataFrame) -> DataFrame:
    """The scraped page that each page_view URL means, with the URL's rows and sessions.

    ``match`` is ``exact`` for a page of exactly that URL, ``variant`` for the
    least URL of the same plain form, else ``none``. Traffic is reduced per
    URL before it meets the pages.
    """
    per_url = (
        traffic.where(F.col("event_name") == "page_view")
        .groupBy("full_page_url")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("sessions").alias("sessions"))
        .withColumn("plain", plain_url(F.col("full_page_url")))
    )
    urls = pages_raw.select("url").distinct()
    variants = urls.groupBy(plain_url(F.col("url")).alias("plain")).agg(F.min("url").alias("variant"))
    found = per_url.join(urls, per_url["full_page_url"] == urls["url"], "left").join(variants, "plain", "left")
    match = F.when(F.col("url").isNotNull(), "exact").when(F.col("variant").isNotNull(), "variant").otherwise("none")
    return found.select(
        "full_page_url", match.alias("match"), F.coalesce("url", "variant").alias("page_url"), "rows", "sessions"
    )


def duplicate_listings(pages_raw: DataFrame) -> DataFrame:
    """(url, scrape_date) pairs stored more than once; ``identical`` when all copies agree.

    All copies are equal exactly when the smallest and largest row of the
    group are equal (NULL-safe), which needs no DISTINCT.
    """
    row = F.struct(*[F.col(c) for c in pages_raw.columns])
    return (
        pages_raw.groupBy("url", "scrape_date")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") > 1)
        .select("url", "scrape_date", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def page_content_changes(pages_raw: DataFrame) -> DataFrame:
    """Per URL and scrape: ``new``, ``changed`` or ``unchanged`` against the URL's previous scrape.

    A scrape's content is the set of its rows' content hashes (NULL counts as
    a value), so repeated listings do not read as changes. Only changed and new
    pages need re-chunking and re-embedding. HTML is hashed before any shuffle;
    repeated listings collapse in the partial aggregation, so the window over a
    url sees one row per scrape however often the url was listed.
    """
    digest = F.coalesce(F.sha2("content", 256), F.lit("<null>")).alias("_digest")
    hashed = pages_raw.select("url", "scrape_date", digest)
    snapshots = hashed.groupBy("url", "scrape_date").agg(F.array_sort(F.collect_set("_digest")).alias("_hashes"))
    previous = Window.partitionBy("url").orderBy("scrape_date")
    prev_date = F.lag("scrape_date").over(previous)
    prev_hashes = F.lag("_hashes").over(previous)
    change = (
        F.when(prev_date.isNull(), F.lit("new"))
        .when(prev_hashes != F.col("_hashes"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return snapshots.select("url", "scrape_date", prev_date.alias("previous_scrape_date"), change.alias("change"))


LOAD_WINDOW_CHECK_SQL = """
WITH t AS (
  SELECT api_query_date,
         CAST(try_strptime(dateHourMinute, '%Y%m%d%H%M') AS DATE) AS d,
         CAST(api_query_start_date AS DATE) AS s, CAST(api_query_end_date AS DATE) AS e
  FROM traffic_raw)
SELECT api_query_date, count(*) AS rows,
       count(*) FILTER (WHERE d BETWEEN s AND e) AS in_window,
       count(*) FILTER (WHERE d < s) AS before_window,
       count(*) FILTER (WHERE d > e) AS after_window,
       count(*) FILTER (WHERE d IS NULL) AS unparsable
FROM t GROUP BY api_query_date
"""

LOAD_OVERLAP_SQL = """
WITH t AS (
  SELECT CAST(try_strptime(dateHourMinute, '%Y%m%d%H%M') AS DATE) AS day, *
  FROM traffic_raw)
SELECT day, count(DISTINCT api_query_date) AS loads, count(*) AS rows,
       count(DISTINCT (browser, city, region, country, dateHourMinute, deviceCategory,
                       eventName, fullPageUrl, landingPage)) AS combinations
FROM t WHERE day IS NOT NULL GROUP BY day
"""

UNMATCHED_TRAFFIC_URLS_SQL = """
SELECT fullPageUrl AS full_page_url, count(*) AS rows, CAST(sum(sessions) AS BIGINT) AS sessions
FROM traffic_raw
WHERE eventName = 'page_view' AND fullPageUrl IS NOT NULL
  AND fullPageUrl NOT IN (SELECT url FROM pages_raw WHERE url IS NOT NULL)
GROUP BY fullPageUrl
"""

TRAFFIC_URL_RESOLUTION_SQL = r"""
WITH urls AS (
  SELECT url, regexp_replace(regexp_replace(regexp_replace(lower(url), '^https?://', ''), '[?#].*', '', 's'), '/+$', '') AS plain
  FROM pages_raw),
views AS (
  SELECT fullPageUrl AS url, count(*) AS rows, CAST(sum(sessions) AS BIGINT) AS sessions,
         regexp_replace(regexp_replace(regexp_replace(lower(fullPageUrl), '^https?://', ''), '[?#].*', '', 's'), '/+$', '') AS plain
  FROM traffic_raw WHERE eventName = 'page_view' GROUP BY fullPageUrl)
SELECT url AS full_page_url,
       CASE WHEN url IN (SELECT url FROM urls) THEN 'exact'
            WHEN plain IN (SELECT plain FROM urls) THEN 'variant' ELSE 'none' END AS match,
       CASE WHEN url IN (SELECT url FROM urls) THEN url
            ELSE (SELECT min(u.url) FROM urls u WHERE u.plain = views.plain) END AS page_url,
       rows, sessions
FROM views
"""

DUPLICATE_LISTINGS_SQL = """
SELECT url, scrape_date, count(*) AS copies,
       count(DISTINCT (title, content, url, date, author, tags, canonical, alternate,
                       description, scrape_date)) = 1 AS identical
FROM pages_raw GROUP BY url, scrape_date HAVING count(*) > 1
"""

PAGE_CONTENT_CHANGES_SQL = """
WITH s AS (
  SELECT url, scrape_date, list_sort(list(DISTINCT coalesce(sha256(content), '<null>'))) AS h
  FROM pages_raw GROUP BY url, scrape_date)
SELECT url, scrape_date, lag(scrape_date) OVER w AS previous_scrape_date,
       CASE WHEN lag(scrape_date) OVER w IS NULL THEN 'new'
            WHEN lag(h) OVER w <> h THEN 'changed' ELSE 'unchanged' END AS change
FROM s WINDOW w AS (PARTITION BY url ORDER BY scrape_date)
"""
