"""Opt-in deduplication: latest load per traffic combination, latest scrape per page.

Both keep every distinct row of the winning load or scrape and collapse exact
copies. This happens twice: first among the rows that one task has read, dealt
out by key, then among what is left of each key. So a key repeated by replayed
loads or repeated listings never gathers its copies into one task. Rows are
sorted, not hashed, so a task holds as much as its share of a shuffle, however
much it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.operators.engagement import page_engagement
from pagepulse.operators.staging import STAGED_DIMENSIONS, stage_pages


def _latest(df: DataFrame, keys: list[str], order_column: str) -> DataFrame:
    others = [name for name in df.columns if name not in keys and name != order_column]
    # Sorting by a hash first compares numbers instead of one text after the other.
    rows = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(F.col(order_column).desc(), *others)
    # Copies share a rank, so only the first of them has its rank as its row number.
    found = {"_latest": F.max(order_column).over(rows), "_rank": F.rank().over(rows), "_row": F.row_number().over(rows)}
    kept = (F.col(order_column) == F.col("_latest")) & (F.col("_rank") == F.col("_row"))
    return df.withColumns(found).where(kept).drop(*found)


def latest_rows(df: DataFrame, keys: list[str], order_column: str) -> DataFrame:
    """Rows whose ``order_column`` is the greatest within their key (NULL keys equal); copies collapse."""
    parts = df.withColumn("_part", F.spark_partition_id())
    return _latest(_latest(parts, [*keys, "_part"], order_column).drop("_part"), keys, order_column)


def latest_load_traffic(traffic: DataFrame) -> DataFrame:
    """Staged traffic keeping, per nine-dimension combination, only the latest load's rows."""
    return latest_rows(traffic, STAGED_DIMENSIONS, "api_query_date")


def latest_scrape_pages(pages_raw: DataFrame) -> DataFrame:
    """Raw page rows keeping, per URL, only the latest scrape's rows."""
    return latest_rows(pages_raw, ["url"], "scrape_date")


def page_engagement_latest(traffic: DataFrame, pages_raw: DataFrame) -> DataFrame:
    """The flagship mart over deduplicated traffic and pages."""
    return page_engagement(latest_load_traffic(traffic), stage_pages(latest_scrape_pages(pages_raw)))


LATEST_LOAD_TRAFFIC_SQL = """
WITH s AS (
  SELECT browser, city, region, country, dateHourMinute AS date_hour_minute,
         deviceCategory AS device_category, eventName AS event_name, fullPageUrl AS full_page_url,
         landingPage AS landing_page, activeUsers AS active_users,
         averageSessionDuration AS average_session_duration, engagementRate AS engagement_rate,
         bounceRate AS bounce_rate, sessions, api_query_date, api_query_start_date, api_query_end_date
  FROM traffic_raw),
m AS (
  SELECT *, max(api_query_date) OVER (PARTITION BY browser, city, region, country, date_hour_minute,
         device_category, event_name, full_page_url, landing_page) AS latest
  FROM s)
SELECT DISTINCT browser, city, region, country, date_hour_minute, device_category, event_name,
       full_page_url, landing_page, active_users, average_session_duration, engagement_rate,
       bounce_rate, sessions, api_query_date, api_query_start_date, api_query_end_date
FROM m WHERE api_query_date = latest
"""

LATEST_SCRAPE_PAGES_SQL = """
SELECT DISTINCT title, content, url, date, author, tags, canonical, alternate, description, scrape_date
FROM (SELECT *, max(scrape_date) OVER (PARTITION BY url) AS latest FROM pages_raw)
WHERE scrape_date = latest
"""

PAGE_ENGAGEMENT_LATEST_SQL = """
WITH m AS (
  SELECT *, max(api_query_date) OVER (PARTITION BY browser, city, region, country, dateHourMinute,
         deviceCategory, eventName, fullPageUrl, landingPage) AS latest
  FROM traffic_raw),
t AS (
  SELECT DISTINCT * EXCLUDE (latest) FROM m WHERE api_query_date = latest),
p AS (
  SELECT DISTINCT title, content, url, date, author, tags, canonical, alternate, description, scrape_date
  FROM (SELECT *, max(scrape_date) OVER (PARTITION BY url) AS latest FROM pages_raw)
  WHERE scrape_date = latest)
SELECT t.fullPageUrl AS full_page_url,
       t.api_query_start_date AS ga_query_start_date,
       t.api_query_end_date AS ga_query_end_date,
       p.content, p.title, p.scrape_date, p.date AS published_date,
       avg(t.averageSessionDuration) AS average_session_duration,
       stddev_samp(t.averageSessionDuration) AS stddev_average_session_duration,
       max(t.averageSessionDuration) AS max_average_session_duration,
       avg(t.engagementRate) AS avg_engagement_rate,
       avg(t.bounceRate) AS avg_bounce_rate,
       CAST(sum(t.sessions) AS BIGINT) AS sum_sessions
FROM t JOIN p ON t.fullPageUrl = p.url
WHERE t.eventName = 'page_view'
GROUP BY t.fullPageUrl, t.api_query_start_date, t.api_query_end_date,
         p.content, p.title, p.scrape_date, p.date
"""
