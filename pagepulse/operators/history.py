"""How readers engaged with each version of a page's content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.dates import MINUTE_FORMAT
from pagepulse.operators.dedup import latest_load_traffic


def page_versions(pages_raw: DataFrame) -> DataFrame:
    """Each URL's versions, numbered from 1: neighbouring scrapes with equal content are one version.

    Where one scrape holds differing contents of a URL, the greatest counts.
    The window sees one row per URL and scrape, with a hash in place of the
    content.
    """
    scrapes = pages_raw.groupBy("url", "scrape_date").agg(F.sha2(F.max("content"), 256).alias("content"))
    in_order = Window.partitionBy("url").orderBy("scrape_date")
    is_new = F.when(F.row_number().over(in_order) == 1, 1).otherwise(
        (~F.col("content").eqNullSafe(F.lag("content").over(in_order))).cast("int")
    )
    versions = scrapes.withColumn("new", is_new).withColumn("version", F.sum("new").over(in_order).cast("int"))
    return versions.groupBy(F.col("url").alias("full_page_url"), "version").agg(
        F.min("scrape_date").alias("first_scrape"), F.max("scrape_date").alias("last_scrape")
    )


def page_version_engagement(traffic: DataFrame, pages_raw: DataFrame) -> DataFrame:
    """Page views per content version: each counts for the version live at its minute.

    Takes the latest load's rows of each traffic combination. Views before the
    first scrape, and those whose minute does not parse, are left out. Traffic
    is summed per URL and minute before it meets the versions, each minute once.
    """
    minute = F.try_to_timestamp("date_hour_minute", F.lit(MINUTE_FORMAT)).cast("timestamp_ntz")
    views = (
        latest_load_traffic(traffic.where(F.col("event_name") == "page_view"))
        .groupBy("full_page_url", minute.alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("sessions").alias("sessions"),
            F.sum("average_session_duration").alias("duration"),
            F.sum("engagement_rate").alias("rate"),
        )
        .where("minute IS NOT NULL")
    )
    versions = page_versions(pages_raw)
    # In order of time, each view follows the start of the version that it saw.
    starts = versions.select("full_page_url", F.col("first_scrape").alias("minute"), "version")
    in_order = Window.partitionBy("full_page_url").orderBy("minute", F.col("version").isNull())
    viewed = (
        views.unionByName(starts, allowMissingColumns=True)
        .withColumn("live", F.last("version", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .where("version IS NULL AND live IS NOT NULL")
        .groupBy("full_page_url", F.col("live").alias("version"))
        .agg(*(F.sum(name).alias(name) for name in ("rows", "sessions", "duration", "rate")))
    )
    return versions.join(viewed, ["full_page_url", "version"], "left").select(
        "full_page_url", "version", "first_scrape", "last_scrape",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        (F.col("duration") / F.col("rows")).alias("average_session_duration"),
        (F.col("rate") / F.col("rows")).alias("avg_engagement_rate"),
    )


# Each page view of the latest load looks up the latest scrape at or before its minute.
PAGE_VERSION_ENGAGEMENT_SQL = """
WITH scrapes AS (
  SELECT url, scrape_date, max(content) AS content FROM pages_raw GROUP BY url, scrape_date),
marked AS (
  SELECT *, row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w AS is_new
  FROM scrapes WINDOW w AS (PARTITION BY url ORDER BY scrape_date)),
versions AS (
  SELECT url, scrape_date, CAST(sum(is_new::INT) OVER (PARTITION BY url ORDER BY scrape_date) AS INTEGER) AS version
  FROM marked),
latest AS (
  SELECT *, max(api_query_date) OVER (PARTITION BY browser, city, region, country, dateHourMinute, deviceCategory,
                                      eventName, fullPageUrl, landingPage) AS latest
  FROM traffic_raw),
views AS (
  SELECT DISTINCT * FROM latest WHERE api_query_date = latest AND eventName = 'page_view'),
matched AS (
  SELECT v.url, v.version, t.sessions, t.averageSessionDuration, t.engagementRate
  FROM (SELECT *, try_strptime(dateHourMinute, '%Y%m%d%H%M') AS minute FROM views) t
  ASOF JOIN versions v ON t.fullPageUrl = v.url AND t.minute >= v.scrape_date),
viewed AS (
  SELECT url, version, count(*) AS rows, sum(sessions) AS sessions,
         avg(averageSessionDuration) AS duration, avg(engagementRate) AS rate
  FROM matched GROUP BY url, version)
SELECT v.url AS full_page_url, v.version, min(v.scrape_date) AS first_scrape, max(v.scrape_date) AS last_scrape,
       coalesce(any_value(m.rows), 0) AS rows, CAST(coalesce(any_value(m.sessions), 0) AS BIGINT) AS sessions,
       any_value(m.duration) AS average_session_duration, any_value(m.rate) AS avg_engagement_rate
FROM versions v LEFT JOIN viewed m ON m.url = v.url AND m.version = v.version
GROUP BY v.url, v.version
"""
