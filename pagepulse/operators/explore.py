"""Exploration queries over traffic and scraped pages.

Counts and sums are ordinary grouped aggregates (partial per task, then one
shuffle of the small per-key results). Groupings leave NULL keys out, as a
data-frame ``value_counts`` does; orderings break ties by the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.dates import minute_day
from pagepulse.functions.urls import page_kind


def _counts(traffic: DataFrame, column: str) -> DataFrame:
    return (
        traffic.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(column).asc())
    )


def device_counts(traffic: DataFrame) -> DataFrame:
    """Traffic rows per device category, largest first."""
    return _counts(traffic, "device_category")


def event_counts(traffic: DataFrame) -> DataFrame:
    """Traffic rows per event name, largest first."""
    return _counts(traffic, "event_name")


def long_session_pages(traffic: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Sessions of rows whose duration exceeds ``threshold``, per URL, most first."""
    return (
        traffic.where((F.col("average_session_duration") > threshold) & F.col("full_page_url").isNotNull())
        .groupBy("full_page_url")
        .agg(F.sum("sessions").alias("sessions"))
        .orderBy(F.col("sessions").desc(), F.col("full_page_url").asc())
    )


def sessions_by_country(traffic: DataFrame) -> DataFrame:
    """Summed sessions per country over all events, smallest first."""
    return (
        traffic.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("sessions").alias("sessions"))
        .orderBy(F.col("sessions").asc(), F.col("country").asc())
    )


def page_views_by_browser(traffic: DataFrame) -> DataFrame:
    """page_view rows with a sessions value, counted (not summed) per browser."""
    return (
        traffic.where((F.col("event_name") == "page_view") & F.col("browser").isNotNull())
        .groupBy("browser")
        .agg(F.count("sessions").alias("page_view_rows"))
        .orderBy(F.col("page_view_rows").asc(), F.col("browser").asc())
    )


def engagement_by_page_kind(traffic: DataFrame) -> DataFrame:
    """Daily page_view engagement per page kind (blog, docs, or NULL for other pages).

    Rows are counted as loaded (overlapping loads count twice, as in the event
    marts); unparsable minutes are left out.
    """
    views = traffic.where(F.col("event_name") == "page_view").select(
        minute_day(F.col("date_hour_minute")).alias("day"),
        page_kind(F.col("full_page_url")).alias("kind"),
        "average_session_duration",
        "engagement_rate",
        "sessions",
    )
    return (
        views.where(F.col("day").isNotNull())
        .groupBy("day", "kind")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("sessions").alias("sessions"),
            F.avg("average_session_duration").alias("average_session_duration"),
            F.avg("engagement_rate").alias("avg_engagement_rate"),
        )
    )


def landing_page_conversions(traffic: DataFrame) -> DataFrame:
    """Per landing page: page_view, demo-request and sandbox-click sessions, and conversion rates.

    One pass with conditional sums (partial aggregation per task); a rate is
    NULL when the landing page has no page_view sessions. A NULL landing page
    forms its own row.
    """
    event = F.col("event_name")
    events = ["page_view", "request_demo_submissions", "sandbox_btn_clicks"]
    per_page = (
        traffic.where(event.isin(*events))
        .groupBy("landing_page")
        .agg(*[F.coalesce(F.sum(F.when(event == name, F.col("sessions"))), F.lit(0)).alias(name) for name in events])
    )
    views = F.when(F.col("page_view") > 0, F.col("page_view"))
    return per_page.select(
        "landing_page",
        F.col("page_view").alias("page_view_sessions"),
        F.col("request_demo_submissions").alias("demo_request_sessions"),
        F.col("sandbox_btn_clicks").alias("sandbox_click_sessions"),
        F.try_divide("request_demo_submissions", views).alias("demo_request_rate"),
        F.try_divide("sandbox_btn_clicks", views).alias("sandbox_click_rate"),
    )


def slice_dimension(traffic: DataFrame, column: str, value: str) -> DataFrame:
    """All rows whose ``column`` equals ``value`` exactly."""
    return traffic.where(F.col(column) == value)


def above_threshold(traffic: DataFrame, column: str, value: float) -> DataFrame:
    """All rows whose ``column`` is strictly above ``value``."""
    return traffic.where(F.col(column) > value)


def missing_content_count(pages_raw: DataFrame) -> DataFrame:
    """Number of page rows whose body was not found (NULL content)."""
    return pages_raw.agg(F.count_if(F.col("content").isNull()).alias("missing"))


def urls_missing_content(pages_raw: DataFrame) -> DataFrame:
    """URL and scrape date of every page row with NULL content."""
    return pages_raw.where(F.col("content").isNull()).select("url", "scrape_date")


def required_fields_check(pages_raw: DataFrame) -> DataFrame:
    """Violation counts for the fields a document needs: URL, title, content."""
    return pages_raw.agg(
        F.count_if(F.col("url").isNull()).alias("url_nulls"),
        F.count_if(F.col("title").isNull()).alias("title_nulls"),
        F.count_if(F.col("content").isNull()).alias("content_nulls"),
        F.count_if(F.col("content") == "").alias("empty_content"),
    )


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (or all, if fewer), drawn without replacement.

    Rows are ranked by a seeded hash of all their values, so the choice does
    not depend on partitioning and a rerun with the same seed gives the same
    rows. The top-n is a bounded per-task heap (TakeOrderedAndProject).
    """
    cols = [F.col(c) for c in df.columns]
    return df.orderBy(F.xxhash64(F.lit(seed), *cols), *cols).limit(n)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A first look at ``n`` rows; reads only as many partitions as needed."""
    return df.limit(n)


DEVICE_COUNTS_SQL = """
SELECT deviceCategory AS device_category, count(*) AS rows
FROM traffic_raw WHERE deviceCategory IS NOT NULL
GROUP BY deviceCategory ORDER BY rows DESC, device_category
"""

EVENT_COUNTS_SQL = """
SELECT eventName AS event_name, count(*) AS rows
FROM traffic_raw WHERE eventName IS NOT NULL
GROUP BY eventName ORDER BY rows DESC, event_name
"""

LONG_SESSION_PAGES_SQL = """
SELECT fullPageUrl AS full_page_url, CAST(sum(sessions) AS BIGINT) AS sessions
FROM traffic_raw WHERE averageSessionDuration > 1000 AND fullPageUrl IS NOT NULL
GROUP BY fullPageUrl ORDER BY sessions DESC, full_page_url
"""

SESSIONS_BY_COUNTRY_SQL = """
SELECT country, CAST(sum(sessions) AS BIGINT) AS sessions
FROM traffic_raw WHERE country IS NOT NULL
GROUP BY country ORDER BY sessions, country
"""

PAGE_VIEWS_BY_BROWSER_SQL = """
SELECT browser, count(sessions) AS page_view_rows
FROM traffic_raw WHERE eventName = 'page_view' AND browser IS NOT NULL
GROUP BY browser ORDER BY page_view_rows, browser
"""

_STAGED_SELECT = """
SELECT browser, city, region, country, dateHourMinute AS date_hour_minute,
       deviceCategory AS device_category, eventName AS event_name, fullPageUrl AS full_page_url,
       landingPage AS landing_page, activeUsers AS active_users,
       averageSessionDuration AS average_session_duration, engagementRate AS engagement_rate,
       bounceRate AS bounce_rate, sessions, api_query_date, api_query_start_date, api_query_end_date
FROM traffic_raw
"""

COUNTRY_ROWS_SQL = _STAGED_SELECT + "WHERE country = 'Austria'"

LONG_DURATION_ROWS_SQL = _STAGED_SELECT + "WHERE averageSessionDuration > 1000"

MISSING_CONTENT_COUNT_SQL = "SELECT count(*) FILTER (WHERE content IS NULL) AS missing FROM pages_raw"

URLS_MISSING_CONTENT_SQL = "SELECT url, scrape_date FROM pages_raw WHERE content IS NULL"

REQUIRED_FIELDS_CHECK_SQL = """
SELECT count(*) FILTER (WHERE url IS NULL) AS url_nulls,
       count(*) FILTER (WHERE title IS NULL) AS title_nulls,
       count(*) FILTER (WHERE content IS NULL) AS content_nulls,
       count(*) FILTER (WHERE content = '') AS empty_content
FROM pages_raw
"""

ENGAGEMENT_BY_PAGE_KIND_SQL = """
WITH v AS (
  SELECT CAST(try_strptime(dateHourMinute, '%Y%m%d%H%M') AS DATE) AS day,
         CASE WHEN contains(fullPageUrl, 'blog') THEN 'blog'
              WHEN contains(fullPageUrl, 'docs') OR contains(fullPageUrl, 'engineering') THEN 'docs' END AS kind,
         averageSessionDuration, engagementRate, sessions
  FROM traffic_raw WHERE eventName = 'page_view')
SELECT day, kind, count(*) AS rows, CAST(sum(sessions) AS BIGINT) AS sessions,
       avg(averageSessionDuration) AS average_session_duration, avg(engagementRate) AS avg_engagement_rate
FROM v WHERE day IS NOT NULL GROUP BY day, kind
"""

LANDING_PAGE_CONVERSIONS_SQL = """
WITH p AS (
  SELECT landingPage AS landing_page,
         coalesce(sum(sessions) FILTER (WHERE eventName = 'page_view'), 0) AS v,
         coalesce(sum(sessions) FILTER (WHERE eventName = 'request_demo_submissions'), 0) AS d,
         coalesce(sum(sessions) FILTER (WHERE eventName = 'sandbox_btn_clicks'), 0) AS s
  FROM traffic_raw
  WHERE eventName IN ('page_view', 'request_demo_submissions', 'sandbox_btn_clicks')
  GROUP BY landingPage)
SELECT landing_page, CAST(v AS BIGINT) AS page_view_sessions, CAST(d AS BIGINT) AS demo_request_sessions,
       CAST(s AS BIGINT) AS sandbox_click_sessions,
       CASE WHEN v > 0 THEN d / v END AS demo_request_rate,
       CASE WHEN v > 0 THEN s / v END AS sandbox_click_rate
FROM p
"""
