"""Staging views: the raw tables under lower snake_case names, nothing else changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw traffic column -> staged name; columns not listed keep their names.
TRAFFIC_RENAMES = {
    "dateHourMinute": "date_hour_minute",
    "deviceCategory": "device_category",
    "eventName": "event_name",
    "fullPageUrl": "full_page_url",
    "landingPage": "landing_page",
    "activeUsers": "active_users",
    "averageSessionDuration": "average_session_duration",
    "engagementRate": "engagement_rate",
    "bounceRate": "bounce_rate",
}

STAGED_TRAFFIC_COLUMNS = [
    "browser",
    "city",
    "region",
    "country",
    "date_hour_minute",
    "device_category",
    "event_name",
    "full_page_url",
    "landing_page",
    "active_users",
    "average_session_duration",
    "engagement_rate",
    "bounce_rate",
    "sessions",
    "api_query_date",
    "api_query_start_date",
    "api_query_end_date",
]

# The nine report dimensions under their staged names: one traffic combination.
STAGED_DIMENSIONS = STAGED_TRAFFIC_COLUMNS[:9]

STAGED_PAGE_COLUMNS = [
    "full_page_url",
    "title",
    "description",
    "scrape_date",
    "published_date",
    "tags",
    "author",
    "content",
    "canonical",
    "alternate",
]


def stage_traffic(traffic_raw: DataFrame) -> DataFrame:
    """Every traffic row with the camelCase columns renamed to snake_case."""
    inverse = {v: k for k, v in TRAFFIC_RENAMES.items()}
    return traffic_raw.select([F.col(inverse.get(c, c)).alias(c) for c in STAGED_TRAFFIC_COLUMNS])


def stage_pages(pages_raw: DataFrame) -> DataFrame:
    """Every page row; ``url`` becomes ``full_page_url`` and ``date`` ``published_date``."""
    renames = {"full_page_url": "url", "published_date": "date"}
    return pages_raw.select([F.col(renames.get(c, c)).alias(c) for c in STAGED_PAGE_COLUMNS])


STAGE_TRAFFIC_SQL = """
SELECT browser, city, region, country, dateHourMinute AS date_hour_minute,
       deviceCategory AS device_category, eventName AS event_name, fullPageUrl AS full_page_url,
       landingPage AS landing_page, activeUsers AS active_users,
       averageSessionDuration AS average_session_duration, engagementRate AS engagement_rate,
       bounceRate AS bounce_rate, sessions, api_query_date, api_query_start_date, api_query_end_date
FROM traffic_raw
"""

STAGE_PAGES_SQL = """
SELECT url AS full_page_url, title, description, scrape_date, date AS published_date,
       tags, author, content, canonical, alternate
FROM pages_raw
"""
