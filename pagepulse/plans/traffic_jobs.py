"""Traffic and page jobs: staging, the eight marts, exploration, checks, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import alerts, checks, dedup, engagement, explore, history
from pagepulse.plans.common import pages, publish_and_read, table_dir, traffic
from pagepulse.sources.tables import read_table


def stage_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Every traffic row with snake_case column names."""
    return traffic(spark, folder)


def stage_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page row with url as full_page_url and date as published_date."""
    return pages(spark, folder)


def _mart(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    return publish_and_read(spark, df, table_dir(spark, folder, "marts", name))


def page_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship mart, published: page_view engagement per page snapshot and load window."""
    df = engagement.page_engagement(traffic(spark, folder), pages(spark, folder))
    return _mart(spark, folder, "page_engagement", df)


def page_view_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement of page_view traffic per URL and landing page, published."""
    return _mart(spark, folder, "page_view_summary", engagement.page_view_summary(traffic(spark, folder)))


def demo_page_view_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The demo page-view mart (page_view traffic, no page filter), published."""
    df = engagement.demo_page_view_summary(traffic(spark, folder))
    return _mart(spark, folder, "demo_page_view_summary", df)


def demo_submission_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement of demo-request submissions per URL and landing page, published."""
    df = engagement.demo_submission_summary(traffic(spark, folder))
    return _mart(spark, folder, "demo_submission_summary", df)


def sandbox_click_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement of sandbox button clicks per URL and landing page, published."""
    df = engagement.sandbox_click_summary(traffic(spark, folder))
    return _mart(spark, folder, "sandbox_click_summary", df)


def device_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every traffic row by minute, device and event with its metrics, published."""
    return _mart(spark, folder, "device_activity", engagement.device_activity(traffic(spark, folder)))


def location_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every traffic row by minute, location and event with its metrics, published."""
    return _mart(spark, folder, "location_activity", engagement.location_activity(traffic(spark, folder)))


def landing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every traffic row by minute, landing page and event with its metrics, published."""
    return _mart(spark, folder, "landing_activity", engagement.landing_activity(traffic(spark, folder)))


def device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic rows per device category, largest first."""
    return explore.device_counts(traffic(spark, folder))


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic rows per event name, largest first."""
    return explore.event_counts(traffic(spark, folder))


def long_session_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of long-duration rows per URL, most first."""
    return explore.long_session_pages(traffic(spark, folder), threshold=1000.0)


def sessions_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per country over all events, fewest first."""
    return explore.sessions_by_country(traffic(spark, folder))


def page_views_by_browser(spark: SparkSession, folder: str) -> DataFrame:
    """page_view rows with a sessions value per browser, fewest first."""
    return explore.page_views_by_browser(traffic(spark, folder))


def engagement_by_page_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Daily page_view engagement per page kind."""
    return explore.engagement_by_page_kind(traffic(spark, folder))


def landing_page_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Demo-request and sandbox-click sessions per page_view session, by landing page."""
    return explore.landing_page_conversions(traffic(spark, folder))


def country_rows(spark: SparkSession, folder: str, country: str = "Austria") -> DataFrame:
    """Every traffic row of one country."""
    return explore.slice_dimension(traffic(spark, folder), "country", country)


def long_duration_rows(spark: SparkSession, folder: str, threshold: float = 1000.0) -> DataFrame:
    """Every traffic row whose duration exceeds the threshold."""
    return explore.above_threshold(traffic(spark, folder), "average_session_duration", threshold)


def missing_content_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of page rows without body content."""
    return explore.missing_content_count(read_table(spark, folder, "pages_raw"))


def urls_missing_content(spark: SparkSession, folder: str) -> DataFrame:
    """URL and scrape date of every page row without body content."""
    return explore.urls_missing_content(read_table(spark, folder, "pages_raw"))


def required_fields_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing URL, title and content counts among page rows."""
    return explore.required_fields_check(read_table(spark, folder, "pages_raw"))


def traffic_sample(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly n traffic rows, drawn by a seeded hash."""
    return explore.sample_rows(read_table(spark, folder, "traffic_raw"), n, seed)


def pages_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A first look at n page rows."""
    return explore.preview(read_table(spark, folder, "pages_raw"), n)


def load_window_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: rows inside, before and after its requested window, and unparsable minutes."""
    return checks.load_window_check(traffic(spark, folder))


def load_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per traffic day: loads that carried it, its rows and distinct combinations."""
    return checks.load_overlap(traffic(spark, folder))


def unmatched_traffic_urls(spark: SparkSession, folder: str) -> DataFrame:
    """page_view URLs with no scraped page of exactly that URL, with rows and sessions."""
    return checks.unmatched_traffic_urls(traffic(spark, folder), read_table(spark, folder, "pages_raw"))


def traffic_url_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """The scraped page that each page_view URL means, across slash, case, scheme, query and fragment variants."""
    return checks.resolve_traffic_urls(traffic(spark, folder), read_table(spark, folder, "pages_raw"))


def page_version_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, sessions and mean engagement per version of each page's content."""
    return history.page_version_engagement(traffic(spark, folder), read_table(spark, folder, "pages_raw"))


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """URLs stored more than once in one scrape, and whether the copies agree."""
    return checks.duplicate_listings(read_table(spark, folder, "pages_raw"))


def page_content_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each URL's content is new, changed or unchanged at each scrape."""
    return checks.page_content_changes(read_table(spark, folder, "pages_raw"))


def latest_load_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Staged traffic keeping only the latest load's rows of each combination."""
    return dedup.latest_load_traffic(traffic(spark, folder))


def latest_scrape_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page rows keeping only the latest scrape of each URL."""
    return dedup.latest_scrape_pages(read_table(spark, folder, "pages_raw"))


def page_engagement_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship mart over deduplicated traffic and pages."""
    return dedup.page_engagement_latest(traffic(spark, folder), read_table(spark, folder, "pages_raw"))


def traffic_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and days whose sessions jumped or collapsed against the same weekday of the four weeks before."""
    return alerts.traffic_alerts(traffic(spark, folder))
