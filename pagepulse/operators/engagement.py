"""Engagement marts: event summaries per page and the flagship page-engagement mart.

All measures are plain, unweighted aggregates over traffic rows (averages
of per-row averages, sample standard deviation), so a minute loaded by two
overlapping loads counts twice, as the loads were appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.operators.staging import stage_pages, stage_traffic

PAGE_VIEW = "page_view"
DEMO_SUBMISSION = "request_demo_submissions"
SANDBOX_CLICK = "sandbox_btn_clicks"

EVENT_MART_KEYS = ["full_page_url", "landing_page"]
PAGE_KEYS = ["content", "title", "scrape_date", "published_date"]

PAGE_ENGAGEMENT_COLUMNS = T.StructType(
    [
        T.StructField("full_page_url", T.StringType()),
        T.StructField("ga_query_start_date", T.TimestampNTZType()),
        T.StructField("ga_query_end_date", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("scrape_date", T.TimestampNTZType()),
        T.StructField("published_date", T.StringType()),
    ]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
            "average_session_duration",
            "stddev_average_session_duration",
            "max_average_session_duration",
            "avg_engagement_rate",
            "avg_bounce_rate",
        )
    ]
    + [T.StructField("sum_sessions", T.LongType())]
)


def engagement_measures(sessions_name: str) -> list[Column]:
    """The six measures every engagement mart reports."""
    d = F.col("average_session_duration")
    return [
        F.avg(d).alias("average_session_duration"),
        F.stddev_samp(d).alias("stddev_average_session_duration"),
        F.max(d).alias("max_average_session_duration"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("bounce_rate").alias("avg_bounce_rate"),
        F.sum("sessions").alias(sessions_name),
    ]


def event_summary(traffic: DataFrame, event_name: str, url_filter: Column | None = None) -> DataFrame:
    """Engagement of one event's staged traffic per page URL and landing page.

    The event filter reaches the Parquet scan; the aggregation is partial per
    task before the shuffle, so a hot URL is combined map-side.
    """
    rows = traffic.where(F.col("event_name") == event_name)
    if url_filter is not None:
        rows = rows.where(url_filter)
    return rows.groupBy(*EVENT_MART_KEYS).agg(*engagement_measures("total_sessions"))


# The event that each event mart summarises.
EVENT_MARTS = {
    "page_view_summary": PAGE_VIEW,
    "demo_page_view_summary": PAGE_VIEW,
    "demo_submission_summary": DEMO_SUBMISSION,
    "sandbox_click_summary": SANDBOX_CLICK,
}


def event_summaries(traffic: DataFrame) -> DataFrame:
    """The rows of all event marts, by ``event_name``, from one scan and one shuffle."""
    rows = traffic.where(F.col("event_name").isin(*set(EVENT_MARTS.values())))
    return rows.groupBy("event_name", *EVENT_MART_KEYS).agg(*engagement_measures("total_sessions"))


def page_view_summary(traffic: DataFrame) -> DataFrame:
    """Engagement of page_view traffic per URL and landing page."""
    return event_summary(traffic, PAGE_VIEW)


def demo_page_view_summary(traffic: DataFrame, url_filter: Column | None = None) -> DataFrame:
    """Page views for the demo mart. Without a URL predicate there is no demo-page
    filter, so its rows equal ``page_view_summary``'s."""
    return event_summary(traffic, PAGE_VIEW, url_filter)


def demo_submission_summary(traffic: DataFrame) -> DataFrame:
    """Engagement of demo-request submissions per URL and landing page."""
    return event_summary(traffic, DEMO_SUBMISSION)


def sandbox_click_summary(traffic: DataFrame) -> DataFrame:
    """Engagement of sandbox button clicks per URL and landing page."""
    return event_summary(traffic, SANDBOX_CLICK)


WINDOW_KEYS = ["full_page_url", "api_query_start_date", "api_query_end_date"]

# Different page text in one partition of the mart. Parquet stores equal values once as long as the
# different ones of a column take less than 1 MB.
PARTITION_TEXT = 512 << 10


# Columns that ``window_stats`` reads.
STATS_INPUT = ["event_name", *WINDOW_KEYS, "average_session_duration", "engagement_rate", "bounce_rate", "sessions"]


def window_stats(traffic: DataFrame, *by: str) -> DataFrame:
    """Mergeable page_view statistics per (url, load window), and column in ``by``, of staged traffic.

    Count, mean and sum of squared deviations (``_m2``) of durations, their
    maximum, sums and counts of both rates, and the sum of sessions. Partial
    aggregation per task absorbs hot URLs before the shuffle.
    """
    d = F.col("average_session_duration")
    return (
        traffic.where(F.col("event_name") == PAGE_VIEW)
        .groupBy(*by, *WINDOW_KEYS)
        .agg(
            F.count(d).alias("_n"),
            F.avg(d).alias("_mean"),
            (F.var_pop(d) * F.count(d)).alias("_m2"),
            F.max(d).alias("_max"),
            F.sum("engagement_rate").alias("_eng_sum"),
            F.count("engagement_rate").alias("_eng_n"),
            F.sum("bounce_rate").alias("_bounce_sum"),
            F.count("bounce_rate").alias("_bounce_n"),
            F.sum("sessions").alias("_sessions"),
        )
    )


def merge_window_stats(stats: DataFrame) -> DataFrame:
    """Combine statistics of the same window computed from different loads or batches.

    Means combine weighted by count; squared deviations add plus each part's
    offset from the combined mean (the parallel variance formula), which
    stays exact where the naive sum-of-squares form would cancel.
    """
    w = Window.partitionBy(*WINDOW_KEYS)
    weighted = F.col("_n") * F.col("_mean")
    mean_all = F.try_divide(F.sum(weighted).over(w), F.sum("_n").over(w))
    # Equal means are taken as they are: rounding would give equal durations a deviation.
    mean_all = F.when(F.min("_mean").over(w) == F.max("_mean").over(w), F.max("_mean").over(w)).otherwise(mean_all)
    spread = F.col("_m2") + F.col("_n") * (F.col("_mean") - F.col("_mean_all")) ** 2
    return (
        stats.withColumn("_mean_all", mean_all)
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.sum("_n").alias("_n"),
            F.first("_mean_all").alias("_mean"),
            F.sum(F.when(F.col("_n") > 0, spread)).alias("_m2"),
            F.max("_max").alias("_max"),
            F.sum("_eng_sum").alias("_eng_sum"),
            F.sum("_eng_n").alias("_eng_n"),
            F.sum("_bounce_sum").alias("_bounce_sum"),
            F.sum("_bounce_n").alias("_bounce_n"),
            F.sum("_sessions").alias("_sessions"),
        )
    )


def engagement_from_stats(stats: DataFrame, pages: DataFrame) -> DataFrame:
    """The flagship mart from per-window statistics and staged page rows.

    Page rows are reduced to distinct snapshots with ``_m``, the number of
    identical listings, and joined with the list of their page's windows, which
    is unfolded last. Every traffic row of a window meets
    each of the ``_m`` copies, so sums scale by ``_m``; averages and the maximum
    do not change; the sample deviation of ``_m`` copies of ``_n`` values is
    ``sqrt(_m * _m2 / (_m * _n - 1))``.
    """
    snapshots = pages.groupBy("full_page_url", *PAGE_KEYS).agg(F.count(F.lit(1)).alias("_m"))
    windows = F.sort_array(F.collect_list(F.struct([c for c in stats.columns if c != "full_page_url"])))
    # Both sides are dealt out alike, or Spark would choose another number of partitions for the join.
    parts = storage_partitions(pages)
    stats = stats.repartition(parts, "full_page_url").groupBy("full_page_url").agg(windows.alias("_windows"))
    joined = snapshots.repartition(parts, "full_page_url").join(stats, "full_page_url")
    joined = cluster_for_storage(joined).select("full_page_url", *PAGE_KEYS, "_m", F.inline("_windows"))
    copies = F.col("_m") * F.col("_n")
    return joined.select(
        "full_page_url",
        F.col("api_query_start_date").alias("ga_query_start_date"),
        F.col("api_query_end_date").alias("ga_query_end_date"),
        *PAGE_KEYS,
        F.col("_mean").alias("average_session_duration"),
        F.when(copies > 1, F.sqrt(F.col("_m") * F.col("_m2") / (copies - 1))).alias("stddev_average_session_duration"),
        F.col("_max").alias("max_average_session_duration"),
        F.try_divide("_eng_sum", "_eng_n").alias("avg_engagement_rate"),
        F.try_divide("_bounce_sum", "_bounce_n").alias("avg_bounce_rate"),
        (F.col("_sessions") * F.col("_m")).alias("sum_sessions"),
    )


def storage_partitions(pages: DataFrame) -> int:
    """Into how many partitions the pages are dealt, so that each holds some ``PARTITION_TEXT`` bytes of different text."""
    texts = pages.select(F.xxhash64("full_page_url", "content"), F.octet_length("content").alias("size")).distinct()
    return max(1, -(-(texts.agg(F.sum("size")).first()[0] or 0) // PARTITION_TEXT))


def cluster_for_storage(snapshots: DataFrame) -> DataFrame:
    """Order each partition of page snapshots by page and scrape, before they are repeated for every load window.

    The mart holds a snapshot's HTML once per load window; written next to
    each other the copies compress to a fraction of their size, which every
    later reader of the mart also gains. Sorting the snapshots instead of the
    mart's rows keeps those copies out of the sort.
    """
    return snapshots.sortWithinPartitions("full_page_url", "scrape_date", "content")


def page_engagement(traffic: DataFrame, pages: DataFrame) -> DataFrame:
    """Flagship mart: page_view engagement per page snapshot and load window.

    Semantically ``traffic JOIN pages ON url`` grouped by the URL, the load
    window and four page columns. Written literally it would shuffle every
    traffic row with the page HTML as a grouping key; instead traffic is
    reduced to per-window statistics first and only those meet the distinct
    page snapshots (see ``engagement_from_stats``). ``traffic`` and ``pages``
    are staged frames.
    """
    return engagement_from_stats(window_stats(traffic), pages)


def page_engagement_from_raw(traffic_raw: DataFrame, pages_raw: DataFrame) -> DataFrame:
    """The flagship mart from the raw traffic and page tables."""
    return page_engagement(stage_traffic(traffic_raw), stage_pages(pages_raw))


def device_activity(traffic: DataFrame) -> DataFrame:
    """Projection mart: every traffic row by minute, device and event."""
    return traffic.select(
        "date_hour_minute", "device_category", "event_name",
        "average_session_duration", "engagement_rate", "bounce_rate", "sessions",
    )


def location_activity(traffic: DataFrame) -> DataFrame:
    """Projection mart: every traffic row by minute, city, region, country and event."""
    return traffic.select(
        "date_hour_minute", "city", "region", "country", "event_name",
        "average_session_duration", "engagement_rate", "bounce_rate", "sessions",
    )


def landing_activity(traffic: DataFrame) -> DataFrame:
    """Projection mart: every traffic row by minute, landing page and event."""
    return traffic.select(
        "date_hour_minute", "landing_page", "event_name",
        "average_session_duration", "engagement_rate", "bounce_rate", "sessions",
    )


_EVENT_SUMMARY_SQL = """
SELECT fullPageUrl AS full_page_url, landingPage AS landing_page,
       avg(averageSessionDuration) AS average_session_duration,
       stddev_samp(averageSessionDuration) AS stddev_average_session_duration,
       max(averageSessionDuration) AS max_average_session_duration,
       avg(engagementRate) AS avg_engagement_rate,
       avg(bounceRate) AS avg_bounce_rate,
       CAST(sum(sessions) AS BIGINT) AS total_sessions
FROM traffic_raw
WHERE eventName = '{event}'
GROUP BY fullPageUrl, landingPage
"""

PAGE_VIEW_SUMMARY_SQL = _EVENT_SUMMARY_SQL.format(event=PAGE_VIEW)
DEMO_SUBMISSION_SUMMARY_SQL = _EVENT_SUMMARY_SQL.format(event=DEMO_SUBMISSION)
SANDBOX_CLICK_SUMMARY_SQL = _EVENT_SUMMARY_SQL.format(event=SANDBOX_CLICK)

# The flagship mart written literally: join first, then group by the page HTML.
PAGE_ENGAGEMENT_SQL = """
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
FROM traffic_raw t
JOIN pages_raw p ON t.fullPageUrl = p.url
WHERE t.eventName = 'page_view'
GROUP BY t.fullPageUrl, t.api_query_start_date, t.api_query_end_date,
         p.content, p.title, p.scrape_date, p.date
"""

DEVICE_ACTIVITY_SQL = """
SELECT dateHourMinute AS date_hour_minute, deviceCategory AS device_category, eventName AS event_name,
       averageSessionDuration AS average_session_duration, engagementRate AS engagement_rate,
       bounceRate AS bounce_rate, sessions
FROM traffic_raw
"""

LOCATION_ACTIVITY_SQL = """
SELECT dateHourMinute AS date_hour_minute, city, region, country, eventName AS event_name,
       averageSessionDuration AS average_session_duration, engagementRate AS engagement_rate,
       bounceRate AS bounce_rate, sessions
FROM traffic_raw
"""

LANDING_ACTIVITY_SQL = """
SELECT dateHourMinute AS date_hour_minute, landingPage AS landing_page, eventName AS event_name,
       averageSessionDuration AS average_session_duration, engagementRate AS engagement_rate,
       bounceRate AS bounce_rate, sessions
FROM traffic_raw
"""
