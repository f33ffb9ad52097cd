import pytest

from pagepulse.operators import alerts, checks, dedup, engagement, explore, history, staging
from pagepulse.plans import traffic_jobs
from tests.oracle import _close, assert_same, spark_rows

CASES = [
    ("stage_traffic", staging.STAGE_TRAFFIC_SQL, False),
    ("stage_pages", staging.STAGE_PAGES_SQL, False),
    ("page_engagement", engagement.PAGE_ENGAGEMENT_SQL, False),
    ("page_view_summary", engagement.PAGE_VIEW_SUMMARY_SQL, False),
    ("demo_page_view_summary", engagement.PAGE_VIEW_SUMMARY_SQL, False),
    ("demo_submission_summary", engagement.DEMO_SUBMISSION_SUMMARY_SQL, False),
    ("sandbox_click_summary", engagement.SANDBOX_CLICK_SUMMARY_SQL, False),
    ("device_activity", engagement.DEVICE_ACTIVITY_SQL, False),
    ("location_activity", engagement.LOCATION_ACTIVITY_SQL, False),
    ("landing_activity", engagement.LANDING_ACTIVITY_SQL, False),
    ("device_counts", explore.DEVICE_COUNTS_SQL, True),
    ("event_counts", explore.EVENT_COUNTS_SQL, True),
    ("long_session_pages", explore.LONG_SESSION_PAGES_SQL, True),
    ("sessions_by_country", explore.SESSIONS_BY_COUNTRY_SQL, True),
    ("page_views_by_browser", explore.PAGE_VIEWS_BY_BROWSER_SQL, True),
    ("engagement_by_page_kind", explore.ENGAGEMENT_BY_PAGE_KIND_SQL, False),
    ("landing_page_conversions", explore.LANDING_PAGE_CONVERSIONS_SQL, False),
    ("country_rows", explore.COUNTRY_ROWS_SQL, False),
    ("long_duration_rows", explore.LONG_DURATION_ROWS_SQL, False),
    ("missing_content_count", explore.MISSING_CONTENT_COUNT_SQL, False),
    ("urls_missing_content", explore.URLS_MISSING_CONTENT_SQL, False),
    ("required_fields_check", explore.REQUIRED_FIELDS_CHECK_SQL, False),
    ("load_window_check", checks.LOAD_WINDOW_CHECK_SQL, False),
    ("load_overlap", checks.LOAD_OVERLAP_SQL, False),
    ("unmatched_traffic_urls", checks.UNMATCHED_TRAFFIC_URLS_SQL, False),
    ("traffic_url_resolution", checks.TRAFFIC_URL_RESOLUTION_SQL, False),
    ("page_version_engagement", history.PAGE_VERSION_ENGAGEMENT_SQL, False),
    ("traffic_alerts", alerts.TRAFFIC_ALERTS_SQL, False),
    ("duplicate_listings", checks.DUPLICATE_LISTINGS_SQL, False),
    ("page_content_changes", checks.PAGE_CONTENT_CHANGES_SQL, False),
    ("latest_load_traffic", dedup.LATEST_LOAD_TRAFFIC_SQL, False),
    ("latest_scrape_pages", dedup.LATEST_SCRAPE_PAGES_SQL, False),
    ("page_engagement_latest", dedup.PAGE_ENGAGEMENT_LATEST_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(getattr(traffic_jobs, name)(spark, folder), folder, sql, ordered)


def _flagship_case(spark, listing_twice=False):
    from datetime import datetime

    from pagepulse.schemas import PAGES_RAW, TRAFFIC_RAW

    start, end = datetime(2024, 2, 28, 6), datetime(2024, 2, 29, 6)

    def t(url, event, d, e, b, s):
        return ("Chrome", "c", "r", "Austria", "202402281200", "desktop", event, url, "/", 1, d, e, b, s,
                "2024-03-01 06:00:00", start, end)

    traffic = spark.createDataFrame(
        [
            t("/docs/a", "page_view", 10.0, 1.0, 0.0, 1),
            t("/docs/a", "page_view", 30.0, 0.5, 0.5, 3),
            t("/docs/a", "scroll", 999.0, 1.0, 0.0, 9),
            t("/blog/b", "page_view", 5.0, 0.0, 1.0, 2),
            t("/docs/a/", "page_view", 7.0, 1.0, 0.0, 1),
        ],
        TRAFFIC_RAW,
    )

    def p(url, content, day):
        return ("T", content, url, None, None, None, url, url, "d", datetime(2024, 3, day))

    page_rows = [p("/docs/a", "<main>a</main>", 1), p("/docs/a", "<main>a2</main>", 2), p("/blog/b", None, 1), p("/docs/c", "c", 1)]
    if listing_twice:
        page_rows.append(p("/blog/b", None, 1))
    return engagement.page_engagement_from_raw(traffic, spark.createDataFrame(page_rows, PAGES_RAW))


def test_flagship_hand_made(spark):
    rows = sorted(_flagship_case(spark).collect(), key=lambda r: (r["full_page_url"], str(r["content"])))
    assert [r["full_page_url"] for r in rows] == ["/blog/b", "/docs/a", "/docs/a"]
    b, a = rows[0], rows[1]
    assert (b["average_session_duration"], b["stddev_average_session_duration"], b["sum_sessions"]) == (5.0, None, 2)
    assert a["average_session_duration"] == 20.0 and round(a["stddev_average_session_duration"], 6) == 14.142136
    assert (a["max_average_session_duration"], a["avg_engagement_rate"], a["avg_bounce_rate"], a["sum_sessions"]) == (30.0, 0.75, 0.25, 4)
    twice = {r["full_page_url"]: r for r in _flagship_case(spark, listing_twice=True).collect()}
    assert twice["/blog/b"]["stddev_average_session_duration"] == 0.0 and twice["/blog/b"]["sum_sessions"] == 4


def test_marts_build_counts(spark, sf001):
    from pagepulse.plans import loads

    first = {r["mart"]: r["row_count"] for r in loads.marts_build(spark, sf001).collect()}
    second = {r["mart"]: r["row_count"] for r in loads.marts_build(spark, sf001).collect()}
    assert first == second and len(first) == 8
    assert first["page_engagement"] == traffic_jobs.page_engagement(spark, sf001).count()
    assert first["device_activity"] == traffic_jobs.stage_traffic(spark, sf001).count()


def test_sample_and_preview(spark, sf001):
    a = traffic_jobs.traffic_sample(spark, sf001).collect()
    b = traffic_jobs.traffic_sample(spark, sf001).collect()
    assert len(a) == 5 and a == b
    raw = {tuple(r) for r in traffic_jobs.traffic_sample(spark, sf001, n=5).collect()}
    from pagepulse.sources.tables import read_table

    table = read_table(spark, sf001, "traffic_raw")
    assert all(table.where(" AND ".join(f"`{c}` <=> '{v}'" if isinstance(v, str) else f"`{c}` <=> {v!r}" for c, v in zip(table.columns[:9], r))).count() > 0 for r in raw)
    assert traffic_jobs.pages_preview(spark, sf001).count() == 5


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from tests.oracle import _close

    jobs = ["page_engagement", "page_view_summary", "latest_load_traffic", "load_overlap", "page_content_changes"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = {name: spark_rows(getattr(traffic_jobs, name)(spark, sf001)) for name in jobs}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in jobs:
        few, many = results["3"][name], results["17"][name]
        assert len(few) == len(many) and all(_close(a, b) for a, b in zip(few, many)), name


def test_merged_window_stats_equal_single_pass(spark, sf001):
    from pyspark.sql import functions as F

    from pagepulse.operators.engagement import engagement_from_stats, merge_window_stats, window_stats
    from pagepulse.plans.common import pages, traffic
    from tests.oracle import _close, spark_rows

    t = traffic(spark, sf001)
    parts = [t.where(F.pmod(F.xxhash64("date_hour_minute", "browser"), F.lit(3)) == i) for i in range(3)]
    stats = window_stats(parts[0]).unionByName(window_stats(parts[1])).unionByName(window_stats(parts[2]))
    merged = engagement_from_stats(merge_window_stats(stats), pages(spark, sf001))
    got, want = spark_rows(merged), spark_rows(engagement.page_engagement(t, pages(spark, sf001)))
    assert len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))


def test_event_marts_cut_from_the_shared_summary_equal_their_own_jobs(spark, odd):
    traffic = traffic_jobs.stage_traffic(spark, odd)
    shared = engagement.event_summaries(traffic)
    for name, event in engagement.EVENT_MARTS.items():
        own = getattr(engagement, name)(traffic)
        cut = shared.where(shared.event_name == event).select(*own.columns)
        got, want = spark_rows(cut), spark_rows(own)
        assert len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))
