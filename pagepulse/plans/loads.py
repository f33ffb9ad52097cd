"""Loads into the appended raw tables, the history backfill, and the full model build."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.dates import format_run_time, minute_day
from pagepulse.functions.urls import is_content_url
from pagepulse.operators import crawl, engagement, reports
from pagepulse.operators.staging import TRAFFIC_RENAMES, stage_pages, stage_traffic
from pagepulse.plans.common import table_dir
from pagepulse.schemas import PAGE_FIELDS, PAGES_RAW, TRAFFIC_RAW
from pagepulse.sources.commits import TieredTable
from pagepulse.sources.fetch import landed_pages
from pagepulse.sources.ledger import crawl_with_ledger, landed_answers
from pagepulse.sources.sinks import (
    append_load,
    path_exists,
    publish_partitioned,
    publish_version,
    read_partitioned,
    write_partitions,
)
from pagepulse.sources.tables import file_key, read_table, table_files, table_version


def new_load_id() -> str:
    """One id per run: the run's start time, plus a random suffix against collisions."""
    return datetime.now(timezone.utc).replace(tzinfo=None).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def load_traffic(spark: SparkSession, responses: DataFrame, traffic_path: str, rejects_path: str, load_id: str) -> DataFrame:
    """Load landed responses into the traffic table as one load; list rejected responses.

    Returns the rows appended by this load, read back from the table.
    """
    # A few numbers per response: kept, they let both writes share one scan of the nested rows.
    measured = reports.measure_responses(responses).persist()
    try:
        rows, rejects = reports.load_responses(responses, reports.classify_measured(measured))
        append_load(rejects, rejects_path, load_id)
        append_load(rows, traffic_path, load_id)
    finally:
        measured.unpersist()
    return read_partitioned(spark, traffic_path, TRAFFIC_RAW).where(F.col("load_id") == load_id).drop("load_id")


def traffic_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic load of every landed response into this source's traffic table."""
    return load_traffic(
        spark,
        read_table(spark, folder, "report_responses"),
        table_dir(spark, folder, "tables", "traffic"),
        table_dir(spark, folder, "tables", "report_rejects"),
        new_load_id(),
    )


def flatten_report(spark: SparkSession, folder: str) -> DataFrame:
    """One text row per landed report row, names paired with positional values."""
    return reports.flatten_report(read_table(spark, folder, "report_responses"))


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses the daily load does not take, with the reason."""
    return reports.report_rejects(read_table(spark, folder, "report_responses"))


def report_load_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """The run-time text and resolved window each landed response's rows receive."""
    return reports.load_stamps(read_table(spark, folder, "report_responses"))


def traffic_window(spark: SparkSession, folder: str, start: str = "2026-04-01", end: str = "2026-04-07") -> DataFrame:
    """Staged traffic whose minute falls on a day from ``start`` to ``end``, both included."""
    traffic = stage_traffic(read_table(spark, folder, "traffic_raw"))
    minute = F.col("date_hour_minute")
    # The range of the text reaches the scan, which skips row groups by it; the date test stays exact.
    near = minute.between(start.replace("-", ""), end.replace("-", "") + "9999")
    return traffic.where(near & minute_day(minute).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


TRAFFIC_WINDOW_SQL = """
SELECT browser, city, region, country, dateHourMinute AS date_hour_minute,
       deviceCategory AS device_category, eventName AS event_name, fullPageUrl AS full_page_url,
       landingPage AS landing_page, activeUsers AS active_users,
       averageSessionDuration AS average_session_duration, engagementRate AS engagement_rate,
       bounceRate AS bounce_rate, sessions, api_query_date, api_query_start_date, api_query_end_date
FROM traffic_raw
WHERE CAST(try_strptime(dateHourMinute, '%Y%m%d%H%M') AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-07'
"""


def _run_partition(api_query_date):
    """Partition value of a load in the run-keyed traffic table: the run time's digits."""
    return F.regexp_replace(api_query_date, "[^0-9]", "")


def _sql_text(text: str) -> str:
    """Text for a single-quoted SQL literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _empty_partitions(spark: SparkSession, path: str, schema, partition_column: str, values: list[str]) -> None:
    """Replace the given partitions of the table at ``path`` by nothing.

    Dynamic partition overwrite can only replace partitions that receive rows,
    so a static-partition INSERT OVERWRITE from an empty input does it, through
    a temporary external catalog table over the same folder (dropping it keeps
    the data).
    """
    name = f"pagepulse_overwrite_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}, `{partition_column}` string) USING parquet "
        f"PARTITIONED BY (`{partition_column}`) LOCATION '{_sql_text(path)}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = f"{name}_input"
        spark.createDataFrame([], schema).createOrReplaceTempView(empty)
        names = ", ".join(f"`{f.name}`" for f in schema.fields)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_column}` = '{_sql_text(value)}') "
                f"SELECT {names} FROM {empty}"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def backfill_runs(spark: SparkSession, responses: DataFrame, traffic_path: str, start: str, end: str) -> None:
    """Reload the runs whose run date lies in [start, end], replacing only those runs' partitions.

    Runs whose every response is rejected load no rows; their partitions are
    emptied, so none of their old rows survive the backfill.
    """
    in_range = responses.where(F.to_date("run_ts").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    status = reports.classify_responses(in_range).persist()
    try:
        rows, _ = reports.load_responses(in_range, status)
        write_partitions(rows.withColumn("run", _run_partition(F.col("api_query_date"))), traffic_path, "run")
        # One value per run in range: a bounded set (runs, not rows) reaches the driver.
        run_of = _run_partition(format_run_time(F.col("run_ts")))
        all_runs = {r[0] for r in in_range.select(run_of).distinct().collect()}
        kept = status.where(F.col("reason").isNull()).select("response_id")
        loaded_runs = {r[0] for r in in_range.join(kept, "response_id", "left_semi").select(run_of).distinct().collect()}
    finally:
        status.unpersist()
    emptied = sorted(all_runs - loaded_runs)
    if emptied:
        _empty_partitions(spark, traffic_path, TRAFFIC_RAW, "run", emptied)


def store_by_run(traffic_raw: DataFrame, path: str) -> None:
    """Write the traffic table partitioned by run.

    Rows of one run come together first, in parts of limited size, so that a
    task sorts little and a run has few files.
    """
    by_run = traffic_raw.withColumn("run", _run_partition(F.col("api_query_date")))
    publish_partitioned(by_run.hint("rebalance", F.col("run")), path, "run")


def history_backfill(spark: SparkSession, folder: str, start: str = "2026-06-02", end: str = "2026-06-15") -> DataFrame:
    """Backfill past report runs into a run-partitioned copy of the traffic table.

    The copy is made once from each state of the raw table, partitioned by run;
    each backfill overwrites exactly the partitions of the runs it reloads, so
    a rerun gives the same table.
    """
    path = table_dir(spark, folder, "tables", "traffic_by_run", table_version(spark, folder, "traffic_raw"))
    # The copy is complete once its write job has committed its success marker.
    if not path_exists(spark, f"{path}/_SUCCESS"):
        base = read_table(spark, folder, "traffic_raw")
        store_by_run(base, path)
    backfill_runs(spark, read_table(spark, folder, "report_responses"), path, start, end)
    return read_partitioned(spark, path, TRAFFIC_RAW, "run").drop("run")


def scrape_candidates(site_pages: DataFrame, sitemaps: DataFrame) -> DataFrame:
    """Fetched pages whose URL, as listed by their sitemap fetch, is a content URL.

    The URL test is applied to the fetch first (it is implied by the listing
    check), so pages the crawl drops never reach the semi-join.
    """
    listed = crawl.sitemap_urls(sitemaps).where(F.col("kept")).select("sitemap_id", "url").distinct()
    return site_pages.where(is_content_url(F.col("url"))).join(listed, ["sitemap_id", "url"], "left_semi")


def split_scrape(extracted: DataFrame, scrape_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """(page rows in the pages table's columns, rejected fetches) of extracted pages."""
    stamp = F.lit(scrape_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    rows = extracted.where(F.col("error").isNull()).select(*PAGE_FIELDS, stamp.alias("scrape_date"))
    rejects = extracted.where(F.col("error").isNotNull()).select("fetch_id", "url", "error")
    return rows, rejects


def scrape_rows(site_pages: DataFrame, sitemaps: DataFrame, scrape_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """(page rows in the pages table's columns, rejected fetches) for one scrape."""
    return split_scrape(crawl.extract_with_errors(scrape_candidates(site_pages, sitemaps)), scrape_ts)


def write_scrape(site_pages: DataFrame, sitemaps: DataFrame, scrape_ts: datetime, pages_path: str, rejects_path: str, load_id: str) -> None:
    """Extract candidates once and append both the page rows and the quarantined fetches.

    The extracted fields are persisted between the two writes, so every page's
    HTML is parsed once.
    """
    extracted = crawl.extract_with_errors(scrape_candidates(site_pages, sitemaps)).persist()
    try:
        rows, rejects = split_scrape(extracted, scrape_ts)
        append_load(rejects, rejects_path, load_id)
        append_load(rows, pages_path, load_id)
    finally:
        extracted.unpersist()


def site_scrape_load(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape every listed content page and append one snapshot to the pages table.

    Rejected pages and sitemaps that list nothing go to tables of their own.
    """
    load_id = new_load_id()
    rejected = crawl.sitemap_rejects(read_table(spark, folder, "sitemaps"))
    append_load(rejected, table_dir(spark, folder, "tables", "sitemap_rejects"), load_id)
    pages_path = table_dir(spark, folder, "tables", "pages")
    write_scrape(
        read_table(spark, folder, "site_pages"),
        read_table(spark, folder, "sitemaps"),
        datetime.now(timezone.utc).replace(tzinfo=None),
        pages_path,
        table_dir(spark, folder, "tables", "page_rejects"),
        load_id,
    )
    return read_partitioned(spark, pages_path, PAGES_RAW).where(F.col("load_id") == load_id).drop("load_id")


def site_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl every content page of the newest sitemaps, append the good ones to the pages table and report each entry.

    Landed pages stand in for the web: a URL's answer is its latest fetch.
    The report is written first, so pages are requested and parsed once.
    """
    load_id = new_load_id()
    scrape_date = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    sitemaps = crawl.newest_fetches(read_table(spark, folder, "sitemaps"), "sitemap_url", "sitemap_id")
    web = crawl.newest_fetches(read_table(spark, folder, "site_pages"), "url", "fetch_id")
    append_load(crawl.sitemap_rejects(sitemaps), table_dir(spark, folder, "tables", "sitemap_rejects"), load_id)
    report = crawl.crawl_site(sitemaps, lambda urls: landed_pages(urls, web))
    path = table_dir(spark, folder, "tables", "crawls")
    append_load(report, path, load_id)
    crawled = read_partitioned(spark, path, report.schema).where(F.col("load_id") == load_id).drop("load_id")
    good = crawled.where("outcome = 'ok'").select(*PAGE_FIELDS, scrape_date.alias("scrape_date"))
    append_load(good, table_dir(spark, folder, "tables", "pages"), load_id)
    return crawled


def resumable_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Request every content URL of the newest sitemaps, again where that fails, and report how each ended.

    Landed pages stand in for the web. The ledger is kept for each state of the
    source tables, so a crawl that was interrupted goes on, and one that had
    ended makes no request.
    """
    sitemaps = crawl.newest_fetches(read_table(spark, folder, "sitemaps"), "sitemap_url", "sitemap_id")
    urls = crawl.sitemap_urls(sitemaps).where("kept").select("url")
    web = read_table(spark, folder, "site_pages")
    path = table_dir(spark, folder, "crawl_ledger", table_version(spark, folder, "sitemaps", "site_pages"))
    return crawl_with_ledger(urls, lambda requests: landed_answers(requests, web), path)


def page_engagement_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship mart from statistics stored per source file; a run reads only files that are new or have changed.

    A file without page views leaves a row of its own (``_n`` is NULL), so it
    is not read again either. Only statistics of files that the traffic table
    holds now count: a removed or replaced file, a repeated or an interrupted
    run never distorts the mart.
    """
    base = table_dir(spark, folder, "engagement_by_file")
    files = table_files(spark, folder, "traffic_raw")
    blank = stage_traffic(spark.createDataFrame([], TRAFFIC_RAW)).withColumn("source", F.lit(""))
    stored = TieredTable(spark, f"{base}/stats", engagement.window_stats(blank, "source").schema)
    known = {row[0] for row in stored.read().select("source").distinct().collect()}
    new = {key: path for key, path in files.items() if key not in known}
    if new:
        scan = spark.read.schema(TRAFFIC_RAW).parquet(*new.values()).withColumn("source", file_key())
        fresh = engagement.window_stats(scan.withColumnsRenamed(TRAFFIC_RENAMES), "source")
        read = spark.createDataFrame([(key,) for key in new], "source string")
        stored.add(fresh.unionByName(read, allowMissingColumns=True))
    current = spark.createDataFrame([(key,) for key in files], "source string")
    stats = stored.read().where("_n IS NOT NULL").join(current, "source", "left_semi")
    merged = engagement.merge_window_stats(stats.drop("source"))
    mart = engagement.engagement_from_stats(merged, stage_pages(read_table(spark, folder, "pages_raw")))
    return publish_version(mart, f"{base}/mart")


def _mart_frames(traffic: DataFrame, pages: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """All eight marts by name; the event marts are cut from ``events``, their shared summary."""
    summaries = {
        name: events.where(F.col("event_name") == event).drop("event_name") for name, event in engagement.EVENT_MARTS.items()
    }
    return {
        "page_engagement": engagement.page_engagement(traffic, pages),
        **summaries,
        "device_activity": engagement.device_activity(traffic),
        "location_activity": engagement.location_activity(traffic),
        "landing_activity": engagement.landing_activity(traffic),
    }


def build_marts(spark: SparkSession, traffic_raw: DataFrame, pages_raw: DataFrame, mart_dir: str) -> DataFrame:
    """Publish both staging views and rebuild all eight marts; report each mart's row count.

    Each mart is written as a new version, which readers find once it is
    complete; earlier versions stay readable. The four event marts share one
    aggregation of the traffic.
    """
    traffic = stage_traffic(traffic_raw)
    pages = stage_pages(pages_raw)
    traffic.createOrReplaceTempView("stg_traffic")
    pages.createOrReplaceTempView("stg_pages")
    events = engagement.event_summaries(spark.table("stg_traffic")).persist()
    counts = []
    for name, df in _mart_frames(spark.table("stg_traffic"), spark.table("stg_pages"), events).items():
        published = publish_version(df, f"{mart_dir}/{name}")
        counts.append(published.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count"))
    events.unpersist()
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def marts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both staging views, rebuild all eight marts, and report each mart's row count."""
    return build_marts(
        spark,
        read_table(spark, folder, "traffic_raw"),
        read_table(spark, folder, "pages_raw"),
        table_dir(spark, folder, "model_build"),
    )
