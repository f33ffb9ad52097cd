import os
from datetime import datetime

from pyspark.sql import functions as F

from pagepulse.functions.dates import resolve_date
from pagepulse.functions.urls import ensure_scheme, is_content_url, page_kind
from pagepulse.operators import reports
from pagepulse.plans import loads, stream_jobs
from pagepulse.schemas import REPORT_RESPONSES
from pagepulse.sources.tables import read_table
from pagepulse.streaming.ingest import ingested_traffic, start_report_ingest
from tests.oracle import rows_of, spark_rows


def _row(url, sessions="1", users="1"):
    # made up for the test: one report row with text values, some deliberately uncastable
    dims = ["Chrome", "Graz", "Styria", "Austria", "202403010630", "desktop", "page_view", url, "/"]
    metrics = [users, "12.5", "0.5", "0.5", sessions]
    return {"dimension_values": [{"value": v} for v in dims], "metric_values": [{"value": v} for v in metrics]}


RUN = datetime(2024, 3, 1, 6, 30)


def _responses(spark):
    data = [
        (1, 10, datetime(2024, 3, 1, 7), RUN, "2daysAgo", "yesterday", 0, [_row("site.example/docs"), _row("http://site.example")]),
        (2, 10, datetime(2024, 3, 1, 9), RUN, "2daysAgo", "yesterday", 0, [_row("site.example/docs"), _row("http://site.example")]),
        (3, 11, datetime(2024, 3, 1, 7), RUN, "2daysAgo", "yesterday", 0, [_row("a"), _row("b", sessions="1.5"), _row("c", users="")]),
        (4, 12, datetime(2024, 3, 1, 7), RUN, "2daysAgo", "yesterday", 0, []),
        (5, 13, datetime(2024, 3, 1, 7), RUN, "2024-01-05", "2024-01-06", 0, [_row("HTTP://x")]),
    ]
    return spark.createDataFrame(data, REPORT_RESPONSES)


def test_scalar_cases(spark):
    df = spark.createDataFrame(
        [("site.example/docs",), ("http://site.example",), ("httpbin.example",), ("HTTP://x",), ("",)], "u string"
    )
    got = [r[0] for r in df.select(ensure_scheme(F.col("u"))).collect()]
    assert got == ["https://site.example/docs", "http://site.example", "httpbin.example", "https://HTTP://x", "https://"]
    kinds = spark.createDataFrame(
        [("https://x.example/docs/blog-tips",), ("https://x.example/mydocs",), ("https://x.example/Docs",)], "u string"
    ).select(page_kind(F.col("u")), is_content_url(F.col("u"))).collect()
    assert [tuple(r) for r in kinds] == [("blog", True), ("docs", True), (None, False)]
    tokens = spark.createDataFrame([("2daysAgo",), ("yesterday",), ("2024-01-05",), ("today",), ("2024-02-30",)], "t string")
    got = [r[0] for r in tokens.select(resolve_date(F.col("t"), F.lit(RUN).cast("timestamp_ntz"))).collect()]
    assert got == [datetime(2024, 2, 28, 6, 30), datetime(2024, 2, 29, 6, 30), datetime(2024, 1, 5), None, None]


def test_load_rules(spark):
    rows, rejects = reports.load_responses(_responses(spark))
    got = rows.select("fullPageUrl", "activeUsers", "sessions", "api_query_date", "api_query_start_date").collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == [
        ("http://site.example", 1, 1),
        ("https://HTTP://x", 1, 1),
        ("https://site.example/docs", 1, 1),
    ]
    assert {r[3] for r in got} == {"2024-03-01 06:30:00"}
    assert {r[4] for r in got} == {datetime(2024, 2, 28, 6, 30), datetime(2024, 1, 5)}
    reasons = sorted(tuple(r) for r in rejects.select("response_id", "reason", "bad_rows").collect())
    assert reasons == [(2, "repeat_request", 0), (3, "bad_metric", 2), (4, "empty", 0)]


def test_flatten_keeps_everything(spark):
    flat = reports.flatten_report(_responses(spark))
    assert flat.count() == 2 + 2 + 3 + 0 + 1
    assert flat.where("response_id = 3 and row_index = 1").select("sessions").first()[0] == "1.5"


def test_daily_load_appends_one_load(spark, sf001):
    first = loads.traffic_daily_load(spark, sf001)
    rows, _ = reports.load_responses(read_table(spark, sf001, "report_responses"))
    assert spark_rows(first) == spark_rows(rows)


def test_stream_equals_batch_and_survives_restart(spark, sf001, scratch):
    responses = read_table(spark, sf001, "report_responses")
    landing = os.path.join(scratch, "landing")
    ids = sorted(r[0] for r in responses.select("response_id").collect())
    half = ids[len(ids) // 2]
    responses.where(F.col("response_id") < half).coalesce(1).write.parquet(os.path.join(landing, "report_responses_1"))
    base, checkpoint = os.path.join(scratch, "tables"), os.path.join(scratch, "checkpoint")

    def run():
        stream = spark.readStream.schema(REPORT_RESPONSES).parquet(os.path.join(landing, "*"))
        start_report_ingest(spark, stream, base, checkpoint).awaitTermination()

    run()
    responses.where(F.col("response_id") >= half).coalesce(1).write.parquet(os.path.join(landing, "report_responses_2"))
    run()
    run()
    expected, _ = reports.load_responses(responses)
    assert spark_rows(ingested_traffic(spark, base)) == spark_rows(expected)


def test_registered_stream_matches_daily_load(spark, sf001):
    streamed = stream_jobs.report_stream_ingest(spark, sf001)
    rows, _ = reports.load_responses(read_table(spark, sf001, "report_responses"))
    assert spark_rows(streamed) == spark_rows(rows)


def test_backfill_is_idempotent_and_replaces_only_its_runs(spark, sf001):
    once = spark_rows(loads.history_backfill(spark, sf001))
    twice = spark_rows(loads.history_backfill(spark, sf001))
    assert once == twice
    responses = read_table(spark, sf001, "report_responses")
    in_range = responses.where(F.to_date("run_ts").between("2026-06-02", "2026-06-15"))
    runs = [r[0] for r in in_range.select(F.date_format("run_ts", "yyyy-MM-dd HH:mm:ss")).distinct().collect()]
    kept = read_table(spark, sf001, "traffic_raw").where(~F.col("api_query_date").isin(runs))
    loaded, _ = reports.load_responses(in_range)
    assert once == rows_of(tuple(r) for r in kept.unionByName(loaded).collect())


def test_refresh_on_arrival_equals_mart_over_all_traffic(spark, sf001):
    from pagepulse.operators.engagement import page_engagement_from_raw

    refreshed = stream_jobs.refresh_on_arrival(spark, sf001)
    loaded, _ = reports.load_responses(read_table(spark, sf001, "report_responses"))
    traffic = read_table(spark, sf001, "traffic_raw").unionByName(loaded)
    expected = page_engagement_from_raw(traffic, read_table(spark, sf001, "pages_raw"))
    got, want = spark_rows(refreshed), spark_rows(expected)
    assert len(got) == len(want)
    from tests.oracle import _close

    assert all(_close(g, w) for g, w in zip(got, want))


def test_ensure_scheme_is_idempotent(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet="htps:/wex.HTP", max_size=12))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in samples], "u string")
    once = df.select(ensure_scheme(F.col("u")).alias("u"))
    rows = once.select("u", ensure_scheme(F.col("u")).alias("twice")).collect()
    assert all(r["u"] == r["twice"] for r in rows)
    assert all(r["u"].startswith("http") for r in rows)


def test_backfill_empties_runs_whose_responses_are_all_rejected(spark, scratch):
    from pagepulse.plans.loads import backfill_runs
    from pagepulse.schemas import TRAFFIC_RAW
    from pagepulse.sources.sinks import read_partitioned, write_partitions

    path = os.path.join(scratch, "traffic")
    old = [
        ("Chrome", "c", "r", "Austria", "202403010630", "desktop", "page_view", "https://old", "/", 1, 1.0, 0.5, 0.5, 1,
         "2024-03-01 06:30:00", datetime(2024, 2, 28, 6, 30), datetime(2024, 2, 29, 6, 30)),
        ("Chrome", "c", "r", "Austria", "202402010630", "desktop", "page_view", "https://keep", "/", 1, 1.0, 0.5, 0.5, 1,
         "2024-02-01 06:30:00", datetime(2024, 1, 30, 6, 30), datetime(2024, 1, 31, 6, 30)),
    ]
    base = spark.createDataFrame(old, TRAFFIC_RAW)
    write_partitions(base.withColumn("run", F.regexp_replace("api_query_date", "[^0-9]", "")), path, "run")
    # made up for the test: the run's only response carries an uncastable metric
    bad = [(9, 90, datetime(2024, 3, 1, 7), RUN, "2daysAgo", "yesterday", 0, [_row("x", sessions="1.5")])]
    backfill_runs(spark, spark.createDataFrame(bad, REPORT_RESPONSES), path, "2024-03-01", "2024-03-01")
    left = [r["fullPageUrl"] for r in read_partitioned(spark, path, TRAFFIC_RAW, "run").collect()]
    assert left == ["https://keep"]


def test_empty_batch_writes_nothing_and_does_not_fail(spark, scratch):
    from pagepulse.plans.loads import load_traffic

    empty = spark.createDataFrame([], REPORT_RESPONSES)
    only_empty_response = spark.createDataFrame([(1, 1, RUN, RUN, "2daysAgo", "yesterday", 0, [])], REPORT_RESPONSES)
    for i, batch in enumerate([empty, only_empty_response]):
        rows = load_traffic(spark, batch, os.path.join(scratch, "t"), os.path.join(scratch, "r"), f"load-{i}")
        assert rows.count() == 0


def test_missing_rows_list_is_empty(spark):
    data = [(7, 70, datetime(2024, 3, 1, 7), RUN, "2daysAgo", "yesterday", 0, None)]
    rejects = reports.report_rejects(spark.createDataFrame(data, REPORT_RESPONSES)).collect()
    assert [(r["response_id"], r["reason"], r["bad_rows"]) for r in rejects] == [(7, "empty", 0)]


def test_rules_hold_with_ansi_mode_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        data = [(7, 70, datetime(2024, 3, 1, 7), RUN, "2daysAgo", "yesterday", 0, None)]
        rejects = reports.report_rejects(spark.createDataFrame(data, REPORT_RESPONSES)).collect()
        assert [(r["reason"], r["bad_rows"]) for r in rejects] == [("empty", 0)]
        rows, rejected = reports.load_responses(_responses(spark))
        assert rows.count() == 3 and sorted(r["reason"] for r in rejected.collect()) == ["bad_metric", "empty", "repeat_request"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
