"""Results stay right when one key or one group of copies holds a third of all rows."""

import os

from pyspark.sql import functions as F

from pagepulse.operators import dedup, engagement
from pagepulse.plans import traffic_jobs
from pagepulse.sources.tables import read_table
from tests.oracle import assert_same


def test_hot_url_and_hot_copies(spark, sf001, scratch):
    traffic = read_table(spark, sf001, "traffic_raw")
    n = traffic.count()
    hot_url = traffic.where(F.col("eventName") == "page_view").select("fullPageUrl").first()[0]
    one_row = traffic.where(F.col("fullPageUrl") == hot_url).limit(1)
    # made up for the test: a replayed row repeated n/3 times, plus n/3 more rows moved onto one URL
    copies = one_row.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 3))).alias("_")).drop("_")
    moved = traffic.limit(n // 3).withColumn("fullPageUrl", F.lit(hot_url))
    skewed = traffic.unionByName(copies).unionByName(moved)
    folder = os.path.join(scratch, "skewed")
    skewed.write.parquet(os.path.join(folder, "traffic_raw.parquet"))
    read_table(spark, sf001, "pages_raw").write.parquet(os.path.join(folder, "pages_raw.parquet"))

    assert_same(traffic_jobs.page_engagement(spark, folder), folder, engagement.PAGE_ENGAGEMENT_SQL)
    assert_same(traffic_jobs.page_view_summary(spark, folder), folder, engagement.PAGE_VIEW_SUMMARY_SQL)
    assert_same(traffic_jobs.latest_load_traffic(spark, folder), folder, dedup.LATEST_LOAD_TRAFFIC_SQL)
