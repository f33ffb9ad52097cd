"""The commit log, versions of a table, and batches merged into larger parts."""

import os

import pytest

from pagepulse.operators.engagement import PAGE_ENGAGEMENT_SQL
from pagepulse.operators.index import latest_run, publish_run
from pagepulse.plans import loads
from pagepulse.schemas import TRAFFIC_RAW, VECTORS
from pagepulse.sources.sinks import latest_version, publish_version
from pagepulse.sources.tables import file_key, read_table, table_files, table_path
from tests.oracle import assert_same


def test_rebuilding_a_table_keeps_few_versions(spark, scratch):
    frames = [publish_version(spark.range(k), scratch) for k in range(20)]
    held = [x for x in os.listdir(scratch) if x.startswith("version=")]
    assert len(held) == 3 and [x.count() for x in frames[-3:]] == [17, 18, 19]
    assert spark.read.parquet(latest_version(spark, scratch)).count() == 19


def test_the_latest_run_is_the_one_published_last(spark, scratch):
    def publish(*runs):
        publish_run(spark.createDataFrame([("c", "d", "t", "u", "T", [1.0], "m", run) for run in runs], VECTORS), scratch)

    publish("9", "1")
    publish("5")
    for name in os.listdir(scratch):  # times of folders say nothing
        if name.startswith("run_id="):
            os.utime(os.path.join(scratch, name), (int(name[-1]), int(name[-1])))
    assert latest_run(spark, scratch) == "5" and latest_run(spark, scratch, exclude="5") == "9"
    publish("1")
    publish_run(spark.createDataFrame([], VECTORS), scratch)
    assert latest_run(spark, scratch) == "1" and latest_run(spark, scratch + "/none") is None


def test_files_are_known_by_their_rows(spark, scratch):
    path = table_path(scratch, "traffic_raw")
    spark.createDataFrame([], TRAFFIC_RAW).write.parquet(path)
    row = ("b",) * 9 + (1, 1.0, 1.0, 1.0, 1, "x", None, None)
    spark.createDataFrame([row], TRAFFIC_RAW).coalesce(1).write.mode("append").parquet(path)
    part = next(x for x in os.listdir(path) if x.endswith(".parquet") and os.path.getsize(os.path.join(path, x)) > 4000)
    os.link(os.path.join(path, part), os.path.join(path, "part 1+é.parquet"))
    keys = {x[0] for x in read_table(spark, scratch, "traffic_raw").select(file_key()).collect()}
    assert keys <= table_files(spark, scratch, "traffic_raw").keys() and len(keys) == 2


def test_the_incremental_mart_reads_only_new_files(spark, sf0001, scratch, monkeypatch):
    for name in ("traffic_raw", "pages_raw"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(table_path(scratch, name))
    read = []
    stats = loads.engagement.window_stats
    monkeypatch.setattr(loads.engagement, "window_stats", lambda rows, *by: read.append(len(rows.inputFiles())) or stats(rows, *by))

    def check():
        read.clear()
        assert_same(loads.page_engagement_incremental(spark, scratch), scratch, PAGE_ENGAGEMENT_SQL)
        return [n for n in read if n]

    assert check() == [3] and check() == []
    read_table(spark, sf0001, "traffic_raw").limit(200).coalesce(1).write.mode("append").parquet(table_path(scratch, "traffic_raw"))
    assert check() == [1]
    folder = table_path(scratch, "traffic_raw")
    os.remove(os.path.join(folder, min(x for x in os.listdir(folder) if x.endswith(".parquet"))))
    assert check() == []
