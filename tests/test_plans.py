"""Physical-plan checks: pushdown, pruning, JVM-only marts, partial aggregation, shuffle counts."""

import re

import pytest

from pagepulse.operators import checks, dedup, engagement, explore
from pagepulse.plans.common import pages, traffic

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MARTS = {
    "page_engagement": lambda t, p: engagement.page_engagement(t, p),
    "page_view_summary": lambda t, p: engagement.page_view_summary(t),
    "demo_submission_summary": lambda t, p: engagement.demo_submission_summary(t),
    "sandbox_click_summary": lambda t, p: engagement.sandbox_click_summary(t),
    "device_activity": lambda t, p: engagement.device_activity(t),
    "location_activity": lambda t, p: engagement.location_activity(t),
    "landing_activity": lambda t, p: engagement.landing_activity(t),
}


@pytest.mark.parametrize("name", sorted(MARTS))
def test_marts_run_without_python(spark, sf001, name):
    plan = plan_of(MARTS[name](traffic(spark, sf001), pages(spark, sf001)))
    assert not any(node in plan for node in PYTHON_NODES)


def test_event_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(engagement.page_engagement(traffic(spark, sf001), pages(spark, sf001)))
    assert "EqualTo(eventName,page_view)" in plan
    traffic_schema = re.search(r"ReadSchema: struct<([^>]*eventName[^>]*)>", plan).group(1)
    assert "browser" not in traffic_schema and "city" not in traffic_schema
    page_schema = re.search(r"ReadSchema: struct<([^>]*content[^>]*)>", plan).group(1)
    assert "canonical" not in page_schema and "tags" not in page_schema


def test_traffic_is_aggregated_before_it_is_shuffled(spark, sf001):
    plan = plan_of(engagement.page_view_summary(traffic(spark, sf001)))
    assert "partial_avg" in plan and "partial_sum" in plan
    stats_plan = plan_of(engagement.window_stats(traffic(spark, sf001)))
    assert stats_plan.index("partial_var_pop") > stats_plan.index("Exchange")  # partial is below the exchange


def test_dedup_uses_two_exchanges(spark, sf001):
    plan = plan_of(dedup.latest_load_traffic(traffic(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 2


def test_unmatched_urls_reduce_traffic_before_the_join(spark, sf001):
    from pagepulse.sources.tables import read_table

    plan = plan_of(checks.unmatched_traffic_urls(traffic(spark, sf001), read_table(spark, sf001, "pages_raw")))
    assert "partial_count" in plan and "LeftAnti" in plan


def test_sample_is_a_bounded_top_n(spark, sf001):
    from pagepulse.sources.tables import read_table

    plan = plan_of(explore.sample_rows(read_table(spark, sf001, "traffic_raw"), 5))
    assert "TakeOrderedAndProject" in plan
