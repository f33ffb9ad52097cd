"""Traffic alerts on rows made up for the test."""

from datetime import date, datetime, timedelta

from pagepulse.operators.alerts import traffic_alerts
from pagepulse.operators.staging import stage_traffic
from pagepulse.schemas import TRAFFIC_RAW

FIRST = date(2024, 1, 1)


def _row(url, day, sessions, load="2024-03-01 06:00:00", minute=None, event="page_view"):
    minute = minute or (FIRST + timedelta(days=day)).strftime("%Y%m%d1200")
    window = datetime(2024, 1, 1), datetime(2024, 3, 1)
    return ("Chrome", "c", "r", "Austria", minute, "desktop", event, url, "/", 1, 1.0, 1.0, 0.0, sessions, load, *window)


def _alerts(spark, rows):
    found = traffic_alerts(stage_traffic(spark.createDataFrame(rows, TRAFFIC_RAW))).collect()
    return {(x["full_page_url"], (x["day"] - FIRST).days): (x["sessions"], x["expected"], x["direction"]) for x in found}


def test_jumps_and_collapses_are_found_once_a_past_of_four_weeks_exists(spark):
    rows = [_row("steady", day, 10) for day in range(36)]
    rows += [_row("gone", day, 20) for day in (0, 7, 14, 21)]
    rows += [_row("new", 30, 4), _row("small", 30, 3), _row("early", 10, 900)]
    rows += [_row("new", 29, 500, event="click"), _row("new", 28, 500, minute="soon")]
    want = {
        ("gone", 28): (0, 20.0, "down"),
        ("gone", 35): (0, 15.0, "down"),
        ("new", 30): (4, 0.0, "up"),
        ("early", 31): (0, 225.0, "down"),
    }
    assert _alerts(spark, rows) == want
    assert _alerts(spark, rows + rows) == want
    replayed = [row[:14] + ("2024-03-02 06:00:00",) + row[15:] for row in rows]
    assert _alerts(spark, rows + replayed) == want


def test_no_traffic_gives_no_alerts(spark):
    assert _alerts(spark, []) == {}
