"""Alerts on page traffic that departs from the same weekday of the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.dates import minute_day
from pagepulse.operators.dedup import LATEST_LOAD_TRAFFIC_SQL, latest_load_traffic


def traffic_alerts(traffic: DataFrame, weeks: int = 4, tolerance: float = 3.0) -> DataFrame:
    """Pages and days whose page-view sessions are far from the mean of the same weekday in the ``weeks`` before.

    Far means by more than ``tolerance`` times the square root of the mean
    plus one; ``direction`` is ``up`` or ``down``. Days without traffic count
    as 0 sessions, and replayed loads count once. Judging starts ``weeks``
    weeks after the first day with page views. Each day's sum is added to its
    own day and to those that it is compared with, so a day on which a page
    has neither traffic nor a past, and cannot be far off, never becomes a row.
    """
    views = traffic.where(F.col("event_name") == "page_view")
    day = minute_day(F.col("date_hour_minute"))
    # Deduplication keeps a row of every minute, so the days can be read before it.
    days = views.agg(F.date_add(F.min(day), 7 * weeks).alias("first"), F.max(day).alias("last"))
    daily = (
        latest_load_traffic(views)
        .select("full_page_url", day.alias("on"), "sessions")
        .where("on IS NOT NULL")
        .groupBy("full_page_url", "on")
        .agg(F.sum("sessions").alias("n"))
    )
    ago = F.explode(F.array(*[F.lit(7 * week) for week in range(weeks + 1)])).alias("ago")
    judged = (
        daily.select("full_page_url", "on", "n", ago)
        .groupBy("full_page_url", F.date_add("on", F.col("ago")).alias("day"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("n"))), F.lit(0)).cast("long").alias("sessions"),
            (F.coalesce(F.sum(F.when(F.col("ago") > 0, F.col("n"))), F.lit(0)) / weeks).alias("expected"),
        )
        .where(F.col("day").between(days.select("first").scalar(), days.select("last").scalar()))
    )
    far = F.abs(F.col("sessions") - F.col("expected")) > tolerance * F.sqrt(F.col("expected") + 1)
    direction = F.when(F.col("sessions") > F.col("expected"), "up").otherwise("down").alias("direction")
    return judged.where(far).select("full_page_url", "day", "sessions", "expected", direction)


# Every page on every day against the same weekday of the four weeks before.
TRAFFIC_ALERTS_SQL = f"""
WITH latest AS ({LATEST_LOAD_TRAFFIC_SQL}),
v AS (
  SELECT full_page_url, CAST(try_strptime(date_hour_minute, '%Y%m%d%H%M') AS DATE) AS day, sessions
  FROM latest WHERE event_name = 'page_view' AND try_strptime(date_hour_minute, '%Y%m%d%H%M') IS NOT NULL),
d AS (SELECT full_page_url, day, sum(sessions) AS n FROM v GROUP BY ALL),
days AS (
  SELECT CAST(unnest(generate_series(min(day) + INTERVAL 28 DAY, CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
judged AS (
  SELECT p.full_page_url, days.day,
         CAST(coalesce(sum(n) FILTER (d.day = days.day), 0) AS BIGINT) AS sessions,
         coalesce(sum(n) FILTER (d.day < days.day), 0) / 4.0 AS expected
  FROM (SELECT DISTINCT full_page_url FROM v) p CROSS JOIN days
  LEFT JOIN d ON d.full_page_url = p.full_page_url AND days.day - d.day IN (0, 7, 14, 21, 28)
  GROUP BY ALL)
SELECT *, CASE WHEN sessions > expected THEN 'up' ELSE 'down' END AS direction
FROM judged WHERE abs(sessions - expected) > 3 * sqrt(expected + 1)
"""
