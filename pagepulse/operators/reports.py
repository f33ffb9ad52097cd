"""Landed analytics report responses -> typed traffic rows.

A response holds rows of two positional value lists: the nine traffic
dimensions and five metrics, all as text. Flattening is an ``explode`` with
positional ``get``; metric checks use higher-order functions over the
nested rows, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.dates import format_run_time, resolve_date
from pagepulse.functions.urls import ensure_scheme
from pagepulse.schemas import TRAFFIC_DIMENSIONS, TRAFFIC_METRICS, TRAFFIC_RAW

METRIC_NAMES = [name for name, _ in TRAFFIC_METRICS]


def _dimension(row: Column, i: int) -> Column:
    return F.get(row["dimension_values"], i)["value"]


def _metric(row: Column, i: int) -> Column:
    return F.get(row["metric_values"], i)["value"]


def _row_is_bad(row: Column) -> Column:
    """True when some metric text is missing or does not cast to its type."""
    bad = F.lit(False)
    for i, (_, dtype) in enumerate(TRAFFIC_METRICS):
        text = _metric(row, i)
        bad = bad | text.isNull() | text.try_cast(dtype).isNull()
    return bad


def flatten_report(responses: DataFrame) -> DataFrame:
    """One text row per report row: names paired with positional values (missing -> NULL)."""
    rows = responses.select("response_id", F.posexplode("rows").alias("row_index", "r"))
    return rows.select(
        "response_id",
        F.col("row_index").cast("int").alias("row_index"),
        *[_dimension(F.col("r"), i).alias(name) for i, name in enumerate(TRAFFIC_DIMENSIONS)],
        *[_metric(F.col("r"), i).alias(name) for i, name in enumerate(METRIC_NAMES)],
    )


def load_stamps(responses: DataFrame) -> DataFrame:
    """The run-time text and resolved window each response's rows are stamped with."""
    return responses.select(
        "response_id",
        format_run_time(F.col("run_ts")).alias("api_query_date"),
        resolve_date(F.col("start_date"), F.col("run_ts")).alias("api_query_start_date"),
        resolve_date(F.col("end_date"), F.col("run_ts")).alias("api_query_end_date"),
    )


def measure_responses(responses: DataFrame) -> DataFrame:
    """Ids, landing time, number of rows and of bad rows of each response, without the rows themselves."""
    return responses.select(
        "response_id",
        "request_id",
        "landed_at",
        # A missing list counts as empty (size is NULL, or -1 with ANSI mode off).
        F.greatest(F.coalesce(F.size("rows"), F.lit(0)), F.lit(0)).alias("_n"),
        F.greatest(F.coalesce(F.size(F.filter("rows", _row_is_bad)), F.lit(0)), F.lit(0)).cast("bigint").alias("bad_rows"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Decide per response whether the load takes it, and why not (see ``classify_measured``)."""
    return classify_measured(measure_responses(responses))


def classify_measured(measured: DataFrame) -> DataFrame:
    """Decide from the measures of ``measure_responses``, used twice here, which responses a load takes.

    ``reason`` is NULL for a loaded response, else ``empty`` (no rows),
    ``bad_metric`` (some metric text does not cast) or ``repeat_request``
    (an earlier-landed response of the same request is loaded).
    """
    loadable = (F.col("_n") > 0) & (F.col("bad_rows") == 0)
    status = measured.withColumn("_loadable", loadable)
    # The first-landed loadable response of each request, by a partial aggregate
    # (no window gathers a request's many re-landed copies into one task).
    first = (
        status.where("_loadable")
        .groupBy("request_id")
        .agg(F.min(F.struct("landed_at", "response_id"))["response_id"].alias("_first"))
    )
    status = status.join(first, "request_id", "left")
    return status.select(
        "response_id",
        "request_id",
        F.when(F.col("_n") <= 0, F.lit("empty"))
        .when(F.col("bad_rows") > 0, F.lit("bad_metric"))
        .when(F.col("response_id") != F.col("_first"), F.lit("repeat_request"))
        .alias("reason"),
        "bad_rows",
    )


def report_rejects(responses: DataFrame) -> DataFrame:
    """Responses the daily load does not take, with the reason and their bad row count."""
    return classify_responses(responses).where(F.col("reason").isNotNull())


def typed_rows(responses: DataFrame) -> DataFrame:
    """Explode responses into traffic rows: URL scheme added, metrics cast, load stamps added."""
    stamped = responses.select(
        F.explode("rows").alias("r"),
        format_run_time(F.col("run_ts")).alias("api_query_date"),
        resolve_date(F.col("start_date"), F.col("run_ts")).alias("api_query_start_date"),
        resolve_date(F.col("end_date"), F.col("run_ts")).alias("api_query_end_date"),
    )
    dims = []
    for i, name in enumerate(TRAFFIC_DIMENSIONS):
        value = _dimension(F.col("r"), i)
        dims.append((ensure_scheme(value) if name == "fullPageUrl" else value).alias(name))
    metrics = [_metric(F.col("r"), i).cast(dtype).alias(name) for i, (name, dtype) in enumerate(TRAFFIC_METRICS)]
    return stamped.select(*dims, *metrics, "api_query_date", "api_query_start_date", "api_query_end_date")


def load_responses(responses: DataFrame, status: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The daily load as a pure transform: (traffic rows to append, rejected responses).

    Only responses that pass ``classify_responses`` are exploded; the kept ids
    are a small side that adaptive execution broadcasts once its size is known.
    Pass a persisted ``status`` to classify once for both outputs.
    """
    status = classify_responses(responses) if status is None else status
    kept = status.where(F.col("reason").isNull()).select("response_id")
    rows = typed_rows(responses.join(kept, "response_id", "left_semi"))
    return rows.select([f.name for f in TRAFFIC_RAW.fields]), status.where(F.col("reason").isNotNull())


FLATTEN_REPORT_SQL = """
SELECT response_id, CAST(i - 1 AS INTEGER) AS row_index,
       r.dimension_values[1].value AS browser, r.dimension_values[2].value AS city,
       r.dimension_values[3].value AS region, r.dimension_values[4].value AS country,
       r.dimension_values[5].value AS dateHourMinute, r.dimension_values[6].value AS deviceCategory,
       r.dimension_values[7].value AS eventName, r.dimension_values[8].value AS fullPageUrl,
       r.dimension_values[9].value AS landingPage,
       r.metric_values[1].value AS activeUsers, r.metric_values[2].value AS averageSessionDuration,
       r.metric_values[3].value AS engagementRate, r.metric_values[4].value AS bounceRate,
       r.metric_values[5].value AS sessions
FROM (SELECT response_id, unnest(rows) AS r, unnest(range(1, len(rows) + 1)) AS i FROM report_responses)
"""

REPORT_LOAD_STAMPS_SQL = """
SELECT response_id,
       strftime(run_ts, '%Y-%m-%d %H:%M:%S') AS api_query_date,
       CASE WHEN regexp_matches(start_date, '^[0-9]+daysAgo$')
              THEN run_ts - to_days(CAST(regexp_extract(start_date, '^([0-9]+)daysAgo$', 1) AS INTEGER))
            WHEN start_date = 'yesterday' THEN run_ts - INTERVAL 1 DAY
            WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS TIMESTAMP) END AS api_query_start_date,
       CASE WHEN regexp_matches(end_date, '^[0-9]+daysAgo$')
              THEN run_ts - to_days(CAST(regexp_extract(end_date, '^([0-9]+)daysAgo$', 1) AS INTEGER))
            WHEN end_date = 'yesterday' THEN run_ts - INTERVAL 1 DAY
            WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS TIMESTAMP) END AS api_query_end_date
FROM report_responses
"""

# Per response: rows, rows with a missing or uncastable metric (integer metrics need integer
# text), and whether it is the first-landed loadable response of its request.
_RESPONSE_STATUS_SQL = """
WITH m AS (
  SELECT response_id, request_id, landed_at, len(rows) AS n,
         len(list_filter(rows, lambda r:
              r.metric_values[1].value IS NULL OR NOT regexp_matches(r.metric_values[1].value, '^\\s*[+-]?[0-9]+\\s*$')
              OR TRY_CAST(r.metric_values[1].value AS BIGINT) IS NULL
              OR TRY_CAST(r.metric_values[2].value AS DOUBLE) IS NULL
              OR TRY_CAST(r.metric_values[3].value AS DOUBLE) IS NULL
              OR TRY_CAST(r.metric_values[4].value AS DOUBLE) IS NULL
              OR r.metric_values[5].value IS NULL OR NOT regexp_matches(r.metric_values[5].value, '^\\s*[+-]?[0-9]+\\s*$')
              OR TRY_CAST(r.metric_values[5].value AS BIGINT) IS NULL)) AS bad_rows
  FROM {source}),
f AS (
  SELECT request_id, arg_min(response_id, (landed_at, response_id)) AS first_id
  FROM m WHERE n > 0 AND bad_rows = 0 GROUP BY request_id)
SELECT m.*, CASE WHEN n = 0 THEN 'empty' WHEN bad_rows > 0 THEN 'bad_metric'
                 WHEN response_id <> first_id THEN 'repeat_request' END AS reason
FROM m LEFT JOIN f USING (request_id)
"""

REPORT_REJECTS_SQL = """
SELECT response_id, request_id, reason, CAST(bad_rows AS BIGINT) AS bad_rows
FROM (""" + _RESPONSE_STATUS_SQL.format(source="report_responses") + """) WHERE reason IS NOT NULL
"""

_STAMP_SQL = """
  CASE WHEN regexp_matches({t}, '^[0-9]+daysAgo$')
         THEN run_ts - to_days(CAST(regexp_extract({t}, '^([0-9]+)daysAgo$', 1) AS INTEGER))
       WHEN {t} = 'yesterday' THEN run_ts - INTERVAL 1 DAY
       WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN CAST(try_strptime({t}, '%Y-%m-%d') AS TIMESTAMP) END"""

# Rows of every loaded response of {source}, typed and stamped as the daily load appends them.
_LOAD_SQL = """
WITH s AS (""" + _RESPONSE_STATUS_SQL + """),
r AS (
  SELECT unnest(p.rows) AS r, p.run_ts, p.start_date, p.end_date
  FROM {source} p JOIN s USING (response_id) WHERE s.reason IS NULL)
SELECT r.dimension_values[1].value AS browser, r.dimension_values[2].value AS city,
       r.dimension_values[3].value AS region, r.dimension_values[4].value AS country,
       r.dimension_values[5].value AS dateHourMinute, r.dimension_values[6].value AS deviceCategory,
       r.dimension_values[7].value AS eventName,
       CASE WHEN starts_with(r.dimension_values[8].value, 'http') THEN r.dimension_values[8].value
            ELSE 'https://' || r.dimension_values[8].value END AS fullPageUrl,
       r.dimension_values[9].value AS landingPage,
       CAST(r.metric_values[1].value AS BIGINT) AS activeUsers,
       CAST(r.metric_values[2].value AS DOUBLE) AS averageSessionDuration,
       CAST(r.metric_values[3].value AS DOUBLE) AS engagementRate,
       CAST(r.metric_values[4].value AS DOUBLE) AS bounceRate,
       CAST(r.metric_values[5].value AS BIGINT) AS sessions,
       strftime(run_ts, '%Y-%m-%d %H:%M:%S') AS api_query_date,
""" + _STAMP_SQL.format(t="start_date").replace("{", "{{").replace("}", "}}") + """ AS api_query_start_date,
""" + _STAMP_SQL.format(t="end_date").replace("{", "{{").replace("}", "}}") + """ AS api_query_end_date
FROM r
"""


def load_sql(source: str) -> str:
    """DuckDB SQL of the rows the daily load appends from the responses in ``source``."""
    return _LOAD_SQL.format(source=source)


# Rows of every loaded response, typed and stamped as the daily load appends them.
TRAFFIC_DAILY_LOAD_SQL = load_sql("report_responses")

# The whole traffic table after backfilling runs dated 2026-06-02 to 2026-06-15.
HISTORY_BACKFILL_SQL = """
SELECT * FROM traffic_raw
WHERE api_query_date NOT IN (
  SELECT DISTINCT strftime(run_ts, '%Y-%m-%d %H:%M:%S') FROM report_responses
  WHERE CAST(run_ts AS DATE) BETWEEN DATE '2026-06-02' AND DATE '2026-06-15')
UNION ALL
SELECT * FROM (""" + load_sql(
    "(SELECT * FROM report_responses WHERE CAST(run_ts AS DATE) BETWEEN DATE '2026-06-02' AND DATE '2026-06-15')"
) + ")"
