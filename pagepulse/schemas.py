"""Declared schemas for every table the jobs read or write.

Sources are always read with a declared schema so that types never depend
on inference (a run id such as ``0417`` must stay text, timestamps stay
zone-less).
"""

from pyspark.sql import types as T

# Traffic dimensions, in the order the analytics report returns them.
TRAFFIC_DIMENSIONS = [
    "browser",
    "city",
    "region",
    "country",
    "dateHourMinute",
    "deviceCategory",
    "eventName",
    "fullPageUrl",
    "landingPage",
]

# Traffic metrics, in report order, with the type each is cast to.
TRAFFIC_METRICS = [
    ("activeUsers", T.LongType()),
    ("averageSessionDuration", T.DoubleType()),
    ("engagementRate", T.DoubleType()),
    ("bounceRate", T.DoubleType()),
    ("sessions", T.LongType()),
]

TRAFFIC_RAW = T.StructType(
    [T.StructField(name, T.StringType()) for name in TRAFFIC_DIMENSIONS]
    + [T.StructField(name, dtype) for name, dtype in TRAFFIC_METRICS]
    + [
        T.StructField("api_query_date", T.StringType()),
        T.StructField("api_query_start_date", T.TimestampNTZType()),
        T.StructField("api_query_end_date", T.TimestampNTZType()),
    ]
)

_VALUE_LIST = T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))

REPORT_ROW = T.StructType(
    [
        T.StructField("dimension_values", _VALUE_LIST),
        T.StructField("metric_values", _VALUE_LIST),
    ]
)

REPORT_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("row_offset", T.LongType()),
        T.StructField("rows", T.ArrayType(REPORT_ROW)),
    ]
)

SITEMAPS = T.StructType(
    [
        T.StructField("sitemap_id", T.LongType()),
        T.StructField("sitemap_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("xml", T.StringType()),
    ]
)

SITE_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("sitemap_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

# Fields extracted from each page, in the order the pages table stores them.
PAGE_FIELDS = [
    "title",
    "content",
    "url",
    "date",
    "author",
    "tags",
    "canonical",
    "alternate",
    "description",
]

PAGES_RAW = T.StructType(
    [T.StructField(name, T.StringType()) for name in PAGE_FIELDS]
    + [T.StructField("scrape_date", T.TimestampNTZType())]
)

VECTORS = T.StructType(
    [
        T.StructField("chunk_id", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("full_page_url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("embedder", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("question", T.StringType()),
        T.StructField("embedder", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

MARKDOWN_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "traffic_raw": TRAFFIC_RAW,
    "report_responses": REPORT_RESPONSES,
    "sitemaps": SITEMAPS,
    "site_pages": SITE_PAGES,
    "pages_raw": PAGES_RAW,
    "vectors": VECTORS,
    "questions": QUESTIONS,
    "markdown_files": MARKDOWN_FILES,
}
