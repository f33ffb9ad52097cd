"""pagepulse: web-content analytics and retrieval on Spark.

Traffic reports and crawled pages are loaded into tables, page bodies and
metadata are extracted at scale, engagement marts join traffic to content,
and the content is chunked, embedded and searched to assemble context for
batches of questions. Every job is a DataFrame (or Structured Streaming)
plan; Python runs inside tasks only where Spark has no built-in operator
(HTML and XML parsing, tokenizing, embedding, block distance scoring).
"""

__version__ = "0.1.0"
