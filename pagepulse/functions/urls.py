"""URL predicates and rewrites, all plain string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL substrings that mark a content page, checked in this order: blog wins.
BLOG_MARK = "blog"
DOCS_MARKS = ("docs", "engineering")


def ensure_scheme(url: Column) -> Column:
    """Prefix ``https://`` unless the text already starts with ``http`` (case-sensitive)."""
    return F.when(url.startswith("http"), url).otherwise(F.concat(F.lit("https://"), url))


def page_kind(url: Column) -> Column:
    """``blog`` if the URL contains ``blog``, else ``docs`` for docs or engineering, else NULL."""
    docs = F.lit(False)
    for mark in DOCS_MARKS:
        docs = docs | url.contains(mark)
    return F.when(url.contains(BLOG_MARK), F.lit("blog")).when(docs, F.lit("docs"))


def is_content_url(url: Column) -> Column:
    """True for URLs the crawl keeps: they contain blog, docs or engineering anywhere."""
    return page_kind(url).isNotNull()


def absolute_url(origin: str | Column, href: Column) -> Column:
    """Plain concatenation of a site origin and an href."""
    origin_col = F.lit(origin) if isinstance(origin, str) else origin
    return F.concat(origin_col, href)
