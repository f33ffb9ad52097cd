"""Crawl jobs: sitemap scans and page extraction over fetched documents.

Parsing runs in ``mapInPandas`` over Arrow batches: only the id columns and
the document text go to Python, and only the extracted fields come back.
Every rule that can be a column expression (page kind, the first broken
rule, which candidate becomes the body) is one, after the parse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions import html as pagehtml
from pagepulse.functions.markup import HashedWordTokenizer, markup_windows
from pagepulse.functions.urls import absolute_url, page_kind

SITEMAP_ENTRIES = T.StructType(
    [
        T.StructField("sitemap_id", T.LongType()),
        T.StructField("sitemap_url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("urls", T.ArrayType(T.StringType())),
    ]
)


def _sitemap_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parsed = [pagehtml.sitemap_locs(x) for x in pdf["xml"]]
        yield pd.DataFrame(
            {
                "sitemap_id": pdf["sitemap_id"],
                "sitemap_url": pdf["sitemap_url"],
                "status": [p[0] for p in parsed],
                "urls": [p[1] for p in parsed],
            }
        )


def sitemap_entries(sitemaps: DataFrame) -> DataFrame:
    """One row per sitemap fetch: parse status and listed URLs in document order."""
    return sitemaps.select("sitemap_id", "sitemap_url", "xml").mapInPandas(_sitemap_batches, SITEMAP_ENTRIES)


def sitemap_urls(sitemaps: DataFrame) -> DataFrame:
    """Every listed page URL with its position, page kind and whether the crawl keeps it."""
    listed = sitemap_entries(sitemaps).select("sitemap_id", F.posexplode("urls").alias("_pos", "url"))
    kind = page_kind(F.col("url"))
    return listed.select(
        "sitemap_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "url",
        kind.alias("kind"),
        kind.isNotNull().alias("kept"),
    )


def sitemap_rejects(sitemaps: DataFrame) -> DataFrame:
    """Sitemap fetches that list no page URL: malformed, a sitemap index, or empty."""
    return (
        sitemap_entries(sitemaps)
        .where(F.size("urls") == 0)
        .select("sitemap_id", "sitemap_url", F.col("status").alias("reason"))
    )


def newest_fetches(fetches: DataFrame, of: str, fetch_id: str) -> DataFrame:
    """The latest fetch of each value of ``of`` (ties: the greatest id); only ids and times meet in the aggregate."""
    newest = fetches.groupBy(of).agg(F.max(F.struct("fetched_at", fetch_id))[fetch_id].alias(fetch_id))
    return fetches.join(newest.select(fetch_id), fetch_id, "left_semi")


def crawl_site(sitemaps: DataFrame, request: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Request every content URL that ``sitemaps`` list and extract the pages: one row per listed entry.

    ``request`` takes a frame of distinct ``url`` values and returns ``url``
    and ``html``, at most one row for each, so any fetcher can stand behind
    it. ``outcome`` is ``ok``, ``no_response`` or the first rule that
    the page breaks; the page's fields are NULL unless it is ``ok``.
    """
    listed = sitemap_urls(sitemaps).where("kept").select("sitemap_id", "position", "url")
    answered = request(listed.select("url").distinct()).where(F.col("html").isNotNull())
    extracted = extract_with_errors(answered.select(F.lit(None).cast("long").alias("fetch_id"), "url", "html"))
    outcome = F.coalesce("error", F.lit("ok")).alias("outcome")
    fields = [F.when(F.col("error").isNull(), F.col(name)).alias(name) for name in EXTRACTED_COLUMNS[2:]]
    pages = extracted.select("url", outcome, *fields)
    return listed.join(pages, "url", "left").select(
        "sitemap_id", "position", "url", F.coalesce("outcome", F.lit("no_response")).alias("outcome"), *EXTRACTED_COLUMNS[2:]
    )


def page_kind_mix(listed: DataFrame) -> DataFrame:
    """Listed entries and distinct URLs per sitemap fetch and page kind (NULL kind included)."""
    return listed.groupBy("sitemap_id", "kind").agg(
        F.count(F.lit(1)).alias("listed"), F.count_distinct("url").alias("distinct_urls")
    )


_META_COLUMNS = [p.replace(":", "_") for p in pagehtml.HEAD_META_PROPERTIES]
PAGE_CANDIDATES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in _META_COLUMNS]
    + [T.StructField(c + "_found", T.BooleanType()) for c in _META_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in pagehtml.HEAD_LINK_RELS]
    + [T.StructField(c + "_found", T.BooleanType()) for c in pagehtml.HEAD_LINK_RELS]
    + [
        T.StructField("post_content", T.StringType()),
        T.StructField("doc_container", T.StringType()),
        T.StructField("main", T.StringType()),
        T.StructField("tag_links", T.ArrayType(T.StringType())),
    ]
)


def _page_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.name for f in PAGE_CANDIDATES.fields]
    for pdf in batches:
        records = [pagehtml.page_fields(h) for h in pdf["html"]]
        out = pd.DataFrame.from_records(records, columns=names[2:]) if records else pd.DataFrame(columns=names[2:])
        out.insert(0, "url", pdf["url"].to_numpy())
        out.insert(0, "fetch_id", pdf["fetch_id"].to_numpy())
        yield out[names]


def page_candidates(site_pages: DataFrame) -> DataFrame:
    """One parse per fetched page: candidate field values and found flags."""
    return site_pages.select("fetch_id", "url", "html").mapInPandas(_page_batches, PAGE_CANDIDATES)


def first_broken_rule(kind, found_title, found_description, found_canonical, found_alternate, container, main):
    """Name of the first required rule a page breaks, or NULL."""
    return (
        F.when(kind.isNull(), F.lit("kind"))
        .when(~found_title, F.lit("og:title"))
        .when(~found_description, F.lit("og:description"))
        .when(~found_canonical, F.lit("canonical"))
        .when(~found_alternate, F.lit("alternate"))
        .when((kind == "docs") & container.isNull() & main.isNull(), F.lit("body"))
    )


EXTRACTED_COLUMNS = ["fetch_id", "url", "title", "description", "canonical", "alternate", "content", "tags", "author", "date"]


def extract_with_errors(site_pages: DataFrame) -> DataFrame:
    """Extracted fields of every fetched page plus ``error``, the first broken rule (or NULL).

    Blog pages take the post body and the first article meta values; docs
    pages take the docs container, else the first ``main``, and their tag
    links comma-joined (``''`` when there are none).
    """
    c = page_candidates(site_pages)
    kind = page_kind(F.col("url"))
    blog = kind == "blog"
    error = first_broken_rule(
        kind,
        F.col("og_title_found"),
        F.col("og_description_found"),
        F.col("canonical_found"),
        F.col("alternate_found"),
        F.col("doc_container"),
        F.col("main"),
    )
    return c.select(
        "fetch_id",
        "url",
        F.col("og_title").alias("title"),
        F.col("og_description").alias("description"),
        "canonical",
        "alternate",
        F.when(blog, F.col("post_content")).otherwise(F.coalesce("doc_container", "main")).alias("content"),
        F.when(blog, F.col("article_tag")).otherwise(F.array_join("tag_links", ",")).alias("tags"),
        F.when(blog, F.col("article_author")).alias("author"),
        F.when(blog, F.col("article_published_time")).alias("date"),
        error.alias("error"),
    )


def extract_pages(site_pages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Fields of every fetched page that breaks no required rule.

    ``on_error="quarantine"`` leaves rule breakers out (see
    ``page_extraction_rejects``); ``on_error="raise"`` fails the job at the
    first page that breaks a rule, naming the rule and the URL.
    """
    extracted = extract_with_errors(site_pages)
    if on_error == "raise":
        failure = F.raise_error(F.concat(F.lit("page breaks rule "), F.col("error"), F.lit(": "), F.col("url")))
        extracted = extracted.withColumn("error", F.when(F.col("error").isNotNull(), failure.cast("string")))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'raise', not {on_error!r}")
    return extracted.where(F.col("error").isNull()).select(*EXTRACTED_COLUMNS)


def page_extraction_rejects(site_pages: DataFrame) -> DataFrame:
    """Fetched pages that break a required rule, with the first rule broken."""
    return extract_with_errors(site_pages).where(F.col("error").isNotNull()).select("fetch_id", "url", "error")


ARTICLE_ROWS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def _article_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, positions, hrefs, texts = [], [], [], []
        for fetch_id, html in zip(pdf["fetch_id"], pdf["html"]):
            for i, (href, text) in enumerate(pagehtml.article_links(html), start=1):
                ids.append(fetch_id)
                positions.append(i)
                hrefs.append(href)
                texts.append(text)
        yield pd.DataFrame(
            {
                "fetch_id": pd.Series(ids, dtype="int64"),
                "position": pd.Series(positions, dtype="int32"),
                "href": pd.Series(hrefs, dtype="object"),
                "text": pd.Series(texts, dtype="object"),
            }
        )


def article_links(site_pages: DataFrame, origin: str) -> DataFrame:
    """Each ``article`` element's text and its first link, prefixed with the site origin."""
    rows = site_pages.select("fetch_id", "html").mapInPandas(_article_batches, ARTICLE_ROWS)
    return rows.select("fetch_id", "position", absolute_url(origin, F.col("href")).alias("link"), "text")


PAGE_TEXT = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def _text_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame(
            {
                "fetch_id": pdf["fetch_id"],
                "url": pdf["url"],
                "text": [pagehtml.visible_text(h) for h in pdf["html"]],
            }
        )


def page_text(site_pages: DataFrame) -> DataFrame:
    """The visible text of each fetched page as one plain-text document."""
    return site_pages.select("fetch_id", "url", "html").mapInPandas(_text_batches, PAGE_TEXT)


MARKUP_FEATURES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("window", T.IntegerType()),
        T.StructField("input_ids", T.ArrayType(T.IntegerType())),
        T.StructField("attention_mask", T.ArrayType(T.IntegerType())),
        T.StructField("token_type_ids", T.ArrayType(T.IntegerType())),
        T.StructField("xpath_tags_seq", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("xpath_subs_seq", T.ArrayType(T.ArrayType(T.IntegerType()))),
    ]
)


# Windows converted at a time: each holds two paths of 50 numbers or more for every token.
WINDOW_BATCH = 32


def markup_features(site_pages: DataFrame, tokenizer_factory=None, window: int = 512) -> DataFrame:
    """Token windows of every fetched page with each token's XPath tag and subscript ids.

    The tokenizer is built once per task; the default hashes words into a
    fixed vocabulary. Whole pages are covered by consecutive windows, which
    leave the task ``WINDOW_BATCH`` at a time, however many pages a batch holds.
    """

    factory = tokenizer_factory or HashedWordTokenizer
    names = [f.name for f in MARKUP_FEATURES.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = factory()
        for pdf in batches:
            pages = zip(pdf["fetch_id"], pdf["html"])
            windows = ({"fetch_id": fetch_id, **w} for fetch_id, html in pages for w in markup_windows(html, tokenizer, window))
            while records := list(islice(windows, WINDOW_BATCH)):
                yield pd.DataFrame.from_records(records, columns=names)

    return site_pages.select("fetch_id", "html").mapInPandas(run, MARKUP_FEATURES)
