"""Crawl jobs over fetched sitemaps and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import crawl
from pagepulse.plans.common import SITE_ORIGIN
from pagepulse.sources.tables import read_table


def sitemap_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page URL listed by each fetched sitemap, with position, page kind and whether the crawl keeps it."""
    return crawl.sitemap_urls(read_table(spark, folder, "sitemaps"))


def sitemap_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sitemap fetches that list no page URL, with the reason (malformed, index, empty)."""
    return crawl.sitemap_rejects(read_table(spark, folder, "sitemaps"))


def page_kind_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Listed entries and distinct URLs per sitemap fetch and page kind."""
    return crawl.page_kind_mix(crawl.sitemap_urls(read_table(spark, folder, "sitemaps")))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Title, description, links, body, tags, author and date of every fetched page that breaks no rule."""
    return crawl.extract_pages(read_table(spark, folder, "site_pages"))


def page_extraction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages that break a required extraction rule, with the first rule broken."""
    return crawl.page_extraction_rejects(read_table(spark, folder, "site_pages"))


def article_links(spark: SparkSession, folder: str, origin: str = SITE_ORIGIN) -> DataFrame:
    """Text and first link (made absolute) of every article element of every fetched page."""
    return crawl.article_links(read_table(spark, folder, "site_pages"), origin)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every fetched page."""
    return crawl.page_text(read_table(spark, folder, "site_pages"))


def markup_features(spark: SparkSession, folder: str) -> DataFrame:
    """Token windows of every fetched page with each token's XPath tag and subscript ids."""
    return crawl.markup_features(read_table(spark, folder, "site_pages"))
