"""Fetch pages for a list of URLs with an injected fetcher, spread over tasks.

The fetcher is built once per task by a factory and called on batches of
URLs; it returns (status, html) per URL. URLs are spread over ``partitions``
tasks first, so fetching runs in parallel instead of one page at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

FetcherFactory = Callable[[], object]


def fetch_pages(urls: DataFrame, factory: FetcherFactory, partitions: int) -> DataFrame:
    """(url, status, html) for every row of ``urls`` (duplicates fetched as listed).

    The fetcher object needs ``fetch(list_of_urls) -> list of (status, html)``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetcher = factory()
        for pdf in batches:
            results = fetcher.fetch(pdf["url"].tolist())
            yield pd.DataFrame(
                {
                    "url": pdf["url"],
                    "status": pd.Series([r[0] for r in results], dtype="Int32"),
                    "html": [r[1] for r in results],
                }
            )

    spread = urls.select("url").repartition(partitions, F.xxhash64("url"))
    return spread.mapInPandas(run, FETCHED)


def landed_pages(urls: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Offline stand-in for fetching: each URL with its landed fetch, if any (left join)."""
    return urls.select("url").join(site_pages.select("url", "status", "html"), "url", "left")
