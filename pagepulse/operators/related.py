"""Pages related in content, for links to read next."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.operators.retrieval import approx_nearest_chunks


def page_vectors(index: DataFrame) -> DataFrame:
    """(full_page_url, embedding): the mean of a page's chunk vectors at unit length; pages whose mean is all zero have none."""
    mean = vector_to_array(Summarizer.mean(array_to_vector(F.col("embedding").cast("array<double>"))))
    pages = index.where("embedding IS NOT NULL").groupBy("full_page_url").agg(mean.alias("mean"))
    norm = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x))
    pages = pages.withColumn("norm", norm).where("norm > 0")
    return pages.select("full_page_url", F.transform("mean", lambda x: x / F.col("norm")).alias("embedding"))


def related_pages(index: DataFrame, k: int = 5, **cells) -> DataFrame:
    """Up to ``k`` other pages per page, most similar first: (full_page_url, rank, related_url, similarity).

    ``index`` has one row per chunk. Similarity is the cosine between page
    vectors, exact for the pairs returned. Pages are searched in an
    inverted-file index (``cells`` are its settings), which may miss a few.
    """
    # Page vectors are asked and searched, so they are computed once.
    pages = page_vectors(index).withColumn("query_id", F.xxhash64("full_page_url")).checkpoint()
    found = pages.select(F.col("full_page_url").alias("chunk_id"), "embedding")
    # One more than wanted, as a page finds itself.
    hits = approx_nearest_chunks(pages.select("query_id", "embedding"), found, k + 1, **cells)
    hits = hits.join(pages.select("query_id", "full_page_url"), "query_id").where("chunk_id != full_page_url")
    best = Window.partitionBy("full_page_url").orderBy("distance", "chunk_id")
    ranked = hits.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    # Between unit vectors the squared distance is twice what the cosine lacks to one.
    return ranked.select("full_page_url", "rank", F.col("chunk_id").alias("related_url"), (1 - F.col("distance") / 2).alias("similarity"))
