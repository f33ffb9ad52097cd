"""Documents, chunks, embeddings and the published retrieval index.

The index is a Parquet table partitioned by ``run_id``: publishing a run
overwrites only that run's partition (dynamic partition overwrite, committed
when the write job ends), so readers of other runs never see a partial
write, and a run is reloaded by id with a declared schema. Equal documents
and chunks share ids, so each is chunked and embedded once, and a new run
reuses the vectors of chunks the previous run already holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions.chunking import BLOCK_TAGS, html_nodes, markdown_nodes
from pagepulse.functions.embedding import EmbedderFactory, embed_column
from pagepulse.schemas import VECTORS
from pagepulse.session import shared_dir
from pagepulse.sources.commits import CommitLog
from pagepulse.sources.sinks import path_exists, write_partitions


def render_document(url, title, content):
    """Text a document is embedded as: its metadata lines, a rule, then its content.

    Metadata entries print as ``\\n{key}=>{value}`` joined by ``::``; a NULL
    value prints as ``None``.
    """
    return F.concat(
        F.lit("Metadata: "),
        F.lit("\nfull_page_url=>"), F.coalesce(url, F.lit("None")),
        F.lit("::"),
        F.lit("\ntitle=>"), F.coalesce(title, F.lit("None")),
        F.lit("\n-----\nContent: "), F.coalesce(content, F.lit("None")),
    )


def document_metadata(url, title):
    """The two metadata entries a document carries, as a map."""
    return F.create_map(F.lit("full_page_url"), url, F.lit("title"), title)


def _field(value):
    """A field as ``<length>:<text>``, or ``-`` for NULL: joined, fields cannot run into each other."""
    return F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def document_id(url, title, content):
    """Identifier equal exactly for equal (url, title, content); NULL differs from any text.

    SHA-256 of the length-prefixed fields, so the encoding is injective and any
    engine with SHA-256 can reproduce it.
    """
    return F.sha2(F.concat_ws("|", _field(url), _field(title), _field(content)), 256)


def to_documents(page_engagement: DataFrame) -> DataFrame:
    """Mart rows with content (not NULL, not '') as documents; traffic measures dropped.

    Copies stay: one page snapshot joined to several load windows gives several
    equal documents, which share a ``doc_id``.
    """
    url, title, content = F.col("full_page_url"), F.col("title"), F.col("content")
    return page_engagement.where(content.isNotNull() & (content != "")).select(
        document_id(url, title, content).alias("doc_id"),
        content.alias("text"),
        url.alias("full_page_url"),
        title.alias("title"),
        render_document(url, title, content).alias("rendered"),
    )


def documents_for_urls(viewed_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct documents of the staged page snapshots whose URL is in ``viewed_urls``."""
    content = F.col("content")
    snapshots = pages.where(content.isNotNull() & (content != "")).select("full_page_url", "title", "content").distinct()
    docs = snapshots.join(viewed_urls.select("full_page_url").distinct(), "full_page_url", "left_semi")
    url, title = F.col("full_page_url"), F.col("title")
    return docs.select(
        document_id(url, title, content).alias("doc_id"),
        content.alias("text"),
        url.alias("full_page_url"),
        title.alias("title"),
        render_document(url, title, content).alias("rendered"),
    )


def distinct_documents(traffic: DataFrame, pages: DataFrame) -> DataFrame:
    """The distinct documents of ``to_documents(page_engagement(traffic, pages))``, computed directly.

    A snapshot becomes a document exactly when its URL has page_view traffic,
    so a semi-join against the distinct page_view URLs replaces building the
    mart, whose rows repeat every snapshot once per load window. ``traffic``
    and ``pages`` are staged frames.
    """
    viewed = traffic.where(F.col("event_name") == "page_view").select("full_page_url")
    return documents_for_urls(viewed, pages)


_NODES = T.ArrayType(T.StructType([T.StructField("tag", T.StringType()), T.StructField("text", T.StringType())]))


# Documents split at a time: their nodes take many times the memory of their text.
DOCUMENT_BATCH = 200


def _html_nodes(tags):
    @F.pandas_udf(_NODES)
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for start in range(0, len(texts), DOCUMENT_BATCH):
                part = texts.iloc[start : start + DOCUMENT_BATCH]
                yield pd.Series([[{"tag": t, "text": x} for t, x in html_nodes(h, tags)] for h in part])

    return split


@F.pandas_udf(_NODES)
def _markdown_nodes(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"tag": t, "text": x} for t, x in markdown_nodes(m)] for m in texts])


def _explode_nodes(docs: DataFrame, nodes) -> DataFrame:
    exploded = docs.select("doc_id", "full_page_url", "title", F.posexplode(nodes).alias("chunk_index", "node"))
    return exploded.select(
        F.sha2(F.concat_ws(":", "doc_id", F.col("chunk_index").cast("string")), 256).alias("chunk_id"),
        "doc_id",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        F.col("node.tag").alias("tag"),
        F.col("node.text").alias("text"),
        "full_page_url",
        "title",
    )


def chunk_documents(documents: DataFrame, tags=BLOCK_TAGS) -> DataFrame:
    """Nodes of each distinct document, split along its HTML block structure at ``tags``.

    Equal documents share a ``doc_id``, so they are chunked once: the
    de-duplication is a partial aggregate on the id before any HTML is parsed.
    """
    distinct = documents.dropDuplicates(["doc_id"])
    return _explode_nodes(distinct, _html_nodes(tuple(tags))(F.col("text")))


def markdown_documents(files: DataFrame, base: str, site: str, excluded_names=("README.md", "README"), excluded_paths=()) -> DataFrame:
    """Markdown files under ``base`` (``.md``, case-sensitive), minus excluded names and paths,
    with the site URL of each: site, ``/``, and the path without ``.md``."""
    prefix = base.rstrip("/") + "/"
    name = F.element_at(F.split("path", "/"), -1)
    keep = F.col("path").startswith(prefix) & F.col("path").endswith(".md") & ~name.isin(list(excluded_names))
    for excluded in excluded_paths:
        keep = keep & ~F.col("path").startswith(excluded.rstrip("/") + "/")
    url = F.concat(F.lit(site.rstrip("/") + "/"), F.expr("substring(path, 1, length(path) - 3)"))
    return files.where(keep).select("path", url.alias("url"), "text")


def chunk_markdown(corpus: DataFrame) -> DataFrame:
    """Nodes of Markdown documents (front matter dropped, split at blank lines)."""
    docs = corpus.select(
        F.sha2(F.concat_ws(":", "path", F.sha2("text", 256)), 256).alias("doc_id"),
        F.col("url").alias("full_page_url"),
        F.col("path").alias("title"),
        "text",
    )
    return _explode_nodes(docs, _markdown_nodes(F.col("text")))


def embed_chunks(chunks: DataFrame, factory: EmbedderFactory, embedder_name: str, run_id: str) -> DataFrame:
    """Vectors for each distinct chunk (copies are embedded once), with the embedder's name.

    The embedded text is the chunk rendered with its page metadata.
    """
    distinct = chunks.dropDuplicates(["chunk_id"])
    rendered = render_document(F.col("full_page_url"), F.col("title"), F.col("text"))
    return distinct.select(
        "chunk_id", "doc_id", "text", "full_page_url", "title",
        embed_column(rendered, factory).alias("embedding"),
        F.lit(embedder_name).alias("embedder"),
        F.lit(run_id).alias("run_id"),
    )


def passage_id():
    """Identifier of a chunk by what is embedded of it: its page's URL and title, and its text."""
    return document_id(F.col("full_page_url"), F.col("title"), F.col("text"))


def reuse_status(run: DataFrame, previous: DataFrame) -> DataFrame:
    """Chunks of a run with ``status``: ``reused`` if the previous run holds the same passage, else ``embedded``."""
    known = previous.select(passage_id().alias("_passage")).distinct().withColumn("status", F.lit("reused"))
    marked = run.withColumn("_passage", passage_id()).join(known, "_passage", "left").drop("_passage")
    return marked.withColumn("status", F.coalesce("status", F.lit("embedded")))


def embed_with_reuse(
    chunks: DataFrame, previous: DataFrame, factory: EmbedderFactory, embedder_name: str, run_id: str
) -> DataFrame:
    """Vectors for the distinct chunks of a new run, reusing ``previous`` vectors where possible.

    A passage that the previous run holds by the same embedder, at whatever
    position of its page, keeps that vector; only the rest are embedded.
    Re-indexing then costs in proportion to the passages that changed.
    """
    distinct = chunks.dropDuplicates(["chunk_id"]).withColumn("_passage", passage_id())
    kept = (
        previous.where(F.col("embedder") == embedder_name)
        .select(passage_id().alias("_passage"), F.col("embedding").alias("_reused"))
        .dropDuplicates(["_passage"])
    )
    # Both branches below read the matched chunks: cut the lineage once (a reliable
    # checkpoint in the shared folder) instead of recomputing mart, documents and chunks twice.
    shared_dir(chunks.sparkSession)
    matched = distinct.join(kept, "_passage", "left").checkpoint()
    reused = matched.where(F.col("_reused").isNotNull()).select(
        "chunk_id", "doc_id", "text", "full_page_url", "title", F.col("_reused").alias("embedding")
    )
    fresh = matched.where(F.col("_reused").isNull())
    rendered = render_document(F.col("full_page_url"), F.col("title"), F.col("text"))
    embedded = fresh.select(
        "chunk_id", "doc_id", "text", "full_page_url", "title", embed_column(rendered, factory).alias("embedding")
    )
    return reused.unionByName(embedded).select(
        "*", F.lit(embedder_name).alias("embedder"), F.lit(run_id).alias("run_id")
    )


def reembed_run(vectors: DataFrame, run_id: str, factory: EmbedderFactory, embedder_name: str, new_run_id: str) -> DataFrame:
    """Embed the distinct chunks of an existing run with another model, as a new run."""
    distinct = vectors.where(F.col("run_id") == run_id).dropDuplicates(["chunk_id"])
    return distinct.select(
        "chunk_id", "doc_id", "text", "full_page_url", "title",
        embed_column(F.col("text"), factory).alias("embedding"),
        F.lit(embedder_name).alias("embedder"),
        F.lit(new_run_id).alias("run_id"),
    )


def publish_run(vectors: DataFrame, index_path: str) -> None:
    """Write the runs present in ``vectors``, replacing only those runs' partitions, and record them as the newest."""
    written = Observation()
    rows = vectors.select([f.name for f in VECTORS.fields]).observe(written, F.collect_set("run_id").alias("runs"))
    write_partitions(rows, index_path, "run_id")
    runs = sorted(written.get["runs"])
    CommitLog(vectors.sparkSession, index_path).update(lambda before: [x for x in before or [] if x not in runs] + runs)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The whole published index, with run ids kept as text."""
    if not path_exists(spark, index_path):
        return spark.createDataFrame([], VECTORS)
    return spark.read.schema(VECTORS).parquet(index_path)


def latest_run(spark: SparkSession, index_path: str, exclude: str | None = None) -> str | None:
    """The run that was published last, by the index's commit log."""
    runs = [run for run in CommitLog(spark, index_path).read()[1] or [] if run != exclude]
    return runs[-1] if runs else None


def load_run(spark: SparkSession, index_path: str, run_id: str) -> DataFrame:
    """One published run, by its id (compared as text); partition pruning reads only its folder."""
    return read_index(spark, index_path).where(F.col("run_id") == run_id)


def corpus_counts(vectors: DataFrame) -> DataFrame:
    """Per run: nodes (copies counted), distinct chunks, distinct documents, embedder, dims."""
    return vectors.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_distinct("chunk_id").alias("chunks"),
        F.count_distinct("doc_id").alias("documents"),
        F.first("embedder").alias("embedder"),
        F.max(F.size("embedding")).cast("int").alias("dims"),
    )


def chunk_reuse_plan(vectors: DataFrame, new_run: str, previous_run: str) -> DataFrame:
    """Distinct chunks of ``new_run``: ``reuse`` when ``previous_run`` holds the same chunk
    with the same embedder, else ``embed``."""
    new = vectors.where(F.col("run_id") == new_run).dropDuplicates(["chunk_id"])
    old = (
        vectors.where(F.col("run_id") == previous_run)
        .select("chunk_id", F.col("embedder").alias("_old_embedder"))
        .dropDuplicates(["chunk_id", "_old_embedder"])
    )
    matched = new.join(old, (new["chunk_id"] == old["chunk_id"]) & (new["embedder"] == old["_old_embedder"]), "left")
    return matched.select(
        new["chunk_id"], "doc_id", "full_page_url",
        F.when(F.col("_old_embedder").isNotNull(), F.lit("reuse")).otherwise(F.lit("embed")).alias("status"),
    )


CORPUS_COUNTS_SQL = """
SELECT run_id, count(*) AS nodes, count(DISTINCT chunk_id) AS chunks, count(DISTINCT doc_id) AS documents,
       any_value(embedder) AS embedder, CAST(max(len(embedding)) AS INTEGER) AS dims
FROM vectors GROUP BY run_id
"""

CHUNK_REUSE_PLAN_SQL = """
SELECT n.chunk_id, n.doc_id, n.full_page_url,
       CASE WHEN EXISTS (SELECT 1 FROM vectors o WHERE o.run_id = '0508' AND o.chunk_id = n.chunk_id
                          AND o.embedder = n.embedder) THEN 'reuse' ELSE 'embed' END AS status
FROM (SELECT chunk_id, any_value(doc_id) AS doc_id, any_value(full_page_url) AS full_page_url,
             any_value(embedder) AS embedder
      FROM vectors WHERE run_id = '0529' GROUP BY chunk_id) n
"""

LOAD_INDEX_SQL = """
SELECT chunk_id, doc_id, text, full_page_url, title, embedding, embedder, run_id
FROM vectors WHERE run_id = '0508'
"""

PUBLISH_INDEX_SQL = """
SELECT chunk_id, doc_id, text, full_page_url, title, embedding, embedder, run_id
FROM vectors WHERE run_id <> '0529'
UNION ALL
SELECT DISTINCT chunk_id, doc_id, text, full_page_url, title, embedding, embedder, run_id
FROM vectors WHERE run_id = '0529'
"""

MARKDOWN_CORPUS_SQL = """
SELECT path, 'https://learn.orbitcrew.example/' || substr(path, 1, length(path) - 3) AS url, text
FROM markdown_files
WHERE starts_with(path, 'docs/') AND suffix(path, '.md')
  AND split_part(path, '/', -1) NOT IN ('README.md', 'README')
"""

# Documents: mart rows with content, as the flagship mart is computed literally.
INDEX_DOCUMENTS_SQL = """
WITH mart AS (
  SELECT t.fullPageUrl AS full_page_url, p.title, p.content
  FROM traffic_raw t JOIN pages_raw p ON t.fullPageUrl = p.url
  WHERE t.eventName = 'page_view'
  GROUP BY t.fullPageUrl, t.api_query_start_date, t.api_query_end_date,
           p.content, p.title, p.scrape_date, p.date)
SELECT sha256(coalesce(length(full_page_url) || ':' || full_page_url, '-') || '|'
              || coalesce(length(title) || ':' || title, '-') || '|'
              || coalesce(length(content) || ':' || content, '-')) AS doc_id,
       content AS text, full_page_url, title,
       'Metadata: ' || chr(10) || 'full_page_url=>' || full_page_url || '::' || chr(10) || 'title=>'
         || coalesce(title, 'None') || chr(10) || '-----' || chr(10) || 'Content: ' || content AS rendered
FROM mart WHERE content IS NOT NULL AND content <> ''
"""
