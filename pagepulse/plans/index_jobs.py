"""Index jobs: documents, chunks, embeddings, publishing and reloading runs, retrieval."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.embedding import HashedBagOfWords, embed_column
from pagepulse.operators import answers, index, keywords, related, retrieval, word_vectors
from pagepulse.operators.dedup import latest_scrape_pages
from pagepulse.operators.engagement import page_engagement as engagement_mart
from pagepulse.operators.staging import stage_pages
from pagepulse.plans.common import SITE_ORIGIN, pages, table_dir, traffic
from pagepulse.schemas import VECTORS
from pagepulse.session import shared_dir
from pagepulse.sources.commits import CommitLog, delete_own, write_folder
from pagepulse.sources.sinks import latest_version, path_exists, publish_partitioned, publish_version
from pagepulse.sources.tables import read_table, table_version

# Runs of the published index the jobs below work on.
CURRENT_RUN = "0529"
PREVIOUS_RUN = "0508"
OLDEST_RUN = "0417"
# The index's current embedding model and its vector length.
CURRENT_EMBEDDER = "embedder-b"
CURRENT_DIMS = 64
# The offline embedder that the jobs below run; its vectors carry its own name.
OFFLINE_EMBEDDER = "hashed-words-64"
# The embedder that learns its word vectors from the site's own text.
LEARNED_EMBEDDER = "learned-words-64"
# The question the index build is smoke-tested with.
SMOKE_QUESTION = "How do I get started?"


def offline_embedder() -> HashedBagOfWords:
    """The embedder that needs no model files."""
    return HashedBagOfWords(name=OFFLINE_EMBEDDER, dims=CURRENT_DIMS)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return index.to_documents(engagement_mart(traffic(spark, folder), pages(spark, folder)))


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents for indexing: each flagship-mart row with content, copies kept."""
    return _documents(spark, folder)


def _distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    return index.distinct_documents(traffic(spark, folder), pages(spark, folder))


def chunk_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of every distinct document, split along its HTML block structure."""
    return index.chunk_documents(_distinct_documents(spark, folder))


def embed_chunks(spark: SparkSession, folder: str, run_id: str = "current") -> DataFrame:
    """A vector for every distinct chunk of the current documents, by the current model."""
    chunks = index.chunk_documents(_distinct_documents(spark, folder))
    return index.embed_chunks(chunks, offline_embedder, OFFLINE_EMBEDDER, run_id)


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vectors")


def load_index(spark: SparkSession, folder: str, run_id: str = PREVIOUS_RUN) -> DataFrame:
    """One published index run, by its run id (compared as text)."""
    return _vectors(spark, folder).where(F.col("run_id") == run_id)


def publish_index(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN) -> DataFrame:
    """Publish the index folder with run ``run_id`` collapsed to one row per chunk.

    The folder is built once from every run of each state of the vectors table
    (its commit leaves a success marker); afterwards only the target run's partition is
    replaced, so republishing never rewrites the other runs.
    """
    path = table_dir(spark, folder, "index", table_version(spark, folder, "vectors"))
    vectors = _vectors(spark, folder)
    collapsed = retrieval.run_index(vectors, run_id)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        whole = vectors.where(F.col("run_id") != run_id).unionByName(collapsed)
        publish_partitioned(whole.select([f.name for f in VECTORS.fields]), path, "run_id")
    else:
        index.publish_run(collapsed, path)
    return index.read_index(spark, path)


def corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes, distinct chunks and distinct documents, model and vector length of each run."""
    return index.corpus_counts(_vectors(spark, folder))


def chunk_reuse_plan(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, previous_run: str = PREVIOUS_RUN) -> DataFrame:
    """For each distinct chunk of a run: reuse the previous run's vector, or embed it."""
    return index.chunk_reuse_plan(_vectors(spark, folder), run_id, previous_run)


def reembed_run(spark: SparkSession, folder: str, run_id: str = OLDEST_RUN) -> DataFrame:
    """The distinct chunks of ``run_id`` embedded by the current model, as run ``<run_id>b``."""
    return index.reembed_run(_vectors(spark, folder), run_id, offline_embedder, CURRENT_EMBEDDER, run_id + "b")


def markdown_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Markdown files under docs/, minus READMEs, with their site URLs."""
    return index.markdown_documents(read_table(spark, folder, "markdown_files"), "docs", SITE_ORIGIN)


def markdown_index(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk and embed the Markdown corpus and publish it as its own index run."""
    corpus = index.markdown_documents(read_table(spark, folder, "markdown_files"), "docs", SITE_ORIGIN)
    vectors = index.embed_chunks(index.chunk_markdown(corpus), offline_embedder, OFFLINE_EMBEDDER, "markdown")
    path = table_dir(spark, folder, "markdown_index")
    index.publish_run(vectors, path)
    return index.load_run(spark, path, "markdown")


def transform_and_index(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Flagship mart -> documents -> chunks -> embeddings, published as one index run.

    Vectors already published for the same chunk by the same model are reused,
    so only new or changed chunks are embedded.
    """
    run_id = run_id or datetime.now(timezone.utc).replace(tzinfo=None).strftime("%Y%m%d%H%M%S")
    path = table_dir(spark, folder, "index_builds")
    # Vectors to reuse come from the latest earlier run only; partition pruning reads just that run.
    latest = index.latest_run(spark, path, exclude=run_id)
    previous = index.load_run(spark, path, latest) if latest else index.read_index(spark, path).limit(0)
    chunks = index.chunk_documents(_distinct_documents(spark, folder))
    vectors = index.embed_with_reuse(chunks, previous, offline_embedder, OFFLINE_EMBEDDER, run_id)
    index.publish_run(vectors, path)
    return index.load_run(spark, path, run_id)


def _latest_chunks(pages_raw: DataFrame) -> DataFrame:
    """Chunks of the latest scrape of every page with content."""
    return index.chunk_documents(index.to_documents(stage_pages(latest_scrape_pages(pages_raw))))


def index_refresh(spark: SparkSession, folder: str, new_since: str = "2026-05-27") -> DataFrame:
    """Re-index the pages after scrapes from ``new_since`` on, embedding only passages that the run before them lacks.

    The index of the earlier scrapes is built and published once for each
    state of the pages table; the new index is a run of its own beside it.
    """
    path = table_dir(spark, folder, "refreshed_index", table_version(spark, folder, "pages_raw"))
    scrapes = read_table(spark, folder, "pages_raw")
    old_run, new_run = f"before-{new_since}", f"since-{new_since}"
    if not path_exists(spark, f"{path}/run_id={old_run}"):
        earlier = scrapes.where(F.col("scrape_date") < F.lit(new_since).cast("timestamp_ntz"))
        index.publish_run(index.embed_chunks(_latest_chunks(earlier), offline_embedder, OFFLINE_EMBEDDER, old_run), path)
    previous = index.load_run(spark, path, old_run)
    vectors = index.embed_with_reuse(_latest_chunks(scrapes), previous, offline_embedder, OFFLINE_EMBEDDER, new_run)
    index.publish_run(vectors, path)
    return index.reuse_status(index.load_run(spark, path, new_run), previous).drop("run_id")


RELEASES = "release int, scrape_day date, chunks long, reused long, embedded long, dropped long, kept boolean"


def _scrape_days(scrapes: DataFrame) -> list[tuple[date, str]]:
    """The days with scrapes in order, each with a checksum of its rows."""
    row = F.xxhash64(*scrapes.columns, *(F.col(x).isNull() for x in scrapes.columns)).cast("decimal(20,0)")
    days = scrapes.groupBy(F.to_date("scrape_date").alias("day")).agg(F.concat_ws(" ", F.count("*"), F.sum(row)).alias("rows"))
    return [tuple(x) for x in days.where("day IS NOT NULL").orderBy("day").collect()]


def index_releases(spark: SparkSession, folder: str, kept: int = 2) -> DataFrame:
    """Release the index once for every day with scrapes, and report what each release changed.

    A release holds the latest content of all pages up to its day. It takes the
    vectors of passages that the release before has, and readers find it once
    it is complete and committed. The newest ``kept`` releases stay; older ones
    leave the log, and the folders that this process made are deleted. If
    earlier scrapes have changed, the releases from that day on are made anew.

    The latest scrape of each page is kept from one release to the next, so
    that a further release adds its own day's scrapes only.
    """
    path = table_dir(spark, folder, "index_releases")
    shared_dir(spark)
    log, scrapes = CommitLog(spark, path), read_table(spark, folder, "pages_raw")
    number, done = log.read()
    days, done = _scrape_days(scrapes), done or []
    same = [[entry["day"], entry["rows"]] == [str(day), rows] for entry, (day, rows) in zip(done, days)]
    done = done[: (same + [False]).index(False)]
    if done and len(done) < len(days) and not done[-1]["folder"]:
        done = []  # the release to go on from has expired
    latest = None
    for day, rows in days[len(done) :]:
        place = f"release-{uuid.uuid4().hex}"
        # Compared as times, so that files of other days are passed over.
        scraped = scrapes.where(F.col("scrape_date") < F.date_add(F.lit(day), 1).cast("timestamp_ntz"))
        if latest is not None:
            scraped = latest.unionByName(scraped.where(F.col("scrape_date") >= F.lit(day).cast("timestamp_ntz")))
        latest = latest_scrape_pages(scraped).checkpoint()
        chunks = index.chunk_documents(index.to_documents(stage_pages(latest)))
        before = spark.read.schema(VECTORS).parquet(f"{path}/{done[-1]['folder']}") if done else spark.createDataFrame([], VECTORS)
        run_id = f"{len(done) + 1:04d}"
        vectors = index.embed_with_reuse(chunks, before, offline_embedder, OFFLINE_EMBEDDER, run_id)
        write_folder(vectors.select(VECTORS.fieldNames()), f"{path}/{place}")
        run = spark.read.schema(VECTORS).parquet(f"{path}/{place}")
        status = dict(index.reuse_status(run, before).groupBy("status").count().collect())
        lost = index.reuse_status(before, run).where("status = 'embedded'").count()
        counts = {"reused": status.get("reused", 0), "embedded": status.get("embedded", 0), "dropped": lost}
        done = [*done, {"day": str(day), "rows": rows, "folder": place, **counts}]
        expired = [entry["folder"] for entry in done[:-kept] if entry["folder"]]
        done = [{**entry, "folder": entry["folder"] if at >= len(done) - kept else None} for at, entry in enumerate(done)]
        log.commit(number, done)
        number += 1
        for old in expired:
            delete_own(spark, f"{path}/{old}")
    report = [
        (at, date.fromisoformat(x["day"]), x["reused"] + x["embedded"], x["reused"], x["embedded"], x["dropped"], at > len(done) - kept)
        for at, x in enumerate(done, 1)
    ]
    return spark.createDataFrame(report, RELEASES)


def _questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def retrieve(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, k: int = 2) -> DataFrame:
    """The k chunks of a run nearest each searchable question, squared Euclidean distance."""
    return retrieval.retrieve(_questions(spark, folder), _vectors(spark, folder), run_id, k=k, metric=retrieval.L2)


def retrieve_cosine(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, k: int = 2) -> DataFrame:
    """The k chunks of a run nearest each searchable question, cosine distance."""
    return retrieval.retrieve(_questions(spark, folder), _vectors(spark, folder), run_id, k=k, metric=retrieval.COSINE)


def approx_retrieve(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, k: int = 10) -> DataFrame:
    """Up to k near chunks per searchable question; may miss a few neighbours on large runs."""
    return retrieval.approx_retrieve(_questions(spark, folder), _vectors(spark, folder), run_id, k=k)


def hybrid_retrieve(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, k: int = 5) -> DataFrame:
    """The k best chunks of a run per question, from keyword and vector search combined."""
    return keywords.hybrid_retrieve(_questions(spark, folder), _vectors(spark, folder), run_id, k)


def related_pages(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, k: int = 5) -> DataFrame:
    """The k other pages of a run closest in content to each page."""
    shared_dir(spark)
    return related.related_pages(retrieval.run_index(_vectors(spark, folder), run_id), k)


def question_rejects(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN) -> DataFrame:
    """Questions that cannot be searched against a run, with the reason."""
    return retrieval.question_rejects(_questions(spark, folder), retrieval.run_rows(_vectors(spark, folder), run_id))


def answer_context(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, k: int = 2) -> DataFrame:
    """Retrieved chunk ids, source pages and joined texts per searchable question."""
    vectors = _vectors(spark, folder)
    hits = retrieval.retrieve(_questions(spark, folder), vectors, run_id, k=k)
    return retrieval.answer_context(hits, retrieval.run_index(vectors, run_id))


def answer_sources(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, k: int = 2) -> DataFrame:
    """Source pages of retrieved answers with their page_view traffic."""
    vectors = _vectors(spark, folder)
    hits = retrieval.retrieve(_questions(spark, folder), vectors, run_id, k=k)
    return retrieval.answer_sources(hits, retrieval.run_index(vectors, run_id), traffic(spark, folder))


def answer_questions(spark: SparkSession, folder: str, run_id: str = CURRENT_RUN, k: int = 2) -> DataFrame:
    """Every question, answered from its k nearest chunks of the run when it can be searched.

    Questions that cannot be searched against the run (not embedded, or by
    another model) keep an empty context and a NULL answer.
    """
    questions = _questions(spark, folder)
    vectors = _vectors(spark, folder)
    hits = retrieval.retrieve(questions, vectors, run_id, k=k)
    context = retrieval.answer_context(hits, retrieval.run_index(vectors, run_id)).drop("answer")
    everyone = questions.select("query_id", "question").join(context, "query_id", "left").select(
        "query_id",
        "question",
        F.coalesce("chunk_ids", F.array().cast("array<string>")).alias("chunk_ids"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        "context",
    )
    return answers.generate_answers(everyone)


def _embedded(questions: DataFrame) -> DataFrame:
    """Questions with the vectors that the offline embedder gives their text."""
    vector = embed_column(F.col("question"), offline_embedder).alias("embedding")
    return questions.select("query_id", "question", vector, F.lit(OFFLINE_EMBEDDER).alias("embedder"))


def index_ask(spark: SparkSession, folder: str, question: str = SMOKE_QUESTION, run_id: str = CURRENT_RUN, k: int = 2) -> DataFrame:
    """Reload a published run and answer one question from its nearest chunks.

    The run's own model is not reachable offline, so its chunks are embedded
    by the offline embedder and published once for each state of the vectors
    table; asking again embeds only the question.
    """
    path = table_dir(spark, folder, "offline_runs", table_version(spark, folder, "vectors"), run_id)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        embedded = index.reembed_run(_vectors(spark, folder), run_id, offline_embedder, OFFLINE_EMBEDDER, run_id)
        publish_partitioned(embedded, path, "run_id")
    run = index.load_run(spark, path, run_id)
    asked = _embedded(spark.createDataFrame([(0, question)], "query_id bigint, question string"))
    hits = retrieval.nearest_chunks(retrieval.searchable_questions(asked, run), run, k=k)
    context = retrieval.answer_context(hits, run).drop("answer").join(asked.select("query_id", "question"), "query_id")
    return answers.generate_answers(context)


def index_and_ask(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Build and publish an index run from the current mart, reload it, and find the k best passages for every question.

    Questions are embedded by the run's own embedder; those without a letter
    or number have no passages. Distances are rounded to six decimals before
    they are ranked.
    """
    run = transform_and_index(spark, folder)
    asked = _embedded(_questions(spark, folder).where(F.col("question").rlike(r"[\p{L}\p{N}]")))
    hits = retrieval.nearest_chunks(retrieval.searchable_questions(asked, run), run, k=k, decimals=6)
    metadata = index.document_metadata(F.col("full_page_url"), F.col("title"))
    return hits.join(run, "chunk_id").select("query_id", "rank", "chunk_id", "text", metadata.alias("metadata"), "distance")


def index_release_check(
    spark: SparkSession, folder: str, old_run: str = PREVIOUS_RUN, new_run: str = CURRENT_RUN, k: int = 10
) -> DataFrame:
    """How the pages found for each question differ between the previous index run and the new one."""
    return retrieval.release_check(_questions(spark, folder), _vectors(spark, folder), old_run, new_run, k)


def retrieval_quality(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Build and publish an index run, ask it each page's title, and report where the page is found.

    ``retrieval.share_found`` sums the result up.
    """
    run = transform_and_index(spark, folder)
    titles = retrieval.page_titles(run)
    questions = _embedded(titles.select("query_id", F.col("title").alias("question")).dropDuplicates(["query_id"]))
    return retrieval.title_ranks(titles, questions, run, k)


def _embed_learned(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """An index run of ``chunks``, embedded with learned word vectors."""
    rendered = index.render_document(F.col("full_page_url"), F.col("title"), F.col("text"))
    embedded = word_vectors.embed_texts(chunks.withColumn("rendered", rendered), "chunk_id", "rendered", words, CURRENT_DIMS)
    return embedded.withColumns({"embedder": F.lit(LEARNED_EMBEDDER), "run_id": F.lit(LEARNED_EMBEDDER)}).select(
        [f.name for f in VECTORS.fields]
    )


def _ask_learned(titles: DataFrame, words: DataFrame) -> DataFrame:
    questions = titles.select("query_id", F.col("title").alias("question")).dropDuplicates(["query_id"])
    return word_vectors.embed_texts(questions, "query_id", "question", words, CURRENT_DIMS)


def train_embedder(spark: SparkSession, folder: str) -> DataFrame:
    """Learn word vectors from the text of all current chunks, and publish an index run embedded with them.

    The word vectors are kept as a table of their own, from which
    ``learned_retrieval_quality`` embeds questions.
    """
    # Stored, pages are read and split once, not again for every pass over their text.
    chunks = publish_version(chunk_documents(spark, folder), table_dir(spark, folder, "learned_chunks"))
    words = publish_version(word_vectors.train_word_vectors(chunks, CURRENT_DIMS), table_dir(spark, folder, "word_vectors"))
    index.publish_run(_embed_learned(chunks, words), table_dir(spark, folder, "learned_index"))
    return words


def learned_retrieval_quality(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``retrieval_quality`` of the index run embedded with learned word vectors, which is built if there is none yet."""
    place = table_dir(spark, folder, "word_vectors")
    if not latest_version(spark, place):
        train_embedder(spark, folder)
    words = spark.read.parquet(latest_version(spark, place))
    run = index.load_run(spark, table_dir(spark, folder, "learned_index"), LEARNED_EMBEDDER)
    titles = retrieval.page_titles(run)
    return retrieval.title_ranks(titles, _ask_learned(titles, words), run, k)


def embedder_comparison(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """How often titles find their pages with hashed words and with learned word vectors, on pages held out from learning.

    Half of the pages, chosen by their URL, teach the word vectors. The titles
    of the others are asked, over the passages of all pages.
    """
    chunks = publish_version(chunk_documents(spark, folder), table_dir(spark, folder, "compared_chunks"))
    held_out = F.pmod(F.xxhash64("full_page_url"), F.lit(2)) == 0
    words = word_vectors.train_word_vectors(chunks.where(~held_out), CURRENT_DIMS).checkpoint()
    titles = retrieval.page_titles(chunks.where(held_out))
    questions = _embedded(titles.select("query_id", F.col("title").alias("question")).dropDuplicates(["query_id"]))
    compared = {
        OFFLINE_EMBEDDER: (questions, index.embed_chunks(chunks, offline_embedder, OFFLINE_EMBEDDER, OFFLINE_EMBEDDER)),
        LEARNED_EMBEDDER: (_ask_learned(titles, words), _embed_learned(chunks, words)),
    }
    rows = []
    for name, (asked, run) in compared.items():
        # A search reads both several times: stored, they are embedded once, and its plan stays small.
        run = publish_version(run, table_dir(spark, folder, "compared_runs", name))
        ranks = retrieval.title_ranks(titles, asked.checkpoint(), run, k)
        rows.append(retrieval.share_found(ranks).select(F.lit(name).alias("embedder"), "*").checkpoint())
    return rows[0].unionByName(rows[1])
