import pytest

from pagepulse.operators import index, reports, retrieval
from pagepulse.plans import index_jobs, loads, stream_jobs
from tests.oracle import assert_same

CASES = [
    ("load_index", index_jobs, index.LOAD_INDEX_SQL),
    ("publish_index", index_jobs, index.PUBLISH_INDEX_SQL),
    ("corpus_counts", index_jobs, index.CORPUS_COUNTS_SQL),
    ("chunk_reuse_plan", index_jobs, index.CHUNK_REUSE_PLAN_SQL),
    ("markdown_corpus", index_jobs, index.MARKDOWN_CORPUS_SQL),
    ("retrieve", index_jobs, retrieval.RETRIEVE_SQL),
    ("retrieve_cosine", index_jobs, retrieval.RETRIEVE_COSINE_SQL),
    ("question_rejects", index_jobs, retrieval.QUESTION_REJECTS_SQL),
    ("answer_context", index_jobs, retrieval.ANSWER_CONTEXT_SQL),
    ("answer_sources", index_jobs, retrieval.ANSWER_SOURCES_SQL),
    ("flatten_report", loads, reports.FLATTEN_REPORT_SQL),
    ("report_load_stamps", loads, reports.REPORT_LOAD_STAMPS_SQL),
    ("report_rejects", loads, reports.REPORT_REJECTS_SQL),
    ("traffic_daily_load", loads, reports.TRAFFIC_DAILY_LOAD_SQL),
    ("traffic_window", loads, loads.TRAFFIC_WINDOW_SQL),
    ("history_backfill", loads, reports.HISTORY_BACKFILL_SQL),
    ("index_documents", index_jobs, index.INDEX_DOCUMENTS_SQL),
    ("report_stream_ingest", stream_jobs, stream_jobs.REPORT_STREAM_INGEST_SQL),
    ("refresh_on_arrival", stream_jobs, stream_jobs.REFRESH_ON_ARRIVAL_SQL),
]


@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, module, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, folder), folder, sql)
