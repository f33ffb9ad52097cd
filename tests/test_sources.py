import os

from pagepulse.functions.html import sitemap_locs
from pagepulse.operators import crawl, index, reports
from pagepulse.sources.landed import scan_markdown, scan_reports, scan_sitemap_files
from pagepulse.sources.tables import read_table
from tests.oracle import spark_rows


def test_reports_json_round_trip(spark, sf001, scratch):
    table = read_table(spark, sf001, "report_responses")
    path = os.path.join(scratch, "responses")
    table.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    landed = scan_reports(spark, path)
    assert spark_rows(landed) == spark_rows(table)
    rows_json, _ = reports.load_responses(landed)
    rows_table, _ = reports.load_responses(table)
    assert spark_rows(rows_json) == spark_rows(rows_table)


def test_sitemap_files(spark, sf001, scratch):
    folder = os.path.join(scratch, "sitemaps")
    os.makedirs(folder)
    docs = read_table(spark, sf001, "sitemaps").select("sitemap_id", "xml").collect()
    for row in docs:
        with open(os.path.join(folder, f"{row['sitemap_id']}.xml"), "w", encoding="utf-8") as handle:
            handle.write(row["xml"])
    files = scan_sitemap_files(spark, folder)
    assert files.count() == len(docs)
    listed = crawl.sitemap_urls(files).count()
    assert listed == sum(len(sitemap_locs(r["xml"])[1]) for r in docs)


def test_markdown_tree(spark, sf001, scratch):
    root = os.path.join(scratch, "repo")
    table = read_table(spark, sf001, "markdown_files").collect()
    for row in table:
        target = os.path.join(root, row["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write(row["text"])
    scanned = scan_markdown(spark, root)
    listed = [r for r in table if not any(part.startswith(("_", ".")) for part in r["path"].split("/"))]
    assert sorted((r["path"], r["text"]) for r in scanned.collect()) == sorted((r["path"], r["text"]) for r in listed)
    corpus = index.markdown_documents(scanned, "docs", "https://site.example")
    expected = index.markdown_documents(read_table(spark, sf001, "markdown_files"), "docs", "https://site.example")
    assert sorted(map(tuple, corpus.collect())) == sorted(map(tuple, expected.collect()))


def test_landed_pages_keep_every_listed_url(spark, sf001):
    from pagepulse.sources.fetch import landed_pages

    fetched = read_table(spark, sf001, "site_pages")
    listed = fetched.select("url").limit(3).unionByName(spark.createDataFrame([("https://x.example/never-fetched",)], "url string"))
    rows = landed_pages(listed, fetched.dropDuplicates(["url"])).collect()
    assert len(rows) == 4
    assert [r["html"] for r in rows if r["url"] == "https://x.example/never-fetched"] == [None]
    assert all(r["html"] for r in rows if r["url"] != "https://x.example/never-fetched")
