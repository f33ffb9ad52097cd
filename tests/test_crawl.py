from datetime import datetime


from pagepulse.functions.html import article_links as article_rows
from pagepulse.functions.html import page_fields, sitemap_locs, visible_text
from pagepulse.operators import crawl
from pagepulse.plans import loads, stream_jobs
from pagepulse.schemas import SITE_PAGES, SITEMAPS
from pagepulse.sources.tables import read_table
from tests.oracle import spark_rows

HEAD = (
    '<meta property="og:title" content="T &amp; co">'
    '<meta property="og:description" content="D">'
    '<link rel="canonical" href="https://x.example/c">'
    '<link rel="alternate" href="https://x.example/a">'
)


def page(head: str, body: str) -> str:
    # made up for the test: small pages, some deliberately broken, not real crawl output
    return f"<html><head>{head}</head><body>{body}</body></html>"


def _pages(spark, items):
    rows = [(i, 1, url, datetime(2024, 1, 1), 200, html) for i, (url, html) in enumerate(items)]
    return spark.createDataFrame(rows, SITE_PAGES)


def test_extraction_golden_cases(spark):
    nested = '<div id="docMainContainer_gTbr"><div><div>x</div></div><script>var s="</div>";</script></div>'
    items = [
        ("https://x.example/blog/no-body", page(HEAD, "<p>moved</p>")),
        (
            "https://x.example/blog/two-tags",
            page(
                HEAD + '<meta property="article:tag" content="a"><meta property="article:tag" content="b">'
                '<meta property="article:author" content="Ann"><meta property="article:published_time" content="2024">',
                '<div class="markdown firstLetter__Rps" id="post-content"><p>hi</p></div>',
            ),
        ),
        ("https://x.example/docs/both", page(HEAD, '<main><div id="docMainContainer_gTbr">in</div></main>')),
        ("https://x.example/docs/neither", page(HEAD, "<p>nothing</p>")),
        ("https://x.example/docs/no-tags", page(HEAD, "<main>m</main>")),
        (
            "https://x.example/engineering/tags",
            page(HEAD, '<main>m</main><a class="tag_zVej tagRegular_sFm0">g &amp; h</a><a class="tag_zVej tagRegular_sFm0">d</a>'),
        ),
        ("https://x.example/docs/no-title", page(HEAD.replace("og:title", "og:other"), "<main>m</main>")),
        ("https://x.example/docs/title-no-content", page(HEAD.replace(' content="T &amp; co"', ""), "<main>m</main>")),
        ("https://x.example/docs/no-alt", page(HEAD.replace('rel="alternate"', 'rel="x"'), "<main>m</main>")),
        ("https://x.example/docs/nested", page(HEAD, nested + "<p>after</p>")),
        ("https://x.example/pricing", page(HEAD, "<main>m</main>")),
    ]
    out = crawl.extract_with_errors(_pages(spark, items)).orderBy("fetch_id").collect()
    by_url = {r["url"].rsplit("/", 1)[-1]: r for r in out}
    assert by_url["no-body"]["content"] is None and by_url["no-body"]["error"] is None
    assert by_url["no-body"]["title"] == "T & co"
    two = by_url["two-tags"]
    assert (two["tags"], two["author"], two["date"]) == ("a", "Ann", "2024")
    assert two["content"] == '<div class="markdown firstLetter__Rps" id="post-content"><p>hi</p></div>'
    assert by_url["both"]["content"] == '<div id="docMainContainer_gTbr">in</div>'
    assert by_url["neither"]["error"] == "body"
    assert by_url["no-tags"]["tags"] == "" and by_url["no-tags"]["author"] is None
    assert by_url["tags"]["tags"] == "g & h,d"
    assert by_url["no-title"]["error"] == "og:title"
    assert by_url["title-no-content"]["error"] is None and by_url["title-no-content"]["title"] is None
    assert by_url["no-alt"]["error"] == "alternate"
    assert by_url["nested"]["content"] == nested
    assert by_url["pricing"]["error"] == "kind"
    kept = crawl.extract_pages(_pages(spark, items)).count()
    rejected = crawl.page_extraction_rejects(_pages(spark, items)).count()
    assert kept + rejected == len(items) and rejected == 4


def test_head_rules_ignore_body_tags():
    html = page("", '<meta property="og:title" content="body">')
    assert page_fields(html)["og_title_found"] is False


def test_visible_text_and_articles():
    # made up for the test: deliberately malformed markup (unclosed tags, no end tags)
    html = (
        "<html><head><title>A &amp; B</title><style>.x{}</style></head><body><!-- c -->"
        '<article><h2>One</h2> <a href="/p1">x</a><a href="/p2">y</a></article>'
        "<article>Two<script>no()</script></article><p>unclosed <b>bold</body>"
    )
    assert visible_text(html) == "A & BOne xyTwounclosed bold"
    assert article_rows(html) == [("/p1", "One xy"), (None, "Two")]


def test_article_links_prefix(spark):
    html = '<article><a href="https://abs.example/q">t</a></article><article><a>no href</a></article>'
    rows = crawl.article_links(_pages(spark, [("u", html)]), "https://site.example").collect()
    assert [(r["position"], r["link"], r["text"]) for r in rows] == [
        (1, "https://site.examplehttps://abs.example/q", "t"),
        (2, None, "no href"),
    ]


def test_sitemaps(spark):
    ns = "http://www.sitemaps.org/schemas/sitemap/0.9"
    ok = f'<?xml version="1.0"?><urlset xmlns="{ns}"><url><loc>\n  https://x.example/docs/a \n</loc></url>' \
         f'<url><loc>https://x.example/docs/a</loc></url><url><loc>https://x.example/pricing</loc></url><url/></urlset>'
    assert sitemap_locs(ok) == ("ok", ["https://x.example/docs/a", "https://x.example/docs/a", "https://x.example/pricing"])
    assert sitemap_locs(ok[:80])[0] == "malformed"
    assert sitemap_locs(f'<sitemapindex xmlns="{ns}"><sitemap><loc>s</loc></sitemap></sitemapindex>')[0] == "index"
    assert sitemap_locs(f'<urlset xmlns="{ns}"></urlset>')[0] == "empty"
    maps = spark.createDataFrame([(1, "s", datetime(2024, 1, 1), ok), (2, "t", datetime(2024, 1, 1), ok[:80])], SITEMAPS)
    urls = crawl.sitemap_urls(maps).collect()
    assert [(r["position"], r["kind"], r["kept"]) for r in urls] == [(1, "docs", True), (2, "docs", True), (3, None, False)]
    assert [tuple(r) for r in crawl.sitemap_rejects(maps).collect()] == [(2, "t", "malformed")]
    mix = sorted((tuple(r) for r in crawl.page_kind_mix(crawl.sitemap_urls(maps)).collect()), key=repr)
    assert mix == sorted([(1, "docs", 2, 1), (1, None, 1, 1)], key=repr)


def test_every_fetch_is_extracted_or_rejected(spark, odd):
    pages = read_table(spark, odd, "site_pages")
    kept = crawl.extract_pages(pages).select("fetch_id")
    rejected = crawl.page_extraction_rejects(pages).select("fetch_id")
    assert kept.unionByName(rejected).distinct().count() == pages.count() == kept.count() + rejected.count()


def test_crawl_stream_equals_scrape(spark, sf001):
    streamed = stream_jobs.crawl_stream_ingest(spark, sf001).drop("scrape_date")
    batch = loads.site_scrape_load(spark, sf001)
    assert batch.select("scrape_date").distinct().count() == 1
    assert spark_rows(streamed) == spark_rows(batch.drop("scrape_date"))


def test_markup_windows_cover_whole_page(spark):
    from pagepulse.functions.markup import HashedWordTokenizer, markup_windows, tag_id

    html = "<html><body><p>a b</p><p>c <b>d</b></p><script>skip me</script></body></html>"
    windows = markup_windows(html, HashedWordTokenizer(), window=3, max_depth=4)
    assert [len(w["input_ids"]) for w in windows] == [3, 1]
    first = windows[0]
    assert first["xpath_tags_seq"][0] == [tag_id("html"), tag_id("body"), tag_id("p"), 0]
    assert first["xpath_subs_seq"][2] == [1, 1, 2, 0]
    assert windows[1]["xpath_tags_seq"][0][:4] == [tag_id("html"), tag_id("body"), tag_id("p"), tag_id("b")]
    rows = crawl.markup_features(_pages(spark, [("u", html)]), window=3).collect()
    assert [r["window"] for r in rows] == [0, 1]


def test_extraction_agrees_with_stored_scrapes(spark, sf001):
    """Pages stored by earlier scrapes carry the same metadata the extraction finds now."""
    from pyspark.sql import functions as F

    from pagepulse.operators import dedup

    extracted = crawl.extract_pages(read_table(spark, sf001, "site_pages")).dropDuplicates(["url"])
    stored = dedup.latest_scrape_pages(read_table(spark, sf001, "pages_raw")).dropDuplicates(["url"])
    joined = extracted.alias("e").join(stored.alias("p"), "url")
    assert joined.count() > 0
    for column in ["title", "description", "canonical", "alternate", "tags", "author", "date"]:
        differing = joined.where(~F.col(f"e.{column}").eqNullSafe(F.col(f"p.{column}"))).count()
        assert differing == 0, column


def test_markup_cut_short_at_the_end_is_dropped():
    # made up for the test: pages truncated in the middle of a tag or comment
    assert visible_text('<p>a</p><p class="x') == "a"
    assert visible_text("<p>a<!-- never closed") == "a"
    assert visible_text("<p>a</p></di") == "a"
    assert visible_text("a < b and c > d<") == "a < b and c > d<"


def test_extraction_can_fail_fast(spark):
    import pytest

    good = ("https://x.example/docs/ok", page(HEAD, "<main>m</main>"))
    bad = ("https://x.example/docs/bad", page(HEAD, "<p>no body</p>"))
    assert crawl.extract_pages(_pages(spark, [good]), on_error="raise").count() == 1
    with pytest.raises(Exception, match="page breaks rule body"):
        crawl.extract_pages(_pages(spark, [good, bad]), on_error="raise").collect()


def test_first_element_wins_when_a_second_nests_inside():
    html = page(HEAD, '<main>outer<main>inner</main></main><main>later</main>')
    assert page_fields(html)["main"] == "<main>outer<main>inner</main></main>"


def test_crawl_stream_survives_restart(spark, sf001, scratch):
    import os

    from pagepulse.streaming.ingest import ingested_pages, start_crawl_ingest

    fetched = read_table(spark, sf001, "site_pages")
    sitemaps = read_table(spark, sf001, "sitemaps")
    landing = os.path.join(scratch, "landing")
    ids = sorted(r[0] for r in fetched.select("fetch_id").collect())
    half = ids[len(ids) // 2]
    fetched.where(f"fetch_id < {half}").coalesce(1).write.parquet(os.path.join(landing, "site_pages_1"))
    base, checkpoint = os.path.join(scratch, "tables"), os.path.join(scratch, "checkpoint")

    def run():
        stream = spark.readStream.schema(SITE_PAGES).parquet(os.path.join(landing, "*"))
        start_crawl_ingest(spark, stream, sitemaps, base, checkpoint).awaitTermination()

    run()
    fetched.where(f"fetch_id >= {half}").coalesce(1).write.parquet(os.path.join(landing, "site_pages_2"))
    run()
    run()
    got = ingested_pages(spark, base)
    assert got.select("scrape_date").distinct().count() == 2  # one scrape time per micro-batch
    expected, _ = loads.scrape_rows(fetched, sitemaps, datetime(2024, 1, 1))
    assert spark_rows(got.drop("scrape_date")) == spark_rows(expected.drop("scrape_date"))


def test_self_closed_element_with_a_bracket_in_an_attribute():
    html = page(HEAD, '<main title="a>b"/><p>x</p>')
    assert page_fields(html)["main"] == '<main title="a>b"/>'
