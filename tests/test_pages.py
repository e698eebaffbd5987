from stancetide.plans.pages import unique_page_posts
from stancetide.sources.pages import extract_posts, extraction_stats, parse_page
from stancetide.streaming.jobs import stream_page_posts

# Page markup invented for the test: a post, a post without text, nested spans,
# an advert article, an entity, a newline and a tab inside the text.
PAGE = """<html><body>
<article data-testid="tweet">
  <div data-testid="User-Name"><span>Ann</span><span>@ann</span></div>
  <div data-testid="tweetText"><span>Tea &amp; cake</span><br><span>today</span></div>
</article>
<article data-testid="tweet">
  <div data-testid="User-Name"><span>Bo</span></div>
</article>
<article data-testid="tweet">
  <div data-testid="User-Name"><a><span>Cy</span></a><span>@cy</span></div>
  <div data-testid="tweetText"><span>x<span>y</span></span></div>
</article>
<article><span>advert</span></article>
<article data-testid="tweet">
  <div data-testid="User-Name"><span> Di </span></div>
  <div data-testid="tweetText"><span>line
two\tend</span></div>
</article>
<article data-testid="tweet">
  <div data-testid="User-Name"><span>Ed</span></div>
  <div data-testid="tweetText"></div>
</article>
</body></html>"""


def test_parse_page():
    rows, other = parse_page(PAGE)
    assert other == 1
    assert [(r[0], r[1]) for r in rows] == [(1, True), (2, False), (3, True), (4, True), (5, True)]
    assert rows[0][2:] == ("Ann", "Tea & cake today ")
    assert rows[2][2:] == ("Cy", "xy y ")
    assert rows[4][2:] == ("Ed", "")


def test_extract_posts_dataframe(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no posts</p>"), (3, None)], "page_id long, html string")
    got = [(r["page_id"], r["pos"], r["username"], r["tweet"]) for r in extract_posts(pages).orderBy("page_id", "pos").collect()]
    assert got == [
        (1, 1, "Ann", "Tea & cake today "),
        (1, 3, "Cy", "xy y "),
        (1, 4, " Di ", "line two end "),
        (1, 5, "Ed", ""),
    ]
    stats = {r["page_id"]: tuple(r)[1:] for r in extraction_stats(pages).collect()}
    assert stats == {1: (5, 4, 1), 2: (0, 0, 0), 3: (0, 0, 0)}


def test_pages_are_parsed_once_and_few_at_a_time(spark, capsys):
    pages = spark.createDataFrame([(1, PAGE)], "page_id long, html string")
    for parsed in (extract_posts(pages), extraction_stats(pages)):
        parsed.explain()
        plan = capsys.readouterr().out
        # Arrow nodes would hand thousands of pages to Python at once.
        assert plan.count("BatchEvalPython") == 1
        assert "MapIn" not in plan and "Arrow" not in plan


def test_posts_on_overlapping_scrolls_take_one_small_parse(spark, tmp_path, capsys):
    # Two scrolls of a search made up for the test.
    rows = [(k, "https://example.com/search?q=Tea", f"2026-09-0{k} 10:00:00", PAGE) for k in (2, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at string, html string")
    pages.withColumn("fetched_at", pages.fetched_at.cast("timestamp")).write.parquet(f"{tmp_path}/feed_pages.parquet")
    unique = unique_page_posts(spark, str(tmp_path))
    unique.explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "MapIn" not in plan
    assert {(r.term, r.username, r.pages, str(r.first_seen)) for r in unique.collect()} == {
        ("Tea", name, 2, "2026-09-01 10:00:00") for name in ("Ann", "Cy", " Di ", "Ed")
    }


def test_streamed_pages_go_to_python_few_at_a_time(spark, tmp_path, capsys):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no posts</p>")], "page_id long, html string")
    pages.write.parquet(f"{tmp_path}/landed")
    stream = spark.readStream.schema(pages.schema).parquet(f"{tmp_path}/landed")
    extract_posts(stream).explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "MapIn" not in plan
    found = spark.read.parquet(stream_page_posts(stream, f"{tmp_path}/out"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, extract_posts(pages).collect()))
