import duckdb
import pytest

from stancetide.llm import queries, urls

RULES = "host string, path string, verdict string"


def _fitting(url, rules):
    """Verdict and rule of one URL, by comparing it with every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    found = [
        (len(h + p), -len(p), v == "block", h + p, v)
        for h, p, v in rules
        if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, max(found)[3], max(found)[4]) if found else (host, path, None, "allow")


def test_equals_comparison_with_every_rule(spark):
    rules = [
        ("net", "/", "block"), ("a.net", "/x", "allow"), ("a.net", "/x/y/", "block"), ("b.a.net", "", "allow"), ("com", "/", "allow"),
        ("com", "/", "block"), ("c.com", "/d", "block"), ("é.org", "/é/", "block"), ("", "/", "block"), (None, "/", "block"), ("x.com", None, "block"),
    ]
    hosts = ["a.net", "B.A.net", "xa.net", "net", "com", "c.com", "é.org", "É.org", "a.net.", ".com", "", "c.com:80", "." * 500 + "com"]
    ends = ["", "/", "/x", "/xy/z", "/x/y/z", "/x/y?/q", "?x=/", "#/", "/d#", "/é/", "/" * 500, "/x/y/\n"]
    made = [f"{scheme}{h}{e}" for scheme in ("http://", "HTTPS://", "") for h in hosts for e in ends]
    made += [None, "", "://", "no scheme", "http://a.net/?u=http://c.com/d", "http://a.net/", "http://a.net/"]
    pages = spark.createDataFrame([(k, u, "own", "own") for k, u in enumerate(made)], "page_id long, url string, Verdict string, prefix string")
    found = urls.judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()
    assert len(found) == len(made)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == _fitting(r.url, rules), r.url
        assert r.prefix == "own"


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/b")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r)[2:] for r in urls.judge_urls(pages, none).collect()] == [("a.net", "/b", None, "allow")]
    assert urls.judge_urls(pages.where("false"), spark.createDataFrame([("net", "/", "block")], RULES)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_pages_equal_reference(spark, data_dir, folder):
    pages = duckdb.read_parquet(f"{data_dir}/{folder}/pages.parquet")
    found = queries.url_verdicts(spark, f"{data_dir}/{folder}")
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    want = pages.query("pages", queries.URL_VERDICTS_SQL).fetchall()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert "Python" not in found._jdf.queryExecution().toString()
