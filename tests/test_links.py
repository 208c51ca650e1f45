"""Link rules, crawl report and element matching on made-up pages."""

import datetime as dt

from filingspark.functions.html import parse_elements
from filingspark.operators import links as Lk

# Made-up page: relative, absolute and base-resolved links, a query string, a
# text-only mirror, an upper-case extension, a repeated link and an ad block.
PAGE = """<html><head><base href="https://files.example/base/"><title>Sets</title></head><body>
<div class="ad"><a href="/promo/offer.ZIP">free</a></div>
<ul class="files">
<li><a href="a.zip">a.zip
<li><a href="https://host.example/f.zip?v=1">Get it</a></li>
<li><a href="get?file=b.zip&amp;t=1">Download file</a></li>
<li><a href="a.zip">again</a></li>
</ul>
<p>Mirror: https://mirror.example/raw/c.zip or <script>var x = "/s/d.zip";</script></p>
<button class="accordion-toggle" id="y2016">Holdings Data Sets</button>
<button class="accordion-toggle">More</button>
</body></html>"""


def pages(spark):
    return spark.createDataFrame(
        [(1, 10, "https://site.example/data/index.html", PAGE, dt.datetime(2025, 1, 2)),
         (2, 10, "https://site.example/old.html", "<a href='x.zip'>x</a>", dt.datetime(2025, 1, 1))],
        "page_id bigint, spec_id bigint, url string, html string, fetched_at timestamp",
    )


def test_extract_links_ignores_base_and_query_strings(spark):
    got = {(r["page_id"], r["file_url"], r["filename"]) for r in Lk.extract_links(pages(spark)).collect()}
    assert got == {
        (1, "https://site.example/promo/offer.ZIP", "offer.ZIP"),
        (1, "https://site.example/data/a.zip", "a.zip"),
        (2, "https://site.example/x.zip", "x.zip"),
    }


def test_harvest_links_rules(spark):
    got = {r["file_url"]: r["rules"] for r in Lk.harvest_links(pages(spark)).filter("page_id = 1").collect()}
    assert got["https://files.example/promo/offer.ZIP"] == [1]
    assert got["https://files.example/base/a.zip"] == [1, 2]
    assert got["https://host.example/f.zip?v=1"] == [2]
    assert got["https://host.example/f.zip"] == [3]
    assert got["https://files.example/base/get?file=b.zip&t=1"] == [2, 4]
    assert got["https://mirror.example/raw/c.zip"] == [3]
    assert not any("d.zip" in u for u in got)


def test_crawl_report_and_plan(spark):
    specs = spark.createDataFrame(
        [(10, None, "https://site.example/data/index.html", "zip", []), (11, "named", "https://gone.example", None, [])],
        "spec_id bigint, name string, url string, file_type string, "
        "click_strategies array<struct<type:string,value:string,description:string,click_all:boolean>>",
    )
    report = {r["spec_id"]: r for r in Lk.crawl_report(specs, pages(spark)).collect()}
    assert report[10]["name"] == "page_1" and report[10]["status"] == "success" and report[10]["file_type"] == "zip"
    assert report[10]["file_count"] == len(report[10]["file_urls"]) == 6
    assert report[11]["status"] == "failed" and report[11]["error"] and report[11]["file_urls"] == []
    landed = spark.createDataFrame([("a.zip",)], "archive string")
    plan = {r["url"]: r for r in Lk.plan_downloads(Lk.crawl_report(specs, pages(spark)), landed).collect()}
    assert plan["https://files.example/base/a.zip"]["needed"] is False
    assert plan["https://host.example/f.zip?v=1"]["filename"] == "f.zip?v=1"
    filtered = Lk.plan_downloads(Lk.crawl_report(specs, pages(spark)), landed, name_filter="MIRROR")
    assert filtered.count() == 0


def test_match_elements(spark):
    strategies = [("text", "holdings data", None, False), ("class", "accordion-toggle", None, True),
                  ("id", "y2016", None, True), ("css", "ul.files a", None, True), ("xpath", "//a", None, True)]
    specs = spark.createDataFrame([(10, strategies)], "spec_id bigint, click_strategies array<struct<type:string,value:string,description:string,click_all:boolean>>")
    got = sorted((r["selector_idx"], r["ordinal"], r["tag"], r["text"]) for r in Lk.match_elements(specs, pages(spark).filter("page_id = 1")).collect())
    assert got[0] == (0, 0, "button", "Holdings Data Sets")
    assert [g for g in got if g[0] == 1] == [(1, 0, "button", "Holdings Data Sets"), (1, 1, "button", "More")]
    assert [g for g in got if g[0] == 2] == [(2, 0, "button", "Holdings Data Sets")]
    assert [g[2] for g in got if g[0] == 3] == ["a", "a", "a", "a"]
    assert not [g for g in got if g[0] == 4]


def test_download_rule_and_text_strategy_read_own_text(spark):
    html = ('<a href="a.zip?x">download</a><a href="b.zip?x"><b>download</b></a>'
            '<div>first<p class="k">Get it</p>get</div><script class="k"></script>')
    page = spark.createDataFrame([(1, 1, "http://h.example/", html)], "page_id long, spec_id long, url string, html string")
    rules = {r["file_url"][-7]: r["rules"] for r in Lk.harvest_links(page).collect()}
    assert rules == {"a": [2, 4], "b": [2]}
    specs = spark.createDataFrame(
        [(1, [("text", "GET", None, True), ("class", "k", None, True)])],
        "spec_id long, click_strategies array<struct<type: string, value: string, description: string, click_all: boolean>>")
    found = [(r["selector_idx"], r["tag"]) for r in Lk.match_elements(specs, page).orderBy("selector_idx", "ordinal").collect()]
    assert found == [(0, "p"), (1, "p"), (1, "script")]


def test_unknown_marked_sections_do_not_end_the_page():
    # Made-up broken markup before a link.
    elements, _ = parse_elements('<p>a<![foo[ x ]]><a href="x.zip">b</a><![ 1><b>c</b>')
    assert [e.tag for e in elements] == ["p", "a", "b"]


def test_text_matches_visible_elements_only(spark):
    html = ("<p hidden>Download</p><div style='color:red; display: none'><b>Download</b></div><i>Download</i>"
            "<p style='visibility:hidden'>Download</p>")
    page = spark.createDataFrame([(1, 1, html)], "page_id long, spec_id long, html string")
    specs = spark.createDataFrame([(1, [("text", "download", None, True), ("css", "b", None, True)])],
                                  "spec_id long, click_strategies array<struct<type: string, value: string, description: string, click_all: boolean>>")
    found = sorted((r["selector_idx"], r["tag"], r["text"]) for r in Lk.match_elements(specs, page).collect())
    assert found == [(0, "i", "Download"), (1, "b", "Download")]
