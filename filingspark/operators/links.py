"""Link discovery over stored pages, the crawl report and the download plan.

Only the HTML parse runs in Python: one ``mapInArrow`` pass turns each page into
its anchors (or, for click strategies, its matched elements). Extension tests,
the raw-source URL rule, rule unions, de-duplication and the report are Spark
expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.html import css_matches, element_text, own_text, parse_elements
from filingspark.operators.ordering import row_positions

ANCHOR_SCHEMA = (
    "page_id bigint, a_ordinal int, href string, url_plain string, url_base string, "
    "filename string, anchor_text string"
)
MATCH_SCHEMA = "page_id bigint, selector_idx int, ordinal int, tag string, text string"


def _join(base: str | None, href: str) -> str:
    try:
        return urljoin(base or "", href)
    except ValueError:
        return href


def _filename(url: str) -> str:
    try:
        path = urlsplit(url).path
    except ValueError:
        path = url
    return path.rsplit("/", 1)[-1]


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols = ["page_id", "a_ordinal", "href", "url_plain", "url_base", "filename", "anchor_text"]
    for batch in batches:
        out = {c: [] for c in cols}
        for page_id, url, html in zip(*(batch.column(n).to_pylist() for n in ("page_id", "url", "html"))):
            elements, base_href = parse_elements(html)
            base = _join(url, base_href) if base_href is not None else url
            n = 0
            for el in elements:
                if el.tag != "a" or "href" not in el.attrs:
                    continue
                href = el.attrs["href"]
                plain = _join(url, href)
                out["page_id"].append(page_id)
                out["a_ordinal"].append(n)
                out["href"].append(href)
                out["url_plain"].append(plain)
                out["url_base"].append(_join(base, href))
                out["filename"].append(_filename(plain))
                out["anchor_text"].append(own_text(el))
                n += 1
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema([
                ("page_id", pa.int64()), ("a_ordinal", pa.int32()), ("href", pa.string()),
                ("url_plain", pa.string()), ("url_base", pa.string()), ("filename", pa.string()),
                ("anchor_text", pa.string()),
            ]),
        )


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every ``a`` element with an ``href`` on each page, resolved with and without ``<base>``."""
    return pages.select("page_id", "url", "html").mapInArrow(_anchor_batches, ANCHOR_SCHEMA)


def normalize_file_type(file_type: str | None) -> str:
    ft = file_type if file_type is not None else ".zip"
    return ft if ft.startswith(".") else "." + ft


def extract_links(pages: DataFrame, file_type: str = ".zip") -> DataFrame:
    """Anchors whose href ends with ``file_type`` (any case), resolved against the page URL."""
    ext = file_type.lower()
    anchors = page_anchors(pages).filter(F.lower("href").endswith(ext))
    return anchors.select("page_id", F.col("url_plain").alias("file_url"), "filename").dropDuplicates(
        ["page_id", "file_url"]
    )


def _source_rule_urls(pages: DataFrame, ext: Column) -> DataFrame:
    """Rule 3: absolute http(s) URLs in the raw source ending with the extension, entities left encoded."""
    pattern = F.concat(F.lit(r"(?i)https?://[^\s<>\"]*"), F.lit(r"\Q"), ext, F.lit(r"\E"))
    found = F.expr("regexp_extract_all(html, _pattern, 0)")
    return (
        pages.withColumn("_pattern", pattern)
        .select("page_id", found.alias("_urls"))
        .select("page_id", F.explode("_urls").alias("file_url"), F.lit(3).alias("rule"))
    )


def harvest_links_typed(pages: DataFrame) -> DataFrame:
    """Union of the four link rules for pages carrying their own ``file_type`` column.

    1. anchor URL (honouring ``<base>``) ends with the extension, any case;
    2. raw ``href`` contains the extension, case-sensitive;
    3. raw source holds an absolute http(s) URL ending with the extension;
    4. anchor text contains "download" and its URL contains the extension, any case.
    """
    ext = F.col("file_type")
    typed_pages = pages.select("page_id", "url", "html", "file_type")
    anchors = page_anchors(typed_pages).join(typed_pages.select("page_id", "file_type"), "page_id")
    url = F.col("url_base")
    rules = F.array_compact(F.array(
        F.when(F.lower(url).endswith(F.lower(ext)), F.lit(1)),
        F.when(F.col("href").contains(ext), F.lit(2)),
        F.when(F.lower("anchor_text").contains("download") & F.lower(url).contains(F.lower(ext)), F.lit(4)),
    ))
    from_anchors = anchors.select("page_id", url.alias("file_url"), F.explode(rules).alias("rule"))
    from_source = _source_rule_urls(typed_pages, ext)
    return (
        from_anchors.unionByName(from_source)
        .groupBy("page_id", "file_url")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    )


def harvest_links(pages: DataFrame, file_type: str = ".zip") -> DataFrame:
    """``(page_id, file_url, rules)``: the four-rule link pass for one file type."""
    return harvest_links_typed(pages.withColumn("file_type", F.lit(normalize_file_type(file_type))))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each spec's page: the latest fetch, ties by larger page id."""
    w = Window.partitionBy("spec_id").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (
        pages.filter(F.col("spec_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def crawl_report(specs: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per spec: status, sorted distinct links found for its file type, or an error."""
    positioned = row_positions(specs, ["spec_id"], "_position")
    report_specs = positioned.select(
        "spec_id",
        F.coalesce(F.col("name"), F.concat(F.lit("page_"), F.col("_position").cast("string"))).alias("name"),
        "url",
        F.coalesce(F.col("file_type"), F.lit(".zip")).alias("file_type"),
    )
    page = latest_pages(pages).select("spec_id", "page_id", F.col("url").alias("page_url"), "html")
    with_type = page.join(report_specs.select("spec_id", "file_type"), "spec_id").select(
        "page_id", F.col("page_url").alias("url"), "html",
        F.when(F.col("file_type").startswith("."), F.col("file_type"))
        .otherwise(F.concat(F.lit("."), F.col("file_type"))).alias("file_type"),
    )
    links = harvest_links_typed(with_type).groupBy("page_id").agg(
        F.sort_array(F.collect_set("file_url")).alias("file_urls")
    )
    found = page.select("spec_id", "page_id").join(links, "page_id", "left")
    joined = report_specs.join(found, "spec_id", "left")
    has_page = F.col("page_id").isNotNull()
    urls = F.coalesce(F.col("file_urls"), F.array().cast("array<string>"))
    return joined.select(
        "spec_id", "name", "url", "file_type",
        F.when(has_page, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        urls.alias("file_urls"),
        F.size(urls).cast("int").alias("file_count"),
        F.when(has_page, F.lit(None).cast("string")).otherwise(F.lit("no fetched page for this spec")).alias("error"),
    )


def plan_downloads(report: DataFrame, landed: DataFrame, name_filter: str | None = None) -> DataFrame:
    """Each archive URL once, with its file name, first listing spec and whether it still needs fetching."""
    urls = report.filter(F.col("status") == "success").select(
        F.col("spec_id"), F.explode("file_urls").alias("url")
    ).withColumn("filename", F.substring_index("url", "/", -1))
    if name_filter:
        urls = urls.filter(F.lower("filename").contains(name_filter.lower()))
    plan = urls.groupBy("url", "filename").agg(F.min("spec_id").alias("source_page"))
    have = landed.select(F.col("archive").alias("filename")).distinct().withColumn("_landed", F.lit(True))
    return plan.join(have, "filename", "left").select(
        "url", "filename", "source_page", F.col("_landed").isNull().alias("needed")
    )


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("page_id", pa.int64()), ("selector_idx", pa.int32()), ("ordinal", pa.int32()),
        ("tag", pa.string()), ("text", pa.string()),
    ])
    for batch in batches:
        out = {f.name: [] for f in schema}
        rows = zip(*(batch.column(n).to_pylist() for n in ("page_id", "html", "click_strategies")))
        for page_id, html, strategies in rows:
            elements, _ = parse_elements(html)
            visible = [e for e in elements if e.visible]
            for idx, strat in enumerate(strategies or []):
                kind = (strat.get("type") or "").lower()
                value = strat.get("value") or ""
                if kind == "text":
                    needle = value.lower()
                    hits = [e for e in visible if e.own_text and needle in e.own_text[0].lower()]
                elif kind == "class":
                    hits = [e for e in elements if value in e.classes]
                elif kind == "id":
                    hits = [e for e in elements if e.attrs.get("id") == value][:1]
                elif kind == "css":
                    hits = [e for e in elements if css_matches(elements, e, value)]
                else:
                    hits = []
                if not strat.get("click_all"):
                    hits = hits[:1]
                for ordinal, e in enumerate(hits):
                    out["page_id"].append(page_id)
                    out["selector_idx"].append(idx)
                    out["ordinal"].append(ordinal)
                    out["tag"].append(e.tag)
                    out["text"].append(element_text(e))
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def match_elements(specs: DataFrame, pages: DataFrame) -> DataFrame:
    """Elements matched by each page's spec click strategies, in document order."""
    joined = pages.select("page_id", "spec_id", "html").join(
        specs.select("spec_id", "click_strategies"), "spec_id"
    )
    return joined.select("page_id", "html", "click_strategies").mapInArrow(_match_batches, MATCH_SCHEMA)


__all__ = [
    "crawl_report", "extract_links", "harvest_links", "harvest_links_typed", "latest_pages",
    "match_elements", "normalize_file_type", "page_anchors", "plan_downloads",
]
