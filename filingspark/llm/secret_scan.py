"""Secrets in texts: patterns found through a trigram index.

Every pattern that must contain certain trigrams gets a Boolean query over them,
derived from the pattern's syntax tree. The inverted index lists, for each trigram
of any query, the documents that hold it; intersecting those postings leaves the
candidates of each pattern, and only these are searched by the pattern itself.
Patterns without a mandatory trigram search every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.llm.tables import stored


class Pattern(NamedTuple):
    """A secret's form. Matches count if ``group`` (0: all of it) has ``min_length`` characters or more."""

    kind: str
    regex: str
    min_length: int = 1
    group: int = 0


BASE_PATTERNS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Pattern("access", r"AKIA[A-Z0-9]+", 20),
    Pattern("hex", r"[0-9a-f]+", 24),
)
# What may stand between the lines of a key: white space, also escaped, and marks of quoting, comments and changes.
_BREAK = r"""(?:[\s"'>#*|,;+/-]|\\[nrt])"""
# A whole key, or its header with the key lines that follow if the END line is missing. Possessive
# repeats keep long keys off the stack.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+[A-Z][A-Za-z-]*+: [^\n\\]*+)*+"
    rf"(?:(?:{_BREAK}++[A-Za-z0-9+/=]{{16,}}+)++(?:\x20++[A-Za-z0-9+/]++=*+(?![^\s\"'\\]))?+)?+"
    rf"(?:(?:[\r\n]|\\[nr])++{_BREAK}*+[A-Za-z0-9+/]++=*+(?=[\x20\t\"',;+]*+(?:[\r\n\\]|\Z)))?+)")
MORE_PATTERNS = (
    Pattern("private_key", _PRIVATE_KEY),
    Pattern("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Pattern("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Pattern("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Pattern("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Pattern("payment_key", r"sk_live_[A-Za-z0-9]{16,}"),
)
# Alternatives of a literal run that are spelled out; a run with more constrains nothing.
MAX_ALTERNATIVES = 64
PART_CHARS = 4096


def trigram_query(regex: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case, one of which every match contains in full.

    An empty list means that the pattern has no mandatory trigram.
    """
    best: list[frozenset[str]] = []

    def strings(node) -> set[str] | None:
        """All strings the node matches, if few."""
        kind, value = node
        if kind is syntax.LITERAL:
            return {chr(value).lower()}
        if kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is syntax.SUBPATTERN:
            return joined(value[3])
        if kind is syntax.BRANCH:
            parts = [joined(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is syntax.MAX_REPEAT and value[1] <= 2:
            own = joined(value[2])
            return own and {"".join(p) for n in range(value[0], value[1] + 1) for p in product(own, repeat=n)}
        return None

    def joined(nodes) -> set[str] | None:
        out = {""}
        for node in nodes:
            own = strings(node)
            if own is None or len(out) * len(own) > MAX_ALTERNATIVES:
                return None
            out = {a + b for a, b in product(out, own)}
        return out

    def offer(run: set[str]) -> None:
        nonlocal best
        query = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        query = sorted((q for q in query if not any(other < q for other in query)), key=sorted)
        if all(query) and (not best or min(map(len, query)) > min(map(len, best))):
            best = query

    run = {""}
    for node in syntax.parse(regex):
        own = strings(node)
        if own is not None and len(run) * len(own) <= MAX_ALTERNATIVES:
            run = {a + b for a, b in product(run, own)}
        else:
            offer(run)
            run = own or {""}
    offer(run)
    return best


def candidates(docs: DataFrame, patterns: Sequence[Pattern]) -> DataFrame | None:
    """``(id, kinds)``: the patterns whose trigram query each document of ``docs(id, text)`` meets."""
    terms = [(p.kind, i, gram, len(grams)) for p in patterns
             for i, grams in enumerate(trigram_query(p.regex)) for gram in sorted(grams)]
    if not terms:
        return None
    lower = docs.select("id", F.lower("text").alias("text"))
    grams = F.array(*[F.lit(g) for g in sorted({t[2] for t in terms})])
    postings = lower.select("id", F.explode(F.filter(grams, lambda g: F.contains(F.col("text"), g))).alias("gram"))
    # As long as the patterns' texts, so always small.
    queries = docs.sparkSession.createDataFrame(terms, "kind string, alternative int, gram string, size int")
    return (postings.distinct().join(F.broadcast(queries), "gram")
            .groupBy("id", "kind", "alternative", "size").agg(F.count(F.lit(1)).alias("found"))
            .filter("found = size").groupBy("id").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, pattern: Pattern) -> Column:
    """Array of ``(start, end)`` of the pattern's valid matches, in characters, end exclusive.

    Matches are found from the left without overlap; one that is too short is
    dropped and not tried again from a later start.
    """
    regex = F.lit(pattern.regex)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    tested = F.regexp_extract_all(text, regex, F.lit(pattern.group)) if pattern.group else whole
    gaps = F.split(text, pattern.regex, -1)
    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), end.alias("end"))
        valid = F.length(part["tested"]) >= pattern.min_length
        return F.struct(end.alias("at"), F.when(valid, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    parts = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), tested.alias("tested"))
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))
    return F.aggregate(parts, start, add, lambda done: done["spans"])


def _named(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _searched(source: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """``source(id, text, ...)`` with its ``spans``."""
    found = candidates(source, patterns)
    if found is None:
        source = source.withColumn("kinds", F.array().cast("array<string>"))
    else:
        # Written first, so that its size is known when the join is planned.
        source = source.join(stored(found, "secret-candidates"), "id", "left")
    spans = []
    for rank, pattern in enumerate(patterns):
        wanted = F.length("text") >= pattern.min_length
        if trigram_query(pattern.regex):
            wanted &= F.col("id").isNull() | F.array_contains("kinds", pattern.kind)
        # For a pattern that ends in a repeated class, a test for the shortest valid match is cheaper.
        if pattern.regex.endswith("]+") and not pattern.group:
            wanted &= F.col("text").rlike(f"{pattern.regex[:-1]}{{{_repeats(pattern)},}}")
        spans.append(F.when(wanted, _named(matches(F.col("text"), pattern), rank, pattern.kind)))
    nothing = F.array().cast("array<struct<start: bigint, rank: int, kind: string, end: bigint>>")
    return source.withColumn("spans", F.array_sort(F.concat(*[F.coalesce(s, nothing) for s in spans])))


def secret_spans(docs: DataFrame, patterns: Sequence[Pattern] = BASE_PATTERNS + MORE_PATTERNS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, spans)`` for each row of ``docs``; a null or empty text has no spans.

    ``spans`` is an array of ``(start, rank, kind, end)`` sorted by start and by
    the pattern's place in ``patterns``. Rows that repeat an id are searched each;
    rows without an id are searched by every pattern.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return _searched(source, patterns).select(F.col("id").alias(id_column), "spans")


def _between(parts: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to before ``end`` of a text given in parts of ``PART_CHARS`` characters."""
    first, last = (F.floor(c / PART_CHARS).cast("int") for c in (start, end))
    begin, stop = (F.pmod(c, F.lit(PART_CHARS)).cast("int") for c in (start, end))

    def part(number: Column) -> Column:
        return F.coalesce(F.get(parts, number), F.lit(""))

    across = F.concat(F.substring(part(first), begin + 1, F.lit(PART_CHARS)),
                      F.array_join(F.slice(parts, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                      F.substring(part(last), F.lit(1), stop))
    return F.when(first == last, F.substring(part(first), begin + 1, stop - begin)).otherwise(across)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", patterns: Sequence[Pattern] = BASE_PATTERNS + MORE_PATTERNS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and columns stay."""
    source = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                         F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    # Overlapping spans become one; what lies between them is kept.
    def keep(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= done["at"], F.array(F.struct(done["at"].alias("start"), span["start"].alias("end"))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["kept"], F.coalesce(gap, none)).alias("kept"))

    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("kept"))
    kept = F.aggregate("spans", start, keep, lambda done: F.concat(done["kept"], F.array(
        F.struct(done["at"].alias("start"), F.length("text").cast("long").alias("end")))))
    masked = F.array_join(F.transform(kept, lambda k: _between(F.col("parts"), k["start"], k["end"])), mask)
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col(f"row.`{text_column}`"))
    # Cut once, so that taking a piece from far within a text does not start at its beginning.
    searched = _searched(source, patterns).withColumn("parts", F.when(
        F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0))))
    rows = searched.select(F.col("row").withField(f"`{text_column}`", text).alias("row"))
    return rows.select("row.*")


def _repeats(pattern: Pattern) -> int:
    """How often the final class must repeat for the shortest valid match."""
    return max(1, pattern.min_length - len(syntax.parse(pattern.regex)) + 1)
