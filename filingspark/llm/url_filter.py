"""URL filter: curated rules, and a character language model for the URLs no rule covers.

The URLs that rules accept and reject train two smoothed Markov models of variable
order. A further URL is judged by the difference of its log-likelihoods per
character: each character is predicted from the longest context, of up to five
characters, that was seen with it. The threshold is calibrated on the URLs with
a rule. Counts cover all of them and the model grows with them, so it is a table
that URLs are joined to. Each distinct run of characters is looked up once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters before the one that is predicted.
CONTEXT = 5
# Printable ASCII characters, upper-case letters folded; any other one becomes *, and ^ stands before a URL.
SYMBOLS = 68
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct(size, rule, verdict)``, or null.

    ``rules`` lists ``(verdict, "host/path")``; a rule fits its host and all
    subdomains if the path starts with the rule's.
    """
    if not rules:
        return F.lit(None).cast("struct<size: int, rule: string, verdict: string>")
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        fit = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                         F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _characters(urls: DataFrame) -> DataFrame:
    """One row per character of each URL, as ``gram`` with the ``CONTEXT`` characters before it."""
    folded = F.regexp_replace(F.regexp_replace(F.translate("url", UPPER, LOWER), "^[a-z]*://", ""), r"[^\x20-\x5D\x5F-\x7E]", "*")
    # Bytes, since a place in a string is found by counting from its start.
    rows = urls.withColumn("folded", F.concat(F.lit("^" * CONTEXT), folded).cast("binary")).filter(F.length("folded") > CONTEXT)
    grams = F.transform(F.sequence(F.lit(1), F.length("folded") - CONTEXT),
                        lambda i: F.substring(F.col("folded"), i, F.lit(CONTEXT + 1)).cast("string"))
    return rows.select(*[c for c in urls.columns if c != "url"], F.explode(grams).alias("gram"))


def _probabilities(counts: DataFrame, context: int, lower: DataFrame | None) -> DataFrame:
    """Witten-Bell probabilities of the last character of ``gram`` after ``context`` characters, per class."""
    own = counts.groupBy(F.substring("gram", CONTEXT + 1 - context, context + 1).alias("gram")).agg(
        F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
    if lower is None:
        totals = own.agg(F.sum(ALLOW).alias("all_a"), F.sum(BLOCK).alias("all_b"))
        return own.join(F.broadcast(totals)).select(
            "gram", ((F.col(ALLOW) + 1) / (F.col("all_a") + SYMBOLS)).alias("p_allow"),
            ((F.col(BLOCK) + 1) / (F.col("all_b") + SYMBOLS)).alias("p_block"))
    # A context has at most one row per symbol.
    before = Window.partitionBy(F.substring("gram", 1, context))
    own = own.withColumn("shorter", F.substring("gram", 2, context)).join(
        lower.select(F.col("gram").alias("shorter"), F.col("p_allow").alias("q_allow"),
                     F.col("p_block").alias("q_block")), "shorter")

    def smoothed(side: str) -> Column:
        kinds = F.greatest(F.sum((F.col(side) > 0).cast("long")).over(before), F.lit(1))
        return (F.col(side) + kinds * F.col(f"q_{side}")) / (F.sum(side).over(before) + kinds)

    return own.select("gram", smoothed(ALLOW).alias("p_allow"), smoothed(BLOCK).alias("p_block"))


def character_model(labelled: DataFrame) -> DataFrame:
    """``(gram, ratio)`` from ``labelled(url, verdict, n)``: log-likelihood ratio of each seen run's last character.

    Runs have one character more than their context, which has none to ``CONTEXT`` characters.
    """
    counts = _characters(labelled).groupBy("gram").agg(
        *[F.sum(F.when(F.col("verdict") == side, F.col("n")).otherwise(0)).alias(side) for side in (ALLOW, BLOCK)])
    counts = stored(counts, "url-characters")
    level = stored(_probabilities(counts, 0, None), "url-model")
    model = level
    for context in range(1, CONTEXT + 1):
        level = stored(_probabilities(counts, context, level), "url-model")
        model = model.unionByName(level)
    return model.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def url_scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``(url_id, score)``: mean log-likelihood ratio per character of ``urls(url_id, url)``."""
    characters = _characters(urls)
    ends = F.transform(F.sequence(F.lit(1), F.lit(CONTEXT + 1)), lambda size: F.struct(
        size.alias("size"), F.substring(F.col("run"), -size, size).alias("gram")))
    seen = (characters.select(F.col("gram").alias("run")).distinct().select("run", F.explode(ends).alias("end"))
            .select("run", "end.*").join(model, "gram").groupBy("run").agg(F.max_by("ratio", "size").alias("ratio")))
    return characters.withColumnRenamed("gram", "run").join(seen, "run", "left").groupBy("url_id").agg(
        F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id",
                 url_column: str = "url") -> DataFrame:
    """``(id_column, host, path, rule, score, verdict)`` for each row of ``pages``.

    ``verdict`` is the longest fitting rule's, else the model's; ``score`` is the
    calibrated log-likelihood difference per character, positive for URLs that
    look like accepted ones. URLs without characters to judge, and all further
    URLs if the rules do not both accept and reject some, are allowed with score 0.
    """
    source = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"))
    urls = source.groupBy("url").agg(F.count(F.lit(1)).alias("n")).withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    urls = stored(urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
                  .withColumn("url_id", F.monotonically_increasing_id()), "urls")
    verdict = F.col("match.verdict").alias("verdict")
    model = character_model(urls.filter("match IS NOT NULL").select("url", "n", verdict))
    scored = stored(url_scores(urls.select("url_id", "url"), model).join(urls.select("url_id", "url", "n", verdict), "url_id"), "url-scores")
    mean = F.sum(F.col("score") * F.col("n")) / F.sum("n")
    sides = {r["verdict"]: (r["mean"], r["sd"]) for r in scored.filter("verdict IS NOT NULL").groupBy("verdict").agg(
        mean.alias("mean"), F.greatest(F.stddev_pop("score"), F.lit(1e-3)).alias("sd")).collect()}
    if {ALLOW, BLOCK} <= set(sides):
        # As many deviations from the accepted URLs' mean as from the rejected ones'.
        (high, sd_high), (low, sd_low) = sides[ALLOW], sides[BLOCK]
        score = F.col("score") - (high * sd_low + low * sd_high) / (sd_low + sd_high)
    else:
        score = F.lit(0.0)
    judged = urls.join(scored.select("url", score.alias("score")), "url", "left").select(
        "url", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("match.verdict", F.when(F.col("score") < 0, BLOCK).otherwise(ALLOW)).alias("verdict"))
    return source.join(judged, "url").select(
        F.col("id").alias(id_column), "host", "path", "rule", "score", "verdict")
