"""Batch text enrichment: prompts, chats, model calls and typed replies.

Everything except the model call itself is a Spark expression: templating is
literal string replacement, chats are ordered with ``array_sort`` over each
conversation's turns, and replies are parsed with ``from_json`` into VARIANT
fields whose JSON type is checked before use, so a number where text is
expected becomes the default instead of being silently converted.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.functions.parsing import STRIP_CHARS
from filingspark.session import checkpointed

# ---------------------------------------------------------------- replies

def _trim(c: Column) -> Column:
    return F.trim(c, F.lit(STRIP_CHARS))


def clean_json_text(c: Column) -> Column:
    """Strip a leading code fence (keeping the first fenced block), then any prose before the first '{'."""
    fenced_json = _trim(F.substring_index(F.substr(c, F.lit(8)), "```", 1))
    fenced = _trim(F.substring_index(F.substr(c, F.lit(4)), "```", 1))
    unfenced = F.when(c.startswith("```json"), fenced_json).when(c.startswith("```"), fenced).otherwise(c)
    brace = F.instr(unfenced, "{")
    return F.when(~unfenced.startswith("{") & (brace > 0), F.substr(unfenced, brace)).otherwise(unfenced)


def clean_json_responses(replies: DataFrame, col: str = "content") -> DataFrame:
    cleaned = clean_json_text(F.col(col))
    return replies.select("reply_id", "task", cleaned.alias("cleaned")).withColumn(
        "has_brace", F.col("cleaned").startswith("{")
    )


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def v_string(obj: Column, path: str) -> Column:
    """Text at ``path`` when it is a JSON string, else ''."""
    v = F.variant_get(obj, path, "variant")
    return F.when(_vtype(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(F.lit(""))


def v_string_list(obj: Column, path: str) -> Column:
    """Strings of the JSON array at ``path`` (other elements dropped); [] when absent or not an array."""
    arr = F.try_variant_get(obj, path, "array<variant>")
    kept = F.filter(arr, lambda e: _vtype(e) == "STRING")
    return F.coalesce(F.transform(kept, lambda e: F.variant_get(e, "$", "string")), F.array().cast("array<string>"))


def v_int(obj: Column, path: str) -> Column:
    """A JSON integer, or a string of digits, as int; else 0."""
    v = F.variant_get(obj, path, "variant")
    t = _vtype(v)
    as_int = F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "int"))
    text = F.when(t == "STRING", F.variant_get(v, "$", "string"))
    from_text = F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))
    return F.coalesce(as_int, from_text, F.lit(0))


def v_double(obj: Column, path: str) -> Column:
    """A JSON number as double; else 0.0."""
    v = F.variant_get(obj, path, "variant")
    t = _vtype(v)
    number = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.coalesce(F.when(number, F.try_variant_get(v, "$", "double")), F.lit(0.0))


def _parsed(cleaned: Column, fields: list[str]) -> Column:
    schema = ", ".join(f"`{f}` variant" for f in fields) + ", `_corrupt` string"
    return F.from_json(cleaned, schema, {
        "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _valid(cleaned: Column, parsed: Column) -> Column:
    return F.coalesce(cleaned.startswith("{") & parsed.isNotNull() & parsed["_corrupt"].isNull(), F.lit(False))


WEBPAGE_FIELDS = ["title", "summary", "main_topics", "key_facts", "entities", "links", "full_clean_text"]
CALL_FIELDS = ["prospect_summary", "interest", "call_outcome", "sentiment_emotion", "notes_for_crm"]


def parse_webpage_analysis(replies: DataFrame) -> DataFrame:
    """Typed fields of web-page analysis replies with defaults and a validity flag."""
    rows = replies.filter(F.col("task") == "analyze_webdata").select(
        "reply_id", "page_id", clean_json_text(F.col("content")).alias("_cleaned")
    )
    parsed = _parsed(F.col("_cleaned"), WEBPAGE_FIELDS)
    rows = rows.withColumn("_p", parsed).withColumn("valid", _valid(F.col("_cleaned"), F.col("_p")))
    p = F.col("_p")

    def s(field: str) -> Column:
        return F.when(F.col("valid"), F.when(_vtype(p[field]) == "STRING", F.variant_get(p[field], "$", "string"))).otherwise(None)

    def lst(v: Column, path: str) -> Column:
        return F.when(F.col("valid"), v_string_list(v, path))

    empty = F.array().cast("array<string>")
    out = rows.select(
        "reply_id", "page_id", "valid",
        F.coalesce(s("title"), F.lit("")).alias("title"),
        F.coalesce(s("summary"), F.lit("")).alias("summary"),
        F.coalesce(lst(p["main_topics"], "$"), empty).alias("main_topics"),
        F.coalesce(lst(p["key_facts"], "$"), empty).alias("key_facts"),
        F.coalesce(lst(p["entities"], "$.people"), empty).alias("people"),
        F.coalesce(lst(p["entities"], "$.organizations"), empty).alias("organizations"),
        F.coalesce(lst(p["entities"], "$.locations"), empty).alias("locations"),
        F.coalesce(lst(p["entities"], "$.dates"), empty).alias("dates"),
        F.coalesce(lst(p["links"], "$"), empty).alias("links"),
        F.coalesce(s("full_clean_text"), F.lit("")).alias("full_clean_text"),
    )
    return out


SIGNAL_TYPE = "array<struct<type:string,quote:string,speaker:string,time_start:double,time_end:double,explanation:string>>"


def parse_call_analysis(replies: DataFrame) -> DataFrame:
    """Typed fields of call-transcript analysis replies with defaults and a validity flag."""
    rows = replies.filter(F.col("task") == "analyze_recording").select(
        "reply_id", clean_json_text(F.col("content")).alias("_cleaned")
    )
    parsed = _parsed(F.col("_cleaned"), CALL_FIELDS)
    rows = rows.withColumn("_p", parsed).withColumn("valid", _valid(F.col("_cleaned"), F.col("_p")))
    p = F.col("_p")
    ok = F.col("valid")
    empty = F.array().cast("array<string>")
    signals = F.coalesce(F.try_variant_get(p["interest"], "$.signals", "array<variant>"), F.array().cast("array<variant>"))
    typed_signals = F.transform(
        F.filter(signals, lambda e: _vtype(e).startswith("OBJECT")),
        lambda e: F.struct(
            v_string(e, "$.type").alias("type"),
            v_string(e, "$.quote").alias("quote"),
            v_string(e, "$.speaker").alias("speaker"),
            v_double(e, "$.time_start").alias("time_start"),
            v_double(e, "$.time_end").alias("time_end"),
            v_string(e, "$.explanation").alias("explanation"),
        ),
    )
    return rows.select(
        "reply_id", "valid",
        F.when(ok, v_string(p["prospect_summary"], "$.short_summary")).otherwise("").alias("short_summary"),
        F.when(ok, v_string_list(p["prospect_summary"], "$.key_points")).otherwise(empty).alias("key_points"),
        F.when(ok, v_int(p["interest"], "$.score_0_to_10")).otherwise(0).alias("interest_score"),
        F.when(ok, v_string(p["interest"], "$.trend_over_call")).otherwise("").alias("trend_over_call"),
        F.when(ok, typed_signals).otherwise(F.array().cast(SIGNAL_TYPE)).cast(SIGNAL_TYPE).alias("signals"),
        F.when(ok, v_string(p["call_outcome"], "$.outcome_label")).otherwise("").alias("outcome_label"),
        F.when(ok, v_string(p["sentiment_emotion"], "$.overall")).otherwise("").alias("sentiment"),
        F.when(ok, v_string_list(p["notes_for_crm"], "$")).otherwise(empty).alias("notes_for_crm"),
    )


def token_usage_summary(replies: DataFrame) -> DataFrame:
    return replies.groupBy("provider", "model").agg(
        F.count(F.lit(1)).alias("replies"),
        F.sum("prompt_tokens").cast("bigint").alias("prompt_tokens"),
        F.sum("completion_tokens").cast("bigint").alias("completion_tokens"),
        F.sum("total_tokens").cast("bigint").alias("total_tokens"),
        F.count_if(F.col("total_tokens").isNull()).alias("uncounted"),
        F.avg("processing_time").alias("mean_seconds"),
    )


# ---------------------------------------------------------------- prompts and chats

def fill_template(template: Column, output_format: Column, content: Column) -> Column:
    """Replace ``{output_format}`` then ``{content}`` in one pass: inserted text is never re-scanned.

    With null or blank content, each template line holding ``{content}`` is removed
    together with a label line just above it that ends with ':', and trailing
    white space is stripped.
    """
    def fmt(piece: Column) -> Column:
        return F.replace(piece, F.lit("{output_format}"), output_format)

    parts = F.transform(F.split(template, r"\{content\}", -1), fmt)
    filled = F.call_function("array_join", parts, content)
    lines = F.split(template, "\n", -1)

    def keep(line: Column, i: Column) -> Column:
        nxt = F.try_element_at(lines, i + 2)
        is_label = F.rtrim(line).endswith(":") & F.coalesce(nxt.contains("{content}"), F.lit(False))
        return ~line.contains("{content}") & ~is_label

    without = F.rtrim(fmt(F.array_join(F.filter(lines, keep), "\n")), F.lit(STRIP_CHARS))
    blank = content.isNull() | (_trim(content) == "")
    return F.when(blank, without).otherwise(filled)


def render_prompts(pages: DataFrame, template: str, output_format: str,
                   overrides: DataFrame | None = None, content_col: str = "html") -> DataFrame:
    """One prompt per page: the template filled with the (override or default) output format and the page.

    ``overrides`` is an optional ``(page_id, output_format)`` table, joined on page id.
    """
    rows = pages.select("page_id", F.col(content_col).alias("_content"))
    if overrides is not None:
        rows = rows.join(overrides.select("page_id", F.col("output_format").alias("_override")), "page_id", "left")
    else:
        rows = rows.withColumn("_override", F.lit(None).cast("string"))
    fmt = F.coalesce(F.col("_override"), F.lit(output_format))
    return rows.select("page_id", fill_template(F.lit(template), fmt, F.col("_content")).alias("prompt"))


ROLE_LABELS = {"system": "System: ", "user": "User: ", "assistant": "Assistant: "}
MESSAGE_TYPE = "array<struct<role:string,content:string>>"


def assemble_chats(turns: DataFrame) -> DataFrame:
    """Each conversation as an ordered message list and a flat prompt ending in an assistant cue."""
    role = F.coalesce(F.lower(_trim(F.col("role"))), F.lit("user"))
    kept = role.isin(*ROLE_LABELS)
    entry = F.struct(
        F.col("turn").isNull().alias("k0"), F.col("turn").alias("k1"), role.alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("content"),
    )
    grouped = turns.groupBy("conv_id").agg(F.collect_list(F.when(kept, entry)).alias("_entries"))
    ordered = F.array_sort("_entries")
    messages = F.transform(ordered, lambda e: F.struct(e["role"].alias("role"), e["content"].alias("content")))
    labels = F.create_map(*[x for k, v in ROLE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    parts = F.transform(F.col("messages"), lambda m: F.concat(F.element_at(labels, m["role"]), m["content"]))
    body = F.array_join(parts, "\n\n")
    prompt = F.when(F.size("messages") > 0, F.concat(body, F.lit("\n\nAssistant:"))).otherwise(F.lit("Assistant:"))
    return grouped.select("conv_id", messages.cast(MESSAGE_TYPE).alias("messages")).withColumn("prompt", prompt)


# ---------------------------------------------------------------- model calls

RESPONSE_TYPE = (
    "struct<content:string,model:string,provider:string,prompt_tokens:int,completion_tokens:int,"
    "total_tokens:int,processing_time:double,metadata:map<string,string>>"
)


def _inference_partitions(make_client: Callable[[], Any], input_col: str, id_col: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()  # one client per partition: bounds open connections by task count
        for frame in frames:
            responses, errors = [], []
            for value in frame[input_col]:
                start = time.perf_counter()
                try:
                    r = dict(client.complete(value))
                    r.setdefault("processing_time", time.perf_counter() - start)
                    r["metadata"] = {str(k): str(v) for k, v in (r.get("metadata") or {}).items()}
                    responses.append(r)
                    errors.append(None)
                except Exception as exc:  # a failed call is recorded on its row
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({id_col: frame[id_col], "response": responses, "error": errors})

    return run


def run_inference(df: DataFrame, make_client: Callable[[], Any], input_col: str, id_col: str) -> DataFrame:
    """Send each row's ``input_col`` (text, or a message list) to a model client; keep response and error.

    ``make_client()`` is called once per partition and must return an object with
    ``complete(value) -> dict`` holding the response fields. Calls have side
    effects and cost money, so the result is checkpointed: later actions reuse it
    instead of calling the model again, and concurrency is bounded by the
    number of partitions.
    """
    schema = f"{id_col} {dict(df.dtypes)[id_col]}, response {RESPONSE_TYPE}, error string"
    out = df.select(id_col, input_col).mapInPandas(_inference_partitions(make_client, input_col, id_col), schema)
    return checkpointed(out)
