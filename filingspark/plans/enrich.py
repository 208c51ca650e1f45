"""Jobs for prompts, chats, model calls and reply parsing."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import enrich as E
from filingspark.sources.tables import read_table

# Our own page-analysis prompt. {output_format} and {content} are placeholders.
PAGE_TEMPLATE = """You review web pages that list bulk data files.
Describe the page below and answer with one JSON object only.

Answer format:
{output_format}

Page:
{content}"""

# Plain JSON skeleton of the page-analysis answer (the fields the parser reads).
PAGE_OUTPUT_FORMAT = json.dumps({
    "title": "",
    "summary": "",
    "main_topics": [],
    "key_facts": [],
    "entities": {"people": [], "organizations": [], "locations": [], "dates": []},
    "links": [],
    "full_clean_text": "",
}, indent=2)


def clean_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.clean_json_responses(read_table(spark, data_dir, "model_replies"))


def parse_webpage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.parse_webpage_analysis(read_table(spark, data_dir, "model_replies"))


def parse_call_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.parse_call_analysis(read_table(spark, data_dir, "model_replies"))


def token_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.token_usage_summary(read_table(spark, data_dir, "model_replies"))


def render_prompts(spark: SparkSession, data_dir: str, template: str = PAGE_TEMPLATE,
                   output_format: str = PAGE_OUTPUT_FORMAT, overrides: DataFrame | None = None) -> DataFrame:
    return E.render_prompts(read_table(spark, data_dir, "crawl_pages"), template, output_format, overrides)


def assemble_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.assemble_chats(read_table(spark, data_dir, "conversations"))


def run_inference(spark: SparkSession, data_dir: str, make_client: Callable[[], Any]) -> DataFrame:
    """Page prompts and chat prompts sent through ``make_client``; responses and errors kept."""
    pages = E.render_prompts(read_table(spark, data_dir, "crawl_pages"), PAGE_TEMPLATE, PAGE_OUTPUT_FORMAT)
    chats = E.assemble_chats(read_table(spark, data_dir, "conversations"))
    work = pages.select(F.concat(F.lit("page:"), F.col("page_id").cast("string")).alias("request_id"), "prompt").unionByName(
        chats.select(F.concat(F.lit("chat:"), F.col("conv_id").cast("string")).alias("request_id"), "prompt")
    )
    return E.run_inference(work, make_client, "prompt", "request_id")
