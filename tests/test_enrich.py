"""Prompts, chats, model calls and reply parsing."""

from pyspark.sql import functions as F

from filingspark.operators import enrich as E


def replies(spark, items):
    """Model replies made up for the tests (task, content)."""
    rows = [(i, task, text) for i, (task, text) in enumerate(items)]
    return spark.createDataFrame(rows, "reply_id bigint, task string, content string").withColumn("page_id", F.col("reply_id"))


def test_clean_json(spark):
    cases = {
        '```json\n{"a": 1}\n```\nmore': '{"a": 1}',
        '```\n{"a": 2}': '{"a": 2}',
        'Here it is: {"a": 3} trailing': '{"a": 3} trailing',
        "I could not analyse this content.": "I could not analyse this content.",
        ' ```json {"x": 1}```': '{"x": 1}```',
    }
    df = replies(spark, [("t", k) for k in cases])
    got = [r["cleaned"] for r in E.clean_json_responses(df).orderBy("reply_id").collect()]
    assert got == list(cases.values())


def test_webpage_parse_defaults_and_validity(spark):
    df = replies(spark, [
        ("analyze_webdata", '{"title": "T", "summary": 5, "main_topics": ["a", 1, "b"], "entities": {"people": ["P"]}} ok'),
        ("analyze_webdata", '{"title": "cut'),
        ("analyze_webdata", "no json here"),
        ("analyze_recording", '{"title": "other task"}'),
    ])
    got = {r["reply_id"]: r for r in E.parse_webpage_analysis(df).collect()}
    assert set(got) == {0, 1, 2}
    ok = got[0]
    assert ok["valid"] and ok["title"] == "T" and ok["summary"] == "" and ok["main_topics"] == ["a", "b"]
    assert ok["people"] == ["P"] and ok["organizations"] == [] and ok["links"] == []
    assert not got[1]["valid"] and got[1]["title"] == "" and got[1]["key_facts"] == []
    assert not got[2]["valid"]


def test_call_parse(spark):
    text = ('{"prospect_summary": {"short_summary": "S", "key_points": ["k"]}, "interest": {"score_0_to_10": "7", '
            '"trend_over_call": "stable", "signals": [{"type": "positive", "quote": "q", "time_start": 1, "time_end": "x"}]}, '
            '"call_outcome": {"outcome_label": "meeting_booked"}, "sentiment_emotion": {"overall": "positive"}, "notes_for_crm": ["n", 3]}')
    df = replies(spark, [("analyze_recording", text), ("analyze_recording", "refused")])
    got = {r["reply_id"]: r for r in E.parse_call_analysis(df).collect()}
    r = got[0]
    assert r["valid"] and r["short_summary"] == "S" and r["interest_score"] == 7 and r["outcome_label"] == "meeting_booked"
    assert r["sentiment"] == "positive" and r["notes_for_crm"] == ["n"]
    sig = r["signals"][0]
    assert (sig["type"], sig["speaker"], sig["time_start"], sig["time_end"]) == ("positive", "", 1.0, 0.0)
    assert not got[1]["valid"] and got[1]["interest_score"] == 0 and got[1]["signals"] == []


def test_render_prompts(spark):
    pages = spark.createDataFrame([(1, "<p>{output_format} x</p>"), (2, None), (3, "  ")], "page_id bigint, html string")
    template = "Intro\nFormat:\n{output_format}\n\nPage:\n{content}\n"
    overrides = spark.createDataFrame([(2, "OVR {content}")], "page_id bigint, output_format string")
    got = {r["page_id"]: r["prompt"] for r in E.render_prompts(pages, template, '{"a": {}}', overrides).collect()}
    assert got[1] == 'Intro\nFormat:\n{"a": {}}\n\nPage:\n<p>{output_format} x</p>\n'
    assert got[2] == "Intro\nFormat:\nOVR {content}"
    assert got[3] == 'Intro\nFormat:\n{"a": {}}'


def test_assemble_chats(spark):
    # Made-up conversation turns.
    turns = spark.createDataFrame([
        (1, 2, "Assistant", "hello"), (1, 1, None, "hi"), (1, 0, " system ", "be brief"), (1, None, "user", "late"),
        (1, 3, "tool", "dropped"), (2, 1, "narrator", "x"), (3, 1, "user", None),
    ], "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in E.assemble_chats(turns).collect()}
    assert [(m["role"], m["content"]) for m in got[1]["messages"]] == [
        ("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", "late")]
    assert got[1]["prompt"] == "System: be brief\n\nUser: hi\n\nAssistant: hello\n\nUser: late\n\nAssistant:"
    assert got[2]["messages"] == [] and got[2]["prompt"] == "Assistant:"
    assert got[3]["prompt"] == "User: \n\nAssistant:"


def test_run_inference_keeps_errors(spark):
    class Flaky:
        """A stand-in model client that fails on one prompt."""

        def complete(self, prompt):
            if "boom" in prompt:
                raise RuntimeError("model unavailable")
            return {"content": prompt.upper(), "model": "m", "provider": "p", "prompt_tokens": 1,
                    "completion_tokens": None, "total_tokens": None, "metadata": {"k": 1}}

    df = spark.createDataFrame([(1, "a"), (2, "boom"), (3, "c")], "id bigint, prompt string")
    got = {r["id"]: r for r in E.run_inference(df, Flaky, "prompt", "id").collect()}
    assert got[1]["response"]["content"] == "A" and got[1]["error"] is None
    assert got[1]["response"]["metadata"] == {"k": "1"} and got[1]["response"]["processing_time"] >= 0
    assert got[2]["response"] is None and "model unavailable" in got[2]["error"]


def test_only_strict_json_is_valid(spark):
    # Replies made up for the test.
    replies = spark.createDataFrame(
        [(1, "analyze_webdata", 1, "{'title': 'x'}"), (2, "analyze_webdata", 1, '{"title": NaN}'),
         (3, "analyze_webdata", 1, '{"title": "x"}')], "reply_id long, task string, page_id long, content string")
    assert {r["reply_id"]: r["valid"] for r in E.parse_webpage_analysis(replies).collect()} == {1: False, 2: False, 3: True}


def test_blank_content_strips_after_the_format_is_filled_in(spark):
    pages = spark.createDataFrame([(1, " ")], "page_id long, html string")
    prompt = E.render_prompts(pages, "Answer:\n{output_format}\n\nPage:\n{content}", "json  \n").first()["prompt"]
    assert prompt == "Answer:\njson"
