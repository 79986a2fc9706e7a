import json

from comparing import assert_same_rows, duck_raw

from batchmind.plans import feedback_text as ft
from batchmind.plans import load_sql


def test_feedback_analysis_matches_sql_with_one_call_per_row(spark, sf001, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    fb = ft.read_table(spark, sf001, "feedback")
    out = ft.analyse_feedback(spark, fb, str(tmp_path / "enriched"), calls=calls)
    assert_same_rows(out, load_sql("enriched_feedback"), sf001)
    current_with_text = ft.newest_revisions(fb).filter("feedback_text IS NOT NULL").count()
    assert calls.value == current_with_text


def test_sql_form_matches_and_calls_once_per_row(spark, sf001, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    fb = ft.read_table(spark, sf001, "feedback")
    out = ft.analyse_feedback_sql(spark, fb, str(tmp_path / "enriched_sql"), calls=calls)
    assert_same_rows(out, load_sql("enriched_feedback"), sf001)
    assert calls.value == ft.newest_revisions(fb).filter("feedback_text IS NOT NULL").count()


def test_sql_reply_fields_need_exactly_one_object(spark):
    spark.sql(ft.REPLY_OBJECT_FUNCTION)
    rows = spark.sql("""SELECT r, try_variant_get(reply_object(r), '$[0].sentiment', 'string') AS s FROM VALUES
        ('{"sentiment": "neutral"}'), ('  {"sentiment": "x"} bye'), ('\u3000{"sentiment": "ポジティブ"}\n'),
        ('```json\n{"sentiment": "x"}\n```'), ('[1]'), (NULL) AS t(r)""").collect()
    assert [r.s for r in rows] == ["neutral", None, "ポジティブ", None, None, None]


def test_prompt_build_matches_sql(spark, sf001):
    assert_same_rows(ft.prompt_build_job(spark, sf001), load_sql("feedback_prompts"), sf001)


def _parsed(rows):
    out = []
    for fid, rev, reply in rows:
        try:
            reply = json.loads(reply)
        except (TypeError, ValueError):
            pass
        out.append((fid, rev, json.dumps(reply, sort_keys=True, ensure_ascii=False)))
    return sorted(out)


def test_llm_query_matches_sql(spark, sf001):
    got = _parsed(tuple(r) for r in ft.llm_query_job(spark, sf001).collect())
    assert got == _parsed(duck_raw(load_sql("feedback_model_replies"), sf001))


def test_llm_query_from_sql_matches(spark, sf0001):
    got = _parsed(tuple(r) for r in ft.llm_query_sql_job(spark, sf0001).collect())
    assert got == _parsed(duck_raw(load_sql("feedback_model_replies"), sf0001))


def test_reply_fields_match_sql(spark, sf001):
    assert_same_rows(ft.json_field_extract_job(spark, sf001), load_sql("reply_fields"), sf001)


def test_sentiment_labels_match_sql(spark, sf001):
    assert_same_rows(ft.sentiment_label_normalize_job(spark, sf001), load_sql("sentiment_labels"), sf001)


def test_inline_view_is_replaced_and_keeps_rows(spark, sf0001):
    out = ft.inline_table_view_job(spark, sf0001, view="fb_view_test")
    assert_same_rows(out, ft.PUBLISHED_VIEW_SQL, sf0001)


def test_reply_parsing_edge_cases(spark):
    from pyspark.sql import functions as F
    from batchmind.functions.replies import json_field, normalize_sentiment

    # Model replies made up for the test, malformed ones on purpose.
    replies = [
        ('{"sentiment": "ポジティブ"}', "ポジティブ"),
        ('  {"sentiment": " NEGATIVE "}\n', " NEGATIVE "),
        ('```json\n{"sentiment": "a"}\n```', None),
        ('{"sentiment": "a"', None),
        ('{"Sentiment": "a"}', None),
        ('{"sentiment": null}', None),
        ('{"sentiment": 3}', "3"),
        ('{"sentiment": true}', "true"),
        ('{"sentiment": 1.0}', "1.0"),
        ('{"n": [1, "\\"2"], "sentiment": -0.50}', "-0.50"),
        ('{"sentiment": 1e5, "n": 2}', "1e5"),
        ('{"sentiment": "0.50"}', "0.50"),
        ('{"sentiment": "a", "sentiment": "b"}', "b"),
        ('{"sentiment": 01}', None),
        ("{'sentiment': 'a'}", None),
        ('{"sentiment": "x"}] bye', None),
        ('{"sentiment": "x"} bye', None),
        ('{"sentiment": "x"}, {"sentiment": "y"}', None),
        ('{"sentiment": "\\u307c"}', "ぼ"),
        ("42", None),
        ("null", None),
        ("plain prose", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r,) for r, _ in replies], "reply string")
    got = [r[0] for r in df.select(json_field(F.col("reply"), "sentiment")).collect()]
    assert got == [want for _, want in replies]
    labels = spark.createDataFrame([(" Positive ",), ("ネガティブ",), ("ニュートラル",), ("meh",), (None,)], "s string")
    got = [r[0] for r in labels.select(normalize_sentiment(F.col("s"))).collect()]
    assert got == ["positive", "negative", "neutral", "other", None]
