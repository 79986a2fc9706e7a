"""Feedback ingestion, current state and reports joined with the model call log."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.functions.replies import (
    KNOWN_LABELS,
    SENTIMENT_SPELLINGS,
    json_field,
    json_fields,
    normalize_sentiment,
)
from batchmind.functions.text import has_edge_space, has_non_ascii, is_blank, strip_space, utc_date, utc_month
from batchmind.operators.dedupe import newest_revisions, pick_per_key
from batchmind.operators.detections import epoch_micros
from batchmind.operators.joins import broadcast_if_small
from batchmind.operators.persist import KEPT, write_table, write_with_quarantine
from batchmind.plans import load_sql
from batchmind import storage
from batchmind.session import run_dir
from batchmind.sources.tables import FEEDBACK, read_table

DAY_MICROS = 24 * 3600 * 1_000_000


# ---- ingestion -------------------------------------------------------------------

def tag_usable(feedback: DataFrame) -> DataFrame:
    """Distinct rows with ``reason`` (NULL when usable) and ``is_late``."""
    reason = (F.when(F.col("feedback_text").isNull() | is_blank(F.col("feedback_text")), F.lit("empty_text"))
              .when(F.col("received_at").isNull(), F.lit("no_received_at")))
    late = F.coalesce(epoch_micros(F.col("received_at")) - epoch_micros(F.col("submitted_at")) > DAY_MICROS, F.lit(False))
    return feedback.distinct().select(*FEEDBACK.names, late.alias("is_late"), reason.alias("reason"))


def ingest_feedback(spark: SparkSession, feedback: DataFrame, target: str) -> DataFrame:
    """Write usable and quarantined rows in one pass and return the clean rows.

    The table at ``target`` has a ``part=kept`` partition (the clean feedback)
    and a ``part=quarantine`` partition (unusable rows with their reason).
    """
    tagged = tag_usable(feedback)
    table = write_with_quarantine(tagged, target, F.col("reason").isNull())
    return table.filter(F.col("part") == KEPT).select(*FEEDBACK.names, "is_late")


def feedback_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean feedback without repeat deliveries, with a quarantine of unusable rows written beside it."""
    base = run_dir(spark, "feedback_ingest")
    return ingest_feedback(spark, read_table(spark, tables_dir, "feedback"), os.path.join(base, "feedback"))


# ---- current state: merge of deliveries into the newest revision ------------------

def upsert_latest(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of deliveries into the current-state table at ``target``.

    The surviving row per feedback_id has the greatest revision, then the
    greatest received_at (remaining ties are exact copies, settled by the whole
    row so the result never depends on arrival order). Each merge writes a new
    numbered version folder; readers take the highest committed one, so they
    and restarts always see a complete version, and re-applying a batch
    changes nothing.
    """
    cur = storage.current_version(spark, target)
    rows = batch.select(*FEEDBACK.names)
    if cur is not None:
        rows = rows.unionByName(spark.read.parquet(cur))
    rest = [c for c in FEEDBACK.names if c not in ("feedback_id", "revision", "received_at")]
    merged = pick_per_key(rows, ["feedback_id"],
                          [F.col("revision"), F.col("received_at"), F.struct(*rest)])
    version = storage.next_version(spark, target)
    write_table(merged.select(*FEEDBACK.names), version)
    return spark.read.parquet(version)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a table kept by ``upsert_latest``."""
    return spark.read.parquet(storage.current_version(spark, target))


def feedback_latest_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deliveries merged into a fresh current-state table, newest revision per item."""
    target = os.path.join(run_dir(spark, "feedback_current"), "table")
    return upsert_latest(spark, read_table(spark, tables_dir, "feedback"), target)


# ---- profiles --------------------------------------------------------------------

def feedback_text_stats(feedback: DataFrame) -> DataFrame:
    """Empties, lengths, non-ASCII and edge white space of feedback text per language."""
    t = F.col("feedback_text")
    n = F.length(t)
    return feedback.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t.isNull()).alias("n_null_text"),
        F.count_if(is_blank(t)).alias("n_blank"),
        F.min(n).cast("int").alias("min_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.avg(n).alias("avg_chars"),
        F.count_if(has_non_ascii(t)).alias("n_non_ascii"),
        F.count_if(has_edge_space(t)).alias("n_edge_space"),
    )


def feedback_text_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A text profile of all feedback rows per language."""
    return feedback_text_stats(read_table(spark, tables_dir, "feedback"))


def distinct_customers_approx(feedback: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per shop and month, capped by rows."""
    g = feedback.groupBy("shop_code", utc_month(F.col("submitted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("est"))
    return g.select("shop_code", "month", "n_rows", F.least("est", "n_rows").alias("n_customers"))


def distinct_customers_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per shop and month, with exact row counts."""
    return distinct_customers_approx(read_table(spark, tables_dir, "feedback"))


# ---- the call log ----------------------------------------------------------------

def final_replies(calls: DataFrame) -> DataFrame:
    """Per feedback_id: its last attempt (attempt, then requested_at, then call_id)."""
    order = [F.col("attempt"), F.col("requested_at"), F.col("call_id")]
    best = F.max_by(F.struct("call_id", "endpoint_name", "status", "reply", "requested_at"), F.struct(*order))
    g = calls.groupBy("feedback_id").agg(best.alias("b"), F.count("call_id").alias("attempts"))
    return g.select("feedback_id", "b.call_id", "b.endpoint_name", "attempts", "b.status", "b.reply",
                    "b.requested_at")


def llm_calls_final_reply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last model call attempt of every feedback item in the call log."""
    return final_replies(read_table(spark, tables_dir, "llm_calls"))


def labelled_current_feedback(feedback: DataFrame, calls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest revision per feedback item with the label of its final reply.

    Items without a call are 'unscored'; a reply without a usable label is
    'unparsed'. ``columns`` limits the feedback columns carried along.
    """
    cur = newest_revisions(feedback, columns)
    fin = final_replies(calls).select("feedback_id", normalize_sentiment(json_field(F.col("reply"), "sentiment")).alias("l"),
                                      F.lit(True).alias("called"))
    j = cur.join(fin, "feedback_id", "left")
    label = F.when(F.col("called").isNull(), F.lit("unscored")).otherwise(F.coalesce(F.col("l"), F.lit("unparsed")))
    return j.withColumn("label", label).drop("l", "called")


# DuckDB statements of what the two labelled reports return, over the labelled-feedback SQL beside the jobs.
SENTIMENT_DAILY_SQL = ("SELECT shop_code, submitted_at::DATE AS day, label, count(*) AS n_feedback FROM ("
                       + load_sql("labelled_feedback") + ") GROUP BY ALL")
CUSTOMER_PROFILE_SQL = (
    "SELECT customer_id, count(*) AS n_feedback, count(*) FILTER (WHERE label = 'positive') AS n_positive, "
    "count(*) FILTER (WHERE label = 'negative') AS n_negative, count(*) FILTER (WHERE label = 'neutral') AS n_neutral, "
    "avg(rating) AS avg_rating, max(submitted_at) AS last_submitted_at FROM ("
    + load_sql("labelled_feedback") + ") GROUP BY ALL")


def sentiment_daily_by_shop(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Current feedback per shop, UTC submission day and final-reply label."""
    lab = labelled_current_feedback(feedback, calls, ["shop_code", "submitted_at"])
    return lab.groupBy("shop_code", utc_date(F.col("submitted_at")).alias("day"), "label").agg(
        F.count(F.lit(1)).alias("n_feedback"))


def sentiment_daily_by_shop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current feedback counted per shop, day and normalised sentiment."""
    return sentiment_daily_by_shop(read_table(spark, tables_dir, "feedback"), read_table(spark, tables_dir, "llm_calls"))


def customer_sentiment_profile(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Per customer; the guest id's many rows are combined map-side before the shuffle."""
    lab = labelled_current_feedback(feedback, calls, ["customer_id", "rating", "submitted_at"])
    return lab.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_feedback"),
        F.count_if(F.col("label") == "positive").alias("n_positive"),
        F.count_if(F.col("label") == "negative").alias("n_negative"),
        F.count_if(F.col("label") == "neutral").alias("n_neutral"),
        F.avg("rating").alias("avg_rating"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def customer_sentiment_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current feedback by sentiment, with mean rating and latest submission."""
    return customer_sentiment_profile(read_table(spark, tables_dir, "feedback"), read_table(spark, tables_dir, "llm_calls"))


# ---- model labels against the customers' own ratings ------------------------------


def rating_sentiment(rating: Column) -> Column:
    """The sentiment a star rating implies: 4-5 positive, 3 neutral, 1-2 negative."""
    return (F.when(rating.isin(4, 5), F.lit("positive"))
            .when(rating == 3, F.lit("neutral"))
            .when(rating.isin(1, 2), F.lit("negative")))


def sentiment_rating_agreement(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Per endpoint of the final call: how often the model's label matches the rating.

    Current feedback items with a final call are counted as scored; of those,
    items whose label is one of the three sentiments and whose rating implies
    one are rated, and agree when the two are equal.
    """
    cur = newest_revisions(feedback, ["rating"]).select("feedback_id", "rating")
    fin = final_replies(calls).select(
        "feedback_id", "endpoint_name", normalize_sentiment(json_field(F.col("reply"), "sentiment")).alias("label"))
    j = cur.join(fin, "feedback_id")
    expected = rating_sentiment(F.col("rating"))
    rated = F.col("label").isin(*KNOWN_LABELS) & expected.isNotNull()
    g = j.groupBy("endpoint_name").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("label").isNull()).alias("n_unparsed"),
        F.count_if(rated).alias("n_rated"),
        F.count_if(rated & (F.col("label") == expected)).alias("n_agree"),
    )
    return g.withColumn("agreement", F.when(F.col("n_rated") > 0, F.col("n_agree") / F.col("n_rated")))


def sentiment_rating_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model sentiment against star ratings per endpoint of the final call."""
    return sentiment_rating_agreement(read_table(spark, tables_dir, "feedback"),
                                      read_table(spark, tables_dir, "llm_calls"))


# Label spellings by language: the English ones are the canonical labels, the rest Japanese.
ENGLISH_SPELLINGS = tuple(SENTIMENT_SPELLINGS)
JAPANESE_SPELLINGS = tuple(s for spellings in SENTIMENT_SPELLINGS.values() for s in spellings
                           if s not in ENGLISH_SPELLINGS)


def reply_language_mismatch(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: label spellings by language, against the feedback's language.

    A call is labelled when its reply's sentiment, trimmed and lower-cased, is
    one of the six known spellings. It mismatches when the spelling's language
    differs from the lang of its feedback item's newest revision ('ja' or 'en');
    calls whose item has no lang, or no row, are never mismatches.
    """
    key = F.lower(strip_space(json_field(F.col("reply"), "sentiment")))
    spelled = (F.when(key.isin(*JAPANESE_SPELLINGS), F.lit("ja"))
               .when(key.isin(*ENGLISH_SPELLINGS), F.lit("en")))
    c = calls.select("feedback_id", "endpoint_name", utc_date(F.col("requested_at")).alias("day"),
                     spelled.alias("spelled"))
    langs = newest_revisions(feedback, ["lang"]).select("feedback_id", "lang")
    j = c.join(langs, "feedback_id", "left")
    return j.groupBy("endpoint_name", "day").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("spelled").alias("n_labelled"),
        F.count_if(F.col("spelled") == "ja").alias("n_japanese"),
        F.count_if(F.col("spelled") == "en").alias("n_english"),
        F.count_if(F.col("lang").isin("ja", "en") & (F.col("spelled") != F.col("lang"))).alias("n_mismatch"),
    )


def reply_language_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply label spellings by language per endpoint and day, against the feedback's language."""
    return reply_language_mismatch(read_table(spark, tables_dir, "feedback"),
                                   read_table(spark, tables_dir, "llm_calls"))


def reply_parse_quality(calls: DataFrame) -> DataFrame:
    """Replies, parsed fields and known labels per endpoint and call status."""
    s, m = json_fields(F.col("reply"), "sentiment", "summary")
    rows = calls.select("endpoint_name", "status", "reply", s.alias("s"), m.alias("m"))
    rows = rows.withColumn("label", normalize_sentiment(F.col("s")))
    return rows.groupBy("endpoint_name", "status").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("reply").alias("n_reply"),
        F.count("s").alias("n_parsed"),
        F.count_if(F.col("label").isin(*KNOWN_LABELS)).alias("n_known_label"),
        F.count("m").alias("n_summary"),
    )


def reply_parse_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many model replies parse into fields and known labels, per endpoint and status."""
    return reply_parse_quality(read_table(spark, tables_dir, "llm_calls"))


def llm_call_retry_stats(calls: DataFrame) -> DataFrame:
    """Two-level aggregate: per (endpoint, day, feedback) first, then per (endpoint, day)."""
    day = utc_date(F.col("requested_at")).alias("day")
    per_fb = calls.groupBy("endpoint_name", day, "feedback_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("ok", "timeout", "rate_limited", "error")])
    return per_fb.groupBy("endpoint_name", "day").agg(
        F.sum("n").cast("long").alias("n_calls"),
        *[F.sum(f"n_{s}").cast("long").alias(f"n_{s}") for s in ("ok", "timeout", "rate_limited", "error")],
        F.count("feedback_id").alias("n_feedback"),
        F.count_if(F.col("n") > 1).alias("n_retried"),
    )


def llm_call_retry_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call attempts, outcomes and retried items per endpoint and day."""
    return llm_call_retry_stats(read_table(spark, tables_dir, "llm_calls"))


def llm_token_usage_daily(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Token sums per endpoint and UTC day, and calls over the endpoint's output limit."""
    limits = broadcast_if_small(endpoints.select("endpoint_name", F.col("max_tokens").alias("limit")))
    j = calls.join(limits, "endpoint_name", "left")
    over = F.col("limit").isNotNull() & (F.col("output_tokens") > F.col("limit"))
    return j.groupBy("endpoint_name", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("input_tokens").cast("long").alias("input_tokens"),
        F.sum("output_tokens").cast("long").alias("output_tokens"),
        F.max("output_tokens").alias("max_output_tokens"),
        F.count_if(over).alias("over_limit"),
    )


def llm_token_usage_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token use per endpoint and day against each endpoint's configured limit."""
    return llm_token_usage_daily(read_table(spark, tables_dir, "llm_calls"), read_table(spark, tables_dir, "model_endpoints"))


def llm_latency_percentiles(calls: DataFrame) -> DataFrame:
    """Approximate median and 95th-percentile latency of successful calls per endpoint and UTC day."""
    ok = calls.filter(F.col("status") == "ok")
    return ok.groupBy("endpoint_name", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.percentile_approx("latency_ms", 0.5, 10000).cast("int").alias("p50_ms"),
        F.percentile_approx("latency_ms", 0.95, 10000).cast("int").alias("p95_ms"),
    )


def llm_latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model call latency percentiles per endpoint and day."""
    return llm_latency_percentiles(read_table(spark, tables_dir, "llm_calls"))
