"""Feedback enrichment: prompts, one model call per row, reply fields.

The flow is scan -> newest revision -> prompt -> model -> replies written ->
fields extracted -> enriched table written. The model is the only Python step;
everything else is native and stays in one stage per shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.backends.text import HashingTextSpec
from batchmind.functions.replies import json_field, json_fields, normalize_sentiment
from batchmind.operators.dedupe import newest_revisions
from batchmind.operators.llm import DEFAULT_INSTRUCTION, llm_query, prompt_build
from batchmind.operators.persist import materialize, write_table
from batchmind import storage
from batchmind.session import run_dir
from batchmind.sources.tables import read_table

DEFAULT_ENDPOINT = "chat-general-v3"
DEFAULT_MAX_TOKENS = 500


def with_prompt(feedback: DataFrame, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """All feedback columns plus the prompt (repeats kept)."""
    return prompt_build(feedback, "feedback_text", instruction)


def extract_reply_fields(df: DataFrame, reply_col: str = "reply",
                         sentiment: str = "sentiment", summary: str = "summary") -> DataFrame:
    """Add the reply's sentiment and summary as columns, under any aliases."""
    s, m = json_fields(F.col(reply_col), "sentiment", "summary")
    return df.withColumn(sentiment, s).withColumn(summary, m)


def enrich(feedback_current: DataFrame, spec=HashingTextSpec(), endpoint: str = DEFAULT_ENDPOINT,
           max_tokens: int = DEFAULT_MAX_TOKENS, calls=None) -> DataFrame:
    """(feedback_id, customer_id, feedback_text, reply) for current feedback, one call per row."""
    prompts = with_prompt(feedback_current.select("feedback_id", "customer_id", "feedback_text"))
    return llm_query(prompts, spec, endpoint, max_tokens=max_tokens, calls=calls).drop("prompt")


def enriched_columns(replies: DataFrame) -> DataFrame:
    """The enriched table's columns: item, customer, text and the reply's sentiment and summary."""
    return extract_reply_fields(replies).select(
        "feedback_id", "customer_id", "feedback_text", "sentiment", "summary")


def analyse_feedback(spark: SparkSession, feedback: DataFrame, target: str, spec=HashingTextSpec(),
                     endpoint: str = DEFAULT_ENDPOINT, calls=None) -> DataFrame:
    """Enrich the newest revision of each feedback item and write it to ``target``.

    Replies are written before fields are taken from them, so each row is sent
    to the model exactly once per run, even if the result is read many times.
    """
    current = newest_revisions(feedback, ["customer_id", "feedback_text"])
    replies = materialize(enrich(current, spec, endpoint, calls=calls),
                          spark, "feedback_replies")
    write_table(enriched_columns(replies), target)
    return spark.read.parquet(target)


# ---- jobs over the input tables -------------------------------------------------

def feedback_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriches the newest revision of every feedback item and writes the enriched table."""
    target = os.path.join(run_dir(spark, "feedback_enriched"), "table")
    return analyse_feedback(spark, read_table(spark, tables_dir, "feedback"), target)


def prompt_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feedback delivery with its prompt; repeats kept, NULL text gives a NULL prompt."""
    fb = read_table(spark, tables_dir, "feedback")
    return with_prompt(fb).select("feedback_id", "revision", "customer_id", "feedback_text", "prompt")


def llm_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies to every feedback row's prompt, written once and read back."""
    fb = with_prompt(read_table(spark, tables_dir, "feedback").select("feedback_id", "revision", "feedback_text"))
    replies = llm_query(fb, HashingTextSpec(), DEFAULT_ENDPOINT, max_tokens=DEFAULT_MAX_TOKENS)
    return materialize(replies.select("feedback_id", "revision", "reply"), spark, "llm_query")


def llm_query_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same call from SQL, through a registered function and a CTE."""
    from batchmind.operators.llm import register_sql_function
    register_sql_function(spark, HashingTextSpec())
    read_table(spark, tables_dir, "feedback").createOrReplaceTempView("feedback_rows")
    return spark.sql(
        """
        WITH prompts AS (
          SELECT feedback_id, revision, CONCAT('Classify: ', feedback_text) AS prompt FROM feedback_rows
        )
        SELECT feedback_id, revision, llm_query('chat-general-v3', prompt, 500) AS reply FROM prompts
        """)


# ---- the same enrichment written as Spark SQL ---------------------------------------

# A SQL function giving a reply as a one-element VARIANT array when the reply,
# without surrounding white space, is exactly one JSON object; else NULL.
REPLY_OBJECT_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION reply_object(reply STRING) RETURNS VARIANT
RETURN CASE
  WHEN startswith(regexp_replace(reply, '^[\\s\\u3000]+|[\\s\\u3000]+$', ''), '{')
   AND size(try_variant_get(
         try_parse_json('[' || regexp_replace(reply, '^[\\s\\u3000]+|[\\s\\u3000]+$', '') || ']'),
         '$', 'array<variant>')) = 1
  THEN try_parse_json('[' || regexp_replace(reply, '^[\\s\\u3000]+|[\\s\\u3000]+$', '') || ']')
END
"""

# Newest revision per item, prompt, one model call per row, reply fields.
FEEDBACK_ANALYSIS_SQL = """
WITH current AS (
  SELECT feedback_id,
         max_by(struct(customer_id, feedback_text), struct(revision, received_at)) AS cur
  FROM feedback_deliveries
  GROUP BY feedback_id
),
prompts AS (
  SELECT feedback_id, cur.customer_id AS customer_id, cur.feedback_text AS feedback_text,
         CONCAT('Classify: ', cur.feedback_text) AS prompt
  FROM current
),
replies AS (
  SELECT feedback_id, customer_id, feedback_text, llm_query('chat-general-v3', prompt, 500) AS reply
  FROM prompts
)
SELECT feedback_id, customer_id, feedback_text,
       try_variant_get(reply_object(reply), '$[0].sentiment', 'string') AS sentiment,
       try_variant_get(reply_object(reply), '$[0].summary', 'string') AS summary
FROM replies
"""


def analyse_feedback_sql(spark: SparkSession, feedback: DataFrame, target: str, spec=HashingTextSpec(),
                         calls=None) -> DataFrame:
    """Feedback enrichment as one SQL statement with a registered model function.

    ``llm_query(endpoint, prompt, max_tokens)`` is a nondeterministic Arrow UDF,
    so the reply is computed once per row even though two fields are read from
    it; the result is written to ``target`` before it is returned.
    """
    from batchmind.operators.llm import register_sql_function
    register_sql_function(spark, spec, calls=calls)
    spark.sql(REPLY_OBJECT_FUNCTION)
    feedback.createOrReplaceTempView("feedback_deliveries")
    write_table(spark.sql(FEEDBACK_ANALYSIS_SQL), target)
    return spark.read.parquet(target)


def feedback_analysis_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feedback enrichment run as one Spark SQL statement; the result is written."""
    target = os.path.join(run_dir(spark, "feedback_enriched_sql"), "table")
    return analyse_feedback_sql(spark, read_table(spark, tables_dir, "feedback"), target)


# DuckDB statement of the rows the published view holds.
PUBLISHED_VIEW_SQL = "SELECT customer_id, feedback_text FROM feedback"


def inline_table_view_job(spark: SparkSession, tables_dir: str, view: str = "feedback_view") -> DataFrame:
    """Publish (customer_id, feedback_text) as a replaceable named view and read it back."""
    read_table(spark, tables_dir, "feedback").createOrReplaceTempView("feedback_rows")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS VALUES ('none', 'none') AS t(customer_id, feedback_text)")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT customer_id, feedback_text FROM feedback_rows")
    return spark.table(view)


def json_field_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment and summary of every logged reply that is exactly one JSON object."""
    calls = read_table(spark, tables_dir, "llm_calls").select("call_id", "feedback_id", "reply")
    return extract_reply_fields(calls).select("call_id", "feedback_id", "sentiment", "summary")


def sentiment_label_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extracted sentiment of every logged reply and its canonical label."""
    calls = read_table(spark, tables_dir, "llm_calls").select("call_id", "reply")
    raw = json_field(F.col("reply"), "sentiment")
    return calls.select("call_id", raw.alias("raw_sentiment")).withColumn(
        "label", normalize_sentiment(F.col("raw_sentiment")))


# ---- re-asking rows whose reply did not parse -------------------------------------

def retry_until_parsed(spark: SparkSession, current: DataFrame, spec=HashingTextSpec(),
                       endpoint: str = DEFAULT_ENDPOINT, rounds: int = 3, calls=None) -> DataFrame:
    """Ask again, with the round number in the prompt, until the reply parses.

    Each round's replies are written before the next round reads them, so a
    row is sent once per round at most; only rows still unparsed go on.
    """
    pending = current.filter(F.col("feedback_text").isNotNull()).select("feedback_id", "feedback_text")
    base = run_dir(spark, "retry_until_parsed")
    finished = []
    for r in range(1, rounds + 1):
        prompts = pending.withColumn("prompt", F.concat(F.lit(DEFAULT_INSTRUCTION), F.col("feedback_text"),
                                                        F.lit(f" #{r}")))
        asked = llm_query(prompts, spec, endpoint, max_tokens=DEFAULT_MAX_TOKENS, calls=calls).drop("prompt")
        path = os.path.join(base, f"round_{r}")
        write_table(extract_reply_fields(asked).withColumn("rounds", F.lit(r)), path)
        replies = spark.read.parquet(path)
        parsed = F.col("sentiment").isNotNull()
        if r < rounds:
            finished.append(replies.filter(parsed))
            pending = replies.filter(~parsed).select("feedback_id", "feedback_text")
        else:
            finished.append(replies.select(
                "feedback_id", "feedback_text", "reply", "sentiment",
                F.when(parsed, F.col("summary")).alias("summary"), "rounds"))
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("feedback_id", "rounds", "sentiment", "summary")


def llm_retry_until_parsed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current feedback re-asked for up to three rounds until its reply parses."""
    return retry_until_parsed(spark, newest_revisions(read_table(spark, tables_dir, "feedback"), ["feedback_text"]))


# ---- incremental enrichment ------------------------------------------------------

STATE_COLUMNS = ["feedback_id", "revision", "received_at", "customer_id", "feedback_text", "sentiment", "summary"]


def current_enriched(spark: SparkSession, target: str) -> DataFrame | None:
    """The enriched table's current version at ``target``, or None before the first run."""
    path = storage.current_version(spark, target)
    return None if path is None else spark.read.parquet(path)


def analyse_new_feedback(spark: SparkSession, batch: DataFrame, target: str, run_id: str,
                         spec=HashingTextSpec(), endpoint: str = DEFAULT_ENDPOINT, calls=None) -> DataFrame:
    """Bring the enriched table at ``target`` up to date with one batch of deliveries.

    Only feedback items whose newest revision in the batch is newer than the
    one in the table are sent to the model. Replies are committed under the
    run's own folder before the table is merged, and the run is recorded as
    done only after the merge; re-running a run after a crash reuses its
    committed replies instead of calling the model again.
    """
    done_marker = os.path.join(target, "_runs", f"{run_id}.done")
    if storage.exists(spark, done_marker):
        return current_enriched(spark, target)
    state = current_enriched(spark, target)
    newest = newest_revisions(batch, ["customer_id", "feedback_text"]).select(
        "feedback_id", "revision", "received_at", "customer_id", "feedback_text")
    if state is not None:
        known = state.select("feedback_id", F.col("revision").alias("known_revision"))
        newest = newest.join(known, "feedback_id", "left").filter(
            F.col("known_revision").isNull() | (F.col("revision") > F.col("known_revision"))).drop("known_revision")
    replies_path = os.path.join(target, "_runs", run_id, "replies")
    if not storage.committed(spark, replies_path):
        asked = llm_query(with_prompt(newest), spec, endpoint, max_tokens=DEFAULT_MAX_TOKENS, calls=calls)
        asked.drop("prompt").write.mode("overwrite").parquet(replies_path)
    fresh = extract_reply_fields(spark.read.parquet(replies_path)).select(*STATE_COLUMNS)
    # A run that is repeated late may hold older revisions than the table does by now.
    both = fresh if state is None else state.select(*STATE_COLUMNS).unionByName(fresh)
    merged = both.groupBy("feedback_id").agg(F.max_by(
        F.struct(*STATE_COLUMNS), F.struct("revision", "received_at")).alias("newest")).select("newest.*")
    version = storage.next_version(spark, target)
    write_table(merged, version)
    storage.write_text(spark, done_marker, version)
    return spark.read.parquet(version)


def enriched_view(state: DataFrame) -> DataFrame:
    """The enriched table's public columns."""
    return state.select("feedback_id", "customer_id", "feedback_text", "sentiment", "summary")
