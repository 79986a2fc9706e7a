"""Reports on the calls made to hosted models: waiting times, limits that were changed, and cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchmind.functions.text import utc_date
from batchmind.operators.joins import broadcast_if_small
from batchmind.operators.quantiles import exact_quantiles
from batchmind.sources.tables import read_table

LAG_RANGE_SECONDS = 60.0


def revision_lags(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Each feedback revision with the seconds from its arrival to its last call (NULL without one).

    A call belongs to the revision of its item that had arrived last when it
    was made. Revisions and calls of an item are read in order of time in one
    window, so both tables are shuffled once, by feedback_id.
    """
    revision = F.struct("revision", "received_at", "shop_code")
    arrivals = feedback.select("feedback_id", F.col("received_at").alias("at"), revision.alias("owner"),
                               F.lit(None).cast("timestamp").alias("called_at"))
    called = calls.select("feedback_id", F.col("requested_at").alias("at"), F.lit(None).cast(
        arrivals.schema["owner"].dataType).alias("owner"), F.col("requested_at").alias("called_at"))
    order = Window.partitionBy("feedback_id").orderBy("at", F.col("called_at").isNotNull(), "owner.revision")
    owned = arrivals.unionByName(called).withColumn(
        "owner", F.last("owner", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    last = owned.filter(F.col("owner").isNotNull()).groupBy("feedback_id", "owner").agg(F.max("called_at").alias("called_at"))
    lag = (F.unix_micros("called_at") - F.unix_micros("owner.received_at")) / 1e6
    return last.select("feedback_id", "owner.revision", "owner.shop_code",
                       utc_date(F.col("owner.received_at")).alias("day"), lag.alias("lag_s"))


def enrichment_lag_daily(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Revisions, those never called, and the median and 95th-percentile lag per shop and UTC arrival day."""
    lags, keys = revision_lags(feedback, calls), ["shop_code", "day"]
    counts = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_revisions"),
                                     F.count_if(F.col("lag_s").isNull()).alias("n_never_called"))
    return counts.join(exact_quantiles(lags, keys, "lag_s", {"p50_s": 50, "p95_s": 95}, LAG_RANGE_SECONDS), keys, "left")


def enrichment_lag_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long feedback revisions waited for their final model call, per shop and arrival day."""
    return enrichment_lag_daily(read_table(spark, tables_dir, "feedback"), read_table(spark, tables_dir, "llm_calls"))


def chat_token_budget_report(turns: DataFrame, calls: DataFrame) -> DataFrame:
    """Chats whose limits were changed or refused, per endpoint and UTC day, with the calls they used.

    A chat asks for the limits of its lowest turn. It is clamped when a call
    was sent with another limit, defaulted when a call had a limit that the chat
    left open, and rejected when the endpoint refused a call.
    """
    asked = turns.groupBy("chat_id").agg(F.min_by(
        F.struct("endpoint_name", "max_tokens", "thinking_budget", utc_date(F.col("sent_at")).alias("day")), "turn").alias("c"))
    limits = [("max_tokens", "sent_max_tokens"), ("thinking_budget", "sent_thinking_budget")]

    def either(test) -> Column:
        found = [F.coalesce(test(F.col(f"c.{own}"), F.col(sent)), F.lit(False)) for own, sent in limits]
        return found[0] | found[1]

    sent = calls.select("chat_id", "call_id", "status", "input_tokens", "output_tokens", *[s for _, s in limits])
    per_chat = asked.join(sent, "chat_id", "left").groupBy("chat_id", "c.endpoint_name", "c.day").agg(
        F.max(either(lambda own, sent: own != sent)).alias("clamped"),
        F.max(either(lambda own, sent: own.isNull() & sent.isNotNull())).alias("defaulted"),
        F.max(F.coalesce(F.col("status") == "rejected", F.lit(False))).alias("rejected"),
        F.count("call_id").alias("n_calls"), F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"))
    affected = F.col("clamped") | F.col("defaulted") | F.col("rejected")
    return per_chat.groupBy("endpoint_name", "day").agg(
        F.count(F.lit(1)).alias("n_chats"),
        *[F.count_if(F.col(kind)).alias(f"n_{kind}") for kind in ("clamped", "defaulted", "rejected")],
        F.count_if(affected).alias("n_affected"),
        *[F.coalesce(F.sum(F.when(affected, F.col(c))), F.lit(0)).cast("long").alias(c)
          for c in ("n_calls", "input_tokens", "output_tokens")])


def chat_token_budget_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chats whose token limit or reasoning budget was clamped, defaulted or rejected, per endpoint and day."""
    return chat_token_budget_report(read_table(spark, tables_dir, "chat_turns"), read_table(spark, tables_dir, "chat_calls"))


def llm_cost_daily(calls: list[DataFrame], prices: DataFrame) -> DataFrame:
    """Cost in US dollars per endpoint and UTC day of all call logs in ``calls``.

    Successful calls are billed at their endpoint's last price not after the
    call; of prices entered for one time, the latest entry holds. An endpoint's
    few prices travel as one list, so a call meets one row and counts once.
    """
    columns = ["endpoint_name", "status", "requested_at", "input_tokens", "output_tokens"]
    logged = calls[0].select(columns)
    for more in calls[1:]:
        logged = logged.unionByName(more.select(columns))
    lists = prices.groupBy("endpoint_name").agg(F.sort_array(F.collect_list(
        F.struct("valid_from", "price_id", "input_price", "output_price"))).alias("prices"))
    priced = logged.join(broadcast_if_small(lists), "endpoint_name", "left").withColumn(
        "price", F.try_element_at(F.filter("prices", lambda p: p["valid_from"] <= F.col("requested_at")), F.lit(-1)))
    ok, known = F.col("status") == "ok", F.col("price").isNotNull()
    tokens = [F.coalesce(F.col(f"{side}_tokens"), F.lit(0)) * F.col(f"price.{side}_price") for side in ("input", "output")]
    return priced.groupBy("endpoint_name", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(ok & known).alias("n_billed"),
        F.count_if(ok & ~known).alias("n_unpriced"),
        F.coalesce(F.sum(F.when(ok & known, (tokens[0] + tokens[1]) / 1e6)), F.lit(0.0)).alias("cost_usd"))


def llm_cost_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of feedback and chat calls per endpoint and day, at the prices in force at the time."""
    return llm_cost_daily([read_table(spark, tables_dir, "llm_calls"), read_table(spark, tables_dir, "chat_calls")],
                          read_table(spark, tables_dir, "endpoint_prices"))
