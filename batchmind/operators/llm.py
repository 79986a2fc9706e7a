"""Calling a language model once per row.

The model runs inside an Arrow-batched pandas UDF marked nondeterministic, so
Catalyst never duplicates or reorders the call (a deterministic UDF read twice
through a CTE can be evaluated twice). NULL prompts make no call. The backend
is built once per Python worker from its spec.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from batchmind.backends import cached
from batchmind.session import ship_package

DEFAULT_INSTRUCTION = "Classify: "


def prompt_build(df: DataFrame, text_col: str = "feedback_text",
                 instruction: str = DEFAULT_INSTRUCTION, out: str = "prompt") -> DataFrame:
    """Add ``out`` = instruction immediately followed by the text (NULL text, NULL prompt)."""
    return df.withColumn(out, F.concat(F.lit(instruction), F.col(text_col)))


def _complete(spec, prompts: pd.Series, params: dict, calls) -> pd.Series:
    out = pd.Series([None] * len(prompts), dtype=object, index=prompts.index)
    mask = prompts.notna()
    todo = prompts[mask].tolist()
    if todo:
        replies = cached(spec).complete(todo, params)
        out[mask] = replies
        if calls is not None:
            calls.add(len(todo))
    return out


def reply_column(spec, endpoint: str, max_tokens: int | None = 500, calls=None):
    """A column function ``prompt -> reply`` calling the model of ``spec``.

    ``calls`` may be a Spark accumulator; it counts the prompts sent.
    """
    params = {"endpoint": endpoint, "max_tokens": max_tokens}
    ship_package()

    @pandas_udf("string")
    def reply(prompts: pd.Series) -> pd.Series:
        return _complete(spec, prompts, params, calls)

    return reply.asNondeterministic()


def choice_column(spec, endpoint: str, max_tokens: int | None = 500):
    """A column function ``(prompt, options) -> reply`` asking the model of ``spec`` to pick an option."""
    params = {"endpoint": endpoint, "max_tokens": max_tokens}
    ship_package()

    @pandas_udf("string")
    def choice(prompts: pd.Series, options: pd.Series) -> pd.Series:
        return pd.Series(cached(spec).choose(list(prompts), [list(o) for o in options], params), dtype=object)

    return choice.asNondeterministic()


def llm_query(df: DataFrame, spec, endpoint: str, prompt_col: str = "prompt",
              out: str = "reply", max_tokens: int | None = 500, calls=None,
              partitions: int | None = None) -> DataFrame:
    """Add the model's reply to each row's prompt as column ``out``.

    ``partitions`` spreads the rows round-robin over that many tasks first,
    which sets how many tasks call the model at once when the input arrives
    in a few large files.
    """
    fn = reply_column(spec, endpoint, max_tokens, calls)
    if partitions is not None:
        df = df.repartition(partitions)
    return df.withColumn(out, fn(F.col(prompt_col)))


def register_sql_function(spark: SparkSession, spec, name: str = "llm_query", calls=None) -> None:
    """Register ``name(endpoint, prompt, max_tokens)`` for use from SQL.

    Rows may name different endpoints; each batch is split per endpoint.
    """
    ship_package(spark)

    @pandas_udf("string")
    def query(endpoints: pd.Series, prompts: pd.Series, limits: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(prompts), dtype=object, index=prompts.index)
        keys = pd.DataFrame({"e": endpoints, "m": limits}).astype(object)
        for (endpoint, limit), idx in keys.groupby(["e", "m"], dropna=False).groups.items():
            lim = None if pd.isna(limit) else int(limit)
            out[idx] = _complete(spec, prompts[idx], {"endpoint": endpoint, "max_tokens": lim}, calls)
        return out

    spark.udf.register(name, query.asNondeterministic())
