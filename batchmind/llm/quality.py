"""Quality filtering with thresholds that each language and source sets for itself.

A text is dropped for having too few words or too much repetition, whatever
the corpus looks like, and for standing far outside its own group. Each group
of one language and source has one mergeable quantile sketch for every
measure; a text fails if a measure lies further above (or below) the group's
median than ``REACH`` times the usual distance, which is taken from the
quartiles, so that junk does not widen it until a quarter of the group is junk.
Limits of the same kind for the whole language, and for the whole corpus where
languages do not differ, bound those of each group: a source that is mostly
junk, or has one text only, does not set its own standard. Only Spark
expressions are used.

Null texts have no words and fail. Rows with a null language or source form
groups of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmind.llm.rows import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: How many times the usual distance from the median a text may be away from it.
REACH = 4.0
#: The usual distance as a multiple of that to the quartile: where the outer decile of a normal distribution lies.
DECILE = 1.9
GROUP = ["lang", "source"]


@dataclass(frozen=True)
class Measure:
    """A share or mean per text; ``least`` is the smallest distance from the median that counts as spread.

    ``by_language``: what is usual differs between languages, so the whole corpus sets no bounds.
    """

    name: str
    top: str
    bottom: str
    least: float
    by_language: bool = False


MEASURES = [
    Measure("mean_word_chars", "word_chars", "n_words", 0.75, by_language=True),
    Measure("symbols_per_word", "n_symbols", "n_words", 0.1),
    Measure("dup_line_share", "n_dup_lines", "n_lines", 0.1),
    Measure("repeat_share", "n_repeat_words", "n_words", 0.04),
]


def repeated_words(words: str) -> Column:
    """How many of the ``words`` lie in a window of WINDOW words that the text has twice or more.

    Windows are hashed. Where all hashes differ the answer is 0 at once; else
    hashes are sorted with the position in their low bits, so that equal
    windows become neighbours, and the positions found are joined to runs.
    """
    n = F.size(words) - (WINDOW - 1)
    hashes = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, F.lit(1), n), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW)))))

    def positions(h: Column, span: Column) -> Column:
        """Where the windows start whose hash is not the only one of its kind; span: a power of two above all."""
        keys = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(-span).bitwiseOR(i.cast("long"))))
        same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(-span) == 0, F.lit(False))
        return F.sort_array(_with(keys, lambda k: F.transform(
            F.filter(k, lambda x, i: same(x, F.get(k, i - 1)) | same(x, F.get(k, i + 1))),
            lambda x: x.bitwiseAND(span - 1))))

    def count(h: Column) -> Column:
        span = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(h))))
        return _covered(_with(span, lambda s: positions(h, s)))

    return F.when(n < 2, F.lit(0)).otherwise(_with(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(count(h)))).cast("long")


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column) -> Column:
    """Number of positions within WINDOW of the sorted ``starts``."""
    return F.aggregate(starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last")),
                       lambda a, s: F.struct((a["n"] + F.least(s - a["last"], F.lit(WINDOW))).alias("n"),
                                             s.alias("last")), lambda a: a["n"])


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and source with the counts that MEASURES and the fixed rules need."""
    text = F.coalesce("text", F.lit(""))
    plain = docs.select("doc_id", *GROUP, text.alias("text")).withColumn(
        "words", F.filter(F.split("text", SPACE + "+"), lambda w: w != "")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return plain.select(
        "doc_id", *GROUP, F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("words").alias("n_repeat_words"))


def judge_quality(docs: DataFrame, reach: float = REACH) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``docs`` has doc_id, text, lang and source; other columns are left out.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    shares = {m.name: F.coalesce(F.try_divide(m.top, m.bottom), F.lit(0.0)) for m in MEASURES}
    measured = stored(text_measures(docs).withColumn("base_failed", failed).withColumns(shares), "quality")
    # Texts that fail anyway don't shape what is usual in their group.
    sketches = measured.filter(~F.col("base_failed")).rollup(*GROUP).agg(
        F.grouping_id().alias("level"), *(F.kll_sketch_agg_double(m.name).alias(m.name) for m in MEASURES))
    limits = _bounded(stored(sketches.select("level", *(F.col(g).alias(f"of_{g}") for g in GROUP), *(
        _limits(m, reach).alias(f"limits_{m.name}") for m in MEASURES)), "quality"))
    same_group = F.lit(True)
    for g in GROUP:
        same_group &= F.col(g).eqNullSafe(F.col(f"of_{g}"))
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m.name).between(F.col(f"limits_{m.name}")[0], F.col(f"limits_{m.name}")[1])
    return measured.join(limits, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"), *(m.name for m in MEASURES))


def _bounded(limits: DataFrame) -> DataFrame:
    """The limits of each language and source, within those of the language and of the corpus (levels 0, 1 and 3)."""
    names = [f"limits_{m.name}" for m in MEASURES]
    language = limits.filter("level = 1").select(F.col("of_lang").alias("language"), F.struct(*names).alias("wider"))
    corpus = limits.filter("level = 3").select(F.struct(*names).alias("widest"))
    joined = limits.filter("level = 0").join(language, F.col("of_lang").eqNullSafe(F.col("language"))).crossJoin(corpus)

    def bounded(m: Measure, name: str) -> Column:
        all_limits = [F.col(name), F.col("wider")[name], *([] if m.by_language else [F.col("widest")[name]])]
        return F.array(F.greatest(*(x[0] for x in all_limits)), F.least(*(x[1] for x in all_limits))).alias(name)

    return joined.select(*(f"of_{g}" for g in GROUP), *map(bounded, MEASURES, names))


def _limits(measure: Measure, reach: float) -> Column:
    """The lowest and highest value that is still usual, from a group's sketch."""
    low, middle, high = (F.kll_sketch_get_quantile_double(measure.name, F.lit(q)) for q in (0.25, 0.5, 0.75))
    return F.array(middle - reach * F.greatest(DECILE * (middle - low), F.lit(measure.least)),
                   middle + reach * F.greatest(DECILE * (high - middle), F.lit(measure.least)))
