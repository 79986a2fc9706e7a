"""Product master: CSV round trip, barcode validation and name conflicts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind import storage
from batchmind.backends.text import HashingChoiceSpec
from batchmind.functions.barcodes import ean13_check_ok, is_13_digits
from batchmind.functions.text import strip_ascii_space, strip_space
from batchmind.operators.llm import choice_column
from batchmind.operators.name_matching import most_similar_names
from batchmind.operators.persist import write_table
from batchmind.session import run_dir
from batchmind.sources.tables import read_table

CSV_SCHEMA = "entry_id BIGINT, jan_code STRING, name STRING"

# RFC 4180 style: doubled quotes, quoting only where needed, CRLF line ends,
# no trimming, NULL and empty text both as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true", "lineSep": "\r\n", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": "",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
}


def write_master_csv(master: DataFrame, folder: str) -> str:
    """Write the master as one CSV file ordered by entry_id; returns its path.

    A single ordered file needs a single writer; the rows are only the three
    text columns, so this is an export step, not a processing bottleneck.
    """
    ordered = master.select("entry_id", "jan_code", "name").repartition(1).sortWithinPartitions("entry_id")
    ordered.write.options(**CSV_WRITE_OPTIONS).csv(folder)
    parts = [f for f in storage.list_names(master.sparkSession, folder)
             if f.startswith("part-") and f.endswith(".csv")]
    return os.path.join(folder, parts[0])


def scan_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a master CSV with an explicit schema: codes stay text, leading zeros kept."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(CSV_SCHEMA).csv(path)


def product_master_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product master written as one CSV file and scanned back unchanged."""
    folder = os.path.join(run_dir(spark, "product_master_csv"), "csv")
    path = write_master_csv(read_table(spark, tables_dir, "product_master"), folder)
    return scan_master_csv(spark, path)


def validate_barcodes(master: DataFrame) -> DataFrame:
    """Each master row with its trimmed barcode when valid, else the reason it is not."""
    c = strip_ascii_space(F.col("jan_code"))
    ok13 = is_13_digits(c)
    reason = (F.when(F.col("jan_code").isNull() | (c == ""), F.lit("missing"))
              .when(~ok13, F.lit("length"))
              .when(~ean13_check_ok(c), F.lit("check_digit")))
    return master.select("entry_id", "jan_code", "name", reason.alias("reason"), c.alias("c")).select(
        "entry_id", "jan_code", F.when(F.col("reason").isNull(), F.col("c")).alias("jan_code_clean"), "name", "reason")


def product_master_validate(spark: SparkSession, master: DataFrame, base: str) -> DataFrame:
    """Barcode checks written, with valid rows and a quarantine of invalid ones beside them."""
    checked = validate_barcodes(master)
    write_table(checked, os.path.join(base, "checked"))
    checked = spark.read.parquet(os.path.join(base, "checked"))
    write_table(checked.filter(F.col("reason").isNull()), os.path.join(base, "valid"))
    write_table(checked.filter(F.col("reason").isNotNull()), os.path.join(base, "quarantine"))
    return checked


def product_master_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcode validity of every product master row."""
    return product_master_validate(spark, read_table(spark, tables_dir, "product_master"),
                                   run_dir(spark, "product_master_validate"))


def name_conflicts(master: DataFrame) -> DataFrame:
    """Valid barcodes carrying more than one distinct trimmed name."""
    code = strip_ascii_space(F.col("jan_code"))
    rows = master.select(code.alias("jan_code"), strip_space(F.col("name")).alias("name")).filter(
        is_13_digits(F.col("jan_code")) & F.col("name").isNotNull())
    g = rows.groupBy("jan_code").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.sort_array(F.collect_set("name")).alias("names"))
    return g.select("jan_code", "n_rows", F.size("names").cast("long").alias("n_names"), "names").filter(
        F.col("n_names") >= 2)


def product_master_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes of the product master that carry conflicting names."""
    return name_conflicts(read_table(spark, tables_dir, "product_master"))


CHOICE_INSTRUCTION = "Choose: "


def unify_names(spark: SparkSession, master: DataFrame, base: str, spec=HashingChoiceSpec(),
                endpoint: str = "chat-general-v3") -> DataFrame:
    """One name per valid barcode; the model of ``spec`` settles barcodes with several.

    Names are compared without white space around them, and empty ones do not
    count. Each barcode with several names is one model call, whose prompt lists
    them; only a reply equal to one of the names settles it. The outcomes are
    written to ``settled`` under ``base`` before use, and the barcodes left
    open, with their names, to ``review``.
    """
    valid = validate_barcodes(master).filter(F.col("reason").isNull())
    rows = valid.select(F.col("jan_code_clean").alias("jan_code"), strip_space(F.col("name")).alias("name"))
    names = rows.filter(F.col("name") != "").groupBy("jan_code").agg(F.sort_array(F.collect_set("name")).alias("names"))
    single = names.filter(F.size("names") == 1).withColumn("reply", F.col("names")[0])
    prompt = F.concat(F.lit(CHOICE_INSTRUCTION), F.array_join("names", "\n"))
    asked = names.filter(F.size("names") > 1).withColumn("reply", choice_column(spec, endpoint)(prompt, F.col("names")))
    settled = single.unionByName(asked).withColumn("name", F.when(F.array_contains("names", F.col("reply")), F.col("reply")))
    write_table(settled, os.path.join(base, "settled"))
    settled = spark.read.parquet(os.path.join(base, "settled"))
    write_table(settled.filter(F.col("name").isNull()).select("jan_code", "names", "reply"), os.path.join(base, "review"))
    outcome = (F.when(F.size("names") == 1, F.lit("single")).when(F.col("name").isNotNull(), F.lit("chosen"))
               .otherwise(F.lit("unsettled")))
    return settled.select("jan_code", F.size("names").cast("long").alias("n_names"), "name", outcome.alias("outcome"))


def product_name_unify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid barcode with the one product name it goes by, where that can be settled."""
    return unify_names(spark, read_table(spark, tables_dir, "product_master"), run_dir(spark, "product_names"))


#: How alike a title and a name must be to mean the same product.
SAME_PRODUCT = 0.5


def listing_barcodes(listings: DataFrame, master: DataFrame) -> DataFrame:
    """Each listing's most similar product of the master: its barcode, if it is similar enough and the only one."""
    valid = validate_barcodes(master).filter(F.col("reason").isNull())
    found = most_similar_names(listings.select(F.col("listing_id").alias("id"), F.col("title").alias("text")),
                               valid.select(F.col("jan_code_clean").alias("label"), F.col("name").alias("text")))
    outcome = (F.when(F.col("similarity") < SAME_PRODUCT, F.lit("unmatched"))
               .when(F.col("first_label") != F.col("last_label"), F.lit("ambiguous")).otherwise(F.lit("matched")))
    return found.withColumn("outcome", outcome).select(
        F.col("id").alias("listing_id"), F.when(F.col("outcome") == "matched", F.col("first_label")).alias("jan_code"),
        "similarity", "outcome")


def listing_barcode_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The barcode of the product that each shop listing's title names, where one product is the most similar."""
    return listing_barcodes(read_table(spark, tables_dir, "shop_listings"), read_table(spark, tables_dir, "product_master"))
