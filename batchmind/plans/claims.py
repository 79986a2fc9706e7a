"""Jobs over receipts handed in for a refund."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.operators.lookalikes import first_lookalikes
from batchmind.sources.tables import read_table


def receipt_image_lookalikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose receipt was handed in before, in any shop and as any picture of the slip, with the first such claim."""
    claims = read_table(spark, tables_dir, "receipt_claims").filter("receipt is not null")
    pictures = claims.select(F.col("claim_id").alias("id"), F.unix_micros("claimed_at").alias("at"), F.col("receipt").alias("data"))
    return first_lookalikes(pictures).select(F.col("id").alias("claim_id"), F.col("first_id").alias("first_claim_id"))
