"""Landing the raw retail tables: typed read, validation, quarantine.

Each table is read with its declared schema.  Rows that break a key or date
rule go to a quarantine table with the reason; every other row is landed
unchanged (no dedup, trimming or case change).  Both outputs replace the
previous run's, so running twice on the same input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.clean import parse_iso_date
from shelfcast.sources.schemas import RETAIL_TABLES
from shelfcast.sources.tables import read_table


def bad_row_reason(name: str, df: DataFrame) -> Column:
    """Why a row of table ``name`` is rejected, or null when it is fine."""
    cols = set(df.columns)
    checks: list[tuple[Column, str]] = []
    if name == "events_calendar":
        checks.append((F.col("date").isNull(), "null date"))
        checks.append((parse_iso_date(F.col("date")).isNull(), "invalid date"))
    if name == "weather":
        checks.append((F.col("date").isNull(), "null date"))
        checks.append((F.col("city").isNull(), "null city"))
    if "store_id" in cols:
        checks.append((F.col("store_id").isNull(), "null store_id"))
    if "product_id" in cols:
        checks.append((F.col("product_id").isNull(), "null product_id"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def ingest_table(spark: SparkSession, root: str, name: str, out: str) -> tuple[int, int, int]:
    """Land one table and quarantine its bad rows; returns (read, landed, quarantined)."""
    df = read_table(spark, root, name, missing_ok=True)
    flagged = df.withColumn("_reason", bad_row_reason(name, df))
    landed_path = f"{out}/landed/{name}"
    quarantine_path = f"{out}/quarantine/{name}"
    flagged.filter(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(landed_path)
    flagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    landed = spark.read.parquet(landed_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return landed + quarantined, landed, quarantined


def ingest_retail_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Land all twelve tables under ``out``; one row of counts per table.

    A missing table lands as a typed empty table with zero counts.
    """
    rows = []
    for name in RETAIL_TABLES:
        read, landed, quarantined = ingest_table(spark, root, name, out)
        rows.append((name, read, landed, quarantined))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_landed bigint, rows_quarantined bigint"
    )
