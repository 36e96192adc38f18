"""The landing job, ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.scoring_jobs import run_folder
from shelfcast.sources.ingest import ingest_retail_tables as _ingest


def ingest_retail_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land the twelve raw tables with declared types; one row of read / landed / quarantined counts per table."""
    return _ingest(spark, root, run_folder(spark, root, "landed"))
