"""Landed copies of the raw tables, bucketed on store and product.

The sales rows and every table that joins them by day or by pair are written in
the same number of buckets on ``(store_id, product_id)``.  All those joins, the
reductions before them and the reviewer bias then find matching rows side by side
and shuffle nothing, in every run until new files arrive.  A pair's rows are at
most a few for each day, so no bucket is filled by one key.

Spark uses buckets of part of a join's keys only inside ``bucketed_joins``.
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import PAIR, SCHEMAS
from shelfcast.sources.tables import input_version, load_catalog


@contextlib.contextmanager
def bucketed_joins(spark: SparkSession) -> Iterator[None]:
    """Let the jobs run inside join by day, store and product on buckets of store and product."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def bucketed_tables(spark: SparkSession, root: str, out: str, buckets: int | None = None) -> dict[str, DataFrame | None]:
    """The retail tables of ``root``, those with store and product as bucketed tables kept under ``out``.

    Arrival order is kept as a column.  The copies are named after the state of
    the input files, so they are written once for as long as the session's catalog
    lasts, and again after files arrived.
    ``buckets`` defaults to the session's number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = hashlib.sha1(f"{root.rstrip('/')} {input_version(spark, root)} {buckets}".encode()).hexdigest()[:12]
    tables = load_catalog(spark, root)
    for name, table in tables.items():
        if table is None or not set(PAIR) <= set(SCHEMAS[name].names):
            continue
        stored = f"shelfcast_{name}_{state}"
        if not spark.catalog.tableExists(stored):
            (
                # Dealt by bucket first, so that each bucket becomes one file.
                table.repartition(buckets, *PAIR)
                .write.mode("overwrite")
                .bucketBy(buckets, *PAIR)
                .sortBy(*PAIR)
                .option("path", f"{out}/{name}-{uuid.uuid4().hex}")  # a table starts in an empty folder
                .saveAsTable(stored)
            )
        tables[name] = spark.table(stored)
    return tables
