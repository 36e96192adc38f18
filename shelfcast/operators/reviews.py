"""The review workflow: an append-only decision log and views over it.

The log is never rewritten.  The current decision per forecast key is the
one with the latest ``reviewed_at`` (a missing time loses, arrival order
breaks ties), computed as a keyed ``max_by`` aggregate, so a late-arriving
decision with an older time never replaces a newer one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfcast.functions.numeric import half_even
from shelfcast.functions.text import is_blank_or_nan
from shelfcast.operators.dedup import decision_order, latest_per_key
from shelfcast.sources.schemas import KEY
from shelfcast.sources.tables import ORDER_COL

REVIEW_COLUMNS = [
    "date",
    "store_id",
    "product_id",
    "predicted_units",
    "adjusted_units",
    "status",
    "reviewer_notes",
    "reviewed_by",
    "reviewed_at",
]
ACCEPTED = ["approved", "edited"]


def normalized_status(col: str = "status"):
    return F.lower(F.trim(F.col(col)))


def latest_reviews(log: DataFrame) -> DataFrame:
    """One row per forecast key: the winning decision, values unchanged.

    Absent optional columns get defaults: status ``pending``, adjusted units
    equal to predicted units, notes from ``notes`` or empty.
    """
    df = log
    if "status" not in df.columns:
        df = df.withColumn("status", F.lit("pending"))
    if "adjusted_units" not in df.columns:
        df = df.withColumn("adjusted_units", F.col("predicted_units"))
    if "reviewer_notes" not in df.columns:
        df = df.withColumn(
            "reviewer_notes", F.col("notes") if "notes" in df.columns else F.lit("")
        )
    for c, t in (("reviewed_by", "string"), ("reviewed_at", "timestamp")):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    if ORDER_COL not in df.columns:
        df = df.withColumn(ORDER_COL, F.monotonically_increasing_id())
    cols = [c for c in REVIEW_COLUMNS if c not in KEY]
    return latest_per_key(df, KEY, decision_order("reviewed_at", ORDER_COL), cols).select(*REVIEW_COLUMNS)


def audit_trail(log: DataFrame) -> DataFrame:
    """Every decision of the log in order, with what it replaced and whether it still stands.

    A decision that was sent again counts once, where its last copy arrived.
    """
    once = log.groupBy(*REVIEW_COLUMNS).agg(F.max(ORDER_COL).alias(ORDER_COL))
    in_order = Window.partitionBy(*KEY).orderBy(F.col("reviewed_at").asc_nulls_first(), ORDER_COL)
    return once.select(
        *KEY,
        F.row_number().over(in_order).alias("decision_no"),
        *[c for c in REVIEW_COLUMNS if c not in KEY],
        F.lag("status").over(in_order).alias("previous_status"),
        F.lag("adjusted_units").over(in_order).alias("previous_units"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )


BATCH_COL = "batch_id"


def _merge_order():
    """Decision order across batches: review time (missing loses), then batch, then arrival."""
    return F.struct(
        F.col("reviewed_at").isNotNull().alias("has_ts"),
        F.coalesce(F.col("reviewed_at"), F.lit(0).cast("timestamp")).alias("ts"),
        F.col(BATCH_COL).alias("batch"),
        F.col(ORDER_COL).alias("ord"),
    )


def upsert_reviews(current: DataFrame | None, decisions: DataFrame) -> DataFrame:
    """Merge a batch of decisions into the current table: per key the winning decision remains.

    Rows carry ``batch_id`` and an arrival order ``_ord``; a later batch
    counts as arriving after an earlier one.  Merging the same batch twice
    changes nothing, since a row never beats itself.
    """
    both = decisions if current is None else current.unionByName(decisions, allowMissingColumns=True)
    cols = [c for c in REVIEW_COLUMNS if c not in KEY] + [BATCH_COL, ORDER_COL]
    return latest_per_key(both.filter(F.col("date").isNotNull()), KEY, _merge_order(), cols)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_reviews(spark: SparkSession, base: str) -> DataFrame | None:
    """The current decisions kept under ``base`` (review columns only); ``None`` before the first one."""
    current = _stored(spark, f"{base}/current")
    return None if current is None else current.select(*REVIEW_COLUMNS)


PERIOD_COL = "period"


def upsert_batch(spark: SparkSession, decisions: DataFrame, batch_id: int, base: str, period: str = "month") -> DataFrame | None:
    """Append a decision batch to the log and merge it into the current table; returns that table.

    The log under ``base/decision_log`` is partitioned by batch id and only
    this batch's partition is (re)written, so every earlier batch stays and a
    replayed batch replaces itself.  The current table under ``base/current``
    is partitioned by the ``period`` (``month``, ``week`` or ``day``; always the
    same for one table) of the forecast date: a batch reads and replaces the
    periods it touches and no others, and the replaced files go.

    The merged periods are first written under ``base/pending`` and marked as
    complete.  If the run ends while they are being replaced, the replayed batch
    finds them there, so no decision is lost.
    """
    batch = decisions.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
    cols = REVIEW_COLUMNS + [ORDER_COL, BATCH_COL]
    _replace_partitions(batch.select(*cols), BATCH_COL, f"{base}/decision_log")
    ready = _stored(spark, f"{base}/pending_batch")
    if ready is None or ready.first()[0] != batch_id:
        batch = spark.read.parquet(f"{base}/decision_log").filter(F.col(BATCH_COL) == batch_id).select(*cols)
        current = _stored(spark, f"{base}/current")
        start = F.date_trunc(period, "date").cast("date").alias(PERIOD_COL)
        if current is not None:
            touched = batch.select(start).distinct()  # at most the days of the calendar
            current = current.join(F.broadcast(touched), PERIOD_COL, "left_semi").select(*cols)
        upsert_reviews(current, batch).select(*cols, start).write.mode("overwrite").parquet(f"{base}/pending")
        spark.range(batch_id, batch_id + 1).write.mode("overwrite").parquet(f"{base}/pending_batch")
    _replace_partitions(spark.read.parquet(f"{base}/pending").hint("rebalance", PERIOD_COL), PERIOD_COL, f"{base}/current")
    return current_reviews(spark, base)


def _replace_partitions(df: DataFrame, column: str, path: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def accepted_reviews(latest: DataFrame) -> DataFrame:
    """Current decisions approved or edited (status trimmed and lower-cased), nine columns."""
    return latest.withColumn("status", normalized_status()).filter(
        F.col("status").isin(ACCEPTED)
    ).select(*REVIEW_COLUMNS)


def review_status_counts(latest: DataFrame) -> DataFrame:
    """Approved, edited and pending counts of current decisions (status normalised)."""
    s = normalized_status()
    return latest.agg(
        F.count_if(s == "approved").alias("approved"),
        F.count_if(s == "edited").alias("edited"),
        F.count_if(s == "pending").alias("pending"),
    )


def reviewer_notes(accepted: DataFrame) -> DataFrame:
    """Accepted reviews with a real note (not blank, not the text ``nan``)."""
    return accepted.filter(~is_blank_or_nan(F.col("reviewer_notes"))).select(
        *KEY, "reviewed_by", "status", "reviewer_notes"
    )


def reviewer_history(latest: DataFrame, reviewer: str) -> DataFrame:
    """One reviewer's current decisions, newest first, status in title case."""
    return (
        latest.filter(F.col("reviewed_by") == F.lit(reviewer))
        .select(
            *KEY,
            "predicted_units",
            "adjusted_units",
            F.initcap(F.trim(F.col("status"))).alias("status"),
            "reviewer_notes",
            "reviewed_at",
        )
        .orderBy(F.col("reviewed_at").desc_nulls_last(), *KEY)
    )


def review_queue(forecast: DataFrame, latest: DataFrame, status: str | None = None) -> DataFrame:
    """Every forecast row with its current status (``pending`` when unreviewed, null or empty)."""
    rev = latest.select(*KEY, F.col("status").alias("_status"))
    s = F.lower(F.trim(F.col("_status")))
    out = forecast.join(rev, on=KEY, how="left").select(
        *KEY,
        "predicted_units",
        "adjusted_demand",
        F.when(s.isNull() | (s == ""), F.lit("pending")).otherwise(s).alias("status"),
    )
    if status is not None:
        out = out.filter(F.col("status") == F.lit(status.lower()))
    return out


def review_progress(queue: DataFrame) -> DataFrame:
    """Approved, edited and rejected distinct forecast keys, pending the rest, total rows.

    The largest of text values is found in sorted rows, as the join with the reviews
    leaves them, so no task holds all its keys in memory.
    """
    found = lambda status: F.max(F.when(F.col("status") == status, F.col("status")))
    per_key = queue.groupBy(*KEY).agg(
        found("approved").alias("a"),
        found("edited").alias("e"),
        found("rejected").alias("r"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_key.agg(
        F.sum("n").alias("total"),
        F.count("a").alias("approved"),
        F.count("e").alias("edited"),
        F.count("r").alias("rejected"),
        (F.count(F.lit(1)) - F.count("a") - F.count("e") - F.count("r")).alias("pending"),
    ).select(
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
        "approved",
        "edited",
        "rejected",
        F.col("pending").cast("long").alias("pending"),
    )


QUEUE_ORDER = ["date", "store_id", "product_id", "predicted_units", "adjusted_demand", "status"]
RANGE_COL = "range_no"


def queue_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in QUEUE_ORDER]


def review_page(queue: DataFrame, page: int, size: int = 15) -> DataFrame:
    """One page of the ordered queue with 1-based row numbers; an out-of-range page falls back to 0.

    The page is taken with a top-k sort bounded by the end of the page (each
    task keeps at most ``(page + 1) x size`` rows), and row numbers are
    assigned over those few rows only.  To turn many pages, write the queue with
    ``write_review_ranges`` and read them with ``page_of_ranges``.
    """
    return _page(queue, _start(queue.count(), page, size), size, 0)


def _start(rows: int, page: int, size: int) -> int:
    """How many rows come before the page."""
    pages = max(1, -(-rows // size))
    return (page if 0 <= page < pages else 0) * size


def _page(queue: DataFrame, start: int, size: int, before: int) -> DataFrame:
    """The ``size`` rows from ``start`` of the whole queue, of which ``queue`` leaves out the first ``before``."""
    ranked = queue.orderBy(*queue_order()).offset(start - before).limit(size)
    place = F.row_number().over(Window.orderBy(*queue_order()))
    return ranked.select((place + F.lit(start)).cast("long").alias("row_no"), *QUEUE_ORDER)


def write_review_ranges(queue: DataFrame, path: str, ranges: int) -> None:
    """Write the queue as ``ranges`` consecutive stretches of its order, and how many rows each holds."""
    spark = queue.sparkSession
    dealt = queue.select(*QUEUE_ORDER).repartitionByRange(ranges, *queue_order()).withColumn(RANGE_COL, F.spark_partition_id())
    dealt.write.mode("overwrite").partitionBy(RANGE_COL).parquet(f"{path}/rows")
    counts = spark.read.schema(f"{RANGE_COL} int").parquet(f"{path}/rows").groupBy(RANGE_COL).agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{path}/counts")


def page_of_ranges(spark: SparkSession, path: str, page: int, size: int = 15) -> DataFrame:
    """One page of a queue written by ``write_review_ranges``: only the ranges that hold it are read."""
    counts = spark.read.parquet(f"{path}/counts").orderBy(RANGE_COL).collect()  # one row per range
    start = _start(sum(c["rows"] for c in counts), page, size)
    held, before, passed = [], 0, 0
    for count in counts:
        if passed + count["rows"] <= start:
            before = passed + count["rows"]
        elif passed < start + size:
            held.append(count[RANGE_COL])
        passed += count["rows"]
    columns = "date date, store_id bigint, product_id bigint, predicted_units double, adjusted_demand double, status string"
    if not held:
        return _page(spark.createDataFrame([], columns), 0, size, 0)
    queue = spark.read.schema(f"{columns}, {RANGE_COL} int").parquet(f"{path}/rows")
    return _page(queue.filter(F.col(RANGE_COL).isin(held)), start, size, before)


def projection_values(accepted: DataFrame) -> DataFrame:
    """Accepted rows with a date and their projection value ``v``.

    ``v`` is ``adjusted_units``, or ``predicted_units`` when adjusted units
    are null on every row; a null ``v`` counts as 0.
    """
    rows = accepted.filter(F.col("date").isNotNull())
    all_null = rows.select(F.count("adjusted_units") == 0).scalar()
    v = F.when(all_null, F.col("predicted_units")).otherwise(F.col("adjusted_units"))
    return rows.withColumn("v", F.coalesce(v, F.lit(0.0)))


def seven_day_projection(accepted: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Seven projected days from ``as_of``: the weekday's mean value, else the overall mean.

    The tag of a day is the title-cased status of its earliest review, else
    ``Extrapolated``; a tag never changes the value.  All stores and products
    are pooled; no accepted reviews give no rows.
    """
    start = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    rows = projection_values(accepted)
    if ORDER_COL not in rows.columns:
        rows = rows.withColumn(ORDER_COL, F.lit(0))
    by_weekday = rows.groupBy(F.weekday("date").alias("wd")).agg(F.avg("v").alias("wd_mean"))
    overall = rows.agg(
        F.sum("v").alias("total_v"), F.avg("v").alias("all_mean"), F.count(F.lit(1)).alias("n")
    )
    first_tag = rows.groupBy("date").agg(
        F.min_by(
            F.col("status"),
            F.struct(
                F.col("reviewed_at").isNull().alias("no_ts"),
                F.col("reviewed_at").alias("ts"),
                F.col(ORDER_COL).alias("ord"),
            ),
        ).alias("first_status")
    )
    days = (
        overall.filter(F.col("n") > 0)
        .select(
            "total_v",
            "all_mean",
            F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), 6))).alias("date"),
        )
        .withColumn("wd", F.weekday("date"))
    )
    fallback = F.when(F.col("total_v") > 0, F.col("all_mean")).otherwise(F.lit(0.0))
    return (
        days.join(by_weekday, on="wd", how="left")
        .join(first_tag, on="date", how="left")
        .select(
            "date",
            half_even(F.coalesce(F.col("wd_mean"), fallback), 2).alias("predicted"),
            F.coalesce(F.initcap(F.col("first_status")), F.lit("Extrapolated")).alias("type"),
        )
        .orderBy("date")
    )


def projection_kpis(projection: DataFrame) -> DataFrame:
    """Total, daily mean and peak day (earliest on ties) of a projection."""
    return projection.agg(
        F.sum("predicted").alias("total"),
        F.avg("predicted").alias("daily_mean"),
        F.min_by("date", F.struct((-F.col("predicted")).alias("neg"), F.col("date").alias("d"))).alias(
            "peak_date"
        ),
        F.max("predicted").alias("peak_value"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0).drop("_n")
