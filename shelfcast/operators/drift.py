"""How far the distribution of each model feature has moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import work_dir


def feature_drift(rows: DataFrame, features: list[str], recent: str, digits: int = 6) -> DataFrame:
    """Per feature: rows and mean of both sides, and the largest gap between their cumulative shares.

    ``recent`` names a boolean column that tells the sides apart.  ``drift`` is the
    two-sample Kolmogorov-Smirnov distance over all values, without binning.  Rows
    are counted per distinct value first.  The values are then dealt out in ranges,
    running sums are taken within a range and start from the sums of those before,
    so no feature's values meet in one task.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), digits).alias("value")) for f in features])
    side = lambda is_recent: F.count_if(F.col("recent") if is_recent else ~F.col("recent"))
    counts = (
        rows.select(F.col(recent).alias("recent"), F.explode(pairs).alias("pair"))
        .groupBy("pair.feature", "pair.value")
        .agg(side(False).alias("history"), side(True).alias("latest"))
    )
    work_dir(rows.sparkSession)
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = counts.repartitionByRange(ranges, "feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()

    sides = ("history", "latest")
    parts = placed.groupBy("feature", "part").agg(
        *[F.sum(c).alias(c) for c in sides], *[F.sum(F.col(c) * F.col("value")).alias(f"{c}_sum") for c in sides]
    )
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")  # one row per range
    starts = parts.select(
        "feature", "part",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sides],
        *[F.sum(c).over(whole).alias(f"{c}_rows") for c in sides],
        *[F.sum(f"{c}_sum").over(whole).alias(f"{c}_total") for c in sides],
    )
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("feature", "part", *[F.sum(c).over(upto).alias(c) for c in sides])
    share = lambda c: F.try_divide(F.col(c) + F.col(f"{c}_before"), F.col(f"{c}_rows"))
    any_of = lambda c: F.max(c).alias(c)  # the same on every row of a feature
    found = running.join(starts, ["feature", "part"]).groupBy("feature").agg(
        *[any_of(f"{c}_{what}") for c in sides for what in ("rows", "total")],
        F.max(F.abs(share("history") - share("latest"))).alias("drift"),
    )
    named = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    count = lambda c: F.coalesce(F.col(f"{c}_rows"), F.lit(0))
    mean = lambda c: F.try_divide(F.col(f"{c}_total"), F.col(f"{c}_rows"))
    return named.join(found, "feature", "left").select(
        "feature", count("history").alias("n_history"), count("latest").alias("n_recent"),
        mean("history").alias("mean_history"), mean("latest").alias("mean_recent"), "drift",
    )
