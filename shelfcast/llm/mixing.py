"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words: a share of the whole corpus by
weight, capped at a multiple of the source's own size, with the excess shared
again among the others.  A document's expected number of copies is its
source's target over its source's size.  Those expectations are summed along
the source's documents, one random offset is added, and a document is emitted
once for every integer boundary its stretch of the sum crosses.  Documents are
laid out by size, so short and long ones are drawn in equal proportion and the
words taken stay close to the target.

The position of a document in its source is found without putting a source
into one task: documents are counted per size class and hash bucket, the
counts are summed along the buckets, and only a bucket is ranked as a window.

Defined results: a null size counts 0; the null source is a source of its own
and comes last; documents of a source without words are not taken; repeated
rows are separate documents; an empty table gives an empty result; other
columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import columns_of, read_table, set_aside, words_of

BUCKETS = 64  # hash buckets per source and size class


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], cap: float) -> DataFrame:
    """Targets per source from rows of ``(_source, _source_size)``, one per source.

    ``min(cap * size, level * weight)`` with the level at which the targets
    add up to ``share`` of all sizes.  Sources take the weights in turn, in
    code-point order with null last.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    everywhere = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    # Sources reach their cap in order of cap / weight.  The level is what is left for the
    # uncapped ones over their weight; it rises until the first source stays below its cap.
    limit = F.col("_source_size") * F.lit(float(cap))
    filling = Window.orderBy((F.col("_source_size") / F.col("_weight")).asc(), F.col("_source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (
        weighted.withColumn("_wanted", F.sum("_source_size").over(everywhere) * F.lit(float(share)))
        .withColumn(
            "_level",
            (F.col("_wanted") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
            / (F.sum("_weight").over(everywhere) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))),
        )
        .withColumn("_target", F.least(limit, F.max("_level").over(everywhere) * F.col("_weight")))
        .select("_source", "_source_size", "_target")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    doc_id: str = "doc_id",
    share: float = 1.5,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    cap: float = 2.0,
    seed: int = 20,
) -> DataFrame:
    """``docs`` with a struct ``mix`` of size, source_size, target and copies.

    ``copies`` is how often the mix takes the document.  It depends on the
    rows and the seed only, not on their partitions.
    """
    size = F.coalesce(size.cast("long"), F.lit(0))
    placed = docs.select(
        F.struct(*columns_of(docs)).alias("_doc"),
        F.col(f"`{source}`").alias("_source"),
        F.col(f"`{doc_id}`").alias("_id"),
        size.alias("_size"),
        F.floor(F.log2(size + F.lit(1)) * 4).cast("int").alias("_class"),
        F.pmod(F.xxhash64(F.lit(seed), f"`{doc_id}`"), F.lit(BUCKETS)).cast("int").alias("_bucket"),
    )
    place = ["_source", "_class", "_bucket"]
    buckets = placed.groupBy(*place).agg(F.count(F.lit(1)).alias("_rows"), F.sum("_size").alias("_words"))
    targets = source_targets(buckets.groupBy("_source").agg(F.sum("_words").alias("_source_size")), share, weights, cap)
    along = Window.partitionBy("_source").orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.alias("b")
        .join(targets.alias("t"), F.col("b._source").eqNullSafe(F.col("t._source")), "left")
        .select(*[f"b.{k}" for k in place], "_rows", "_source_size", "_target")
        .withColumn("_start", F.coalesce(F.sum("_rows").over(along), F.lit(0)))
        .drop("_rows")
    )
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy(*place).orderBy("_size", "_id")))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("r._source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    expected = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    position = F.col("_start") + F.col("_rank")
    copies = F.floor(offset + position * expected) - F.floor(offset + (position - 1) * expected)
    same_place = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in place]
    return ranked.alias("r").join(starts.alias("s"), same_place, "left").select(
        "_doc.*",
        F.struct(
            F.col("_size").alias("size"),
            F.col("_source_size").alias("source_size"),
            F.col("_target").alias("target"),
            copies.alias("copies"),
        ).alias("mix"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it."""
    docs, restored = set_aside(docs, "doc_id", "source", "text")
    mixed = mix_sources(docs, F.size(words_of(F.col("text"))), **options)
    repeats = F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))
    return mixed.filter("mix.copies > 0").withColumn("copy", repeats).select(*restored)


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the training mix takes each document, and its source's target in words."""
    docs = read_table(spark, root, "documents")
    sizes = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")).checkpoint()
    return mix_sources(sizes.select("doc_id", "source", "size"), F.col("size")).select(
        "doc_id",
        F.col("mix.size").alias("size"),
        F.col("mix.source_size").alias("source_size"),
        F.col("mix.target").alias("target"),
        (F.col("mix.copies") * F.col("mix.size")).cast("long").alias("taken"),
    )
