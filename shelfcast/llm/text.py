"""Column expressions and readers shared by the corpus operators."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import work_dir

# A word is a maximal run of characters other than ASCII white space.
WORD_BREAK = "[ \\t-\\r]+"

FILTER_BITS = 1 << 25  # 4 MB


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def free_prefix(df: DataFrame, start: str = "_") -> str:
    """A prefix that no column of ``df`` begins with, for working columns."""
    while any(c.lower().startswith(start) for c in df.columns):
        start += "_"
    return start


def columns_of(df: DataFrame) -> list[Column]:
    """Every column of ``df`` by its exact name."""
    return [F.col(f"`{c}`") for c in df.columns]


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with every column but the ``used`` ones renamed, so that results of any name can join them.

    Also returns the columns that bring the old names back, in their old order.
    """
    names = {c: c if c in used else f"other{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), [F.col(n).alias(c) for c, n in names.items()]


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path for written intermediate tables, in the session's shared checkpoint folder."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def hash_filter(df: DataFrame, column: str) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits, whatever the size of ``df``, that lets every 64-bit hash in ``column`` pass.

    Others pass now and then, so it only saves work and never decides.
    """
    slot = F.pmod(column, F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")
    words = df.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` a ``hash_filter`` lets pass."""
    slot = hashes % FILTER_BITS
    return ((bits[slot >> 6] >> (slot & 63)) & 1).astype(bool)
