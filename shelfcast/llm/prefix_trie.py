"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Turns are laid out in blocks of
``WIDTH`` positional columns, and one ROLLUP over those columns aggregates all
prefixes of all conversations together; the grouping id tells a node's depth.  A
longer conversation goes on in further blocks, whose rows are keyed by the node
that the block before ended in, so blocks of any depth share the same pass.

Sums over subtrees come from a second ROLLUP.  Each node belongs to its smallest
member, and from its first own node on a conversation owns the rest of its path.
So a subtree's total is the total of what its members own, less what the node's
own member has above it.

A turn is known by the SHA-256 of role and text, a node by 128 bits folded from the
digests on its path; texts are read once and never shuffled.  Running numbers and
folds along a conversation are taken in stretches, so a very long one is spread
over many tasks.  Only the digest of a long list of ids is computed by one task,
which streams through it.

Defined results: turns are ordered by their number, null first, then by digest; a
null role or text counts as empty; turns without a conversation id take no part;
repeated rows are turns of their own; empty tables give an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import shared_folder

WIDTH = 8  # turns per block
STRETCH = 4096  # neighbours along a conversation that one task handles

SLOTS = [f"t{n}" for n in range(WIDTH)]

PREFIXES = """
SELECT block, hi, lo, {slots}, {values}, {width} - bit_count(grouping_id()) AS reached
FROM {{rows}}
GROUP BY block, hi, lo, ROLLUP ({slots})
"""


def before(rows: DataFrame, part: Column, order: list, columns: list[str], fold: Callable, join: Callable) -> DataFrame:
    """``rows`` with ``before_<column>``: the fold of each column over the earlier rows of the conversation.

    ``part`` numbers stretches of the conversation in the same order.  Folds
    start at 0, and ``join`` combines two of them.
    """
    rows = rows.withColumn("part", part)
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda window: [F.coalesce(fold(c).over(window), F.lit(0)) for c in columns]
    parts = rows.groupBy("conv_id", "part").agg(*[fold(c).alias(c) for c in columns])
    starts = parts.select("conv_id", "part", *[v.alias(f"start_{c}") for v, c in zip(so_far(across), columns)])
    inside = rows.select("*", *[v.alias(f"inside_{c}") for v, c in zip(so_far(within), columns)])
    return inside.join(starts, ["conv_id", "part"]).select(
        *[F.col(c) for c in rows.columns if c != "part"],
        *[join(F.col(f"start_{c}"), F.col(f"inside_{c}")).alias(f"before_{c}") for c in columns],
    )


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and block: the node it starts from (``hi, lo``) and up to ``WIDTH`` turns.

    ``end_hi`` and ``end_lo`` fold the block's own turns.  Conversations listed
    in ``conversations`` have a first block even without turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    told = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("bytes"), F.unhex(digest).alias("digest"), F.lit(1).alias("one")
    )
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62)))
    placed = before(told, stretch, [F.col("turn").asc_nulls_first(), "digest"], ["one"], F.sum, lambda a, b: a + b)
    place = F.col("before_one")
    half = lambda n: F.xxhash64(F.lit(n), place, "digest")
    placed = placed.select(
        "conv_id", F.floor(place / WIDTH).alias("block"), (place % WIDTH).alias("slot"), "bytes", half(0).alias("hi"), half(1).alias("lo")
    )
    if conversations is not None:
        alone = conversations.filter(F.col("conv_id").isNotNull()).select("conv_id", F.lit(0).cast("long").alias("block"))
        placed = placed.unionByName(alone, allowMissingColumns=True)
    at = lambda n, c: F.max(F.when(F.col("slot") == n, F.col(c))).alias(f"{c}{n}")
    blocks = placed.groupBy("conv_id", "block").agg(
        *[F.coalesce(F.bit_xor(c), F.lit(0)).alias(f"end_{c}") for c in ("hi", "lo")],
        *[at(n, c) for n in range(WIDTH) for c in ("hi", "lo", "bytes")],
    )
    keyed = before(blocks, F.floor(F.col("block") / STRETCH), ["block"], ["end_hi", "end_lo"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    turn = lambda n: F.when(F.col(f"hi{n}").isNotNull(), F.struct(F.col(f"hi{n}").alias("hi"), F.col(f"lo{n}").alias("lo"), F.col(f"bytes{n}").alias("bytes")))
    return keyed.select(
        "conv_id", "block", F.col("before_end_hi").alias("hi"), F.col("before_end_lo").alias("lo"), "end_hi", "end_lo",
        *[turn(n).alias(slot) for n, slot in enumerate(SLOTS)],
    )


def all_prefixes(rows: DataFrame, values: str) -> DataFrame:
    """Aggregates ``values`` (SQL) of every prefix: ``hi, lo`` of its node and of the one above, depth and last turn's bytes."""
    query = PREFIXES.format(slots=", ".join(SLOTS), values=values, width=WIDTH)
    found = rows.sparkSession.sql(query, rows=rows)
    last = F.get(F.array(*SLOTS), F.col("reached") - 1)
    fold = lambda half: _xor([F.col(half), *[F.coalesce(F.col(f"{slot}.{half}"), F.lit(0)) for slot in SLOTS]])
    above = lambda half: F.when(F.col("reached") > 0, F.col(f"node_{half}").bitwiseXOR(F.col(f"last.{half}")))
    return (
        found.withColumn("last", last)
        # A shorter conversation has no turn in the last column; deeper blocks start at a node already counted.
        .filter(F.when(F.col("reached") == 0, F.col("block") == 0).otherwise(F.col("last").isNotNull()))
        .withColumns({"node_hi": fold("hi"), "node_lo": fold("lo")})
        .withColumns({"up_hi": above("hi"), "up_lo": above("lo")})
        .withColumn("depth", F.col("block") * WIDTH + F.col("reached"))
        .withColumn("bytes", F.coalesce("last.bytes", F.lit(0)))
        .drop("block", "hi", "lo", "reached", "last", *SLOTS)
        .withColumnsRenamed({"node_hi": "hi", "node_lo": "lo"})
    )


def _xor(parts: list[Column]) -> Column:
    out = parts[0]
    for part in parts[1:]:
        out = out.bitwiseXOR(part)
    return out


def ended_digests(blocks: DataFrame) -> DataFrame:
    """``(hi, lo, ends_sha256)``: per node the SHA-256 of the ids that end there, ascending and comma-joined."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        row = lambda: pa.RecordBatch.from_pydict({"hi": [node[0]], "lo": [node[1]], "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            hi, lo, ids = (batch.column(n).to_numpy() for n in range(3))
            starts = np.flatnonzero((np.diff(hi, prepend=0) != 0) | (np.diff(lo, prepend=0) != 0) | (np.arange(len(hi)) == 0))
            done: list[tuple] = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(hi)]):
                listed = ",".join(map(str, ids[start:end].tolist())).encode()
                here = (int(hi[start]), int(lo[start]))
                if here == node:
                    state.update(b"," + listed)
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = here, hashlib.sha256(listed)
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(("hi", "lo", "ends_sha256"), map(list, zip(*done)))))
        if node is not None:
            yield row()

    ends = blocks.groupBy("conv_id").agg(F.bit_xor("end_hi").alias("hi"), F.bit_xor("end_lo").alias("lo")).select("hi", "lo", "conv_id")
    return ends.repartition("hi", "lo").sortWithinPartitions("hi", "lo", "conv_id").mapInArrow(digest, "hi bigint, lo bigint, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    A node is named by its smallest member ``conv_id`` and its ``depth``.
    ``saved_tokens`` counts UTF-8 bytes that its subtree need not repeat: for each
    node, the bytes of its last text once per member beyond the first.
    """
    spark, at = turns.sparkSession, shared_folder(turns.sparkSession, "prefixes")
    turn_blocks(turns, conversations).write.parquet(f"{at}/blocks")
    blocks = spark.read.parquet(f"{at}/blocks")
    node = ["hi", "lo"]

    all_prefixes(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").write.parquet(f"{at}/nodes")
    nodes = spark.read.parquet(f"{at}/nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("up_hi").alias("hi"), F.col("up_lo").alias("lo")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, node, "left").withColumns(
        {
            "n_children": F.coalesce("n_children", F.lit(0)),
            "leaf": F.col("n_children").isNull().cast("long"),
            "saved": (F.col("n_convs") - 1) * F.col("bytes"),
        }
    )
    sums = ["leaf", "saved"]
    owned = nodes.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in sums])
    below = all_prefixes(blocks.join(owned, "conv_id"), "sum(leaf) AS all_leaf, sum(saved) AS all_saved").select(*node, "all_leaf", "all_saved")
    nodes = before(nodes, F.floor(F.col("depth") / STRETCH), ["depth"], sums, F.sum, lambda a, b: a + b)
    parents = nodes.select(F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, node)
        .join(ended_digests(blocks), node, "left")
        .join(parents, ["up_hi", "up_lo"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            (F.col("all_leaf") - F.col("before_leaf")).alias("n_leaves"),
            (F.col("all_saved") - F.col("before_saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
