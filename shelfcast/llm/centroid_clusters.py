"""Clustering of whole-number vectors around moving centroids.

Every vector goes to its nearest centroid by a tournament of bisectors.  The
plane halfway between two centroids has a whole-number normal and threshold,
so one sign test tells exactly which of the two is closer.  The winner so far
meets the centroids in ascending order; after ``k - 1`` tests it is the nearest
one, and only its distance is computed.  A vector on a plane stays with the
smaller number.

Tasks send sums and counts per centroid, never vectors, and the driver holds the
centroids alone.

Defined results: vectors of another length than ``width``, null ones and ones
with a null, infinite or not-a-number component take no part, and neither do
those with a scaled component beyond ``LARGEST`` (squared distances must fit 64
bits); repeated rows count and are returned as often as they occur; with fewer
vectors than centroids asked for, every vector starts one; an empty table gives
an empty result; an inertia beyond 64 bits is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import read_table, shared_folder

LARGEST = 1 << 26
ROWS = 2048  # vectors tested together, so that they stay in the processor's cache


def bisectors(centroids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each centroid but the first: normals and thresholds of the planes between it and all before it."""
    squares = (centroids * centroids).sum(axis=1)
    return [(2 * (centroids[j] - centroids[:j]), squares[j] - squares[:j]) for j in range(1, len(centroids))]


def nearest(vectors: np.ndarray, planes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The number of the nearest centroid of each row, by one sign test per plane met."""
    winner = np.zeros(len(vectors), np.int64)
    for j, (normals, thresholds) in enumerate(planes, start=1):
        beyond = np.einsum("ij,ij->i", vectors, normals[winner]) > thresholds[winner]
        winner[beyond] = j
    return winner


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    planes = bisectors(centroids)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            vectors = part.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(part), -1)
            yield part, vectors, nearest(vectors, planes)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and componentwise sum of the vectors nearest to each centroid."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for _, rows, winner in _assigned(batches, centroids):
            order = np.argsort(winner, kind="stable")
            found, starts = np.unique(winner[order], return_index=True)
            totals[found, :width] += np.add.reduceat(rows[order], starts)
            totals[found, width] += np.diff(np.append(starts, len(rows)))
        cluster, part = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "part": part, "total": totals[cluster, part]})

    parts = vectors.select("vector").mapInArrow(sums, "cluster bigint, part bigint, total bigint")
    found = parts.groupBy("cluster", "part").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((k, width + 1), np.int64)
    totals[found["cluster"].to_numpy(), found["part"].to_numpy()] = found["total"].to_numpy()
    return totals[:, width], totals[:, :width]


def move_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay."""
    counts, sums = cluster_sums(vectors, centroids)
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)`` of every vector; distances are squared."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows, winner in _assigned(batches, centroids):
            away = rows - centroids[winner]
            distance = np.einsum("ij,ij->i", away, away)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(winner.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return vectors.select("vec_id", "vector").mapInArrow(measure, "vec_id bigint, cluster int, distance bigint")


def whole_vectors(table: DataFrame, scale: int, width: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``, of the rows that can take part."""
    x = F.col(f"`{vector}`")
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    unfit = lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double") * scale) > LARGEST)
    return table.filter(F.size(x) == width).filter(~F.exists(x, unfit)).select(
        F.col(f"`{vec_id}`").alias("vec_id"), scaled.cast("array<int>").alias("vector")
    )


def first_centroids(vectors: DataFrame, k: int, order: Column) -> np.ndarray:
    """The ``k`` vectors that come first in ``order``; equal places go by the components."""
    first = vectors.orderBy(order, "vector").limit(k).collect()
    return np.array([row.vector for row in first], np.int64)


def embedding_clusters(spark: SparkSession, root: str, k: int = 40, rounds: int = 5, scale: int = 256, width: int = 64) -> DataFrame:
    """The cluster of every embedding, with the spread of its cluster and of all."""
    at = shared_folder(spark, "clusters")
    whole_vectors(read_table(spark, root, "embeddings"), scale, width).write.parquet(f"{at}/vectors")
    vectors = spark.read.parquet(f"{at}/vectors")
    centroids = first_centroids(vectors, k, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256).asc_nulls_last())
    centroids = centroids.reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(vectors, centroids)
    assign(vectors, centroids).write.parquet(f"{at}/assigned")
    assigned = spark.read.parquet(f"{at}/assigned")
    spread = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38, 0)")).alias("spread"))
    inertia = {row.cluster: int(row.spread) for row in spread.collect()}  # one number per centroid
    fits = lambda n: n if n < 1 << 63 else None
    about = spark.createDataFrame(
        [
            (j, fits(inertia.get(j, 0)), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for j, c in enumerate(centroids.tolist())
        ],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    # One row per centroid, so the broadcast does not grow with the vectors.
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
