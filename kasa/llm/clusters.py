"""Clusters of integer vectors around centroids, by a distance matrix that is kept up to date.

Each vector's exact dot products with all centroids are stored.  When the
centroids move, a dot product changes only by the components that moved, so a
round costs those components and not the whole product; the nearest centroid
then follows from ``|v|^2 - 2 v.c + |c|^2`` in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.llm.worktable import WorkTable
from kasa.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = "2"
# Components beyond this would let squared distances leave 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` rounded down, of the vectors that can be clustered.

    Left out are vectors that are null, of another length, or with a component
    that is null, not finite, or beyond ``LARGEST`` after scaling.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where((F.size("embedding") == dimensions) & fits).select("vec_id", whole.alias("v"))


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS, seed: str = SEED) -> np.ndarray:
    """The vectors whose seeded id has the smallest hash, in hash order; fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = whole.orderBy(order, "v").limit(clusters).select("v").collect()
    return np.array([row.v for row in rows], dtype=np.int64)


def moved(rows: DataFrame, change: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """Update the stored dot products by the centroids' ``change`` and choose each vector's nearest centroid again."""
    schema = "vec_id long, v array<int>, dots array<long>, cluster int, distance long"

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel(), kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = (centroids**2).sum(axis=1)
        for batch in batches:
            if not batch.num_rows:
                continue
            v = batch.column("v").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            dots = batch.column("dots").flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for k in np.flatnonzero(change.any(axis=1)):
                parts = np.flatnonzero(change[k])
                dots[:, k] += v[:, parts] @ change[k, parts]
            far = (v**2).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), batch.column("v"), lists(dots, pa.int64()),
                    pa.array(nearest.astype(np.int32)), pa.array(far[np.arange(len(far)), nearest]),
                ],
                names=["vec_id", "v", "dots", "cluster", "distance"],
            )

    return rows.select("vec_id", "v", "dots").mapInArrow(run, schema)


def means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to its vectors' mean, rounded down; one without vectors stays.

    Only the sums, one row per cluster, reach the driver.
    """
    sums = [F.sum(F.col("v")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(centroids.shape[1])]
    out = centroids.copy()
    for row in rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        out[row.cluster] = [int(total) // row.n for total in row[2:]]
    return out


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Takes ``vec_id`` (long) and ``embedding``; :func:`whole_vectors` says which
    vectors are left out.  Rows that repeat are vectors of their own; a null id
    counts as an empty one.  The digest is that of the final centroid's components.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors)
    centroids = first_centroids(whole, clusters)
    if not len(centroids):
        return whole.selectExpr(
            "vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256"
        )
    state = WorkTable(spark, "clusters")
    zero = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    rows = state.replace(moved(whole.withColumn("dots", zero), centroids, centroids))
    for _ in range(rounds):
        later = means(rows, centroids)
        if (later == centroids).all():
            break
        rows = state.replace(moved(rows, later - centroids, later))
        centroids = later
    spread = rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    total = sum(row.inertia for row in spread)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame(
        [(row.cluster, row.inertia, total, digests[row.cluster]) for row in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # The summary has one row per centroid.
    return rows.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and spread of every embedding."""
    return clustered(read_table(spark, folder, "embeddings"))
