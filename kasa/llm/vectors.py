"""Near-duplicate embeddings: sign hashing in several tables, exact cosines, connected components.

Only vectors of equal label are compared.  Vectors are first dealt into blocks
that fit a task; within a block, random hyperplanes give each vector one bucket
per table, and vectors that share a bucket are compared exactly.  The number of
planes follows the number of vectors, the number of tables the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.llm.components import connected_components
from kasa.sources.tables import read_table

MIN_COSINE = 0.98
RECALL = 0.9995
BLOCK_SIZE = 1 << 17
BUCKET_SIZE = 16
CELLS_AT_ONCE = 1 << 21
KEYS = ["label", "dims", "deal", "bucket", "cell_a", "cell_b"]


def tables_needed(planes: int, cosine: float, recall: float = RECALL) -> int:
    """Tables after which a pair of this cosine has shared a bucket with probability ``recall``."""
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return 1 if together >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def buckets(vectors: np.ndarray, planes: int, tables: int, seed: int) -> np.ndarray:
    """One bucket number per vector (rows) and table (columns)."""
    normals = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return sides @ (1 << np.arange(planes, dtype=np.int64))


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each linked pair in ``root`` (the smallest index of each set)."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def link_block(
    vectors: np.ndarray, copies: np.ndarray, cosine: float, apart: np.ndarray, earlier: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Links within one block: for each vector the number of copies it is linked to, and a root that its links reach.

    ``apart``: if not constant, only pairs that differ in it are compared.
    ``earlier``: buckets of deals before this one; a pair that shares any has been compared there.
    """
    unit = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    planes = max(1, math.ceil(math.log2(max(2, len(vectors)) / BUCKET_SIZE)))
    bucket = buckets(vectors, planes, tables_needed(planes, cosine), seed=1)
    seen_before = np.concatenate([earlier, bucket], axis=1)
    links, root = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors))
    split = bool((apart != apart[0]).any()) if len(apart) else False
    for table in range(bucket.shape[1]):
        order = np.argsort(bucket[:, table], kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order, table])) + 1
        bounds = [0, *cuts.tolist(), len(order)]
        for begin, end in zip(bounds, bounds[1:]):
            members = order[begin:end]
            step = max(1, CELLS_AT_ONCE // (end - begin))
            for at in range(0, len(members) if len(members) > 1 else 0, step):
                rows = members[at : at + step]
                near = vectors[rows] @ vectors[members].T >= cosine * np.outer(unit[rows], unit[members])
                near[np.arange(len(rows)), at + np.arange(len(rows))] = False
                i, j = np.nonzero(near)
                i, j = rows[i], members[j]
                new = np.ones(len(i), dtype=bool)
                for column in range(earlier.shape[1] + table):
                    new &= seen_before[i, column] != seen_before[j, column]
                if split:
                    new &= apart[i] != apart[j]
                i, j = i[new], j[new]
                np.add.at(links, i, copies[j])
                _merge(root, i, j)
    return links, root


def link_vectors(distinct: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Links among distinct vectors (``node``, ``label``, ``embedding``, ``copies``).

    Returns ``node``, ``root`` (a node reached over links found in one block) and
    ``links`` (copies linked to directly, found in that block).  A label with more
    vectors than a block is dealt several times over blocks by hyperplanes; a
    block that is still too large is cut in parts and each pair of parts is
    compared on its own, so no task grows with a hot group.
    """
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes = max(0, math.ceil(math.log2(max(1, largest) / BLOCK_SIZE)))
    deals = tables_needed(planes, cosine)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                rows = batch.filter(pa.array(dims == size))
                found = buckets(_matrix(rows.column("embedding")), planes, deals, seed=0)
                for k in range(deals):
                    earlier = pa.FixedSizeListArray.from_arrays(pa.array(found[:, :k].ravel()), k) if k else None
                    lists = earlier.cast(pa.list_(pa.int64())) if k else pa.array([[]] * len(found), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(np.full(len(found), k)), pa.array(found[:, k]), lists],
                        names=[*rows.schema.names, "deal", "bucket", "earlier"],
                    )

    sized = distinct.select("node", "label", "copies", "embedding", F.size("embedding").cast("long").alias("dims"))
    dealt = sized.mapInArrow(
        deal,
        f"node long, label {distinct.schema['label'].dataType.simpleString()}, copies long, embedding array<float>,"
        " dims long, deal long, bucket long, earlier array<long>",
    )
    part = F.lit(0)
    cells = dealt.withColumn("part", part.cast("long")).withColumn("cell_a", F.lit(0)).withColumn("cell_b", F.lit(0))
    if planes:
        keys = KEYS[:4]
        crowded = dealt.groupBy(*keys).count().where(F.col("count") > 2 * BLOCK_SIZE)
        crowded = crowded.select(*keys, F.ceil(F.col("count") / BLOCK_SIZE).alias("parts"))
        cells = (
            dealt.join(crowded, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("cell_a", F.least("part", "other")).withColumn("cell_b", F.greatest("part", "other"))
        )

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        earlier = np.array(block.column("earlier").to_pylist(), dtype=np.int64).reshape(block.num_rows, -1)
        nodes = block.column("node").to_numpy()
        vectors = _matrix(block.column("embedding").combine_chunks())
        links, root = link_block(vectors, block.column("copies").to_numpy(), cosine, block.column("part").to_numpy(), earlier)
        linked = links > 0
        return pa.table({"node": nodes[linked], "root": nodes[root][linked], "links": links[linked]})

    columns = ["node", "copies", "embedding", "part", "earlier", *KEYS]
    return cells.select(*columns).groupBy(*KEYS).applyInArrow(compare, "node long, root long, links long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Equal vectors are compared once and counted as often as they occur.  Rows
    without a label or direction (null, zero or non-finite components) link with
    nothing and are kept.  Rows that repeat a ``vec_id`` are vectors of their own.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding"))
    good = F.col("label").isNotNull() & usable("embedding")
    distinct = (
        rows.where(good).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    links = link_vectors(distinct, cosine).checkpoint()
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (
        distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
        .select("label", "embedding", "copies", "links", "first_id", F.coalesce("root", "node").alias("root"))
    )
    smallest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = nodes.join(smallest, "root").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    linked = rows.where(good).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
