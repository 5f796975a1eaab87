"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are split into shards by a vantage-point tree: each node compares
the Hamming distance to its vantage point with its radius.  By the triangle
inequality, a fingerprint inside the radius can only be close to one outside if
it lies next to the border; those visit the outer branch too, so each close pair
meets in at least one shard.  Shards are searched exactly, by smaller trees of
the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.llm.components import connected_components
from kasa.llm.text import Texts, slices
from kasa.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHARD_SIZE = 8192
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 1 << 18
DIRECT_SIZE = 1024

# A tree is a shard number, or (vantage point, radius, inner tree, outer tree).
Tree = int | tuple[np.uint64, int, "Tree", "Tree"]


def fingerprint(words: list[bytes], size: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the hashes of all runs of ``size`` words.

    Fewer words give one run; no words give 0.
    """
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[size - 1 :].tolist() or [len(text)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(starts, ends)], dtype=np.uint64)
    return _majority(hashes)


def _majority(hashes: np.ndarray, at_once: int = 1 << 16) -> int:
    counts = np.zeros(64, dtype=np.int64)
    for begin in range(0, len(hashes), at_once):
        bits = np.unpackbits(hashes[begin : begin + at_once].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of each row's whole ``text``, A-Z in lower case; null is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = Texts.of(batch.column("text"), lower=True)
            found = [fingerprint(rows.row(i).split(), size) for i in range(batch.num_rows)]
            values = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _distance(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point)


def _split(values: np.ndarray, bits: int) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that halve the values best with few on the border; None if none helps."""
    best, cost = None, 0.8
    for point in values[:: max(1, len(values) // 8)][:8]:
        distance = _distance(values, point)
        for radius in np.unique(np.quantile(distance, [0.35, 0.5, 0.65]).astype(int)):
            inner = distance <= radius
            visiting = np.count_nonzero(inner & (distance > radius - bits))
            larger = max(np.count_nonzero(inner), len(values) - np.count_nonzero(inner) + visiting) / len(values)
            if larger + visiting / len(values) / 2 < cost:
                best, cost = (point, int(radius)), larger + visiting / len(values) / 2
    return best


def build_tree(sample: np.ndarray, bits: int, leaf_size: int) -> tuple[Tree, int]:
    """A tree over sampled fingerprints whose shards hold about ``leaf_size`` of them, and its number of shards."""
    shards = 0

    def grow(values: np.ndarray) -> Tree:
        nonlocal shards
        found = _split(values, bits) if len(values) > leaf_size else None
        if found is None:
            shards += 1
            return shards - 1
        point, radius = found
        inner = _distance(values, point) <= radius
        return point, radius, grow(values[inner]), grow(values[~inner])

    return grow(sample), shards


def shards_of(values: np.ndarray, tree: Tree, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that some values belong to or visit, with those values."""
    if not len(values):
        return
    if isinstance(tree, int):
        yield tree, values
        return
    point, radius, inner, outer = tree
    distance = _distance(values, point)
    yield from shards_of(values[distance <= radius], inner, bits)
    yield from shards_of(values[distance > radius - bits], outer, bits)


def close_links(values: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct values within ``bits`` of each other: at most one per value and search."""
    found = _split(values, bits) if len(values) > DIRECT_SIZE else None
    if found is not None:
        point, radius = found
        distance = _distance(values, point)
        yield from close_links(values[distance <= radius], bits)
        yield from close_links(values[distance > radius - bits], bits)
        return
    while len(values) > 1:
        waiting, values = [values[0]], values[1:]
        while waiting and len(values):
            point = waiting.pop()
            near = _distance(values, point) <= bits
            if near.any():
                reached, values = values[near], values[~near]
                yield np.full(len(reached), point), reached
                waiting.extend(reached)


def link_fingerprints(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at ``bits`` or fewer differing bits.

    The tree comes from a bounded sample (at most ``MAX_SAMPLE`` values, the
    first in hash order); every value is searched.
    """
    spark = distinct.sparkSession
    shards = max(1, distinct.count() // SHARD_SIZE)
    size = min(MAX_SAMPLE, shards * SAMPLE_PER_SHARD)
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(size).toArrow().column(0).to_numpy().astype(np.int64)
    tree, shards = build_tree(sample.view(np.uint64), bits, max(SAMPLE_PER_SHARD, size // shards))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, found in shards_of(values, shared.value, bits):
                columns = [pa.array(np.full(len(found), shard)), pa.array(found.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        values = shard.column("fingerprint").to_numpy().view(np.uint64)
        parts = [(np.zeros(0, np.uint64),) * 2, *close_links(values, bits)]
        a, b = (pa.array(np.concatenate(side).view(np.int64)) for side in zip(*parts))
        return pa.table({"a": a, "b": b})

    return distinct.mapInArrow(place, "shard long, fingerprint long").groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most ``bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, its
    own included.  Equal fingerprints are linked once, through their shared
    value, so a large group of copies costs no more than its rows.  Null and
    empty texts have fingerprint 0 and are linked like any other.
    """
    found = fingerprints(documents, size).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), bits))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    merged = linked.join(smallest, "root").select("fingerprint", "smallest_id")
    groups = distinct.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(documents: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near-duplicates, with all its columns.

    Rows that repeat a ``doc_id`` stay or go together.
    """
    dropped = near_duplicates(documents, size, bits).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
