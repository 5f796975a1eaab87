"""Phrases whose words stand together more often than apart, found by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, over and over.  Words
are counted from the first scan on.  A longer phrase joins in as soon as both
phrases it consists of but for its last or first word have reached the
threshold, in whatever shard that happens, and is counted until its cycle is
complete.  So lengths are counted side by side, and a phrase is never counted
before it can matter.

Tasks learn from a table of hashed places when a phrase joins in.  Phrases that
share a place may be counted without need, but always over exactly one cycle,
so every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.llm.text import Texts, mixed, slices
from kasa.llm.worktable import WorkTable
from kasa.sources.tables import read_table

LONGEST = 4
MIN_COUNT = 30
HELD_SHARE = 80
SCORE_SCALE = 2_000_000
PER_LANGUAGE = 2000
SHARDS = 3
BYTES_AT_ONCE = 2 << 20
NAMED_AT_ONCE = 1 << 20
PLACE_BITS = range(16, 27)
# A key's highest bits hold the number of words less one.
SIZE_SHIFT = 62
PART_BITS = 4
BITMAP_PART = 1 << 15
NEVER = 255

# A-Z in lower case; every character that ends a piece becomes a line feed.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\v\f\r")] = 10


class Pieces:
    """All phrases of one Arrow column of texts; a phrase never leaves its piece."""

    def __init__(self, batch: pa.RecordBatch):
        whole = Texts.of(batch.column("text"))
        data = _PLAIN[whole.data]
        offsets = np.unique(np.concatenate([whole.offsets, np.flatnonzero(data == 10) + 1]))
        self.texts = Texts(data, offsets if len(offsets) > 1 else np.zeros(2, dtype=np.int64))
        self.row = np.searchsorted(whole.offsets, self.texts.starts, side="right") - 1
        self._language = batch.column("language").to_numpy().view(np.uint64)
        self._part = batch.column("part").to_numpy()

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of language and words for each phrase of ``size`` words, and its first word.

        The two highest bits hold ``size`` less one.
        """
        h, at = self.texts.windows(size)
        return mixed(h ^ self._language[self.row[at]]) >> np.uint64(2) | np.uint64(size - 1 << SIZE_SHIFT), at

    def parts(self, at: np.ndarray) -> np.ndarray:
        """The part of all documents that the word belongs to."""
        return self._part[self.row[at]]

    def phrase(self, at: int, size: int) -> bytes:
        words = zip(self.texts.starts[at : at + size], self.texts.ends[at : at + size])
        return b" ".join(self.texts.data[a:b].tobytes() for a, b in words)


def _places(keys: np.ndarray, places: int) -> np.ndarray:
    return (keys & np.uint64(places - 1)).astype(np.int64)


def count_shard(shard: DataFrame, joined: Broadcast, scan: int, shards: int) -> DataFrame:
    """The phrases that this scan counts: ``key``, ``start`` (the scan in which it joined in), ``n``, and ``part`` (of a document with it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = joined.value
        for batch in slices(batches, "text", BYTES_AT_ONCE):
            pieces, since = Pieces(batch), None
            for size in range(1, LONGEST + 1):
                keys, at = pieces.keys(size)
                start = np.zeros(len(at), dtype=np.uint8) if since is None else np.maximum(since[at], since[at + 1])
                since = np.full(len(pieces.texts.starts) + 1, NEVER, dtype=np.uint8)
                since[at] = times[_places(keys, len(times))]
                due = (start <= scan) & (scan < start.astype(np.int64) + shards) & (start < NEVER)
                found, first, n = np.unique(keys[due], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(start[due][first].astype(np.int32)), pa.array(n), pa.array(pieces.parts(at[due][first]))],
                    names=["key", "start", "n", "part"],
                )

    return shard.select("language", "part", "text").mapInArrow(run, "key long, start int, n long, part int")


def places_of(values: Column, rows: DataFrame, places: int) -> np.ndarray:
    """Whether any of the ``values`` has each place; only bitmaps of a fixed total size reach the driver."""
    place = values.bitwiseAND(F.lit(places - 1)) + 1
    parts = (
        rows.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    )
    held = np.zeros(max(places, BITMAP_PART), dtype=bool)
    for row in parts:
        begin = (row["part"] - 1) * BITMAP_PART
        held[begin : begin + BITMAP_PART] = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
    return held[:places]


def frequent_phrases(shards: DataFrame, places: int, n_shards: int) -> DataFrame:
    """``key``, exact count ``n`` and ``part`` of every phrase of up to ``LONGEST`` words that occurs ``MIN_COUNT`` times.

    ``shards`` has ``language`` (a hash), ``text``, ``part`` (of all documents, the
    same for equal texts) and ``shard`` (0 up to ``n_shards``).
    """
    spark = shards.sparkSession
    times = np.full(places, NEVER, dtype=np.uint8)
    table, counts, scan, last_start = WorkTable(spark, "phrase-counts"), None, 0, 0
    while scan < last_start + n_shards:
        joined = spark.sparkContext.broadcast(times)
        new = count_shard(shards.where(F.col("shard") == scan % n_shards), joined, scan, n_shards)
        both = new if counts is None else counts.unionByName(new)
        # What ends its cycle below the threshold is dropped.
        counts = table.replace(
            both.groupBy("key").agg(F.min("start").alias("start"), F.sum("n").alias("n"), F.min("part").alias("part"))
            .where((F.col("n") >= MIN_COUNT) | (F.col("start") + n_shards > scan + 1))
        )
        scan += 1
        # The longest phrases let no others join in.
        shorter = F.shiftrightunsigned("key", SIZE_SHIFT) < LONGEST - 1
        reached = places_of(F.col("key"), counts.where((F.col("n") >= MIN_COUNT) & shorter), places)
        fresh = reached & (times == NEVER)
        times = np.where(fresh, np.uint8(scan), times)
        going = counts.agg(F.max("start")).first()[0]
        last_start = scan if fresh.any() else max(last_start, going or 0)
        joined.unpersist()
    return counts.where(F.col("n") >= MIN_COUNT).select("key", "n", "part")


def named_phrases(shards: DataFrame, counts: DataFrame, places: int) -> DataFrame:
    """Texts of the phrases of two words or more in ``counts``, and the number of words.

    ``key``, ``lang``, ``phrase``, the keys of the two sides of each cut (``cuts``)
    and of the shorter phrases inside (``inside``), once per task or more often;
    rows without ``key`` give the words of a language in ``n_words``.  A phrase is
    looked for only in that part of the documents where one was counted, by its
    hashed place, so a few others come along.
    """
    long = counts.where(F.shiftrightunsigned("key", SIZE_SHIFT) > 0)
    held = places_of(F.shiftleft("key", PART_BITS) + F.col("part"), long, places << PART_BITS)
    shared = shards.sparkSession.sparkContext.broadcast(np.packbits(held, bitorder="little"))
    schema = "key long, lang string, phrase string, cuts array<struct<k:int,left:long,right:long>>, inside array<long>, n_words long"
    arrow = pa.schema([
        ("key", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()),
        ("cuts", pa.list_(pa.struct([("k", pa.int32()), ("left", pa.int64()), ("right", pa.int64())]))),
        ("inside", pa.list_(pa.int64())), ("n_words", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        named: set[int] = set()
        for batch in slices(batches, "text", BYTES_AT_ONCE):
            if len(named) > NAMED_AT_ONCE:
                named.clear()
            pieces, langs, rows = Pieces(batch), batch.column("lang").to_pylist(), []
            words = np.bincount(pieces.row, minlength=len(langs))
            rows += [(None, lang, None, None, None, int(n)) for lang, n in zip(langs, words) if n]
            key_at = {}
            for size in range(1, LONGEST + 1):
                keys, at = pieces.keys(size)
                key_at[size] = np.zeros(len(pieces.texts.starts) + 1, dtype=np.int64)
                key_at[size][at] = keys.view(np.int64)
                if size == 1:
                    continue
                place = (_places(keys, places) << PART_BITS) + pieces.parts(at)
                chosen = (frequent[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                found, first = np.unique(keys[chosen], return_index=True)
                for key, i in zip(found.view(np.int64).tolist(), at[chosen][first].tolist()):
                    if key in named:
                        continue
                    named.add(key)
                    cuts = [(k, int(key_at[k][i]), int(key_at[size - k][i + k])) for k in range(1, size)]
                    inside = [int(key_at[k][i + j]) for k in range(2, size) for j in range(size - k + 1)]
                    rows.append((key, langs[pieces.row[i]], pieces.phrase(i, size).decode(), cuts, inside, None))
            if rows:
                columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return shards.select("language", "lang", "part", "text").mapInArrow(run, schema)


def collocations(documents: DataFrame) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of 2 to ``LONGEST`` words counts ``a`` times; its weakest cut leaves
    parts that count ``l`` and ``r`` times, and the score is ``a`` against both.
    Phrases that mostly stand inside a longer one are left out.  Takes ``text``
    and ``lang``; null languages are ``und``, null and empty texts have no words.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    dealt = documents.select(
        lang.alias("lang"), F.xxhash64(lang).alias("language"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("text").bitwiseAND(F.lit((1 << PART_BITS) - 1)).cast("int").alias("part"),
        (F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard"),
    )
    texts, named = WorkTable(spark, "phrase-shards"), WorkTable(spark, "phrase-names")
    shards = texts.replace(dealt, "shard")
    # About eight places for each phrase that can reach the threshold in texts of common words.
    size = shards.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    places = 1 << min(max(PLACE_BITS.start, int(size // 64).bit_length()), PLACE_BITS.stop - 1)
    counts = frequent_phrases(shards, places, SHARDS)
    names = named.replace(named_phrases(shards, counts, places))
    texts.close()

    words = names.where("key is null").groupBy("lang").agg(F.sum("n_words").alias("n"))
    whole = (
        names.where("key is not null").groupBy("key")
        .agg(*(F.first(c).alias(c) for c in ("lang", "phrase", "cuts", "inside")), F.max("phrase").alias("last"), F.min("phrase").alias("least"))
        .where(F.when(F.col("last") == F.col("least"), True).otherwise(F.raise_error(F.lit("two phrases have one hash")).cast("boolean")))
        .join(counts.select("key", F.col("n").alias("a")), "key")
        .select("key", "lang", "phrase", "cuts", "inside", "a")
        .checkpoint()
    )
    longer = whole.select(F.explode("inside").alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    swallowed = F.coalesce(F.col("longer").cast("decimal(38,0)") * 100 >= F.col("a").cast("decimal(38,0)") * HELD_SHARE, F.lit(False))
    counts = counts.drop("part")
    left, right = (counts.select(F.col("key").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    score = F.expr(f"cast(a as decimal(30,0)) * {SCORE_SCALE} div (cast(l as decimal(30,0)) + r)")
    scored = (
        whole.join(longer, "key", "left").where(~swallowed)
        .select("key", "lang", "phrase", "a", F.inline("cuts"))
        .join(left, "left").join(right, "right")
        .groupBy("key", "lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PER_LANGUAGE)
    # One row per language.
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
