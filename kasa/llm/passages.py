"""Passages that repeat across documents, also with small changes, by collinear chaining.

Runs of five words are hashed and a spread-out choice of them (the smallest
hash of every eight neighbours) serves as seeds; any twelve equal words hold one.
Runs of 25 words are chosen likewise, so that any fifty equal words hold one.
Each seed is joined with its first occurrence in the corpus.  In each document,
seeds that follow each other in the same earlier document are chained, each to
the best predecessor within reach, with a cost for gaps; a Fenwick tree finds it.
The chains are then aligned word by word, which closes the gaps and finds their
exact ends.

The parts of a passage may first stand in different documents, none of which
holds all of it.  So where all seeds in a run of fifty words repeat, that run is
joined with its first occurrence, too: fifty equal words are always found.

The first document of a passage (by ``doc_id``) is never named for it, so what
is cut elsewhere stays there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.llm.text import Texts, mixed, slices
from kasa.llm.worktable import WorkTable, release_finished
from kasa.sources.tables import read_table

MIN_WORDS = 50
SEED_WORDS = 5
LONG_SEED_WORDS = MIN_WORDS // 2
# How many neighbouring runs of each length one is chosen from.
NEIGHBOURS = {SEED_WORDS: 8, LONG_SEED_WORDS: MIN_WORDS - LONG_SEED_WORDS + 1}
MIN_SIMILARITY = 0.8
MIN_CHAIN = 11
MAX_GAP = 30
GAP_COST = 0.1
MARGIN = 40
WORD_BYTES = 2
# A bitmap has at least this many places for each value, as long as it stays within 2^30 places (128 MB).
PLACES_PER_VALUE = 16
MAX_BITMAP_BITS = 1 << 30
PART_BITS = 1 << 15


def seeds(texts: Texts, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen runs of ``size`` words of all rows, and the index of their first words."""
    h, at = texts.windows(size)
    if not len(h):
        return h, at
    row = np.searchsorted(texts.rows, at, side="right")
    width = min(NEIGHBOURS[size], len(h))
    groups = np.lib.stride_tricks.sliding_window_view(mixed(h), width)
    within = row[: len(groups)] == row[width - 1 :]
    chosen = np.unique((np.arange(len(groups)) + groups.argmin(axis=1))[within])
    # Rows with fewer runs than a group of neighbours give all they have.
    few = np.bincount(row, minlength=len(texts.rows) + 1)[row] < width
    chosen = np.union1d(chosen, np.flatnonzero(few))
    return h[chosen], at[chosen]


def whole_runs(texts: Texts, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the runs of ``MIN_WORDS`` words that can repeat.

    Equal runs hold equal seeds.  So a run that repeats holds a chosen run of 25
    words, and all seeds chosen within it are in the bitmap ``repeated``.
    """
    h, at = seeds(texts, LONG_SEED_WORDS)
    at = at[_holds(repeated, h)]
    if not len(at):
        return h[:0], at
    # A run of fifty holds the chosen run if it begins at most 25 words before it.
    near = _between(at - MIN_WORDS + LONG_SEED_WORDS, at, len(texts.starts))
    h, at = seeds(texts)
    at = at[~_holds(repeated, h)]
    # It holds a seed and all the neighbours that the seed was chosen from if it reaches this far around it.
    reach = NEIGHBOURS[SEED_WORDS] - 1
    near &= ~_between(at + SEED_WORDS + reach - MIN_WORDS, at - reach, len(texts.starts))
    h, at = texts.windows(MIN_WORDS)
    return h[near[at]], at[near[at]]


def needed_runs(h: np.ndarray, at: np.ndarray, repeated: np.ndarray, following: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Of the runs of ``MIN_WORDS`` words in the bitmap ``repeated``, as many as cover the same words.

    Where each run first stands right after the one before it, in one document,
    both ends and every 25th between them do.  ``following`` holds such
    neighbours; without it all runs stay.
    """
    known = _holds(repeated, h)
    h, at = h[known], at[known]
    if following is None or not len(h):
        return h, at
    begins = np.append(True, (np.diff(at) != 1) | ~_holds(following, _neighbours(h[:-1], h[1:])))
    place = np.arange(len(h)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
    needed = (place % LONG_SEED_WORDS == 0) | np.append(begins[1:], True)
    return h[needed], at[needed]


def _neighbours(h: np.ndarray, following: np.ndarray) -> np.ndarray:
    return h ^ (following >> np.uint64(7))


def following_runs(first: DataFrame) -> DataFrame:
    """Hashes, as of ``_neighbours``, of runs that first stand one word apart in the same document."""
    before = F.lag(F.struct("seed", "other_at")).over(Window.partitionBy("other").orderBy("other_at"))
    return (
        first.withColumn("before", before).where("before.other_at = other_at - 1")
        .select(F.col("before.seed").bitwiseXOR(F.shiftrightunsigned("seed", 7)).alias("seed"))
    )


def _between(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges, their ends included."""
    change = np.bincount(np.maximum(first, 0), minlength=n + 1) - np.bincount(np.maximum(last + 1, 0), minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def seed_table(documents: DataFrame, repeated: Broadcast | None = None, whole: bool = False, runs: Broadcast | None = None) -> DataFrame:
    """``seed``, ``doc_id``, ``at`` (index of the first word) and ``size`` (words) of runs, A-Z in lower case.

    These are the chosen runs of both lengths, only those in the bitmap
    ``repeated`` if it is given, or with ``whole`` the runs of ``whole_runs``.
    With the bitmaps ``runs`` both are given, the latter as ``needed_runs`` leaves them.
    """
    sizes = (MIN_WORDS,) if whole else (SEED_WORDS, LONG_SEED_WORDS, MIN_WORDS) if runs else (SEED_WORDS, LONG_SEED_WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = Texts.of(batch.column("text"), lower=True)
            for size in sizes:
                h, at = whole_runs(rows, repeated.value) if size == MIN_WORDS else seeds(rows, size)
                if size == MIN_WORDS and runs:
                    h, at = needed_runs(h, at, *runs.value)
                elif size != MIN_WORDS and repeated:
                    known = _holds(repeated.value, h)
                    h, at = h[known], at[known]
                row = np.searchsorted(rows.rows, at, side="right") - 1
                columns = [
                    pa.array(h.view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                    pa.array((at - rows.rows[row]).astype(np.int32)), pa.array(np.full(len(h), size, dtype=np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["seed", "doc_id", "at", "size"])

    return documents.select("doc_id", "text").mapInArrow(run, "seed long, doc_id long, at int, size int")


def first_places(found: DataFrame) -> DataFrame:
    """First occurrence (``other``, ``other_at``) of each ``seed`` that several documents hold."""
    return (
        # Unlike the smallest struct, these add up in a hash table, without sorting every row.
        found.groupBy("seed").agg(F.min("doc_id").alias("other"), F.min_by("at", "doc_id").alias("other_at"), F.max("doc_id").alias("last"))
        .where("other != last").drop("last")
    )


def bitmap_of(values: DataFrame, count: int) -> np.ndarray:
    """A bitmap in which the place of every value (a hash, the only column) is set; its size follows their ``count``.

    Others may share a place, so what it holds has to be checked afterwards.
    """
    size = min(max(1 << (PLACES_PER_VALUE * count).bit_length(), PART_BITS), MAX_BITMAP_BITS)
    place = F.col(values.columns[0]).bitwiseAND(F.lit(size - 1)) + 1
    parts = (
        values.select(place.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator()
    )
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in parts:
        # Parts are counted from 1.
        begin = (row["part"] - 1) * PART_BITS // 8
        bits[begin : begin + PART_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.view(np.int64) & (len(bitmap) * 8 - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def word_codes(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The words of each wanted document as 16-bit codes in one binary value, small enough to move.

    ``wanted`` is a bitmap of hashed ids; a few other documents may come along.
    """
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(_holds(shared.value, batch.column("hash").to_numpy()))) for batch in batches)
        for batch in slices(chosen, "text"):
            rows = Texts.of(batch.column("text"), lower=True)
            data = pa.py_buffer((rows.word_hashes >> np.uint64(48)).astype(np.uint16).tobytes())
            offsets = pa.py_buffer((rows.rows * WORD_BYTES).astype(np.int32).tobytes())
            codes = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [None, offsets, data])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), codes], names=["doc_id", "words"])

    return documents.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInArrow(run, "doc_id long, words binary")


class BestInRange:
    """A Fenwick tree that finds the largest value in a range of places, where values can also be taken out."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, places: int):
        self._values = [self.NOTHING] * (places + 1)
        self._best = [self.NOTHING] * (places + 1)

    def put(self, place: int, value: tuple[float, int] = NOTHING) -> None:
        """Set the value of a place (counted from 1), or take it out."""
        self._values[place] = value
        while place < len(self._best):
            best, step, span = self._values[place], 1, place & -place
            while step < span:
                best = max(best, self._best[place - step])
                step <<= 1
            self._best[place] = best
            place += span

    def best(self, first: int, last: int) -> tuple[float, int]:
        found = self.NOTHING
        while last >= first:
            span = last & -last
            if last - span + 1 >= first:
                found = max(found, self._best[last])
                last -= span
            else:
                found = max(found, self._values[last])
                last -= 1
        return found


def best_chains(x: np.ndarray, y: np.ndarray, size: np.ndarray) -> list[list[int]]:
    """Split matches into chains that rise in both documents.

    Match k covers ``size[k]`` words from word ``x[k]`` of one document and
    ``y[k]`` of the other; matches come sorted by ``x``.  The predecessor of each
    match is the best one that ends at most ``MAX_GAP`` words before it in both
    documents, by the words its chain covers less the cost of the gaps.
    """
    ends = np.sort(y + size)
    place = np.empty(len(x), dtype=np.int64)
    place[np.argsort(y + size, kind="stable")] = np.arange(1, len(x) + 1)
    lowest, highest = np.searchsorted(ends, y - MAX_GAP) + 1, np.searchsorted(ends, y + size)
    leaving = np.argsort(x + size, kind="stable").tolist()
    x, y, size, place, lowest, highest = (values.tolist() for values in (x, y, size, place, lowest, highest))
    tree, gone = BestInRange(len(x)), 0
    score, before = [float(n) for n in size], [-1] * len(x)
    for k in range(len(x)):
        while x[leaving[gone]] + size[leaving[gone]] < x[k] - MAX_GAP:
            tree.put(place[leaving[gone]])
            gone += 1
        b = tree.best(lowest[k], highest[k])[1]
        if b >= 0:
            gaps = x[k] - x[b] - size[b], y[k] - y[b] - size[b]
            total = score[b] + size[k] + min(*gaps, 0) - GAP_COST * sum(max(gap, 0) for gap in gaps)
            if x[b] < x[k] and y[b] < y[k] and min(gaps) + size[k] > 0 and total > size[k]:
                score[k], before[k] = total, b
        # What a gap costs is the difference of its ends, so each match can carry its own part.
        tree.put(place[k], (score[k] + GAP_COST * (x[k] + y[k] + 2 * size[k]), k))
    chains, free = [], [True] * len(x)
    for k in sorted(range(len(x)), key=lambda k: -score[k]):
        chain = []
        while k >= 0 and free[k]:
            free[k] = False
            chain.append(k)
            k = before[k]
        if chain:
            chains.append(chain[::-1])
    return chains


def chain_matches(doc: np.ndarray, other: np.ndarray, x: np.ndarray, y: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Chains among the seed matches of many documents, as rows: ``doc``, ``other``, then begin and end in each.

    ``words`` is the length of each seed.  Runs of ``MIN_WORDS`` are passages as
    they are.  Where they overlap, only as many stay as cover the same words, and
    chains within those words are left out, as they would find nothing more.
    """
    whole = words == MIN_WORDS
    runs = _covering(_joined(*(values[whole] for values in (doc, other, x, y, words)), by_distance=True))
    chains = _chains(_joined(*(values[~whole] for values in (doc, other, x, y, words))))
    if len(runs) and len(chains):
        # Documents one after the other on a single axis.
        width = max(runs[:, 3].max(), chains[:, 3].max()) + 1
        ids = np.unique(doc)
        begin, end = (np.searchsorted(ids, runs[:, 0]) * width + runs[:, side] for side in (2, 3))
        first = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
        begin, end = begin[first], end[np.append(first[1:], len(end)) - 1]
        base = np.searchsorted(ids, chains[:, 0]) * width
        around = np.searchsorted(begin, base + chains[:, 2], side="right") - 1
        chains = chains[(around < 0) | (base + chains[:, 3] > end[around])]
    return np.concatenate([runs, chains])


def _joined(
    doc: np.ndarray, other: np.ndarray, x: np.ndarray, y: np.ndarray, words: np.ndarray, by_distance: bool = False
) -> np.ndarray:
    """Matches as rows like those of chains; neighbours at an equal distance in both documents are one match."""
    if not len(doc):
        return np.zeros((0, 6), dtype=np.int64)
    order = np.lexsort((x, x - y, other, doc) if by_distance else (x, other, doc))
    doc, other, x, y, words = doc[order], other[order], x[order], y[order], words[order]
    apart = (np.diff(doc) != 0) | (np.diff(other) != 0) | (np.diff(x - y) != 0) | (np.diff(x) > MAX_GAP)
    first = np.flatnonzero(np.append(True, apart))
    end = np.maximum.reduceat(x + words, first)
    return np.stack([doc[first], other[first], x[first], end, y[first], end - x[first] + y[first]], axis=1)


def _covering(runs: np.ndarray) -> np.ndarray:
    """The fewest runs that cover the same words of each document, in order."""
    runs = runs[np.lexsort((runs[:, 1], -runs[:, 3], runs[:, 2], runs[:, 0]))]
    kept, best, last, covered, reached = [], -1, None, 0, 0
    for k, (doc, begin, end) in enumerate(runs[:, [0, 2, 3]].tolist()):
        if doc != last or begin > covered:
            if best >= 0:
                kept.append(best)
            best, covered = -1, reached
            if doc != last or begin > covered:
                last, covered, reached = doc, begin, begin
        # Of the runs that go on from the words covered so far, the one that reaches furthest is next.
        if end > reached:
            best, reached = k, end
    if best >= 0:
        kept.append(best)
    return runs[kept]


def _chains(matches: np.ndarray) -> np.ndarray:
    """Chains of ``MIN_CHAIN`` words or more among joined matches, which come sorted by their places."""
    if not len(matches):
        return matches
    pair = np.append(True, (np.diff(matches[:, 0]) != 0) | (np.diff(matches[:, 1]) != 0))
    # No chain goes over a gap that no match of the pair reaches across.
    base = np.cumsum(pair) * (matches[:, 3].max() + MAX_GAP + 1)
    reached = np.maximum.accumulate(base + matches[:, 3])
    first = np.flatnonzero(np.append(True, (base + matches[:, 2])[1:] - reached[:-1] > MAX_GAP) | pair)
    bounds = np.append(first, len(matches))
    long = np.maximum.reduceat(matches[:, 3], first) - matches[first, 2] >= MIN_CHAIN
    single = np.diff(bounds) == 1
    found = [matches[first[long & single]]]
    for begin, end in zip(first[long & ~single].tolist(), bounds[1:][long & ~single].tolist()):
        part = matches[begin:end]
        for chain in best_chains(part[:, 2], part[:, 4], part[:, 3] - part[:, 2]):
            a, b = part[chain[0]], part[chain[-1]]
            if b[3] - a[2] >= MIN_CHAIN:
                found.append(np.array([[a[0], a[1], a[2], b[3], a[4], b[5]]]))
    return np.concatenate(found)


def _equal_runs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of equal words met when walking both texts from their starts, skipping up to ``MAX_GAP`` words."""
    i = j = 0
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j, 4096)
        differ = a[i : i + n] != b[j : j + n]
        same = int(differ.argmax()) if differ.any() else n
        if same:
            yield i, j, same
            i, j = i + same, j + same
            continue
        p, q = (_threes(words) for words in (a[i : i + MAX_GAP], b[j : j + MAX_GAP]))
        on, off = np.nonzero(p[:, None] == q[None, :])
        if not len(on):
            return
        nearest = (on + off).argmin()
        i, j = i + int(on[nearest]), j + int(off[nearest])


def _threes(words: np.ndarray) -> np.ndarray:
    words = words.astype(np.uint64)
    return words[:-2] | words[1:-1] << np.uint64(16) | words[2:] << np.uint64(32)


def align(a: np.ndarray, b: np.ndarray, i: int, j: int) -> Iterator[tuple[int, int, int]]:
    """Similar passages around the equal words ``a[i]`` and ``b[j]``: begin and end in ``a``, and equal words.

    A passage goes on over differences as long as ``MIN_SIMILARITY`` of its words
    are equal, and ends where that share is best for its length.
    """
    back = [(i - p - n, j - q - n, n) for p, q, n in _equal_runs(a[:i][::-1], b[:j][::-1])]
    runs = [*reversed(back), *((i + p, j + q, n) for p, q, n in _equal_runs(a[i:], b[j:]))]
    price = MIN_SIMILARITY / (1 - MIN_SIMILARITY)
    k = 0
    while k < len(runs):
        begin, other, equal = *runs[k][:2], 0
        end, score, best = begin, 0.0, (0.0, k, begin, 0)
        for at in range(k, len(runs)):
            p, q, n = runs[at]
            score -= price * max(p - end, q - other)
            if score < 0:
                break
            end, other, equal, score = p + n, q + n, equal + n, score + n
            best = max(best, (score, at, end, equal))
        yield begin, best[2], best[3]
        k = best[1] + 1


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that stand in a document with a smaller id, too.

    One row per passage: ``doc_id``, the words it covers (``begin_word`` up to,
    not with, ``end_word``), ``n_words``, and ``earlier_doc_ids``, where its parts
    stand.  Each part is ``MIN_WORDS`` or longer and stands in one earlier document.
    Differences are allowed while four of five words are equal.  A run of words
    that many documents share is joined with its first occurrence only, so a
    passage costs as much as its occurrences, not their pairs.  Null and empty
    texts have no passages; rows that repeat an id count as one document, and
    repeats within one document are left alone.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    spark = documents.sparkSession
    # Written tables, unlike checkpoints, let go of the shuffle files behind them.
    short, long, chained = (WorkTable(spark, f"passage-{name}") for name in ("seeds", "runs", "chains"))
    first = short.replace(first_places(seed_table(documents)))
    release_finished(spark)
    repeated = spark.sparkContext.broadcast(bitmap_of(first.select("seed"), first.count()))
    first_runs = long.replace(first_places(seed_table(documents, repeated, whole=True)))
    release_finished(spark)
    n_runs = first_runs.count()
    # In a crowded bitmap most runs would seem to follow each other; then all of them are joined.
    following = bitmap_of(following_runs(first_runs), n_runs) if n_runs * PLACES_PER_VALUE <= MAX_BITMAP_BITS else None
    runs = spark.sparkContext.broadcast((bitmap_of(first_runs.select("seed"), n_runs), following))
    matches = seed_table(documents, repeated, runs=runs).join(first.unionByName(first_runs), "seed").where("doc_id != other")
    by_document = matches.groupBy("doc_id").agg(F.collect_list(F.struct("other", "at", "other_at", "size")).alias("matches"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "other", "begin", "end", "other_begin", "other_end"]
        for batch in batches:
            lists = batch.column("matches")
            doc = np.repeat(batch.column("doc_id").to_numpy(), lists.value_lengths().to_numpy())
            other, at, other_at, size = (c.to_numpy().astype(np.int64) for c in lists.flatten().flatten())
            chains = chain_matches(doc, other, at, other_at, size)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in chains.T.copy()], names=names)

    chains = chained.replace(by_document.mapInArrow(chain, "doc_id long, other long, begin long, end long, other_begin long, other_end long"))
    short.close()
    long.close()
    release_finished(spark)

    def part(begin: str, end: str) -> Column:
        start = F.greatest(F.col(begin) - MARGIN, F.lit(0))
        return F.substring("words", (start * WORD_BYTES + 1).cast("int"), ((F.col(end) + MARGIN - start) * WORD_BYTES).cast("int"))

    ids = chains.select(F.explode(F.array(F.xxhash64("doc_id"), F.xxhash64("other"))))
    codes = word_codes(documents, bitmap_of(ids, 2 * chains.count()))
    pairs = (
        chains.join(codes, "doc_id").withColumn("mine", part("begin", "end")).drop("words")
        .join(codes.withColumnRenamed("doc_id", "other"), "other").withColumn("theirs", part("other_begin", "other_end"))
        .select("doc_id", "other", "begin", "other_begin", "mine", "theirs")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                mine, theirs = (np.frombuffer(row[side], dtype=np.uint16) for side in ("mine", "theirs"))
                start = max(row["begin"] - MARGIN, 0)
                for begin, end, _ in align(mine, theirs, row["begin"] - start, min(row["other_begin"], MARGIN)):
                    if end - begin >= MIN_WORDS:
                        out.append((row["doc_id"], row["other"], start + begin, start + end))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["doc_id", "other", "begin", "end"])

    pieces = pairs.mapInArrow(compare, "doc_id long, other long, begin long, end long")
    in_order = Window.partitionBy("doc_id").orderBy("begin", "end", "other")
    apart = F.col("begin") > F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (
        pieces.withColumn("passage", F.sum(apart.cast("int")).over(in_order))
        .groupBy("doc_id", "passage")
        .agg(F.min("begin").alias("begin_word"), F.max("end").alias("end_word"), F.array_sort(F.collect_set("other")).alias("earlier_doc_ids"))
        .withColumn("n_words", F.col("end_word") - F.col("begin_word"))
        .select("doc_id", "begin_word", "end_word", "n_words", "earlier_doc_ids")
    )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut from each text the passages that an earlier document holds; all columns stay.

    ``n_chars``, if there is one, follows the new text.
    """
    columns = documents.columns
    # A name that no column has.
    found = "cuts" + "_" * max(map(len, columns))
    spans = repeated_passages(documents).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("begin_word", "end_word"))).alias(found)
    )
    kinds = {name: documents.schema[name].dataType.simpleString() for name in columns}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, texts = Texts.of(batch.column("text")), []
            for i, cuts in enumerate(batch.column(found).to_pylist()):
                if cuts is None:
                    texts.append(batch.column("text")[i].as_py())
                    continue
                text, at = b"", rows.offsets[i]
                for span in cuts:
                    first, last = rows.rows[i] + span["begin_word"], rows.rows[i] + span["end_word"]
                    last = min(last, rows.rows[i + 1])
                    text += rows.data[at : rows.starts[first]].tobytes()
                    at = rows.starts[last] if last < rows.rows[i + 1] else rows.offsets[i + 1]
                texts.append((text + rows.data[at : rows.offsets[i + 1]].tobytes()).decode())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], names=columns)

    marked = documents.join(spans, "doc_id", "left").select(*(documents[c] for c in columns), found)
    if "n_chars" in columns:
        # Cutting keeps every other column, so the new length is set afterwards, where the text has changed.
        marked = marked.withColumn("n_chars", F.when(F.col(found).isNull(), F.col("n_chars")))
    shortened = marked.mapInArrow(cut, ", ".join(f"`{c}` {kinds[c]}" for c in columns))
    if "n_chars" in columns:
        shortened = shortened.withColumn("n_chars", F.coalesce("n_chars", F.length("text").cast(kinds["n_chars"])))
    return shortened


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document repeats from an earlier one."""
    return repeated_passages(read_table(spark, folder, "documents"))
