"""Language-model scores of whole texts: exact unigram counts and a hashed maximum-entropy model.

The probability of a word is that of its class given the words before it, times
that of the word within its class.  The class comes from a log-linear model whose
features are hashed: the previous word, the previous two, and the words two and
three places back.  Within a class, words count as often as in training.  Word
counts cover the whole corpus and stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.llm.text import Texts, mixed, slices
from kasa.sources.tables import read_table

HELD_OUT_SHARE = 10
SMOOTHING = 0.1
CLASSES = 32
END_CLASS = CLASSES - 1
FEATURES = 4
FEATURE_BITS = 12
TOKENS_AT_ONCE = 1 << 14
LEARNING_RATE = 0.5
ROUNDS = 2
FREQUENT_WORDS = 4096
SLICE_BYTES = 8 << 20

# Hash of the end token, which is no word.
_END = np.uint64(1)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: every tenth by the checksum of its id (a null id trains)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_SHARE == 0, F.lit(False))


def word_classes(texts: Texts) -> np.ndarray:
    """Class of each word, from its last two bytes and whether it is short."""
    last = texts.data[texts.ends - 1].astype(np.uint64)
    length = texts.ends - texts.starts
    second = np.where(length > 1, texts.data[np.maximum(texts.ends - 2, 0)], 0).astype(np.uint64)
    code = mixed(last | second << np.uint64(8) | (length <= 3).astype(np.uint64) << np.uint64(16))
    return (code % np.uint64(CLASSES - 1)).astype(np.int64)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token (each row's words, then its end), and the bounds of the rows."""
    at = texts.rows[1:]
    hashes = np.insert(texts.word_hashes, at, _END)
    classes = np.insert(word_classes(texts), at, END_CLASS)
    return hashes, classes, texts.rows + np.arange(len(texts.rows))


def contexts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Row of each of a token's features in the weight table (features by tokens)."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    back = []
    for k in (1, 2, 3):
        word = np.zeros(len(hashes), dtype=np.uint64)
        word[k:] = hashes[:-k] if len(hashes) > k else hashes[:0]
        word[place < k] = 0
        back.append(word)
    pair = back[0] * np.uint64(0x9E3779B97F4A7C15) + back[1]
    features = np.stack([back[0], pair, back[1] + np.uint64(2), back[2] + np.uint64(3)])
    rows = (mixed(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return rows + (np.arange(FEATURES) << FEATURE_BITS)[:, None]


def log_classes(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log probability of every class for each token; the last weight row is the bias."""
    scores = weights[rows[0]] + weights[-1]
    for feature in rows[1:]:
        scores += weights[feature]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


class Trainer:
    """Stochastic gradient steps on one task's share of the texts, from shared weights."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.speed = np.full(len(weights), 1.0, dtype=np.float32)
        self.seen = np.zeros(len(weights), dtype=np.float32)

    def step(self, rows: np.ndarray, classes: np.ndarray) -> None:
        """One step on a batch of tokens; each weight row moves by its own summed gradient."""
        slope = np.exp(log_classes(self.weights, rows))
        slope[np.arange(len(classes)), classes] -= 1
        for feature in rows:
            order = np.argsort(feature, kind="stable")
            ordered = feature[order]
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            self._move(ordered[first], np.add.reduceat(slope[order], first), np.diff(np.append(first, len(ordered))))
        self._move(np.array([len(self.weights) - 1]), slope.sum(axis=0, keepdims=True), np.array([len(classes)]))

    def _move(self, at: np.ndarray, slope: np.ndarray, n: np.ndarray) -> None:
        self.speed[at] += (slope**2).sum(axis=1)
        self.seen[at] += n
        self.weights[at] -= LEARNING_RATE * slope / np.sqrt(self.speed[at])[:, None]


def train(documents: DataFrame) -> np.ndarray:
    """Weights of the class model, learned from all of ``text`` in ``ROUNDS`` rounds over disjoint parts.

    In each round every task moves the shared weights along the gradients of its
    own texts.  The moves are averaged, each weight row by how often each task
    met it, in a tree of sums of fixed size.
    """
    context = documents.sparkSession.sparkContext
    weights = np.zeros(((FEATURES << FEATURE_BITS) + 1, CLASSES), dtype=np.float32)
    for part in range(ROUNDS):
        shared = context.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(shared.value)
            for batch in slices(batches, "text"):
                hashes, classes, bounds = tokens(Texts.of(batch.column("text"), lower=True))
                rows = contexts(hashes, bounds)
                for at in range(0, len(hashes), TOKENS_AT_ONCE):
                    trainer.step(rows[:, at : at + TOKENS_AT_ONCE], classes[at : at + TOKENS_AT_ONCE])
            move = (trainer.weights - shared.value) * trainer.seen[:, None]
            if trainer.seen.any():
                yield pa.RecordBatch.from_pydict({"move": [move.tobytes()], "seen": [trainer.seen.tobytes()]})

        mine = documents.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part).select("text")
        moves = mine.mapInArrow(learn, "move binary, seen binary").rdd.map(
            lambda row: tuple(np.frombuffer(value, dtype=np.float32) for value in row)
        )
        if not moves.isEmpty():
            move, seen = moves.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
            weights = weights + move.reshape(weights.shape) / np.maximum(seen, 1)[:, None]
    return weights


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (hash), ``class`` and ``n`` of every distinct token in ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            hashes, classes, _ = tokens(Texts.of(batch.column("text"), lower=True))
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            columns = [pa.array(words.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "class", "n"])

    found = documents.select("text").mapInArrow(run, "word long, class int, n long")
    return found.groupBy("word", "class").agg(F.sum("n").alias("n"))


def rare_word_logs(documents: DataFrame, counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per distinct text (``text_key``): sums over its words that are not ``frequent``.

    ``tokens`` is the number of such words, ``known`` of those with a count, and
    ``logs`` the sum of their smoothed log counts.  Words are sent once per slice
    of texts with the texts that hold them, and come back as one number a text.
    A text that several slices hold is counted as often in all three sums.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            keys, first = np.unique(batch.column("text_key").to_numpy(), return_index=True)
            rows = Texts.of(batch.column("text").take(pa.array(first)), lower=True)
            words = rows.word_hashes
            rare = ~np.isin(words, shared.value)
            row = np.repeat(np.arange(len(keys)), np.diff(rows.rows))[rare]
            distinct, word = np.unique(words[rare], return_inverse=True)
            pair, n = np.unique(word * len(keys) + row, return_counts=True)
            bounds = pa.array(np.searchsorted(pair, np.arange(len(distinct) + 1) * len(keys)).astype(np.int32))
            texts = pa.ListArray.from_arrays(bounds, pa.array(keys[pair % len(keys)]))
            times = pa.ListArray.from_arrays(bounds, pa.array(n.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), texts, times], names=["word", "texts", "times"])

    sent = documents.select("text_key", "text").where("text is not null").mapInArrow(run, "word long, texts array<long>, times array<int>")
    log = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    return (
        sent.join(counts.select("word", "n"), "word", "left")
        .select(log.alias("log"), F.col("n").isNotNull().cast("long").alias("known"), F.explode(F.arrays_zip("texts", "times")).alias("use"))
        .groupBy(F.col("use.texts").alias("text_key"))
        .agg(
            F.sum("use.times").alias("rare_tokens"), F.sum(F.col("known") * F.col("use.times")).alias("rare_known"),
            F.sum(F.col("log") * F.col("use.times")).alias("rare_logs"),
        )
    )


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every document (``doc_id``, ``text``) with models learned from nine tenths of them.

    ``n_tokens`` counts the words and one end, ``n_known`` those met in training,
    ``train_tokens`` all training tokens.  ``base_score`` is the log10 probability
    under smoothed unigram counts, ``score`` that of the class model.  Null texts
    are empty: they have only their end.  Without training texts both scores rest
    on the smoothing alone.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out("doc_id").alias("held_out"))
    training = texts.where(~F.col("held_out"))
    counts = count_words(training).checkpoint()
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    total, distinct = sum(row["n"] for row in by_class), sum(row["words"] for row in by_class)
    within = np.full(CLASSES, SMOOTHING)
    for row in by_class:
        within[row["class"]] = row["n"] + SMOOTHING * (row["words"] + 1)
    # The end token comes first, however rare it is among the words: texts hold no word that could stand for it.
    top = counts.orderBy(F.col("word") != int(_END), F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words = top.column("word").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    model = texts.sparkSession.sparkContext.broadcast(
        (train(training), np.log10(within), words[order], np.log10(top.column("n").to_numpy()[order] + SMOOTHING))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, log_within, frequent, logs = model.value
        for batch in slices(batches, "text"):
            hashes, classes, bounds = tokens(Texts.of(batch.column("text"), lower=True))
            rows, class_logs = contexts(hashes, bounds), np.empty(len(hashes))
            for at in range(0, len(hashes), TOKENS_AT_ONCE):
                part = slice(at, at + TOKENS_AT_ONCE)
                found = log_classes(weights, rows[:, part])
                class_logs[part] = found[np.arange(len(found)), classes[part]]
            if len(frequent):
                place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                common = frequent[place] == hashes
                common_logs = np.where(common, logs[place], 0.0)
            else:
                common, common_logs = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes))
            sums = [np.add.reduceat(v, bounds[:-1]) for v in (common.astype(np.int64), common_logs, class_logs / np.log(10) - log_within[classes])]
            columns = [batch.column("doc_id"), batch.column("text_key"), batch.column("held_out"), *map(pa.array, (np.diff(bounds), *sums))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "held_out", "n_tokens", "common", "common_logs", "class_score"])

    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    scored = keyed.mapInArrow(
        run, f"doc_id {doc_type}, text_key long, held_out boolean, n_tokens long, common long, common_logs double, class_score double"
    )
    rare = rare_word_logs(keyed, counts, words[order])
    # The end token is rare only if there was no training text; it then has no count.
    left = F.col("n_tokens") - F.col("common")
    share = F.coalesce((left - _missing_end(len(words))) / F.col("rare_tokens"), F.lit(0.0))
    logs = F.col("common_logs") + F.coalesce(F.col("rare_logs") * share, F.lit(0.0)) + _missing_end(len(words)) * float(np.log10(SMOOTHING))
    known = F.col("common") + F.coalesce(F.round(F.col("rare_known") * share), F.lit(0)).cast("long")
    base = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.join(rare, "text_key", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * base).alias("base_score"), (logs + F.col("class_score")).alias("score"),
    )


def _missing_end(frequent: int) -> int:
    return 0 if frequent else 1


def documents_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and class-model scores of every document."""
    return score_texts(read_table(spark, folder, "documents"))
