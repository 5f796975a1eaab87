"""Quality classifier trained without labels: simple rules vote, a model weighs them, a scorer learns.

Each labeller looks at one trait of a text and votes good, bad or not at all.
Expectation-maximisation over the counts of all vote patterns estimates how
often each labeller is right, and so how likely each pattern is a good text.
These likelihoods train a linear scorer on hashed byte trigrams and on how much
of a text repeats itself, which trigrams do not show.  It then judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.llm.text import Texts, slices, sums
from kasa.sources.tables import read_table

BAD, GOOD, ABSTAIN = 0, 1, 2
BUCKETS = 1 << 14
TRAINING_SAMPLE = 4000
MIN_SCORE = 0.3
EM_ROUNDS = 100
GRADIENT_STEPS = 200
FEATURE_SCALE = 30.0
MIN_LABELLED_WORDS = 50
NEUTRAL_TRIGRAMS = 100
REPEAT_LEVELS = np.array([0.05, 0.1, 0.2, 0.3, 0.5])
REPEAT_FEATURES = 3 * len(REPEAT_LEVELS)
# Against the many trigrams, which can tell the sampled texts apart by their words alone.
REPEAT_SCALE = 3.0
MIN_LINES = 10

_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _vote(value: np.ndarray, good_below: float, bad_above: float) -> np.ndarray:
    return np.where(value > bad_above, BAD, np.where(value < good_below, GOOD, ABSTAIN))


def votes(texts: Texts) -> np.ndarray:
    """The vote of each labeller (columns) on each text (rows).

    The labellers look at symbols per word, words in repeated runs of three,
    repeated lines, capitals among letters, doubled punctuation marks, the share
    of short words, words without letters, and words in repeated runs of eight.
    Texts under 50 words get no vote.
    """
    words = np.diff(texts.rows)
    n = np.maximum(words, 1)
    doubled = np.zeros(len(texts.data), dtype=bool)
    doubled[1:] = _MARK[texts.data[1:]] & (texts.data[1:] == texts.data[:-1])
    letters = np.maximum(sums(_LETTER[texts.data], texts.offsets), 1)
    letters_before = np.append(0, np.cumsum(_LETTER[texts.data] | (texts.data >= 0x80)))
    in_word = letters_before[texts.ends] - letters_before[texts.starts]
    short = sums((in_word > 0) & (texts.ends - texts.starts <= 4), texts.rows)
    repeated_lines = texts.repeated_lines()
    found = np.stack(
        [
            _vote(texts.count_of(b"#*$%&|<>{}[]~^\\") / n, 0.05, 0.15),
            _vote(texts.repeated_words(3) / n, 0.1, 0.3),
            np.where(repeated_lines >= 3, BAD, ABSTAIN),
            _vote(sums(_CAPITAL[texts.data], texts.offsets) / letters, 0.15, 0.4),
            _vote(sums(doubled, texts.offsets) / n, 0.05, 0.2),
            _vote(1 - short / n, 0.75, 0.9),
            _vote(sums(in_word == 0, texts.rows) / n, 0.05, 0.2),
            _vote(texts.repeated_words(8) / n, 0.05, 0.2),
        ],
        axis=1,
    )
    found[words < MIN_LABELLED_WORDS] = ABSTAIN
    return found


LABELLERS = 8


def vote_patterns(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its votes as one number (base 3, first labeller lowest)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pattern = votes(Texts.of(batch.column("text"))) @ 3 ** np.arange(LABELLERS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pattern)], names=["doc_id", "pattern"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, pattern long")


@dataclass
class LabelModel:
    """Prior of good texts, and each labeller's vote shares among bad and good texts."""

    prior: float
    shares: np.ndarray  # labeller, class (bad, good), vote (bad, good)

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> LabelModel:
        """Expectation-maximisation over pattern counts, starting from each pattern's share of good votes."""
        found = _digits(patterns)
        given = (found != ABSTAIN).sum(axis=1)
        good = ((found == GOOD).sum(axis=1) + 1) / (given + 2)
        for _ in range(rounds):
            weight = np.stack([(1 - good) * counts, good * counts], axis=1)
            shares = np.stack([(found == vote).T @ weight for vote in (BAD, GOOD)], axis=2) + 1.0
            model = cls(float((weight[:, 1].sum() + 1) / (counts.sum() + 2)), shares / shares.sum(axis=2, keepdims=True))
            good = model.good(patterns)
        return model

    def good(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a text with these votes is good; who abstains says nothing."""
        found = _digits(patterns)
        log = np.tile(np.log([1 - self.prior, self.prior]), (len(found), 1))
        for j, shares in enumerate(np.log(self.shares)):
            given = found[:, j] != ABSTAIN
            log[given] += shares[:, found[given, j]].T
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))


def _digits(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(LABELLERS) % 3


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed bucket of the trigram at each byte, and where those of each row begin and end."""
    data = texts.data.astype(np.uint32)
    if len(data) < 3:
        zero = np.zeros(len(texts.offsets) - 1, dtype=np.int64)
        return np.zeros(0, dtype=np.uint32), zero, zero
    code = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    begin = np.minimum(texts.offsets[:-1], len(code))
    return (code * np.uint32(2654435761)) >> np.uint32(18), begin, np.maximum(texts.offsets[1:] - 2, begin)


def repetition(texts: Texts) -> np.ndarray:
    """Which of ``REPEAT_LEVELS`` each text (rows) exceeds with its repeated runs of three and eight words, and lines.

    Short texts count as if they had 50 words and ten lines.
    """
    words = np.maximum(np.diff(texts.rows), MIN_LABELLED_WORDS)
    lines = np.maximum(texts.count_of(b"\n") + 1, MIN_LINES)
    shares = np.stack([texts.repeated_words(3) / words, texts.repeated_words(8) / words, texts.repeated_lines() / lines], axis=1)
    return (shares[:, :, None] > REPEAT_LEVELS).reshape(len(words), REPEAT_FEATURES)


@dataclass
class Scorer:
    """A linear model of the trigram shares and the repetition of a text; the weights of the latter come last.

    Each text counts as if it had some more trigrams of no weight, so that a few
    words alone cannot condemn it.
    """

    weights: np.ndarray
    bias: float

    def good(self, texts: Texts) -> np.ndarray:
        """Probability that each text is good; texts under three bytes get that of an average text."""
        bucket, begin, end = trigrams(texts)
        total = np.append(0.0, np.cumsum(self.weights[bucket]))
        mean = (total[end] - total[begin]) / (end - begin + NEUTRAL_TRIGRAMS)
        z = mean * FEATURE_SCALE + REPEAT_SCALE * (repetition(texts) @ self.weights[BUCKETS:]) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    @classmethod
    def fit(cls, rows: np.ndarray, buckets: np.ndarray, shares: np.ndarray, good: np.ndarray) -> Scorer:
        """Logistic regression on soft labels; the k-th share belongs to text ``rows[k]``."""
        x = shares * FEATURE_SCALE
        weights, speed = np.zeros(BUCKETS + REPEAT_FEATURES), np.full(BUCKETS + REPEAT_FEATURES, 1e-8)
        bias = float(np.log((good.sum() + 1) / ((1 - good).sum() + 1)))
        for _ in range(GRADIENT_STEPS if len(good) else 0):
            z = np.bincount(rows, weights[buckets] * x, minlength=len(good)) + bias
            miss = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - good) / len(good)
            slope = np.bincount(buckets, x * miss[rows], minlength=len(weights))
            speed += slope**2
            weights -= slope / np.sqrt(speed)
            bias -= miss.sum()
        return cls(weights, bias)


def text_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The weights that each text uses, and their shares."""
    bucket, begin, end = trigrams(texts)
    for a, b, repeats in zip(begin, end, repetition(texts)):
        found, n = np.unique(bucket[a:b], return_counts=True)
        levels = BUCKETS + np.flatnonzero(repeats)
        shares = np.append(n / (n.sum() + NEUTRAL_TRIGRAMS), np.full(len(levels), REPEAT_SCALE / FEATURE_SCALE))
        yield np.append(found, levels).astype(np.int32), shares.astype(np.float32)


def train(documents: DataFrame, sample: int = TRAINING_SAMPLE) -> Scorer:
    """Estimate the labellers on all texts and fit the scorer on ``sample`` of them (the first ids in hash order).

    Rows that repeat an id count once in the sample, however many there are.
    """
    patterns = vote_patterns(documents).checkpoint()
    counts = patterns.groupBy("pattern").count().toArrow()  # at most 3^8 rows
    pattern = counts.column("pattern").to_numpy()
    model = LabelModel.fit(pattern, counts.column("count").to_numpy())
    by_id = patterns.where("doc_id is not null").groupBy("doc_id").agg(F.min("pattern").alias("pattern"))
    chosen = by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buckets, shares = zip(*text_features(Texts.of(batch.column("text"))))
            lists = [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("pattern"), *lists], names=["doc_id", "pattern", "buckets", "shares"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "pattern", "text")
    found = texts.mapInArrow(features, "doc_id long, pattern long, buckets array<int>, shares array<float>")
    once = found.groupBy("doc_id").agg(F.min(F.struct("pattern", "buckets", "shares")).alias("row"))
    rows = once.orderBy("doc_id").select("row.*").toArrow().combine_chunks()
    buckets, shares = (rows.column(name).combine_chunks() for name in ("buckets", "shares"))
    lengths = buckets.value_lengths().to_numpy(zero_copy_only=False)
    good = model.good(rows.column("pattern").to_numpy())
    return Scorer.fit(np.repeat(np.arange(len(good)), lengths), buckets.flatten().to_numpy(), shares.flatten().to_numpy(), good)


def classify(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``score`` (probability of a good text) and ``kept`` to each document, all columns included.

    The whole text is scored; null and empty texts get the score of an average
    text.  Columns named ``score`` or ``kept`` are replaced.
    """
    trained = train(documents)
    # Plain values: the scorer's class would have to be installed on the executors.
    shared = documents.sparkSession.sparkContext.broadcast((trained.weights, trained.bias))
    columns = [name for name in documents.columns if name not in ("score", "kept")]
    schema = ", ".join([*(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns), "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        for batch in slices(batches, "text"):
            score = pa.array(scorer.good(Texts.of(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*columns, "score"])

    return documents.select(*columns).mapInArrow(run, schema).withColumn("kept", F.col("score") >= min_score)


def documents_classified(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of the quality classifier for every document."""
    return classify(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "score", "kept")
