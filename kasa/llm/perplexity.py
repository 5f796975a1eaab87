"""Quality rules: word counts, repetition, and an n-gram model whose perplexity bands reject odd texts.

The model reads characters, not words, and each as it stands: capitals, digits,
signs and the letters of all scripts stay apart.  Spark counts every run of four
symbols (UTF-16 units, so a run is one 64-bit number) over all texts but those full
of signs such as ``|`` or ``$``: a model that has learned from junk no longer finds
it odd.  It is a modified Kneser-Ney model: three discounts per order, lower orders
estimated from distinct contexts.  Spark works out the probability of each distinct
run, so the model grows with the corpus.  Workers hold those of the most frequent
runs; the rest reach the texts through a join.

A text is kept when its perplexity lies within its language's band.  The band
comes from the plain texts of that language: the median of the log-perplexity, plus
and minus a multiple of half the distance between its quartiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.llm.text import Texts, slices, sums
from kasa.sources.tables import read_table

ORDER = 4
SYMBOL_BITS = 16
SYMBOLS = 1 << SYMBOL_BITS

# Runs whose probabilities each worker holds, at most (16 bytes each).
FREQUENT_RUNS = 1 << 20
SLICE_BYTES = 4 << 20

SYMBOL_CHARACTERS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BAND_WIDTH = 7.0
MIN_SPREAD = 0.005

# Texts with more signs than this share of their words teach the model nothing.
MAX_SIGN_SHARE = 0.1

MEASURES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_grams long, log_sum double, rare array<long>"
)


def symbol_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The key of each run of four symbols within a text, and each row's bounds among the keys."""
    units = [texts.row(i).decode("utf-8", "replace").encode("utf-16-le") for i in range(len(texts.offsets) - 1)]
    symbols = np.frombuffer(b"".join(units), dtype="<u2")
    bounds = np.cumsum([0, *(len(text) // 2 for text in units)])
    if len(symbols) < ORDER:
        return np.zeros(0, dtype=np.int64), np.zeros(len(bounds), dtype=np.int64)
    n = len(symbols) - ORDER + 1
    keys = symbols[:n].astype(np.int64)
    for k in range(1, ORDER):
        keys <<= SYMBOL_BITS
        keys |= symbols[k : n + k]
    inside = np.ones(n, dtype=bool)
    for k in range(1, ORDER):
        across = bounds[1:-1] - k
        inside[across[(across >= 0) & (across < n)]] = False
    counts = np.maximum(np.diff(bounds) - ORDER + 1, 0)
    return keys[inside], np.concatenate([[0], np.cumsum(counts)])


def count_grams(texts: DataFrame) -> DataFrame:
    """Count each four-symbol key of column ``text``.

    ``total`` covers all rows, ``n`` those the model learns from: all but the texts full of signs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            rows = Texts.of(batch.column("text"))
            grams, bounds = symbol_grams(rows)
            plain = rows.count_of(SYMBOL_CHARACTERS) <= MAX_SIGN_SHARE * np.diff(rows.rows)
            seen, total = np.unique(grams, return_counts=True)
            learned, times = np.unique(grams[np.repeat(plain, np.diff(bounds))], return_counts=True)
            n = np.zeros(len(seen), dtype=np.int64)
            n[np.searchsorted(seen, learned)] = times
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n), pa.array(total)], names=["gram", "n", "total"])

    found = texts.select("text").mapInArrow(count, "gram long, n long, total long")
    return found.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _last(symbols: int) -> Column:
    """The last symbols of column ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << SYMBOL_BITS * symbols) - 1))


def _discounts(seen: DataFrame) -> list[float]:
    """Discount of runs counted 1, 2 and 3 or more times, from the counts of counts."""
    n1, n2, n3, n4 = (max(1, n) for n in seen.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first())
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)]


def log_probabilities(counts: DataFrame) -> DataFrame:
    """Add ``log_prob`` to each ``gram``: the log10 probability of its last symbol after the others.

    Runs with ``n`` = 0 were not learned from; they get what the lower orders leave them.
    """
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):
        # Below the highest order a run counts once for each symbol seen before it.
        shorter = orders[-1].groupBy(_last(order).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        orders.append(shorter.checkpoint())
    lower = None
    for order, seen in enumerate(reversed(orders), 1):
        # A context has at most one row per symbol.
        context = Window.partitionBy(F.shiftrightunsigned("gram", SYMBOL_BITS))
        n, total = F.col("n"), F.sum("n").over(context)
        discounts = _discounts(seen)
        groups = [n == 1, n == 2, n >= 3]
        own = sum((F.when(group, d).otherwise(0.0) for group, d in zip(groups, discounts)), F.lit(0.0))
        left = sum((F.count_if(group).over(context) * d for group, d in zip(groups, discounts)), F.lit(0.0))
        shares = seen.select(
            "*", F.when(total > 0, (n - own) / total).otherwise(0.0).alias("share"),
            F.when(total > 0, left / total).otherwise(1.0).alias("left"),
        )
        if lower is None:
            shares = shares.withColumn("lower", F.lit(1 / SYMBOLS))
        else:
            shares = shares.withColumn("last", _last(order - 1)).join(lower, "last")
        lower = shares.select(F.col("gram").alias("last"), (F.col("share") + F.col("left") * F.col("lower")).alias("lower"))
    return shares.select(*counts.columns, F.log10(F.col("share") + F.col("left") * F.col("lower")).alias("log_prob"))


def train(texts: DataFrame) -> DataFrame:
    """``gram``, ``n``, ``total`` and ``log_prob`` of every run of four symbols in ``text``."""
    return log_probabilities(count_grams(texts).checkpoint()).checkpoint()


def frequent_runs(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in sorted order and log-probabilities of the most frequent runs, ``FREQUENT_RUNS`` at most."""
    size = F.floor(8 * F.log2("total"))
    least, held = None, 0
    for row in model.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("runs")).orderBy(F.desc("size")).collect():
        held += row["runs"]
        if held > FREQUENT_RUNS:
            break
        least = row["size"]
    found = model.where(F.lit(False) if least is None else size >= least).select("gram", "log_prob").toArrow()
    grams = found.column("gram").to_numpy()
    order = np.argsort(grams)
    return grams[order], found.column("log_prob").to_numpy()[order]


def measure(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Add the rule counts and the log10 perplexity per symbol of each whole text.

    ``model`` must hold every run of the texts.  Texts under four symbols have no
    perplexity (null).
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent_runs(model))
    kept = [name for name in texts.columns if name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"), MEASURES_SCHEMA])
    names = [*kept, *(part.split()[0] for part in MEASURES_SCHEMA.split(","))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs = shared.value
        for batch in slices(batches, "text"):
            rows = Texts.of(batch.column("text"))
            grams, bounds = symbol_grams(rows)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                rare = frequent[at] != grams
                found = np.where(rare, 0.0, logs[at])
            else:
                rare, found = np.ones(len(grams), dtype=bool), np.zeros(len(grams))
            rare_bounds = np.concatenate([[0], np.cumsum(sums(rare, bounds))]).astype(np.int32)
            columns = [
                np.diff(rows.rows), rows.word_chars(), rows.count_of(SYMBOL_CHARACTERS),
                rows.repeated_lines(), rows.repeated_words(3), np.diff(bounds), sums(found, bounds),
            ]
            rest = pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(grams[rare]))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), *map(pa.array, columns), rest], names=names)

    # Stored with its row numbers, so that both sides of the join see the same ones.
    measured = texts.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rest = (
        measured.select("row", F.explode("rare").alias("gram"))
        .join(model.select("gram", "log_prob"), "gram")
        .groupBy("row").agg(F.sum("log_prob").alias("rare_sum"))
    )
    total = F.col("log_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return (
        measured.join(rest, "row", "left")
        .withColumn("log_perplexity", F.when(F.col("n_grams") > 0, -total / F.col("n_grams")))
        .drop("row", "rare", "log_sum", "rare_sum")
    )


def bands(measured: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Lower and upper log-perplexity of each ``lang``, from all its texts of ``MIN_WORDS`` words or more.

    Texts full of signs are left out here, too; a language with no others has no
    band.  Percentiles come from Spark's quantile sketch, which merges map-side.
    """
    plain = F.col("n_symbols") <= MAX_SIGN_SHARE * F.col("n_words")
    long = measured.where((F.col("n_words") >= MIN_WORDS) & plain & F.col("log_perplexity").isNotNull())
    q = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10000))
    spread = F.greatest((F.col("q")[2] - F.col("q")[0]) / 2, F.lit(MIN_SPREAD))
    return (
        long.groupBy("lang").agg(q.alias("q"))
        .select("lang", (F.col("q")[1] - width * spread).alias("lower"), (F.col("q")[1] + width * spread).alias("upper"))
    )


def judge_texts(documents: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Score every document (``doc_id``, ``lang``, ``text``) and decide which are kept.

    ``base_failed``: under 50 words, or over half of the words stand in repeated
    three-word runs.  Others are kept when their perplexity is inside the band
    of their language (a null language is a language of its own).  Null and
    empty texts have no words, so they fail the base rules.  Other columns are
    ignored; repeated rows are judged one by one.
    """
    texts = documents.select("doc_id", "lang", "text")
    # One narrow row per document is stored: both the bands and the verdicts need it.
    measured = measure(texts, train(texts)).checkpoint()
    limits = bands(measured, width).withColumnRenamed("lang", "band_lang")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    inside = F.col("log_perplexity").between(F.col("lower"), F.col("upper"))
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
        .drop("band_lang")
    )


def documents_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, perplexity and verdict of every document."""
    return judge_texts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "log_perplexity", "lower", "upper",
    )
