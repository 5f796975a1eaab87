"""Mixing sources to target weights, with DataFrame functions only.

The mix takes as many words as the documents have.  Each source gets a share by
its weight, but no more than ``MAX_EPOCHS`` times its own words.  A source's
target is met by complete epochs first; the rest is an Efraimidis-Spirakis
sample: each document draws an exponential key divided by its quality weight,
and documents are taken in key order until their words fill the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kasa.llm.text import WORD_PATTERN
from kasa.sources.tables import read_table

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
SEED = 42
KEY_STEPS = 1 << 12


def word_count(text: str) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def quality_weight(text: str, size: str) -> Column:
    """1 for texts of 50 words or more whose words have 3 to 10 characters on average, else a half."""
    characters = F.length(text) / F.greatest(size, F.lit(1))
    return F.when((F.col(size) >= 50) & characters.between(4, 11), 1.0).otherwise(0.5)


def draw(doc_id: str, weight: Column, seed: int = SEED) -> Column:
    """The document's key: an exponential draw, fixed by id and seed, divided by its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should give: one row per ``source`` with ``source_size`` and ``target``.

    ``sizes`` has one row per source, so its order and running sums are small.
    Sources in code point order, null last, weigh 1, 2, 3, repeating.  With
    sources ordered by how soon they reach their limit, those before the first
    source that stays under its limit give all they may, and the others share
    what is left by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("place", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    )
    limit = (MAX_EPOCHS * F.col("source_size")).cast("double")
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        weighed.withColumn("limit", limit).withColumn("all", F.sum("source_size").over(everything))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def _within(source: str) -> Column:
    """Position of a key on a fixed scale that rises with it."""
    return F.floor((1 - F.exp(-F.col(source))) * KEY_STEPS)


def source_plans(drawn: DataFrame) -> DataFrame:
    """How to take each source: ``epochs`` complete ones, then each document whose key is at most ``last_key``.

    ``drawn`` has ``source``, ``size`` and ``draw``.  Words are summed per source
    and step of the key scale first, so only the documents of the one step in
    which a source's rest runs out are put in order.
    """
    steps = drawn.groupBy("source", _within("draw").alias("step")).agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plans = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    renamed = plans.withColumnRenamed("source", "name")

    same = F.col("source").eqNullSafe(F.col("name"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    last_step = (
        steps.withColumn("until", so_far).join(renamed, same).where("until > rest and until - words <= rest")
        .groupBy("name").agg(F.min("step").alias("last_step"), F.min(F.col("until") - F.col("words")).alias("taken_before"), F.first("rest").alias("rest"))
    )
    # Equal keys (rows that repeat an id) go together; a key is taken if that brings the source nearer to its target.
    edge = (
        drawn.join(last_step, same & (_within("draw") == F.col("last_step")))
        .groupBy("source", "draw", "taken_before", "rest").agg(F.sum("size").alias("words"))
    )
    until = F.col("taken_before") + F.sum("words").over(Window.partitionBy("source").orderBy("draw"))
    last_key = (
        edge.withColumn("until", until).where(F.col("until") - F.col("words") / 2 <= F.col("rest"))
        .groupBy(F.col("source").alias("edge_source")).agg(F.max("draw").alias("edge_key"))
    )
    steps_end = last_step.select(F.col("name").alias("step_source"), "last_step")
    return (
        plans.join(last_key, F.col("source").eqNullSafe(F.col("edge_source")), "left")
        .join(steps_end, F.col("source").eqNullSafe(F.col("step_source")), "left")
        .select(F.col("source").alias("name"), "source_size", "target", "epochs", "last_step", "edge_key")
    )


def mix(documents: DataFrame) -> DataFrame:
    """Add to each row (``doc_id``, ``source``, ``size``, ``draw``) how often the mix takes it.

    Adds ``source_size``, ``target`` and ``copies`` (0 to 3).  The same rows and
    seed give the same mix.  Sources without words, and empty tables, give
    nothing.  A null source is a source of its own.
    """
    plans = source_plans(documents.select("source", "size", "draw"))
    step = _within("draw")
    extra = (step < F.col("last_step")) | ((step == F.col("last_step")) & (F.col("draw") <= F.col("edge_key")))
    return (
        documents.join(plans, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", F.col("epochs") + F.coalesce(extra, F.lit(False)).cast("long"))
        .drop("name", "epochs", "last_step", "edge_key")
    )


def with_draws(documents: DataFrame) -> DataFrame:
    """Add each document's ``size`` in words and its ``draw``."""
    sized = documents.withColumn("size", word_count("text"))
    return sized.withColumn("draw", draw("doc_id", quality_weight("text", "size")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns."""
    columns = documents.columns
    bare = with_draws(documents.select(*(F.col(c).alias(f"in_{c}") if c not in ("doc_id", "source", "text") else c for c in columns)))
    taken = mix(bare).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return taken.select(*(c if c in ("doc_id", "source", "text") else F.col(f"in_{c}").alias(c) for c in columns))


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, next to its source's size and target."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    # The texts are read once: what follows needs only one narrow row per document.
    drawn = with_draws(documents).drop("text").checkpoint()
    return mix(drawn).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
