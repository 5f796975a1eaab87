"""Product categories: spellings of one name, and weeks in which revenue moved to a new level."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_TYPO = 4
LEAST_WEEKS = 4


def plain_forms(names: DataFrame) -> DataFrame:
    """Add ``plain``: the name without case, accents and outer blanks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            letters = batch["Name"].map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)))
            yield batch.assign(plain=letters.str.lower().str.replace("ı", "i").str.strip())

    return names.mapInPandas(run, "Name string, LineCount bigint, plain string")


def similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of ``plain`` forms that one inserted, deleted or replaced character turns into each other.

    Such forms are equal after at most one deletion in each, so only forms that
    share a shortened spelling are compared.
    """
    long = forms.select("plain").distinct().where(F.char_length("plain") >= SHORTEST_TYPO)
    cut = F.transform(
        F.sequence(F.lit(1), F.char_length("plain")),
        lambda i: F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.char_length("plain"))),
    )
    spelled = long.select("plain", F.explode(F.array_distinct(F.array_append(cut, F.col("plain")))).alias("key"))
    pairs = spelled.withColumnRenamed("plain", "a").join(spelled.withColumnRenamed("plain", "b"), "key").where("a < b")
    return pairs.select("a", "b").distinct().where(F.levenshtein("a", "b") <= 1)


def name_groups(lines: DataFrame) -> DataFrame:
    """Give each distinct ``Name`` of the lines its group's most frequent spelling as ``Standard_Name``.

    Names whose plain forms are equal or one typing error apart belong together,
    also through others.  Null names are left out.
    """
    counted = lines.where(F.col("Name").isNotNull()).groupBy("Name").agg(F.count(F.lit(1)).alias("LineCount"))
    names = plain_forms(counted).checkpoint()
    pairs = similar_forms(names)
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    groups = names.select("plain", F.col("plain").alias("group")).distinct()
    while True:
        # Each form takes the first group among its neighbours', then that group's own.
        near = links.join(groups, links["b"] == groups["plain"]).groupBy("a").agg(F.min("group").alias("near"))
        moved = groups.join(near, groups["plain"] == near["a"], "left").select("plain", "group", F.least("group", F.coalesce("near", "group")).alias("next"))
        jump = moved.select(F.col("plain").alias("next"), F.col("next").alias("further"))
        moved = moved.join(jump, "next", "left").select("plain", "group", F.least("next", "further").alias("next")).checkpoint()
        groups = moved.select("plain", F.col("next").alias("group"))
        if moved.where(F.col("group") != F.col("next")).isEmpty():
            break
    grouped = names.join(groups, "plain")
    # Of equal counts the first name wins: the largest count sorts first as the smallest negative.
    standard = grouped.groupBy("group").agg(F.min(F.struct(-F.col("LineCount"), "Name"))["Name"].alias("Standard_Name"))
    return grouped.join(standard, "group").select("Name", "Standard_Name", "LineCount")


def segments(values: np.ndarray, least: int = LEAST_WEEKS) -> list[tuple[int, int]]:
    """Begin and end of the level segments that cost least: squared deviations from their means, and a price per break.

    The price follows the spread between neighbours, so that mere noise makes no break.
    """
    n = len(values)
    spread = float((np.diff(values) ** 2).sum())
    if n < 2 * least or spread == 0:
        return [(0, n)]
    price = 3 * spread / (2 * (n - 1)) * math.log(n)
    centred = values - values.mean()
    total, squares = (np.append(0.0, np.cumsum(v)) for v in (centred, centred**2))
    best, begin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = -price
    for end in range(least, n + 1):
        starts = np.arange(0, end - least + 1)
        cost = best[starts] + squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts) + price
        begin[end] = cost.argmin()
        best[end] = cost[begin[end]]
    out, end = [], n
    while end:
        out.append((int(begin[end]), end))
        end = begin[end]
    return out[::-1]


def revenue_breaks(sales: DataFrame) -> DataFrame:
    """Segments of level weekly revenue per category: ``Start_Week``, ``Weeks`` and ``Mean_Revenue``.

    Only weekly sums reach the search, one row per category and week; weeks
    without sales between the first and the last count as zero.
    """
    week = F.to_date(F.date_trunc("week", F.to_date("InvoiceDate")))
    weekly = sales.groupBy("Category", week.alias("Week")).agg(F.sum("Revenue").cast("double").alias("Revenue"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        weeks = pd.to_datetime(rows["Week"])
        at = ((weeks - weeks.min()).dt.days // 7).to_numpy()
        values = np.zeros(at.max() + 1)
        values[at] = rows["Revenue"]
        found = segments(values)
        return pd.DataFrame({
            "Category": [rows["Category"].iloc[0]] * len(found),
            "Start_Week": [(weeks.min() + pd.Timedelta(weeks=a)).date() for a, _ in found],
            "Weeks": [b - a for a, b in found],
            "Mean_Revenue": [values[a:b].mean() for a, b in found],
        })

    return weekly.groupBy("Category").applyInPandas(search, "Category string, Start_Week date, Weeks int, Mean_Revenue double")
