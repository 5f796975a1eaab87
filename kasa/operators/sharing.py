"""Sales lines for outside analysts: accounts and receipts under keyed pseudonyms, no store, no time of day."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasa.functions.numeric import money

MIN_KEY_BYTES = 16
PSEUDONYM_BYTES = 16


def pseudonym(value: Column, kind: str, key: bytes) -> Column:
    """A pseudonym for each distinct ``value`` that can't be found without ``key``; null stays null.

    Account numbers are few enough to try them all, so a plain hash would give them
    away.  This is a keyed one (HMAC with SHA-256).  The key travels inside the
    function: as a SQL literal it would show in query plans and event logs.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")

    def named(values: pa.Array) -> pa.Array:
        distinct = values.dictionary_encode()
        names = [
            hmac.new(key, f"{kind}:{text}".encode(), hashlib.sha256).digest()[:PSEUDONYM_BYTES].hex()
            for text in distinct.dictionary.to_pylist()
        ]
        return pa.array(names, pa.string()).take(distinct.indices)

    return F.arrow_udf(named, "string")(value.cast("string"))


def shareable_sales(sales: DataFrame, key: bytes) -> DataFrame:
    """One row per sales line with pseudonyms for account and receipt.

    The same key gives the same pseudonyms again, so that later deliveries can be
    joined with earlier ones; keep it secret, and take another one for other readers.
    """
    return sales.select(
        pseudonym(F.col("CustomerID"), "account", key).alias("Customer"),
        pseudonym(F.col("InvoiceNo"), "receipt", key).alias("Receipt"),
        F.to_date("InvoiceDate").alias("Date"),
        "Gender",
        "Category",
        "Quantity",
        money("Revenue").alias("Revenue"),
    )
