"""From raw receipt lines to the cleaned ``sales`` lines.

The rules: a line needs its customer, date, quantity and amount (NaN counts as
missing); returns and zero lines (quantity or amount not above zero) are
dropped, not netted; repeated lines all stay; text is never trimmed, case
folded or normalized.  No date range is checked, so the spreadsheet zero date
1899-12-30 survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasa.functions.numeric import money
from kasa.schema import (
    REQUIRED_RAW_COLUMNS,
    SALES_COLUMN_MAP,
    SALES_COLUMNS,
)


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> DataFrame:
    """Fail early, naming them, when any of ``columns`` is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def normalize_columns(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Give raw receipt lines the sales table's English names; values, types and rows unchanged.

    Columns outside the map keep their names, so extra export columns pass through.
    """
    return raw.withColumnsRenamed(mapping or SALES_COLUMN_MAP)


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, column: str) -> Column:
    value = F.col(column)
    return value.isNull() | F.isnan(value) if _is_floating(df, column) else value.isNull()


def keep_line(df: DataFrame) -> Column:
    """True for a line the cleaning rules keep (columns under their English names).

    A plain conjunction, so the null checks and ``> 0`` comparisons reach the
    Parquet scan as pushed filters.
    """
    present = None
    for column in ("CustomerID", "InvoiceDate", "Quantity", "Revenue"):
        cond = ~_missing(df, column)
        present = cond if present is None else present & cond
    return present & (F.col("Quantity") > 0) & (F.col("Revenue") > 0)


def _typed_date(df: DataFrame, column: str, date_format: str | None) -> Column:
    """The sale time as timestamp_ntz; text that does not parse fails the job.

    The check runs inside the projection after the filter, so only a kept line
    with a bad date raises, and nothing is collected to find out.
    """
    data_type = df.schema[column].dataType
    value = F.col(column)
    if isinstance(data_type, T.TimestampNTZType):
        return value
    if isinstance(data_type, (T.TimestampType, T.DateType)):
        return value.cast(T.TimestampNTZType())
    text = value.cast("string")
    # Read without a time zone: a zone would move times that its summer time skips.
    if date_format:
        parsed = F.when(F.try_to_timestamp(text, F.lit(date_format)).isNotNull(), F.to_timestamp_ntz(text, F.lit(date_format)))
    else:
        parsed = text.try_cast(T.TimestampNTZType())
    return F.when(parsed.isNull() & value.isNotNull(), F.raise_error(
        F.concat(F.lit("unparsable sale time: "), text)
    ).cast(T.TimestampNTZType())).otherwise(parsed)


def clean_sales(sales: DataFrame, date_format: str | None = None) -> DataFrame:
    """Apply the cleaning rules to lines under the English names and type the columns.

    Output: CustomerID bigint, InvoiceNo string, InvoiceDate timestamp_ntz,
    Gender string, Category string, Quantity bigint, Revenue decimal(18,2) at
    the nearest cent, then every other input column unchanged.  Cleaning the
    output again changes nothing.
    """
    require_columns(sales, SALES_COLUMNS, "receipt lines")
    kept = sales.where(keep_line(sales))
    typed = [
        F.col("CustomerID").cast("bigint").alias("CustomerID"),
        F.col("InvoiceNo").cast("string").alias("InvoiceNo"),
        _typed_date(sales, "InvoiceDate", date_format).alias("InvoiceDate"),
        F.col("Gender").cast("string").alias("Gender"),
        F.col("Category").cast("string").alias("Category"),
        F.col("Quantity").cast("bigint").alias("Quantity"),
        money("Revenue").alias("Revenue"),
    ]
    others = [F.col(c) for c in sales.columns if c not in SALES_COLUMNS]
    return kept.select(*typed, *others)


def clean_receipt_lines(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """Raw receipt lines -> cleaned sales lines: check headers, rename, clean."""
    require_columns(raw, REQUIRED_RAW_COLUMNS, "receipt lines")
    return clean_sales(normalize_columns(raw), date_format)


def reject_reason(df: DataFrame, names: dict[str, str] | None = None) -> Column:
    """The first cleaning rule that drops the line, or null for a kept line.

    ``names`` maps the roles customer, date, quantity and revenue to column
    names; the default is the raw receipt-line names.
    """
    n = {"customer": "cari_kod", "date": "tarih", "quantity": "net_adet", "revenue": "net_tl"}
    n.update(names or {})
    return (
        F.when(F.col(n["customer"]).isNull(), F.lit("missing_customer"))
        .when(F.col(n["date"]).isNull(), F.lit("missing_date"))
        .when(F.col(n["quantity"]).isNull(), F.lit("missing_quantity"))
        .when(_missing(df, n["revenue"]), F.lit("missing_revenue"))
        .when(F.col(n["quantity"]) <= 0, F.lit("nonpositive_quantity"))
        .when(F.col(n["revenue"]) <= 0, F.lit("nonpositive_revenue"))
    )


def receipt_rejects(raw: DataFrame) -> DataFrame:
    """The raw lines that cleaning drops, each with the first rule that drops it.

    Together with :func:`clean_receipt_lines` it partitions the input: every
    raw line lands in exactly one of the two.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "receipt lines")
    reason = reject_reason(raw)
    return raw.select(reason.alias("reason"), *[F.col(c) for c in raw.columns]).where(
        F.col("reason").isNotNull()
    )
