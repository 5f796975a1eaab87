"""Column names, header maps and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Headers as the stores' workbooks write them, mapped to the plain lower-case
# ASCII column names of the raw receipt-line tables.
SOURCE_HEADERS: dict[str, str] = {
    "Cari Kod": "cari_kod",
    "Document No": "document_no",
    "Tarih": "tarih",
    "Gender": "gender_group",
    "Alt Sınıf1": "alt_sinif1",
    "Net Adet": "net_adet",
    "Net TL": "net_tl",
    "Mağaza": "magaza",
    "Stok Kodu": "stok_kodu",
    "Açıklama": "aciklama",
}

# The seven source headers a receipt export must carry, in this order.
REQUIRED_SOURCE_HEADERS: list[str] = [
    "Cari Kod",
    "Document No",
    "Tarih",
    "Gender",
    "Alt Sınıf1",
    "Net Adet",
    "Net TL",
]

# Raw column -> English name of the cleaned sales table.  Columns not listed
# here (magaza, stok_kodu, aciklama) keep their names.
SALES_COLUMN_MAP: dict[str, str] = {
    "cari_kod": "CustomerID",
    "document_no": "InvoiceNo",
    "tarih": "InvoiceDate",
    "gender_group": "Gender",
    "alt_sinif1": "Category",
    "net_adet": "Quantity",
    "net_tl": "Revenue",
}

RAW_COLUMNS: list[str] = list(SOURCE_HEADERS.values())
REQUIRED_RAW_COLUMNS: list[str] = [SOURCE_HEADERS[h] for h in REQUIRED_SOURCE_HEADERS]
SALES_COLUMNS: list[str] = list(SALES_COLUMN_MAP.values())
EXTRA_COLUMNS: list[str] = ["magaza", "stok_kodu", "aciklama"]

# Lines without any of these are dropped by the cleaning rules.
REQUIRED_SALES_VALUES: list[str] = ["CustomerID", "InvoiceDate", "Quantity", "Revenue"]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_SUM_OF_SUMS = T.DecimalType(38, 2)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("cari_kod", T.LongType()),
        T.StructField("document_no", T.StringType()),
        T.StructField("tarih", T.TimestampNTZType()),
        T.StructField("gender_group", T.StringType()),
        T.StructField("alt_sinif1", T.StringType()),
        T.StructField("net_adet", T.LongType()),
        T.StructField("net_tl", T.DoubleType()),
        T.StructField("magaza", T.StringType()),
        T.StructField("stok_kodu", T.StringType()),
        T.StructField("aciklama", T.StringType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Revenue", MONEY),
    ]
)

# Landing-folder files in Spark's binary-file layout.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The five model inputs of the forecaster, in the order the model sees them.
FEATURES: list[str] = ["Day_of_Week", "Day_of_Month", "Is_Weekend", "Rolling_Mean_7d", "Day_Index"]
