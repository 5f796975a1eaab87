"""Streaming ingest of receipt workbooks as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import types as T

from kasa.schema import BINARY_FILE_SCHEMA

# The binary-file source's own schema (its modification time is a zoned timestamp).
LANDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
from kasa.sources import workbooks as wb
from kasa.sources.storage import append_batch


def landing_file_stream(
    spark: SparkSession,
    folder: str,
    table_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arriving landing-folder files in the binary-file layout.

    Without ``table_glob`` the folder itself is watched (each new file is one
    row); with it, Parquet tables of files in that layout are read as they
    arrive.
    """
    if table_glob:
        reader = spark.readStream.schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", table_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(folder)
    reader = spark.readStream.format("binaryFile").schema(LANDING_FILE_SCHEMA).option("pathGlobFilter", "*.xlsx")
    reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def ingest_workbook_stream(
    files: DataFrame,
    lines_table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_task: int = 16,
) -> StreamingQuery:
    """Decode each arriving workbook once into raw lines; quarantine unreadable files.

    Each micro-batch is decoded once (cached), then its lines and quarantined
    files are written as that batch's partition of two tables; a batch
    replayed after a restart replaces its own partition, so files the
    checkpoint records as done are never decoded again and no line appears twice.
    """
    listed = wb.list_workbooks(files)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = wb.decode_workbooks(batch, files_per_task).cache()
        try:
            append_batch(wb.decoded_lines(decoded), lines_table, batch_id)
            append_batch(wb.quarantined_files(decoded), quarantine_table, batch_id)
        finally:
            decoded.unpersist()

    writer = listed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
