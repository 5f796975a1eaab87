"""A table that a job rewrites step by step in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kasa.session import new_location


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so when the JVM collects the objects that refer to them, which on a
    driver with free memory may otherwise be long after the files have become
    useless.  A checkpointed DataFrame keeps such references, a written table doesn't.
    """
    spark._jvm.java.lang.System.gc()


class WorkTable:
    """Holds one job's latest state as Parquet where every executor can read it.

    Each step writes a new version beside the one it reads.  Once that is
    complete the old version goes, so storage stays within two versions and a
    lost executor costs at most the step it worked on.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_location(spark, name)
        self._versions = 0

    def _path(self, version: int) -> str:
        return f"{self._folder}/version-{version}"

    def replace(self, rows: DataFrame, *partition_columns: str) -> DataFrame:
        """Write ``rows`` as the new version and return it as read back."""
        self._versions += 1
        rows.write.partitionBy(*partition_columns).parquet(self._path(self._versions))
        if self._versions > 1:
            self._remove(self._versions - 1)
        return self._spark.read.schema(rows.schema).parquet(self._path(self._versions))

    def close(self) -> None:
        """Remove the last version, when nothing will read it any more."""
        self._remove(self._versions)

    def _remove(self, version: int) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path(version))
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
