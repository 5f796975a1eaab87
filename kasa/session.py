"""Session helpers: building a session for the command line and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``; every executor and the driver can
    reach it, unlike a machine-local temporary folder.
    """
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not folder:
        raise RuntimeError(
            f"{SHARED_FOLDER_SETTING} is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables or checkpoints."""
    return f"{shared_folder(spark)}/kasa/{name}-{uuid.uuid4().hex}"


def build_session(app_name: str = "kasa", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
