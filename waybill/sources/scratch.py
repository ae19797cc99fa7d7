"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and has a real size, by which Spark decides
between broadcasting it and a shuffled join.
"""

import uuid

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from waybill.session import sql_defaults
from waybill.sources import files
from waybill.sources.tables import write_table

# Shuffle files are not needed once the table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, which falls back to Spark's temporary directory for
    the application. That directory is under ``spark.local.dir`` and is deleted when Spark stops.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


class Scratch:
    """A temporary directory in the shared directory, holding one operation's intermediate tables.

    When used as a context manager, it is deleted on success. It is kept on failure because
    recovery may need its contents.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = f"{get_shared_dir(spark)}/waybill-{purpose}-{uuid.uuid4().hex}"
        self._file_system, self._folder = files.resolve_path(spark, self.path)
        self._file_system.mkdirs(self._folder)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self._file_system.delete(self._folder, True)

    def until_exit(self) -> "Scratch":
        """Keep the directory until the application exits, for results that callers read lazily."""
        self._file_system.deleteOnExit(self._folder)
        return self

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this directory and return a DataFrame backed by the written files."""
        with sql_defaults(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return write_table(df, f"{self.path}/{uuid.uuid4().hex}")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that is deleted on application exit, and return its path."""
    return Scratch(spark, purpose).until_exit().path


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` and return it as a table that is kept until the application exits."""
    return Scratch(df.sparkSession, purpose).until_exit().stage(df)
