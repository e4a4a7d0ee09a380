"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import default_setting, is_local
from tallyhouse.storage.files import ManagedFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/tallyhouse-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder and return them with truncated lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` with :func:`materialize` and count them in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files when it completes, instead of waiting for garbage collection."""
    return default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _write_and_read_back(
    rows: DataFrame, folder: ManagedFolder, partition_by: str | None
) -> DataFrame:
    spark = rows.sparkSession
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(folder.path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder.path).select(*rows.columns)


def persist_to_scratch(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder for later reads. The files are deleted when the application exits."""
    folder = ManagedFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        return _write_and_read_back(rows, folder, None)
    finally:
        folder.remove_on_exit()


@contextmanager
def spooled(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Write ``rows`` to the shared folder for reuse within a ``with`` block, deleting the files on exit.

    Unlike caching, this truncates the lineage, gives Spark accurate size statistics, and uses no executor memory.
    """
    folder = ManagedFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _write_and_read_back(rows, folder, partition_by)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. An already cached DataFrame stays cached on exit."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
