"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored there outlives any executor, so losing one costs only the tasks it was running.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tableprep.sources.files import Location, escape_glob


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It is optional only in local mode, which falls back to ``TABLEPREP_LOCAL_DIR``, then ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (
        os.environ.get("TABLEPREP_LOCAL_DIR")
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def new_dir_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tableprep/{label}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = _ManagedDirectory(spark, label)
    scratch_dir.remove_on_exit()
    return scratch_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, for results that are reused or iterated on.

    A table gives the optimizer accurate size statistics, whereas a checkpoint inherits its plan's estimate,
    which multiplies with every join in a loop. The table is deleted when the application exits.
    """
    scratch_dir = _ManagedDirectory(df.sparkSession, "scratch", df)
    scratch_dir.remove_on_exit()
    return _read_back(df, scratch_dir.path)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits. Intended for per-batch work."""
    scratch_dir = _ManagedDirectory(df.sparkSession, "scratch", df)
    try:
        yield _read_back(df, scratch_dir.path)
    finally:
        scratch_dir.remove()


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


class _ManagedDirectory(Location):
    """A directory named and created by this object. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, label: str, rows: DataFrame | None = None):
        self.path = new_dir_path(spark, label)
        super().__init__(spark, self.path)
        if rows is None:
            self._files.mkdirs(self._path)
        else:
            rows.write.mode("errorifexists").parquet(self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
