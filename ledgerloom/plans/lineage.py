"""Fault-tolerant intermediate results that survive executor loss.

All files are written under the shared directory configured in
``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import session_settings
from ledgerloom.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this, even a tiny cached aggregate keeps one task and file per shuffle partition.
_COALESCE_WHEN_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by the driver and all executors.

    It may be left unset only in local mode, where it defaults to the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    path = f"{get_shared_root(spark)}/ledgerloom-{purpose}-{uuid.uuid4().hex}"
    return Storage(spark, path).make_temporary_folder(path)


def materialize(frame: DataFrame, purpose: str = "step") -> DataFrame:
    """Write ``frame`` to shared storage as Parquet and read it back.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block; lost partitions are recomputed."""
    with session_settings(frame.sparkSession, {_COALESCE_WHEN_CACHING: "true"}):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
