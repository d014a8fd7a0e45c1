"""Materialize intermediate tables in shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.files import SharedPath, generate_timestamped_id

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, valid until the application or an enclosing ``materialize_and_clean_up`` ends."""
    return f"{_workspace.get() or _get_run_folder(spark, get_shared_folder(spark))}/{label}-{generate_timestamped_id()}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory if unset. MLlib needs it to truncate long lineages."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            _get_run_folder(spark, get_shared_folder(spark))
        )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Parquet is used instead of ``checkpoint()`` because most downstream scans need only one or two columns.
    """
    folder = new_scratch_path(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    result_path = new_scratch_path(spark, label)
    with SharedPath(
        spark, _get_run_folder(spark, get_shared_folder(spark))
    ).temporary_folder("work") as workspace:
        token = _workspace.set(str(workspace))
        try:
            df = compute()
            df.write.parquet(result_path)
        finally:
            _workspace.reset(token)
    return spark.read.schema(df.schema).parquet(result_path)


@lru_cache(maxsize=8)
def _get_run_folder(spark: SparkSession, shared: str) -> str:
    return str(SharedPath(spark, shared).new_temporary_folder("tallyard"))
