"""Store intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.filesystem import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.gettempdir()
    spark.sparkContext.setCheckpointDir(
        FileSystem(spark, temp_dir).make_scratch_folder(temp_dir)
    )
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique folder under the checkpoint directory, deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).make_scratch_folder(checkpoint_dir)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a unique folder under the checkpoint directory, deleted when the `with` block exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir)


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage and avoid recomputation."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which is smaller than a checkpoint and supports column pruning.

    Prefer this to `eager_checkpoint` for results with about as many rows as their input.
    """
    folder = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
