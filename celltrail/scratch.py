"""Scratch storage that survives executor loss.

All data is written under the shared folder configured in ``spark.checkpoint.dir``. Only a
local session without that setting falls back to its own temporary folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from celltrail.sources.files import write_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. The folder is not created until the first write."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so that later steps can reuse it."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, which allows column pruning and gives accurate size statistics.

    Use this instead of ``materialize`` in loops. A checkpoint inherits its plan's size estimate, which every
    join squares, until computing the estimate takes longer than running the job.
    """
    return write_folder(frame, new_scratch_path(frame.sparkSession, prefix))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="celltrail-"))
    return sc.getCheckpointDir()
