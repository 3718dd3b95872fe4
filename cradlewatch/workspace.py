"""Working space that outlives any executor: the folder named in ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cradlewatch-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitioning and order.

    Upstream shuffle files are cleaned up immediately. Spark would otherwise keep them until
    garbage collection happens to run, so they would accumulate during a long job.
    """
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a shared scratch Parquet table and return a DataFrame that reads it.

    Downstream steps get column pruning and size statistics, and survive executor loss without
    recomputing the upstream lineage.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and return the written table. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition input that has too few partitions for the cores, such as one large CSV file.

    Use only on data read directly from a source or a checkpoint, before expensive per-row work.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors while the block runs. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
