"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Location


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the shared checkpoint directory."""
    return shared_folder(spark) / "tallyhouse" / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a scratch directory that is deleted on success and kept for recovery on failure."""
    scratch_dir = new_scratch_location(spark, purpose)
    yield scratch_dir
    scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)


def store(df: DataFrame, output_dir: Location) -> DataFrame:
    """Write ``df`` to a new ``output_dir`` and read it back to truncate its lineage."""
    df.write.parquet(output_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir.path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``df`` with :func:`store` to a new scratch directory, kept for later reads."""
    return store(df, new_scratch_location(df.sparkSession, purpose))


def iterate_until_done(
    df: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    is_done: Callable[[DataFrame], bool],
    purpose: str,
) -> DataFrame:
    """Apply ``step(df, iteration)`` until ``is_done`` is true, checkpointing each result.

    ``iteration`` starts at 0. Each checkpoint is deleted as soon as the next one is written.
    """
    current_dir = new_scratch_location(df.sparkSession, purpose)
    df, iteration = store(df, current_dir), 0
    while not is_done(df):
        previous_dir = current_dir
        current_dir = new_scratch_location(df.sparkSession, purpose)
        df = store(step(df, iteration), current_dir)
        iteration = iteration + 1
        previous_dir.file_system.delete(previous_dir.hadoop_path, True)
    return df
