"""Working storage that every executor can reach, below the folder named in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import is_local_mode
from loanloom.sources import files

Store = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named directory that is deleted when the Spark application exits."""
    work_dir = f"{_shared_folder(spark)}/loanloom-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, work_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return work_dir


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a work directory and delete it on context exit, so long-running streams do not accumulate them."""
    work_dir = create_work_dir(spark, label)
    try:
        yield work_dir
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, work_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def _write_and_reload(df: DataFrame, work_dir: str) -> DataFrame:
    df.write.parquet(f"{work_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{work_dir}/rows")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Unlike a cache, the copy survives executor loss."""
    return _write_and_reload(df, create_work_dir(df.sparkSession, label))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose output is deleted on context exit."""
    with ExitStack() as stack:
        yield lambda df, label: _write_and_reload(
            df, stack.enter_context(temporary_folder(spark, label))
        )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable session-wide shuffle file cleanup after each action for the duration of the context."""
    with ExitStack() as stack:
        if (previous_value := spark.conf.get(_SHUFFLE_CLEANUP)) != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP, previous_value)
        yield


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark cleans up unused shuffle files now. Its periodic GC runs only every 30 minutes."""
    spark._jvm.System.gc()
