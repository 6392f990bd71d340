"""Intermediate data storage, using the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import atexit
import gc
import re
import shutil
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tunesift.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        checkpoint_dir = sc.getCheckpointDir()
        if configured_dir and not _is_in_folder(checkpoint_dir or "", configured_dir):
            sc.setCheckpointDir(configured_dir)
        elif not checkpoint_dir:
            sc.setCheckpointDir(_create_temp_folder(sc.master))
        return sc.getCheckpointDir()


def _is_in_folder(path: str, folder: str) -> bool:
    """Check if a fully qualified ``path`` is in ``folder``, which may omit its scheme and host."""
    folder_uri = urlparse(folder)
    return f"{folder_uri.netloc}{folder_uri.path.rstrip('/')}/" in path


def _create_temp_folder(master: str) -> str:
    if not _LOCAL_MASTER.fullmatch(master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="tunesift-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet staging table that is deleted when the application exits.

    Unlike a checkpoint, the table has accurate size statistics, which iterative joins need, and
    supports column pruning in downstream steps.
    """
    return Workspace(df.sparkSession).stage(df)


class Workspace:
    """Context manager that tracks one operator's staging tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.discard(*self._paths)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new Parquet table in the shared folder and read it back."""
        path = new_scratch_path(self._spark, "stage")
        df.write.parquet(path, compression="zstd")
        file_system, hadoop_path = resolve_hadoop_path(self._spark, path)
        file_system.deleteOnExit(hadoop_path)
        staged_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[staged_df] = path
        return staged_df

    def discard(self, *staged_dfs: DataFrame) -> None:
        """Delete tables staged by this workspace. They must not be read afterwards."""
        for staged_df in staged_dfs:
            file_system, hadoop_path = resolve_hadoop_path(
                self._spark, self._paths.pop(staged_df)
            )
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can free unused shuffle files before a large step.

    Spark only cleans them up on driver GC, which may otherwise not run for another 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
