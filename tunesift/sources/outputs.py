"""Output directories whose tables are published atomically.

A job writes its tables to a staging directory and then renames it to ``current``, so downstream
tools have a stable path and a failed run leaves the published output unchanged. The previous run
is archived under ``_superseded``. Each streaming micro-batch writes to its own numbered directory
and then creates a commit marker; readers only see committed directories.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunesift.session import run_concurrently
from tunesift.sources import files
from tunesift.storage import new_scratch_path

logger = logging.getLogger(__name__)

_COMMIT_MARKER_DIR = "_committed"
_CURRENT = "current"
_PENDING = "_pending"
_SUPERSEDED = "_superseded"


@dataclass
class Version:
    """The output tables of one job run or micro-batch."""

    spark: SparkSession
    folder: str
    number: int = 0

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder}/{table}"

    def table_names(self) -> list[str]:
        """List the tables written to this version."""
        return files.list_folder(self.spark, self.folder)

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from this version."""
        return self.spark.read.parquet(self.path(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation."""
        (df.coalesce(1) if df.isLocal() else df).write.parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_actions = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_actions)))


@dataclass(frozen=True)
class OutputFolder:
    """All versions that one job or stream has published under ``root``."""

    spark: SparkSession
    root: str

    def versions(self) -> list[Version]:
        """Return a stream's committed micro-batches, oldest first."""
        marker_names = files.list_folder(
            self.spark, f"{self.root}/{_COMMIT_MARKER_DIR}"
        )
        names_by_batch_id = {int(name.partition("-")[0]): name for name in marker_names}
        return [
            Version(self.spark, f"{self.root}/{name}", batch_id)
            for batch_id, name in sorted(names_by_batch_id.items())
        ]

    def current(self) -> Version:
        """Return a job's latest committed run."""
        superseded_runs = files.list_folder(self.spark, f"{self.root}/{_SUPERSEDED}")
        if files.exists(self.spark, f"{self.root}/{_CURRENT}"):
            return Version(self.spark, f"{self.root}/{_CURRENT}")
        if not superseded_runs:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        # A commit was interrupted between its two renames, so use the latest archived run.
        return Version(self.spark, f"{self.root}/{_SUPERSEDED}/{superseded_runs[-1]}")

    @contextmanager
    def replace(self) -> Iterator[Version]:
        """Stage a new job run and promote it to ``current`` if the block exits without an error.

        Promotion moves the tables, so they must be read again afterwards.
        """
        current_dir = f"{self.root}/{_CURRENT}"
        superseded_dir = f"{self.root}/{_SUPERSEDED}"
        run = Version(self.spark, f"{self.root}/{_PENDING}/{uuid.uuid4().hex}")
        yield run
        if files.exists(self.spark, current_dir):
            files.rename(self.spark, current_dir, f"{superseded_dir}/{time.time_ns()}")
        files.rename(self.spark, run.folder, current_dir)
        run.folder = current_dir

    @contextmanager
    def publish(self, batch_id: int) -> Iterator[Version]:
        """Open a micro-batch version and commit it if the block exits without an error."""
        name = f"{batch_id:08d}-{uuid.uuid4().hex[:12]}"
        yield Version(self.spark, f"{self.root}/{name}", batch_id)
        files.create_marker(self.spark, f"{self.root}/{_COMMIT_MARKER_DIR}/{name}")


def get_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> OutputFolder:
    """Return the ``OutputFolder`` at ``output_dir``, defaulting to a new shared scratch path."""
    root = output_dir or new_scratch_path(spark, job_name)
    logger.info("%s writes to %s", job_name, root)
    return OutputFolder(spark, root)
