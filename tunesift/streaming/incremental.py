"""Helpers for streaming catalogue tables and writing output tables one increment per batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from tunesift.session import create_small_dataframe
from tunesift.sources import files, schemas
from tunesift.sources.outputs import OutputFolder, Version

MAX_BYTES_PER_BATCH = 64 * 1024**3

# Keyed tables write a full snapshot at this interval to limit the increments a read must scan.
BATCHES_PER_SNAPSHOT = 32


def read_stream(
    spark: SparkSession, data_dir: str, name: str, columns: schemas.Columns
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a streaming DataFrame."""
    # The file source requires a folder or a glob; this glob also matches a single-file table.
    pattern = f"{files.escape_glob(str(data_dir))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schemas.to_ddl(columns))
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(pattern)


def process_available_batches(
    stream_df: DataFrame,
    folder: OutputFolder,
    process_batch: Callable[[DataFrame, Version], None],
) -> None:
    """Call ``process_batch(batch_df, version)`` for each available batch, blocking until done.

    Streaming aggregations emit only updated rows. A batch replayed after a failure republishes
    the same version number, and readers use each number only once.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with folder.publish(batch_id) as version:
            process_batch(batch_df, version)

    (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{folder.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def get_or_create_static_tables(
    folder: OutputFolder, build_tables: Callable[[], dict[str, DataFrame]]
) -> Version:
    """Return a stream's static tables, written before its first batch and reused on restart."""
    static_folder = OutputFolder(folder.spark, f"{folder.root}/start")
    with suppress(FileNotFoundError):
        return static_folder.current()
    with static_folder.replace() as version:
        version.write_all(build_tables())
    return version


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same columns as a batch or streaming DataFrame."""
    return create_small_dataframe(df.sparkSession, [], schemas.to_ddl(dict(df.dtypes)))


def keep_latest(
    keys: Sequence[str], order_by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the latest row per key by ``order_by``; nulls sort first."""

    def combine(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), struct(*order_by))
        return df.groupBy(*keys).agg(latest_row.alias("latest")).select("latest.*")

    return combine


def sum_by_key(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups by ``key`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *[F.sum(name).alias(name) for name in df.drop(key).columns]
        )

    return combine


@dataclass(frozen=True)
class IncrementalTable:
    """A table of ``initial`` rows plus per-batch increments, appended or merged by ``combine``.

    Apart from periodic snapshots, a batch writes only its own rows, so its cost is independent of
    the table size.
    """

    folder: OutputFolder
    name: str
    initial: DataFrame
    combine: Callable[[DataFrame], DataFrame] | None = None

    def _is_snapshot(self, version: Version) -> bool:
        return (
            self.combine is not None
            and (version.number + 1) % BATCHES_PER_SNAPSHOT == 0
        )

    def increments(self, before: Version | None = None) -> DataFrame:
        """Return the unmerged rows of all committed batches, or only those ``before`` a version."""
        base_df, paths = self.initial, []
        for version in self.folder.versions():
            if before is None or version.number < before.number:
                if self._is_snapshot(version):
                    base_df, paths = self.initial.limit(0), []
                paths.append(version.path(self.name))
        if not paths:
            return base_df
        return base_df.unionByName(
            self.folder.spark.read.schema(base_df.schema).parquet(*paths)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.combine(self.increments()) if self.combine else self.increments()

    def add(self, version: Version, df: DataFrame) -> None:
        """Write a batch's increment, or a full snapshot if one is due."""
        if self._is_snapshot(version):
            df = self.combine(self.increments(before=version).unionByName(df))
        version.write(self.name, df)
