"""Ingestion jobs that inspect and load delivered track and artist files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from tunesift.functions.binding import let
from tunesift.functions.casts import parse_as, parse_number
from tunesift.operators.cells import union_all
from tunesift.operators.partitioning import repartition_if_small
from tunesift.operators.ranking import number_across_files
from tunesift.session import run_concurrently
from tunesift.sources import deliveries, schemas
from tunesift.sources.inference import null_if_missing, inferred_type
from tunesift.sources.outputs import Version, get_output_folder
from tunesift.sources.tables import read_deliveries
from tunesift.storage import materialize, stage

_FILE_COLUMNS = ["file_id", "file_name"]
_DELIVERED_TABLES = ("track_files", "artist_files")

# Files whose combined headers exceed this many columns are assumed not to belong to one table.
MAX_COLUMNS = 10_000


def _read_delivered_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_if_small(read_deliveries(spark, data_dir, table), "file_id")


def detect_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's delimiter, key column, column count and bad records before loading."""
    return union_all(
        deliveries.summarize_file_layouts(
            _read_delivered_files(spark, data_dir, table)
        ).select(lit(table).alias("table_name"), "*")
        for table in _DELIVERED_TABLES
    )


def malformed_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed record in the delivered files, with its line, reason and raw text."""
    return union_all(
        deliveries.find_malformed_records(
            _read_delivered_files(spark, data_dir, table)
        ).select(lit(table).alias("table_name"), "*")
        for table in _DELIVERED_TABLES
    )


def read_track_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered track files into a typed table with stable, gapless row numbers.

    Publishes ``tracks`` and ``quarantine``.
    """
    files = _read_delivered_files(spark, data_dir, "track_files")
    records = materialize(deliveries.parse_track_records(files, _FILE_COLUMNS))
    # The checkpoint preserves row order, so ids are deterministic and consecutive within a file.
    accepted = deliveries.select_accepted_records(records).withColumn(
        "line", monotonically_increasing_id()
    )
    numbered = number_across_files(accepted, "file_id", "line", "row_no")
    tables = {
        "tracks": numbered.select(
            "file_id", "record_no", "row_no", *schemas.TRACK_SOURCE
        ),
        "quarantine": deliveries.select_rejected_records(records, _FILE_COLUMNS),
    }
    with get_output_folder(spark, output_dir, "read_track_files").replace() as run:
        run.write_all(tables)
    return run.read("tracks")


def read_artist_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered artist files into a typed table, detecting each file's delimiter.

    Publishes ``artists`` and ``quarantine``.
    """
    files = _read_delivered_files(spark, data_dir, "artist_files")
    records = materialize(deliveries.parse_artist_records(files, _FILE_COLUMNS))
    tables = {
        "artists": deliveries.select_accepted_records(records).drop("file_name"),
        "quarantine": deliveries.select_rejected_records(records, _FILE_COLUMNS),
    }
    with get_output_folder(spark, output_dir, "read_artist_files").replace() as run:
        run.write_all(tables)
    return run.read("artists")


def _field_by_name(name: Column) -> Column:
    """Return the first field with this header name, or null if missing or the record is rejected."""
    value = get("values", (array_position("header", name) - 1).cast("int"))
    return when(deliveries.is_accepted(), null_if_missing(value))


def _profile_columns(records: DataFrame) -> DataFrame:
    names = array_distinct(array_remove("header", ""))
    text = col("text")
    cells = transform(
        names, lambda x: struct(x.alias("column_name"), _field_by_name(x).alias("text"))
    )
    data_type = inferred_type(text)
    n_records = records.filter(deliveries.is_accepted()).count()
    is_numeric = data_type.isin("bigint", "double")
    return (
        records.select(inline(cells))
        .groupBy("column_name")
        .agg(
            data_type.alias("inferred_type"),
            count(text).alias("n_present"),
            (n_records - count(text)).alias("n_missing"),
            when(is_numeric, F.min(parse_number(text))).alias("smallest"),
            when(is_numeric, F.max(parse_number(text))).alias("largest"),
        )
    )


def _load_with_inferred_schema(run: Version, data_dir: str, table: str) -> DataFrame:
    """Write one table's typed and quarantined records, and return its column profile."""
    records = stage(
        deliveries.parse_untyped_records(
            _read_delivered_files(run.spark, data_dir, table), _FILE_COLUMNS
        )
    )
    profile = stage(_profile_columns(records))
    types = sorted(profile.select("column_name", "inferred_type").take(MAX_COLUMNS + 1))
    if len(types) > MAX_COLUMNS:
        raise schemas.SchemaError(
            f"the headers of {table} name over {MAX_COLUMNS} columns"
        )
    # Spark column names are case-insensitive, so append underscores to resolve collisions.
    used_names = {"file_id", "record_no"}
    columns = ["file_id", "record_no"]
    for name, data_type in types:
        output_name = name
        while output_name.lower() in used_names:
            output_name += "_"
        used_names.add(output_name.lower())
        columns.append(
            let(_field_by_name(lit(name)), partial(_parse_value, data_type)).alias(
                output_name
            )
        )
    accepted = records.filter(deliveries.is_accepted())
    rejected = deliveries.select_rejected_records(records, _FILE_COLUMNS)
    run.write_all({table: accepted.select(columns), f"{table}_quarantine": rejected})
    return profile.select(lit(table).alias("table_name"), "*")


def _parse_value(data_type: str, text: Column) -> Column:
    return parse_as(text, data_type)


def schemaless_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files, inferring column names from headers and types from all values.

    Publishes ``track_files`` and ``artist_files``, a quarantine for each, and their ``columns``.
    """
    with get_output_folder(spark, output_dir, "schemaless_load_job").replace() as run:
        loaders = (
            partial(_load_with_inferred_schema, run, data_dir, table)
            for table in _DELIVERED_TABLES
        )
        run.write("columns", union_all(run_concurrently(spark, *loaders)))
    return run.read("columns")
