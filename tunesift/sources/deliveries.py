"""Parse delivered files, stored one per row in ``csv_text``, into typed records.

Parsing uses only projections and explodes, so it supports both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    transform,
    when,
)

from tunesift.functions.binding import let
from tunesift.functions.casts import parse_as
from tunesift.functions.delimited import (
    detect_delimiter,
    ends_inside_quotes,
    parse_header,
    rejection_reason,
    split_fields,
    split_records,
    split_records_keep_empty,
    unquote,
)
from tunesift.functions.text import count_lines
from tunesift.sources import schemas


def _split_files(
    deliveries: DataFrame, keep_columns: Sequence[str], delimiter: str | None
) -> DataFrame:
    """Extract each file's ``delimiter``, ``header`` names (null if absent) and data ``records``."""
    text = col("csv_text")
    delimiter_col = col("delimiter")
    return (
        deliveries.withColumn("delimiter", lit(delimiter or detect_delimiter(text)))
        .withColumn("lines", split_records(text, delimiter_col))
        .select(
            *keep_columns,
            "delimiter",
            parse_header(get("lines", 0), delimiter_col).alias("header"),
            F.slice("lines", 2, array_size("lines")).alias("records"),
        )
    )


def summarize_file_layouts(deliveries: DataFrame) -> DataFrame:
    """Report each file's delimiter, first column, and column, record and malformed record counts."""
    delimiter_col = col("delimiter")
    column_count = array_size("header")

    def is_malformed(record: Column) -> Column:
        reason = let(
            split_fields(record, delimiter_col),
            lambda fields: rejection_reason(record, fields, column_count),
        )
        return reason.isNotNull()

    return _split_files(deliveries, ["file_id"], None).select(
        "file_id",
        when(column_count.isNotNull(), delimiter_col).alias("delimiter"),
        get("header", 0).alias("key_column"),
        coalesce(column_count, lit(0)).alias("n_columns"),
        array_size("records").cast("bigint").alias("n_records"),
        array_size(F.filter("records", is_malformed)).cast("bigint").alias("n_broken"),
    )


def find_malformed_records(deliveries: DataFrame) -> DataFrame:
    """Return each malformed record with its position in the file, rejection reason and raw text.

    Raw text is shuffled only for malformed records; valid records contribute just a line count.
    """
    text = col("csv_text")
    delimiter_col = col("delimiter")
    record = col("record")
    actual_count = col("found_fields")
    expected_count = col("expected_fields")
    header = get(array_remove("pieces", ""), 0)
    records = (
        deliveries.withColumn("delimiter", detect_delimiter(text))
        .withColumn("pieces", split_records_keep_empty(text, delimiter_col))
        .withColumn("expected_fields", array_size(parse_header(header, delimiter_col)))
        .select(
            "file_id",
            delimiter_col,
            expected_count,
            posexplode_outer("pieces").alias("position", "record"),
        )
        .withColumn("fields", split_fields(record, delimiter_col))
        .withColumn("fault", rejection_reason(record, col("fields"), expected_count))
        .select(
            "file_id",
            "position",
            delimiter_col,
            expected_count,
            (record != "").alias("is_record"),
            count_lines(record).alias("lines"),
            when(col("fault") == "field_count", array_size("fields")).alias(
                "found_fields"
            ),
            when(isnotnull("fault") & (record != ""), record).alias("raw_text"),
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("position")
    reason = (
        when(actual_count > expected_count, "too_many_fields")
        .when(actual_count < expected_count, "too_few_fields")
        .when(ends_inside_quotes(col("raw_text"), delimiter_col), "unclosed_quote")
        .otherwise("text_after_quote")
    )
    return records.select(
        "file_id",
        (count_if("is_record").over(file_window) - 1).alias("record_no"),
        (F.sum("lines").over(file_window) - col("lines") + 1).alias("line_no"),
        reason.alias("reason"),
        expected_count,
        actual_count,
        "raw_text",
    ).filter("record_no > 0 AND raw_text IS NOT NULL")


def parse_untyped_records(
    deliveries: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Parse like ``parse_records``, but return ``header`` and ``values`` as string arrays."""
    record = col("record")
    delimiter_col = col("delimiter")
    return (
        _split_files(deliveries, keep_columns, None)
        .select("*", posexplode_outer("records").alias("position", "record"))
        .withColumn("fields", split_fields(record, delimiter_col))
        .withColumn(
            "reason", rejection_reason(record, col("fields"), array_size("header"))
        )
        .withColumn("values", transform("fields", unquote))
        .selectExpr(
            *keep_columns,
            "position + 1L AS record_no",
            "record",
            "reason",
            "header",
            "values",
        )
    )


def _header_index(name: Column) -> Column:
    return (array_position("header", name) - 1).cast("int")


def _parse_field(data_type: str, index: Column) -> Column:
    field = get("fields", index)
    return when(~field.isin("", '""'), parse_as(unquote(field), data_type))


def parse_records(
    deliveries: DataFrame,
    columns: schemas.Columns,
    keep_columns: Sequence[str],
    delimiter: str | None = None,
) -> DataFrame:
    """Parse each record into ``keep_columns``, ``record_no``, ``record``, ``reason`` and ``columns``.

    Fields are matched to columns by header name. ``reason`` holds the rejection reason and is null
    for valid records. A file with no records yields one row with a null ``record_no``. The
    delimiter is detected per file unless specified.
    """
    columns_by_type = schemas.group_columns_by_type(columns)
    index_arrays = {
        f"{data_type}_indexes": transform(lit(names), _header_index)
        for data_type, names in columns_by_type.items()
    }
    value_arrays = {
        f"{data_type}_values": transform(
            f"{data_type}_indexes", partial(_parse_field, data_type)
        )
        for data_type in columns_by_type
    }
    column_exprs = [
        f"{data_type}_values[{columns_by_type[data_type].index(name)}] AS `{name}`"
        for name, data_type in columns.items()
    ]
    record = col("record")
    delimiter_col = col("delimiter")
    return (
        _split_files(deliveries, keep_columns, delimiter)
        .withColumns({"width": array_size("header"), **index_arrays})
        .select("*", posexplode_outer("records").alias("position", "record"))
        .withColumn("fields", split_fields(record, delimiter_col))
        .withColumn("reason", rejection_reason(record, col("fields"), col("width")))
        .withColumns(value_arrays)
        .selectExpr(
            *keep_columns,
            "position + 1L AS record_no",
            "record",
            "reason",
            *column_exprs,
        )
    )


def parse_track_records(
    deliveries: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Parse comma-separated track files into records."""
    return parse_records(deliveries, schemas.TRACK_SOURCE, keep_columns, delimiter=",")


def parse_artist_records(
    deliveries: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Parse artist files, rejecting records without an artist ID as 'missing_key'."""
    missing_key_reason = when(col("id_author").isNull(), "missing_key")
    records = parse_records(deliveries, schemas.DATED_ARTISTS, keep_columns)
    return records.withColumn("reason", coalesce("reason", missing_key_reason))


def is_accepted() -> Column:
    """Check whether a row from ``parse_records`` is a valid record."""
    return col("record_no").isNotNull() & col("reason").isNull()


def is_rejected() -> Column:
    """Check whether a row from ``parse_records`` is a rejected record."""
    return col("record_no").isNotNull() & col("reason").isNotNull()


def select_accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid records with their typed columns."""
    return records.filter(is_accepted()).drop("record", "reason")


def select_rejected_records(
    records: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return the rejected records with ``keep_columns``, record number, reason and raw text."""
    return records.filter(is_rejected()).select(
        *keep_columns, "record_no", "reason", "record"
    )
