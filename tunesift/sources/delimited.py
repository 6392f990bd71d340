"""Read and write delimited text files with Spark's CSV data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tunesift.functions.casts import parse_as
from tunesift.functions.delimited import (
    DELIMITERS,
    detect_delimiter,
    ends_inside_quotes,
    has_text_after_quote,
)
from tunesift.operators.ranking import number_across_files
from tunesift.sources.inference import with_inferred_types
from tunesift.sources.schemas import Columns, SchemaError, to_ddl, require_columns
from tunesift.storage import stage

# Files have a header row. Quotes are escaped by doubling, so backslashes are literal.
_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
_MAX_PREVIEW_CHARS = 60


class MalformedFileError(ValueError):
    """Raised when a record can't be parsed without dropping, truncating or padding data."""


def sniff_delimiter(spark: SparkSession, path: str) -> str:
    """Return the most frequent delimiter in the header line at ``path``."""
    lines = spark.read.text(path).filter(col("value") != "")
    first_row = lines.select(detect_delimiter(col("value"))).first()
    return first_row[0] if first_row else DELIMITERS[0]


def _read_fields(
    spark: SparkSession, path: str, delimiter: str, header: Sequence[str]
) -> DataFrame:
    """Read all non-empty records, including headers, as strings with their source ``_file``.

    The raw text of a record that doesn't match the header is stored in ``_malformed``.
    """
    # With line ending auto-detection, the reader would also rewrite CRLF inside quoted fields.
    records = spark.read.options(**_CSV_OPTIONS, columnPruning=False).csv(
        path,
        to_ddl(dict.fromkeys([*header, "_malformed"], "string")),
        sep=delimiter,
        header=False,
        multiLine=True,
        lineSep="\n",
        columnNameOfCorruptRecord="_malformed",
    )
    first_field, last_field = (col(f"`{name}`") for name in (header[0], header[-1]))
    is_blank = first_field.eqNullSafe("\r") & ~coalesce(
        "_malformed", first_field
    ).contains(delimiter)
    stripped_last_field = nullif(regexp_replace(last_field, r"\r\z", ""), lit(""))
    return records.filter(~is_blank).withColumns(
        {header[-1]: stripped_last_field, "_file": col("_metadata.file_path")}
    )


def _require_valid_quoting(spark: SparkSession, path: str, delimiter: str) -> None:
    """Refuse text after a closing quote and quotes that never close, which Spark would repair.

    Each line with a quote is judged twice, as if it began outside quotes and as if inside. Which
    is true follows from the last line that ends alike in both cases and the toggles since.
    """
    delimiter_col = lit(delimiter)
    line = regexp_replace("value", r"\A\ufeff|\r\z", "")

    def check_quoting(text: Column) -> Column:
        return struct(
            ends_inside_quotes(text, delimiter_col).alias("open"),
            has_text_after_quote(text, delimiter_col).alias("stray"),
        )

    lines = spark.read.text(path, lineSep="\n").filter(col("value").contains('"'))
    lines = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        substring(line, 1, _MAX_PREVIEW_CHARS).alias("start"),
        check_quoting(line).alias("outside"),
        check_quoting(concat(lit('"'), line)).alias("inside"),
    )
    file_window = Window.partitionBy("file").orderBy("split", "line")
    toggle_count = count_if(col("outside.open") & ~col("inside.open")).over(file_window)
    state_offset = when(
        expr("outside.open = inside.open"), expr("int(inside.open) - toggles")
    )
    end_state = (
        coalesce(last(state_offset, True).over(file_window), lit(0)) + col("toggles")
    ) % 2
    has_trailing_text = when(
        lag("open").over(file_window), col("inside.stray")
    ).otherwise(col("outside.stray"))
    is_unclosed = col("open") & lead("line").over(file_window).isNull()
    reason = when(has_trailing_text, "text after a closing quote").when(
        is_unclosed, "an unclosed quote"
    )
    line_states = lines.withColumn("toggles", toggle_count).withColumn(
        "open", end_state == 1
    )
    if (
        error := line_states.withColumn("reason", reason)
        .dropna(subset="reason")
        .first()
    ):
        raise MalformedFileError(
            f"{error.file} has {error.reason} in the line {error.start!r}"
        )


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Columns | None = None,
    delimiter: str | None = None,
    *,
    exact: bool = False,
) -> DataFrame:
    """Read delimited files with a common header, inferring the schema if ``columns`` is omitted.

    Fields may span lines. Empty or unparseable values become null, but invalid quoting or a wrong
    field count raises ``MalformedFileError``. These files don't support splitting or column
    pruning, so they are parsed once and staged in the shared directory. If ``row_id`` is declared
    but missing from the files, it is generated from 0, ordered by file name and then position.
    """
    delimiter = delimiter or sniff_delimiter(spark, path)
    header = (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, sep=delimiter, multiLine=True)
        .columns
    )
    if columns is None:
        return with_inferred_types(
            read_delimited(spark, path, dict.fromkeys(header, "string"), delimiter)
        )
    _require_valid_quoting(spark, path, delimiter)
    needs_row_id = "row_id" in columns and "row_id" not in header
    source_columns = [
        name for name in columns if not (needs_row_id and name == "row_id")
    ]
    require_columns(header, source_columns, exact=exact)
    # Each file is read by a single task, so its records get consecutive IDs.
    staged_df = stage(
        _read_fields(spark, path, delimiter, header).select(
            *[
                parse_as(col(f"`{name}`"), columns[name]).alias(name)
                for name in source_columns
            ],
            (array(*[f"`{name}`" for name in header]) == lit(header)).alias(
                "_is_header"
            ),
            monotonically_increasing_id().alias("_line"),
            "_file",
            "_malformed",
        )
    )
    _require_records_match_header(staged_df)
    records = staged_df.filter("NOT _is_header")
    if needs_row_id:
        records = number_across_files(records, "_file", "_line", "row_id")
    return records.select(*[f"`{name}`" for name in columns])


def _require_records_match_header(staged_df: DataFrame) -> None:
    first_malformed_index = F.min(when(isnotnull("_malformed"), col("_line"))) - F.min(
        "_line"
    )
    file_stats = staged_df.groupBy("_file").agg(
        count_if("_is_header").alias("headers"), first_malformed_index.alias("misfit")
    )
    if error := file_stats.filter("headers <> 1 OR misfit IS NOT NULL").first():
        file, header_count, record_no = error
        if header_count != 1:
            raise SchemaError(
                f"{file} has another header than the other files, or repeats it"
            )
        raise MalformedFileError(
            f"record {record_no} of {file} has too many or too few fields"
        )


def write_export(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, preserving whitespace."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_export``, failing on records that don't match ``schema``."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )
