"""Split a column of delimited file contents into records and fields.

``from_csv`` parses one record per value and silently repairs malformed quoting. Deliveries contain
entire files, each with its own delimiter, and their malformed records must be identified.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_size,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    substr,
    substring,
    transform,
    when,
)

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (";", ",", "\t", "|")

# '@' is a placeholder for the file's delimiter. All quantifiers are possessive, so matching takes
# linear time and constant stack space. A malformed field extends to the next delimiter or line
# ending after its closing quote, or to the end of the file if the quote is never closed.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_TEMPLATE = rf'(?:{_OPEN_QUOTE_PATTERN}"?+)?+(?:[^@\r\n]++|\r(?!\n))*+'
_RECORD_TEMPLATE = rf"({_FIELD_TEMPLATE}(?:[@]{_FIELD_TEMPLATE})*+)(?:\r?\n|\z)"
_VALID_FIELD_TEMPLATE = rf'{_OPEN_QUOTE_PATTERN}"|(?!")[^@]*+'


def _build_pattern(template: str, delimiter: Column) -> Column:
    return replace(lit(template), lit("@"), delimiter)


def detect_delimiter(file_text: Column) -> Column:
    """Return the most frequent delimiter in the first non-empty line."""
    line = regexp_extract(file_text, r"\A\ufeff?+(?:\r?\n)*+([^\n]*+)", 1)
    remaining_lengths = array(*[length(replace(line, lit(sep))) for sep in DELIMITERS])
    position = array_position(remaining_lengths, array_min(remaining_lengths))
    return substring(lit("".join(DELIMITERS)), position.cast("int"), 1)


def split_records(file_text: Column, delimiter: Column) -> Column:
    """Split a file into records, header first, dropping the BOM, line endings and empty lines."""
    return array_remove(split_records_keep_empty(file_text, delimiter), "")


def split_records_keep_empty(file_text: Column, delimiter: Column) -> Column:
    """Split a file like ``split_records``, but keep empty lines as empty strings."""
    body = substr(file_text, when(file_text.startswith("\ufeff"), 2).otherwise(1))
    return regexp_extract_all(body, _build_pattern(_RECORD_TEMPLATE, delimiter), 1)


def ends_inside_quotes(text: Column, delimiter: Column) -> Column:
    """Check whether the last field of a full or partial record is missing its closing quote."""
    return regexp_like(
        text,
        _build_pattern(
            rf"\A(?:{_FIELD_TEMPLATE}[@])*+{_OPEN_QUOTE_PATTERN}\z", delimiter
        ),
    )


def has_text_after_quote(text: Column, delimiter: Column) -> Column:
    """Check whether a closing quote is followed by anything other than the delimiter."""
    template = rf'\A(?:(?:{_VALID_FIELD_TEMPLATE})[@])*+{_OPEN_QUOTE_PATTERN}"[^@]'
    return regexp_like(text, _build_pattern(template, delimiter))


def _extract_fields(record: Column, delimiter: Column, field: str) -> Column:
    pattern = _build_pattern(rf"\G[@]({field})", delimiter)
    return regexp_extract_all(concat(delimiter, record), pattern, 1)


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields, keeping their quotes and stopping at the first quoting error."""
    return _extract_fields(record, delimiter, _VALID_FIELD_TEMPLATE)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header(header: Column, delimiter: Column) -> Column:
    """Parse column names from a header, tolerating a missing closing quote or text after one."""

    def parse_name(field: Column) -> Column:
        prefix = regexp_extract(field, rf"\A{_OPEN_QUOTE_PATTERN}", 0)
        inner = unquote(concat(prefix, lit('"')))
        suffix = substr(field, length(prefix) + 2)
        return when(prefix == "", field).otherwise(concat(inner, suffix))

    return transform(_extract_fields(header, delimiter, _FIELD_TEMPLATE), parse_name)


def rejection_reason(record: Column, fields: Column, n_columns: Column) -> Column:
    """Return a record's rejection reason given its ``split_fields`` result, or null if valid.

    The reason is 'broken_quoting' if the fields end before the record does, or otherwise
    'field_count' if the number of fields differs from ``n_columns``.
    """
    truncated = octet_length(array_join(fields, ",")) < octet_length(record)
    return when(truncated, "broken_quoting").when(
        array_size(fields) != n_columns, "field_count"
    )
