"""DuckDB SQL implementation of the audit report."""

from collections.abc import Iterable

from tunesift.catalogue import (
    AUDITED_FLOAT_COLUMNS,
    AUDITED_TEXT_COLUMNS,
    AUDITED_INTEGER_COLUMNS,
    VALID_RANGES,
)
from tunesift.plans import credits_sql, identity_sql, profile_sql, quality_sql
from tunesift.plans.common_sql import literals, union


def _count_per_subject_sql(
    family: str, subjects: Iterable[str], column: str, violations_sql: str
) -> str:
    return f"""
    SELECT '{family}:' || subject, count({column})
    FROM (SELECT unnest([{literals(subjects)}]) AS subject)
    LEFT JOIN ({violations_sql}) ON subject = {column} GROUP BY subject
    """


_AUDITED_COLUMNS = (
    *AUDITED_TEXT_COLUMNS,
    *AUDITED_INTEGER_COLUMNS,
    *AUDITED_FLOAT_COLUMNS,
)
_DUPLICATE_KINDS = ("identical", "different", "mixed")
_ARTIST_KEYS = ("id_artist", "name_artist")
_TITLE_CHECKS = ("artist", "title", "primary")

AUDIT_REPORT = union(
    [
        f"""
        SELECT 'null:' || column_name AS check_name, n_missing AS findings
        FROM ({profile_sql.COLUMN_PROFILE}) WHERE table_name = 'tracks'
        """,
        _count_per_subject_sql(
            "type", _AUDITED_COLUMNS, "column_name", quality_sql.TYPE_VIOLATIONS
        ),
        _count_per_subject_sql(
            "range", VALID_RANGES, "column_name", quality_sql.RANGE_VIOLATIONS
        ),
        _count_per_subject_sql(
            "duplicate", _DUPLICATE_KINDS, "kind", identity_sql.DUPLICATE_ID_CLASSES
        ),
        _count_per_subject_sql(
            "conflict",
            _ARTIST_KEYS,
            "key_column",
            identity_sql.ARTIST_ID_NAME_CONFLICTS,
        ),
        _count_per_subject_sql(
            "mismatch", _TITLE_CHECKS, "check_name", credits_sql.TITLE_ARTIST_MISMATCHES
        ),
        f"SELECT 'mismatch:featured', count(*) FROM ({credits_sql.FEATURED_ARTIST_MISMATCHES})",
        f"SELECT 'mismatch:ratio', count(*) FROM ({quality_sql.TOKENS_PER_SENTENCE_CHECK})",
        f"SELECT 'stored:' || recount, mismatches FROM ({quality_sql.STORED_COUNT_COMPARISON})",
        f"""
        SELECT 'artists:active_start', n_missing
        FROM ({profile_sql.ARTIST_DATE_SUMMARY}) WHERE column_name = 'active_start'
        """,
    ]
)
