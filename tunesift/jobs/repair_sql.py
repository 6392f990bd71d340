"""DuckDB SQL for the repaired catalogue and the inferred column types."""

from tunesift.catalogue import PUNCTUATED_COLUMNS, INTEGER_COLUMNS
from tunesift.plans.common_sql import (
    WRONG_LANGUAGE,
    placeholder_to_null,
    number,
    plain,
    nan_to_null,
    union,
    bigint_or_null,
)
from tunesift.plans.swearing_sql import REBUILT_LISTS
from tunesift.sources.schemas import TRACK_SOURCE

_NORMALIZED_TEXT_SQL = ", ".join(
    f"{plain(name)} AS {name}" for name in PUNCTUATED_COLUMNS
)
_INTEGER_CASTS_SQL = ", ".join(
    f"{bigint_or_null(name, TRACK_SOURCE[name])} AS {name}" for name in INTEGER_COLUMNS
)

REPAIRED_TRACKS = f"""
WITH rebuilt AS ({REBUILT_LISTS})
SELECT row_id, {_NORMALIZED_TEXT_SQL}, if({WRONG_LANGUAGE}, 'it', language) AS language, {_INTEGER_CASTS_SQL},
       it.found AS swear_it_words, en.found AS swear_en_words,
       it.recounted AS swear_it, en.recounted AS swear_en
FROM tracks
JOIN (SELECT * FROM rebuilt WHERE lexicon = 'it') AS it USING (row_id)
JOIN (SELECT * FROM rebuilt WHERE lexicon = 'en') AS en USING (row_id)
"""


def _inferred_type_sql(data_type: str) -> str:
    numeric_type = f"if(count({bigint_or_null('cell', data_type)}) = count(cell), 'bigint', 'double')"
    if data_type == "string":
        is_numeric = (
            f"count(DISTINCT cell) > 2 AND count({number('cell')}) = count(cell)"
        )
        return f"if({is_numeric}, {numeric_type}, 'string')"
    return numeric_type if data_type == "double" else f"'{data_type}'"


COLUMN_TYPES = union(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS stored_type,
           {_inferred_type_sql(data_type)} AS inferred_type, count(*) - count(cell) AS n_missing
    FROM (
        SELECT {placeholder_to_null(name) if data_type == "string" else nan_to_null(name, data_type)} AS cell
        FROM tracks
    )
    """ for name, data_type in TRACK_SOURCE.items())
