"""DuckDB reference queries for cleaning, imputation, scaling and encoding."""

from tunesift.catalogue import NUMERIC_FEATURES
from tunesift.plans.common_sql import (
    placeholder_to_null,
    finite_or_null,
    union,
    bigint_or_null,
)

_CODED_COLUMNS = ("language", "year", "popularity")
_EXPLICIT_LEVEL = (
    "CASE WHEN explicit THEN 'True' WHEN NOT explicit THEN 'False' ELSE '<NA>' END"
)

CLEAN_PLACEHOLDER_CELLS = f"""
SELECT row_id, {", ".join(f"{placeholder_to_null(f'stored.{name}')} AS {name}" for name in _CODED_COLUMNS)},
       {" + ".join(f"({name} IS DISTINCT FROM {placeholder_to_null(name)})::INT" for name in _CODED_COLUMNS)}
           AS n_cleared
FROM tracks AS stored
"""


def _impute_median(name: str) -> str:
    median = f"median({finite_or_null(name)}) OVER ()"
    all_integers = f"count({bigint_or_null(finite_or_null(name))}) OVER () = count({finite_or_null(name)}) OVER ()"
    return f"coalesce({finite_or_null(name)}, if({all_integers}, round_even({median}, 0), {median})) AS {name}"


def _z_score(name: str) -> str:
    value = finite_or_null(name)
    is_constant = f"min({value}) OVER () = max({value}) OVER ()"
    scaled = f"({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER ()"
    return f"if({is_constant}, {value} - {value}, {scaled}) AS {name}"


IMPUTE_MEDIANS = (
    f"SELECT row_id, {', '.join(map(_impute_median, NUMERIC_FEATURES))} FROM tracks"
)

_Z_SCORES = f"SELECT row_id, {', '.join(map(_z_score, NUMERIC_FEATURES))}"

STANDARDIZE_MEASURES = f"{_Z_SCORES} FROM tracks"

ENCODE_CATEGORY_CODES = f"""
SELECT row_id,
       dense_rank() OVER (ORDER BY coalesce(language, '<NA>')) - 1 AS language_code,
       dense_rank() OVER (ORDER BY {_EXPLICIT_LEVEL}) - 1 AS explicit_code,
       dense_rank() OVER (ORDER BY coalesce(album, '<NA>')) - 1 AS album_code
FROM tracks
"""

ONE_HOT_CATEGORIES = union(f"""
    SELECT row_id, '{name}' AS column_name, if(is_flag, '{name}', '{name}_' || code) AS feature,
           if(is_flag, code, 1)::DOUBLE AS feature_value
    FROM (
        SELECT row_id, {name}_code AS code, max(code) OVER () + 1 AS levels,
               '{name}' = 'explicit' AND levels <= 2 AS is_flag
        FROM ({ENCODE_CATEGORY_CODES})
    ) WHERE levels <= 50
    """ for name in ("language", "explicit", "album"))

TRACK_FEATURE_VECTORS = f"""
WITH codes AS (
    SELECT row_id,
           dense_rank() OVER (ORDER BY coalesce({placeholder_to_null("language")}, '<NA>')) - 1 AS spoken,
           dense_rank() OVER (ORDER BY {_EXPLICIT_LEVEL}) - 1 AS flag
    FROM tracks
),
sized AS (SELECT *, max(spoken) OVER () + 1 AS languages, max(flag) OVER () + 1 AS flags FROM codes)
SELECT row_id, list_concat(
    [{", ".join(f"coalesce({name}, 0)" for name in NUMERIC_FEATURES)}],
    [(code = spoken)::DOUBLE FOR code IN range(if(languages > 50, 0, languages))],
    if(flags = 3, [(code = flag)::DOUBLE FOR code IN range(3)], [flag::DOUBLE])
) AS features
FROM ({_Z_SCORES} FROM ({IMPUTE_MEDIANS})) JOIN sized USING (row_id)
"""
