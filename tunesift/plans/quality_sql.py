"""DuckDB reference queries for the type, range and stored count checks."""

from tunesift.catalogue import (
    AUDITED_FLOAT_COLUMNS,
    AUDITED_TEXT_COLUMNS,
    AUDITED_INTEGER_COLUMNS,
)
from tunesift.plans import common_sql as sql
from tunesift.plans.credits_sql import TITLE_ARTIST_MISMATCHES
from tunesift.sources.schemas import TRACK_SOURCE


def _reason(name: str) -> str:
    data_type = TRACK_SOURCE[name]
    checks = {"missing": sql.nan_to_null(name, data_type)}
    if name not in AUDITED_TEXT_COLUMNS:
        checks["not_numeric"] = (
            sql.number(name) if data_type == "string" else sql.finite_or_null(name)
        )
    if name in AUDITED_INTEGER_COLUMNS:
        checks["not_whole"] = sql.bigint_or_null(name, data_type)
    branches = " ".join(
        f"WHEN {expr} IS NULL THEN '{reason}'" for reason, expr in checks.items()
    )
    return f"CASE {branches} END"


TYPE_VIOLATIONS = sql.union(
    f"""
    SELECT row_id, '{name}' AS column_name, {_reason(name)} AS reason
    FROM tracks WHERE reason IS NOT NULL
    """
    for name in (
        *AUDITED_TEXT_COLUMNS,
        *AUDITED_INTEGER_COLUMNS,
        *AUDITED_FLOAT_COLUMNS,
    )
)

RANGE_VIOLATIONS = sql.union(
    f"""
    SELECT row_id, '{name}' AS column_name, {sql.bigint_or_null(name, TRACK_SOURCE[name])} AS bad_value,
           id, title, name_artist
    FROM tracks WHERE bad_value {out_of_range}
    """
    for name, out_of_range in (
        ("stats_pageviews", "< 0"),
        ("year", "NOT BETWEEN 1973 AND 2025"),
        ("month", "NOT BETWEEN 1 AND 12"),
    )
)

NON_NUMERIC_VALUES = sql.union(f"""
    SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS n_tracks
    FROM tracks WHERE {name} IS NOT NULL AND {sql.number(name)} IS NULL GROUP BY {name}
    """ for name in ("year", "popularity"))

TOKENS_PER_SENTENCE_CHECK = f"""
SELECT row_id, stored_ratio, tokens / nullif(sentences, 0) AS expected_ratio
FROM (
    SELECT row_id, {sql.nan_to_null("tokens_per_sent", "double")} AS stored_ratio,
           {sql.bigint_or_null("n_tokens")} AS tokens, {sql.bigint_or_null("n_sentences")} AS sentences
    FROM tracks
)
WHERE (abs(stored_ratio - expected_ratio) <= 1e-6) IS NOT TRUE
  AND NOT (stored_ratio IS NULL AND (tokens IS NULL OR sentences IS NULL))
"""

LYRICS_COUNTS = f"""
SELECT row_id,
       len(list_filter(pieces, lambda piece: regexp_matches(piece, '[^{sql.SPACES}]')))
           AS filled_lines,
       len(pieces) - filled_lines AS empty_lines,
       len(pieces) AS total_lines,
       len(regexp_extract_all(body, '[^{sql.SPACES}]+')) AS word_count,
       len(regexp_extract_all(body, '[{sql.LETTERS}]+|[^{sql.LETTERS}{sql.SPACES}]'))
           AS token_count
FROM (
    SELECT row_id, coalesce(lyrics, '') AS body,
           coalesce(string_split(lyrics, chr(10)), []) AS pieces
    FROM tracks
)
"""

_COMPARISONS = sql.union(
    f"""
    SELECT '{metric}' AS recount, {sql.tally("gap = 0")} AS matches,
           {sql.tally("gap <> 0")} AS mismatches, {sql.tally("gap IS NULL")} AS not_compared,
           avg(gap) AS mean_difference
    FROM (SELECT {computed_column}::HUGEINT - {sql.bigint_or_null(stored_column)} AS gap FROM counted)
    """
    for metric, computed_column, stored_column in (
        ("lines", "filled_lines", "n_sentences"),
        ("words", "word_count", "n_tokens"),
        ("tokens", "token_count", "n_tokens"),
    )
)

STORED_COUNT_COMPARISON = f"""
WITH counted AS (SELECT * FROM ({LYRICS_COUNTS}) JOIN tracks USING (row_id)) {_COMPARISONS}
"""

STORED_COUNT_RULES = f"""
SELECT row_id,
       CASE WHEN n_sentences = filled_lines THEN 'filled_lines'
            WHEN n_sentences = total_lines THEN 'total_lines'
            WHEN {sql.bigint_or_null("n_sentences")} IS NOT NULL THEN 'other' END AS sentence_rule,
       CASE WHEN n_tokens = token_count THEN 'token_count'
            WHEN n_tokens = word_count THEN 'word_count'
            WHEN {sql.bigint_or_null("n_tokens")} IS NOT NULL THEN 'other' END AS token_rule
FROM ({LYRICS_COUNTS}) JOIN tracks USING (row_id)
"""

_ALBUM_MISMATCH = f"{sql.strip_whitespace(sql.plain('album'))} <> {sql.strip_whitespace(sql.plain('album_name'))}"

OVERFULL_ALBUMS = f"""
SELECT id_artist, album, count(*) AS n_tracks, {sql.tally(_ALBUM_MISMATCH)} AS n_misfiled,
       {sql.tally(f"{_ALBUM_MISMATCH} AND album_type = 'single'")} AS n_singles
FROM tracks WHERE id_artist IS NOT NULL GROUP BY id_artist, album HAVING n_misfiled > 0
"""

TRACKS_BEFORE_CAREER_START = f"""
WITH starts AS (SELECT id_author, year({sql.date("active_start")}) AS own FROM artists)
SELECT row_id, id_artist, released AS year,
       coalesce(own, (SELECT min(own) FROM starts))::INT AS start_year,
       if(own IS NULL, 'earliest', 'artist') AS basis
FROM (SELECT *, {sql.YEAR} AS released FROM tracks) LEFT JOIN starts ON id_artist = id_author
WHERE released < coalesce(own, (SELECT min(own) FROM starts))
"""

ARTIST_QUALITY_SCORECARD = f"""
WITH flagged AS (
    SELECT id_artist, id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 AS shares_id,
           {sql.BAD_YEAR} AS misdated, {sql.WRONG_LANGUAGE} AS misdetected,
           row_id IN (SELECT row_id FROM ({TITLE_ARTIST_MISMATCHES})) AS mistitled
    FROM tracks
)
SELECT id_artist, id_artist IN (SELECT id_author FROM artists) AS is_listed, count(*) AS n_tracks,
       {sql.tally("shares_id")} AS shared_id, {sql.tally("misdated")} AS bad_year,
       {sql.tally("misdetected")} AS wrong_language, {sql.tally("mistitled")} AS title_mismatch,
       {sql.tally("NOT (shares_id OR misdated OR misdetected OR mistitled)")} / count(*)
           AS clean_share
FROM flagged WHERE id_artist IS NOT NULL GROUP BY id_artist
"""
