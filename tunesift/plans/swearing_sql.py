"""DuckDB SQL queries for validating swear word lists."""

from tunesift.catalogue import SWEAR_FALSE_POSITIVES
from tunesift.plans.common_sql import LETTERS, literals, tally, union

_ITEM_PATTERN = r"""(?:'(?:[^'\\]|\\['"\\])*'|"(?:[^"\\]|\\['"\\])*")""".replace(
    "'", "''"
)
_WHITESPACE_PATTERN = "[[:space:]]*"
_LIST_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_ITEM_PATTERN}(?:{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}{_ITEM_PATTERN})*{_WHITESPACE_PATTERN},?{_WHITESPACE_PATTERN})?\]{_WHITESPACE_PATTERN}"


def _parse_list(text: str) -> str:
    unescaped = r"regexp_replace(item[2:-2], '\\(.)', '\1', 'g')"
    items = f"list_transform(regexp_extract_all({text}, '{_ITEM_PATTERN}'), lambda item: {unescaped})"
    return f"if(regexp_full_match({text}, '{_LIST_PATTERN}'), {items}, [])"


def _mark_word_boundaries(text: str) -> str:
    """Build SQL that lowercases text and marks word boundaries with 'BB' to avoid lookarounds."""
    return rf"regexp_replace(lower({text}), '[{LETTERS}]+', 'BB\0BB', 'g')"


_MARKED_WORD = f"'B' || trim({_mark_word_boundaries('word')}, 'B') || 'B'"
_OCCURRENCES = "len(string_split(haystack, needle)) - 1"
_MARKED_LYRICS = (
    f"SELECT row_id, {_mark_word_boundaries('lyrics')} AS haystack FROM tracks"
)

_STORED_LISTS = union(f"""
    SELECT row_id, '{lexicon}' AS lexicon, swear_{lexicon} AS stored_count,
           list_distinct([lower(w) FOR w IN {_parse_list(f"swear_{lexicon}_words")} IF w <> ''])
               AS listed,
           [{literals(excluded)}] AS excluded
    FROM tracks
    """ for lexicon, excluded in SWEAR_FALSE_POSITIVES.items())

PARSE_SWEAR_LISTS = f"""
SELECT row_id, {_parse_list("swear_it_words")} AS it_words, {_parse_list("swear_en_words")} AS en_words
FROM tracks
"""

SWEAR_LEXICONS = f"""
SELECT lexicon, word, count(*) AS n_tracks, count(*) OVER (PARTITION BY word) = 2 AS in_both
FROM (SELECT lexicon, excluded, unnest(listed) AS word FROM ({_STORED_LISTS}))
WHERE NOT list_contains(excluded, word) GROUP BY lexicon, word
"""

SWEAR_WORD_MATCHES = f"""
SELECT row_id, lexicon, word, {_OCCURRENCES} AS occurrences
FROM ({_MARKED_LYRICS})
JOIN (SELECT *, {_MARKED_WORD} AS needle FROM ({SWEAR_LEXICONS})) ON contains(haystack, needle)
"""

# Stored word lists and counts alongside those recomputed from the lyrics, per track and lexicon.
REBUILT_LISTS = f"""
SELECT row_id, lexicon, stored_count, listed,
       coalesce(words, []) AS found, coalesce(total, 0)::BIGINT AS recounted
FROM ({_STORED_LISTS}) LEFT JOIN (
    SELECT row_id, lexicon, list(word ORDER BY word) AS words, sum(occurrences) AS total
    FROM ({SWEAR_WORD_MATCHES}) GROUP BY row_id, lexicon
) USING (row_id, lexicon)
"""

SWEAR_CHANGE_REPORT = f"""
SELECT lexicon, {tally("NOT gains AND NOT loses")} AS unchanged,
       {tally("gains AND NOT loses")} AS added_only, {tally("loses AND NOT gains")} AS removed_only,
       {tally("gains AND loses")} AS added_and_removed,
       {tally("stored_count IS DISTINCT FROM recounted")} AS count_changed
FROM (SELECT unnest(['it', 'en']) AS lexicon) LEFT JOIN (
    SELECT *, NOT list_has_all(listed, found) AS gains, NOT list_has_all(found, listed) AS loses
    FROM ({REBUILT_LISTS})
) USING (lexicon) GROUP BY lexicon
"""

RECOUNT_LISTED_SWEAR_WORDS = f"""
WITH stored AS ({_STORED_LISTS}),
needles AS (
    SELECT *, {_MARKED_WORD} AS needle FROM (SELECT row_id, lexicon, unnest(listed) AS word FROM stored)
),
totals AS (
    SELECT row_id, lexicon, sum({_OCCURRENCES}) AS total
    FROM needles JOIN ({_MARKED_LYRICS}) USING (row_id) GROUP BY row_id, lexicon
)
SELECT row_id, lexicon, stored_count, coalesce(total, 0)::BIGINT AS recounted,
       stored_count IS DISTINCT FROM recounted AS changed
FROM stored LEFT JOIN totals USING (row_id, lexicon)
"""
