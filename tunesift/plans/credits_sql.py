"""DuckDB reference queries for the title and credit checks."""

from tunesift.plans.common_sql import SPACE, plain, strip_whitespace, tally


def _capture(pattern: str) -> str:
    return strip_whitespace(f"nullif(regexp_extract(plain_title, '{pattern}', 1), '')")


def _sorted_items(expr: str) -> str:
    items = f"list_transform(string_split({expr}, ','), lambda item: {strip_whitespace('item')})"
    return f"array_to_string(list_sort({items}), ', ')"


def _name_key(name: str) -> str:
    return f"translate(lower({strip_whitespace(name)}), chr(8216) || chr(8217) || '_', '''''''')"


def _explode_names(credit: str) -> str:
    return f"unnest(string_split_regex(replace({credit}, chr(160), ' '), ',| & '))"


_TITLE = _capture(f"^(.+?){SPACE}+by{SPACE}+")
_ARTIST = _capture(rf" by (.+?)(?:{SPACE}*\(|\n?$)")
_FEATURED = _capture(rf"\(Ft\.{SPACE}*(.+?)\){SPACE}*$")

_PARSED = f"""
SELECT *, {plain("full_title")} AS plain_title, {_TITLE} AS parsed_title,
       {_ARTIST} AS parsed_artist, {_FEATURED} AS parsed_featured
FROM tracks
"""

PARSE_FULL_TITLES = f"""
SELECT row_id, plain_title, parsed_title, parsed_artist, parsed_featured FROM ({_PARSED})
"""

TITLE_ARTIST_MISMATCHES = f"""
WITH parsed AS ({_PARSED})
SELECT * FROM (
    SELECT row_id, 'artist' AS check_name, parsed_artist AS found, name_artist AS expected
    FROM parsed
    UNION ALL SELECT row_id, 'title', parsed_title, {plain("title")} FROM parsed
    UNION ALL SELECT row_id, 'primary', primary_artist, name_artist FROM parsed
) WHERE (found = expected) IS NOT TRUE
"""

FEATURED_ARTIST_MISMATCHES = f"""
SELECT row_id, {_sorted_items("replace(parsed_featured, ' & ', ', ')")} AS from_title,
       {_sorted_items(plain("featured_artists"))} AS from_column
FROM ({_PARSED}) WHERE from_title IS DISTINCT FROM from_column
"""

MULTI_ARTIST_NAMES = """
SELECT row_id, primary_artist,
       coalesce(regexp_matches(primary_artist, '[&,]| [aA][nN][dD] '), false) AS has_separator
FROM tracks
"""

ARTIST_CREDIT_COUNTS = f"""
WITH parsed AS ({_PARSED}),
mentions AS (
    SELECT row_id, 2 AS credit, {_explode_names("parsed_artist")} AS item FROM parsed
    UNION ALL SELECT row_id, 3, {_explode_names("featured_artists")} FROM parsed
),
credits AS (
    SELECT id_artist AS id_author, row_id, 1 AS credit FROM tracks
    UNION ALL
    SELECT id_author, row_id, credit
    FROM mentions JOIN artists ON {_name_key("item")} = nullif({_name_key("name")}, '')
),
strongest AS (SELECT id_author, min(credit) AS credit FROM credits GROUP BY id_author, row_id)
SELECT id_author, {tally("credit = 1")} AS lead_tracks, {tally("credit = 2")} AS co_lead_tracks,
       {tally("credit = 3")} AS guest_tracks
FROM artists LEFT JOIN strongest USING (id_author) GROUP BY id_author
"""
