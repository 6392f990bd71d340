"""Parse full titles of the form '{title} by {artists} (Ft. {a}, {b} & {c})'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    replace,
    split,
    transform,
)

from tunesift.functions.text import SPACE, first_capture, replace_all, strip

# Patterns for the three parts of a full title and the separators in a multi-artist credit. A run
# of whitespace is only matched from its start, which keeps matching linear in its length.
TITLE_PATTERN = rf"^(.+?)(?<!.{SPACE}){SPACE}++by{SPACE}"
ARTIST_PATTERN = (
    rf"(?<![^\n])(?>.*? by )(.+?)(?:(?:(?<= by .)|(?<!{SPACE})){SPACE}*+\(|$)"
)
# Only the first or last '(Ft.' on a line can start the trailing clause, so no others are tried.
FEATURED_PATTERN = (
    r"(?<![^\n])(?:(?>.*?\(Ft\.)|(?>.*\(Ft\.))"
    rf"(?:{SPACE}*(?={SPACE}))?+{SPACE}?(.+?)\){SPACE}*+\z"
)
MULTIPLE_ARTISTS_PATTERN = "(?i)&|,| and "

# Apostrophe variants in names: curly quotes and, in the artist list, an underscore.
_APOSTROPHES = "\u2018\u2019_"


def title_part(plain_title: Column) -> Column:
    """Extract the title before the first 'by'."""
    return first_capture(plain_title, TITLE_PATTERN)


def artist_part(plain_title: Column) -> Column:
    """Extract the artist credit between the first ' by ' and the next '(' or end of string."""
    return first_capture(plain_title, ARTIST_PATTERN)


def featured_part(plain_title: Column) -> Column:
    """Extract the featured artists from the trailing '(Ft. ...)' clause."""
    return first_capture(plain_title, FEATURED_PATTERN)


def has_multiple_artists(credit: Column) -> Column:
    """Check whether a credit contains '&', ',' or ' and ', returning false for null."""
    return coalesce(credit.rlike(MULTIPLE_ARTISTS_PATTERN), lit(False))


def ampersands_to_commas(credit: Column) -> Column:
    """Convert 'A, B & C' to 'A, B, C'."""
    return replace(credit, lit(" & "), lit(", "))


def name_key(name: Column) -> Column:
    """Build an artist name's match key: trim, lowercase and normalize apostrophes."""
    return replace_all(lower(strip(name)), dict.fromkeys(_APOSTROPHES, "'"))


def credited_names(credit: Column) -> Column:
    """Return the distinct name keys in a credit such as 'A, B & C', or an empty array for null."""
    normalized = replace_all(coalesce(credit, lit("")), {"\u00a0": " "})
    names = split(normalized, ",| & ")
    return array_distinct(array_remove(transform(names, name_key), ""))
