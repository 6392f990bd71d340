"""Unicode-aware text cleaning and counting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
)

# Java's \s, \w and \b are ASCII-only, so both character classes are defined explicitly.
_SPACE_CHARACTERS = r"\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85"
_WORD_CHARACTERS = r"\p{L}\p{N}_"
SPACE = f"[{_SPACE_CHARACTERS}]"
NON_SPACE = f"[^{_SPACE_CHARACTERS}]"
WORD = f"[{_WORD_CHARACTERS}]"
NON_WORD = f"[^{_WORD_CHARACTERS}]"
_ALL_SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Java lookbehinds step by full code points only if the pattern contains one above U+FFFF.
# U+10000 is already a letter, so adding it does not change what the class matches.
_WORD_LOOKBEHIND = f"[{_WORD_CHARACTERS}\U00010000]"
_WORD_BOUNDARY = (
    f"(?:(?<={_WORD_LOOKBEHIND})(?!{WORD})|(?<!{_WORD_LOOKBEHIND})(?={WORD}))"
)

# ASCII replacements for the non-breaking space and curly quotes.
PUNCTUATION_REPLACEMENTS = {
    "\u00a0": " ",
    "\u2018": "'",
    "\u2019": "'",
    "\u201c": '"',
    "\u201d": '"',
}


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order; much faster than ``translate`` for small mappings."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def normalize_punctuation(text: Column) -> Column:
    """Replace non-breaking spaces and curly quotes with their ASCII equivalents."""
    return replace_all(text, PUNCTUATION_REPLACEMENTS)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_ALL_SPACES))


def first_capture(text: Column, pattern: str) -> Column:
    """Extract and trim capture group 1 of the first match, or return null if it captures nothing.

    Only LF counts as a line terminator for ``.`` and ``$``.
    """
    return strip(nullif(regexp_extract(text, f"(?d){pattern}", 1), lit("")))


def is_placeholder(text: Column) -> Column:
    """Check for a leading '?' or trailing whitespace, either of which marks an unusable value."""
    # Finding the last character scans the whole string. The last three bytes can be accessed
    # directly and are enough to hold any whitespace character.
    tail = substring(text.cast("binary"), -3, 3).cast("string")
    return text.startswith("?") | tail.rlike(rf"{SPACE}\z")


def clear_placeholder(text: Column) -> Column:
    """Replace placeholder values with null."""
    return when(~is_placeholder(text), text)


def _count_matches(text: Column, pattern: str | Column) -> Column:
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("bigint")


def count_lines(text: Column) -> Column:
    """Count LF-separated lines, returning 0 for null."""
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return coalesce(newline_count + 1, lit(0)).cast("bigint")


def count_filled_lines(text: Column) -> Column:
    """Count non-blank lines, returning 0 for null."""
    return _count_matches(text, rf"{NON_SPACE}[^\n]*+")


def count_words(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return _count_matches(text, f"{NON_SPACE}+")


def count_tokens(text: Column) -> Column:
    """Count runs of word characters and individual punctuation marks, returning 0 for null."""
    return _count_matches(text, f"{WORD}+|{NON_SPACE}")


def extract_words(text: Column) -> Column:
    """Extract all runs of word characters from ``text``."""
    return regexp_extract_all(text, lit(f"{WORD}++"), 0)


def count_whole_word(text: Column, word: Column) -> Column:
    """Count non-overlapping matches of the literal ``word`` with a word boundary at both ends."""
    escaped = regexp_replace(word, r"\p{Punct}", r"\\$0")
    # Match the literal first so that boundaries are only checked where the word occurs.
    pattern = concat(
        escaped, lit(f"(?<={_WORD_BOUNDARY}"), escaped, lit(f"){_WORD_BOUNDARY}")
    )
    return _count_matches(text, pattern)
