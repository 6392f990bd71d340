"""Column expressions for parsing URLs and extracting lexical features."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    translate,
    try_divide,
)

from tunesift.functions.binding import let

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the host: from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Host and path are empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits, or 0 for an empty string."""

    def compute_entropy(value: Column) -> Column:
        def relative_frequency(character: Column) -> Column:
            return 1 - try_divide(length(replace(value, character)), length(value))

        frequencies = transform(array_distinct(split(value, "")), relative_frequency)
        return aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))

    return coalesce(let(text, compute_entropy), lit(0.0))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / greatest(length(text), lit(1))


def lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features by name. A null URL is treated as an empty string."""
    url = coalesce(url, lit(""))
    host = extract_host(url)
    path = extract_path(url)
    query = _extract_url_part(url, 3)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "parameters": _count_matches(query, r"[^&;]+"),
        "escapes": _count_matches(url, r"%[0-9A-Fa-f]{2}"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_vowel_ratio": _match_ratio(host, "[aeiou]"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
    }


def extract_suffixes(url: Column) -> dict[str, Column]:
    """Extract the top-level domain, domain and file extension for target encoding."""
    host = extract_host(url)
    return {
        "top_level": substring_index(host, ".", -1),
        "domain": substring_index(host, ".", -2),
        "extension": lower(
            regexp_extract(extract_path(url), r"\.([A-Za-z0-9]{1,8})\z", 1)
        ),
    }
