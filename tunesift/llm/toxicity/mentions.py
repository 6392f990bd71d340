"""Find mentions of lexicon terms in a text and classify the context of each."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

from tunesift.llm.toxicity.levenshtein import FuzzyLexicon

# Characters that mask a letter, as in "st*pid", are treated as part of the word.
WORD = re.compile(r"[^\W_]++(?:[*@$!][^\W_]++)*+")

WINDOW_CHARACTERS = 80
# Co-occurrence window, about a paragraph each way, in which other terms confirm an ambiguous one.
PASSAGE_CHARACTERS = 1000
WORD_CACHE_SIZE = 300_000

# Context bit flags. A mention's context is the bitmask of those that apply.
QUOTED, REPORTED, AIMED, ALONE = 1, 2, 4, 8

# Cues for reported speech or discussion of a word, and for direct address, in four languages.
_REPORTING_WORDS = frozenset(
    "said says wrote writes called calling shouted quote quoted word words term insult slur "
    "sagte schrieb nannte wort beleidigung disait écrit traité insulte dijo escribió llamó "
    "palabra insulto".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich bist vous toi eres usted".split()
)

_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<![^\s(:])["'](?=\S))(?:[^"”“»’']|(?<=\w)['’](?=\w))*+\Z"""
)
_CLOSING_QUOTE = re.compile(r"""["”“»]|['’](?!\w)""")


class Mention(NamedTuple):
    """A ``word`` that matches a ``term`` exactly or fuzzily, with its ``context`` flags."""

    term: str
    word: str
    context: int


def max_edit_distance(term: str) -> int:
    """Return a term's edit limit. Longer terms allow more edits, as fewer words resemble them."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


def is_likely_obfuscated(word: str, term: str) -> bool:
    """Return whether a fuzzy match is unlikely to be an ordinary word.

    This covers masked, elongated and plural forms, and matches with a long term's first letter.
    """
    collapsed = [re.sub(r"(.)\1+", r"\1", spelling) for spelling in (word, term)]
    is_elongated = (
        word == term + "s" or len(word) > len(term) and collapsed[0] == collapsed[1]
    )
    return not word.isalpha() or is_elongated or len(term) > 5 and word[0] == term[0]


def classify_context(text: str, start: int, stop: int) -> int:
    """Return the context flags for the window around ``text[start:stop]``, limited to its line."""
    window_start = max(0, start - WINDOW_CHARACTERS)
    prev_lines, _, before = text[window_start:start].rpartition("\n")
    after = text[stop : stop + WINDOW_CHARACTERS].partition("\n")[0]
    is_blockquote = before.startswith(">") and (prev_lines or not window_start)
    is_quoted = (
        is_blockquote or _OPEN_QUOTE.search(before) and _CLOSING_QUOTE.search(after)
    )
    nearby_words = WORD.findall(before)[-6:] + WORD.findall(after)[:3]
    return (
        QUOTED * bool(is_quoted)
        + REPORTED * (not _REPORTING_WORDS.isdisjoint(nearby_words))
        + AIMED * (not _SECOND_PERSON_WORDS.isdisjoint(nearby_words))
    )


class _CooccurrenceIndex:
    """Indexes a text's exact term matches by position for co-occurrence lookups."""

    def __init__(self, terms: list[re.Match]) -> None:
        self._starts = [x.start() for x in terms]
        self._words = [x[0] for x in terms]
        self._changes = list(
            accumulate((a != b for a, b in pairwise(self._words)), initial=0)
        )

    def surrounds(self, mention: re.Match) -> bool:
        """Return whether the passage around a mention contains a term other than its own word."""
        first = bisect_left(self._starts, mention.start() - PASSAGE_CHARACTERS)
        last = bisect_left(self._starts, mention.end() + PASSAGE_CHARACTERS) - 1
        if first > last:
            return False
        return (
            self._words[first] != mention[0]
            or self._changes[first] != self._changes[last]
        )


class MentionFinder:
    """Finds term mentions in whole texts. Words in ``allowlist`` are never matched.

    ``ambiguous`` terms, such as "trash", may have a benign meaning. Their mentions are flagged
    ``ALONE`` when the surrounding passage contains no other term.
    """

    def __init__(
        self,
        terms: Collection[str],
        allowlist: Collection[str] = (),
        ambiguous: Collection[str] = (),
    ) -> None:
        lexicon = FuzzyLexicon({term: max_edit_distance(term) for term in terms})

        @lru_cache(WORD_CACHE_SIZE)
        def find_closest_term(word: str) -> str | None:
            matches = [] if word in allowlist else lexicon.matches(word)
            return matches[0][1] if matches else None

        self._term_of = find_closest_term
        self._ambiguous = ambiguous

    def find(self, text: str) -> Iterator[Mention]:
        """Yield every mention in a text, matching case-insensitively."""
        text = text.lower()
        if candidates := set(filter(self._term_of, set(WORD.findall(text)))):
            matches = [
                (x, self._term_of(x[0]))
                for x in WORD.finditer(text)
                if x[0] in candidates
            ]
            cooccurrences = _CooccurrenceIndex(
                [match for match, term in matches if match[0] == term]
            )
            for match, term in matches:
                is_alone = term in self._ambiguous and not cooccurrences.surrounds(
                    match
                )
                yield Mention(
                    term,
                    match[0],
                    classify_context(text, *match.span()) + ALONE * is_alone,
                )
