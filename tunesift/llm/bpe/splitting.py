"""Normalize and pre-tokenize text into the words that a byte-level tokenizer encodes separately.

The steps in the tokenizer config are applied with Python's string functions, which is several
times faster than the tokenizers library. The two support different Unicode versions, so text
containing newer characters falls back to the library.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
import tokenizers

# Used when the byte-level pre-tokenizer does not define its own pattern.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_level_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        x if x.isprintable() and x != " " else next(substitutes)
        for x in map(chr, range(256))
    ]


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _compile_pattern(step: dict) -> regex.Pattern:
    return regex.compile(
        step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step["type"]:
        case "NFC" | "NFD" | "NFKC" | "NFKD" as form:
            return partial(unicodedata.normalize, form)
        case "Replace":
            return partial(
                _compile_pattern(step).sub, step["content"].replace("\\", r"\\")
            )
        case "Lowercase":
            # Match the library's per-character lowercasing, which never produces a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"unsupported normalizer {step['type']}")


def _compile_word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_DEFAULT_WORD_PATTERN)
        case [
            {"type": "Split", "behavior": "Removed", "invert": True} as split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return _compile_pattern(split)
    raise ValueError(
        "expected a byte-level pre-tokenizer, alone or after a pattern for words"
    )


class WordSplitter:
    """A normalizer and pre-tokenizer built from a parsed ``config`` and its loaded ``tokenizer``."""

    def __init__(self, config: dict, tokenizer: tokenizers.Tokenizer) -> None:
        self._normalizers = [
            _build_normalizer(x)
            for x in _get_steps(config["normalizer"], "normalizers")
        ]
        self._word = _compile_word_pattern(
            _get_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._library = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._bytes = {
            ord(label): byte for byte, label in enumerate(byte_level_alphabet())
        }
        bmp_chars = map(chr, range(0x10000))
        unicode_3_2_chars = "".join(
            x
            for x in bmp_chars
            if unicodedata.ucd_3_2_0.category(x) not in ("Cn", "Cs")
        )
        self._recent = re.compile(f"[^{re.escape(unicode_3_2_chars)}]")

    def words(self, text: str) -> list[str]:
        """Normalize the text and split it into words."""
        if self._recent.search(text):
            normalizer, pre_tokenizer = self._library
            pre_tokens = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            return [
                word.translate(self._bytes).encode("latin-1").decode()
                for word, _ in pre_tokens
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)
