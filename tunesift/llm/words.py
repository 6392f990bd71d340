"""Tokenize batches of texts into 64-bit hashes of words and word shingles.

Words are split on ASCII whitespace, and only ASCII letters are lowercased.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tunesift.llm.arrays import mix64, sorted_distinct


class TokenizedTexts(NamedTuple):
    """Words as indices (``places``) into a ``vocabulary`` of hashes, with word counts per text."""

    vocabulary: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts, hashing each distinct word once."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded_tokens = token_lists.flatten().dictionary_encode()
    distinct_tokens = encoded_tokens.dictionary.cast(pa.binary())
    vocabulary = np.fromiter(
        map(xxh3_64_intdigest, distinct_tokens.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(distinct_tokens),
    )
    token_ids = encoded_tokens.indices.to_numpy()
    non_empty = (pc.binary_length(distinct_tokens).to_numpy() > 0)[token_ids]
    counts = np.bincount(
        token_lists.value_parent_indices().to_numpy()[non_empty], minlength=len(texts)
    )
    return TokenizedTexts(vocabulary.view(np.int64), token_ids[non_empty], counts)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    vocabulary, token_ids, counts = split_words(texts)
    # Zero-pad each text so that no shingle spans two texts.
    starts = np.cumsum(counts + width) - counts - width
    padded = np.zeros(len(token_ids) + width * (len(counts) + 1), np.int64)
    pad_offsets = np.repeat(width * np.arange(len(counts)), counts)
    padded[np.arange(len(token_ids)) + pad_offsets] = vocabulary[token_ids]

    shingles = np.zeros(len(padded) - width, np.int64)
    for offset, multiplier in enumerate(mix64(np.arange(width)) | 1):
        shingles += padded[offset : offset + len(shingles)] * multiplier
    stops = starts + np.maximum(counts - width + 1, counts > 0)
    shingles = mix64(shingles)
    return [sorted_distinct(shingles[start:stop]) for start, stop in zip(starts, stops)]
