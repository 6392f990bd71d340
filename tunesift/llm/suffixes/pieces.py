"""Split texts into segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer: the leftmost fixed-length substring with the lowest hash
(Roberts et al., 2004). It therefore depends only on the window's bytes. Consecutive windows with
the same anchor form one segment, and every window belongs to exactly one segment.

With a ``width`` of 8, a text consists of 64-bit items, and all lengths and positions are in items.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tunesift.llm.arrays import sorted_distinct
from tunesift.llm.suffixes.induced import SEPARATOR

# The encoded alphabet has the separator, 256 symbols for text bytes and 256 for hash bytes.
ALPHABET_SIZE = 513
HASH_SYMBOLS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """The start offset, length and anchor hash of each segment."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _substring_hashes(data: bytes, length: int, width: int) -> np.ndarray:
    """Hash every substring of ``length`` items by repeatedly doubling the hashed span."""
    span = 8 // width if length >= 8 else 1
    count = len(data) // width - span + 1
    hashes = np.ndarray(count, f"<u{span * width}", data, strides=width).astype(
        np.uint64
    )
    while span < length:
        step = min(span, length - span)
        hashes = _mix_bits(hashes[:-step]) + hashes[step:]
        span = span + step
    return _mix_bits(hashes).view(np.int64)


def split_into_segments(
    data: bytes, sizes: np.ndarray, window_size: int, anchor_size: int, width: int = 1
) -> Segments:
    """Segment the texts concatenated in ``data``. Each text must be at least one window long."""
    hashes = _substring_hashes(data, anchor_size, width)
    ends = np.cumsum(sizes)
    anchors, span = hashes, anchor_size
    while span < window_size:
        step = min(span - anchor_size + 1, window_size - span)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step

    # A segment ends when a lower hash enters the window or its anchor leaves the window.
    is_segment_end = (anchors[1:] != anchors[:-1]) | (
        hashes[: len(anchors) - 1] == anchors[:-1]
    )
    boundaries = sorted_distinct(
        np.concatenate(
            [is_segment_end.nonzero()[0] + 1, ends - sizes, ends - window_size + 1]
        )
    )
    within_text = (
        boundaries[:-1] + window_size
        <= ends[ends.searchsorted(boundaries[:-1], "right")]
    )
    starts = boundaries[:-1][within_text]
    stops = boundaries[1:][within_text]
    return Segments(starts, stops - starts + window_size - 1, anchors[starts])


def encode_segments(
    data: bytes,
    sizes: np.ndarray,
    anchors: np.ndarray,
    anchor_size: int,
    width: int = 1,
) -> np.ndarray:
    """Encode segments as symbols, replacing each anchor with its hash and appending a separator.

    All windows in a group contain the same anchor, so sorting its bytes adds no information. Two
    windows are equal if their shorter, encoded forms are equal.
    """
    hashes = _substring_hashes(data, anchor_size, width)
    starts = np.cumsum(sizes) - sizes
    anchor_positions = np.flatnonzero(hashes == anchors.repeat(sizes)[: len(hashes)])
    anchor_offsets = anchor_positions[anchor_positions.searchsorted(starts)] - starts
    num_skipped = anchor_size - HASH_SYMBOLS

    lengths = sizes - num_skipped + 1
    output_starts = np.cumsum(lengths) - lengths
    offsets = np.arange(lengths.sum()) - output_starts.repeat(lengths)
    source_indices = (
        starts.repeat(lengths)
        + offsets
        + num_skipped * (offsets >= anchor_offsets.repeat(lengths))
    )
    symbols = np.frombuffer(data, f"<u{width}").take(
        source_indices, mode="clip"
    ) + np.uint16(1)
    hash_bytes = anchors.view(np.uint8).reshape(-1, HASH_SYMBOLS)
    symbols[(output_starts + anchor_offsets)[:, None] + np.arange(HASH_SYMBOLS)] = (
        hash_bytes + np.uint16(257)
    )
    symbols[output_starts + lengths - 1] = SEPARATOR
    return symbols
