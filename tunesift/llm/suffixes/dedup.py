"""Exact substring deduplication: remove every byte of a long repeat (Lee et al., 2022).

No machine holds a suffix array of the whole corpus. Texts are split into segments and sharded by
anchor, so identical substrings always end up in the same shard's suffix array. Only segment
metadata is shuffled at first. A segment with a unique anchor cannot contain a repeat and is
filtered out. Identical segments are marked as repeated in full and deduplicated. If an anchor's
distinct segments exceed the shard size, they are split again using longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    first,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tunesift.functions.binding import let
from tunesift.llm.arrays import sorted_distinct
from tunesift.llm.mixing import word_count
from tunesift.llm.rows import (
    KeyedTexts,
    named,
    slice_batches,
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from tunesift.llm.suffixes.external import PriorityQueue, SpillStore, BlockSequence
from tunesift.llm.suffixes.induced import SEPARATOR, sorted_suffixes
from tunesift.llm.suffixes.pieces import (
    ALPHABET_SIZE,
    HASH_SYMBOLS,
    encode_segments,
    split_into_segments,
)
from tunesift.llm.words import split_words
from tunesift.operators.joins import lookup_join
from tunesift.session import arrow_schema
from tunesift.storage import Workspace, release_shuffles, new_scratch_path, stage

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51

SHARD_SYMBOLS = 2_500_000
# Per-task memory budget for block sequences and queues before they spill to the shared directory.
SORTER_MEMORY_BYTES = 64 * 1024 * 1024

_BLOCK_BYTES = 128 * 1024
_WORD_BYTES = 8
_SPANS_SCHEMA = "key long, start long, stop long"
_SEGMENTS_SCHEMA = (
    "key long, offset long, start long, length long, anchor long, digest long"
)


def with_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``span_starts`` and ``span_stops``, the maximal runs of a text's repeated UTF-8 bytes.

    A byte is repeated if it is part of a substring of ``min_bytes`` that also occurs at another
    position, in the same text or another. All occurrences are marked, including the first. Null,
    empty and shorter texts have no spans. Duplicate rows count as repeats, regardless of id.
    """
    keyed = KeyedTexts(documents, id_column, text_column)
    return _attach_spans(keyed, _find_maximal_spans(keyed.rows, min_bytes))


def with_repeated_spans_and_words(
    documents: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``with_repeated_spans``, but also add word offsets ``word_starts`` and ``word_stops``.

    These mark the maximal runs covered by sequences of ``min_words`` that also occur at another
    position, regardless of byte length. Matching ignores differences in whitespace and ASCII case.
    Words are compared by 64-bit hashes.
    """
    keyed = KeyedTexts(documents, id_column, text_column)
    with Workspace(documents.sparkSession) as workspace:
        hashed_df = with_computed_columns(
            keyed.rows, col("text"), "text binary", _word_hashes
        )
        word_spans = _find_maximal_spans(
            workspace.stage(hashed_df), min_words, _WORD_BYTES
        )
    byte_spans = _find_maximal_spans(keyed.rows, min_bytes)
    all_spans = byte_spans.join(
        word_spans.toDF("key", "word_starts", "word_stops"), "key", "full"
    )
    return _attach_spans(keyed, stage(all_spans))


def with_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``with_repeated_spans``, but keep spans of at least ``min_words`` or ``min_bytes``.

    Repeats are detected with the shortest window that can hold ``min_words``: one byte per word and
    per separator. Adjacent repeats merge into one span, even if they match different locations.
    A word is not counted if a span boundary falls between two of its ASCII letters or digits.
    """

    def filter_long_spans(data: Column) -> Column:
        def splits_word(boundary: Column) -> Column:
            adjacent_chars = substring(data, boundary, 2).cast("string")
            return ((boundary > 0) & adjacent_chars.rlike("[0-9A-Za-z]{2}")).cast("int")

        def is_long(span: Column) -> Column:
            start = span["span_starts"].cast("int")
            stop = span["span_stops"].cast("int")
            num_words = word_count(
                substring(data, start + 1, stop - start).cast("string")
            )
            num_whole_words = num_words - splits_word(start) - splits_word(stop)
            return (stop - start >= min_bytes) | (num_whole_words >= min_words)

        return F.filter(arrays_zip("span_starts", "span_stops"), is_long)

    window = min(2 * min_words - 1, min_bytes)
    spans_df = with_repeated_spans(documents, window, id_column, text_column)
    spans_column = unique_column_name(spans_df, "_spans")
    filtered_df = spans_df.withColumn(
        spans_column, let(text_or_empty(text_column).cast("binary"), filter_long_spans)
    )
    boundaries = {
        name: col(spans_column)[name] for name in ("span_starts", "span_stops")
    }
    return filtered_df.withColumns(boundaries).drop(spans_column)


def deduplicated_bytes(text_column: str = "text") -> Column:
    """Concatenate the bytes outside the spans. A span may start or end inside a character."""
    return _remove_spans(
        text_or_empty(text_column), lambda _data, boundary, _step: boundary
    ).cast("binary")


def deduplicated_text(text_column: str = "text") -> Column:
    """Remove every character that overlaps a span. Nulls are preserved."""

    def align_to_character(data: Column, boundary: Column, step: int) -> Column:
        def is_character_start(position: Column) -> Column:
            return ~substring(data, position + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

        positions = [boundary + step * distance for distance in range(4)]
        return coalesce(
            *(when(is_character_start(x), x) for x in positions[:-1]), positions[-1]
        )

    text = named(text_column)
    return when(
        size("span_starts") > 0, _remove_spans(text, align_to_character)
    ).otherwise(text)


def _remove_spans(text: Column, adjust_boundary) -> Column:
    def concat_remaining(data: Column) -> Column:
        stops = transform(
            col("span_stops").cast("array<int>"), lambda x: adjust_boundary(data, x, 1)
        )
        starts = transform(
            col("span_starts").cast("array<int>"),
            lambda x: adjust_boundary(data, x, -1),
        )
        fragments = zip_with(
            array_prepend(stops, 0),
            array_append(starts, length(data)),
            lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
        )
        return array_join(fragments, "")

    return let(text.cast("binary"), concat_remaining)


def _word_hashes(texts: pa.Array) -> list[list[bytes]]:
    """Return one column with each text's concatenated word hashes, ``_WORD_BYTES`` per word."""
    vocabulary, word_indices, counts = split_words(texts)
    hashes = vocabulary[word_indices]
    stops = np.cumsum(counts)
    return [
        [hashes[start:stop].tobytes() for start, stop in zip(stops - counts, stops)]
    ]


def _attach_spans(keyed: KeyedTexts, spans: DataFrame) -> DataFrame:
    filled_columns = {
        name: coalesce(name, array()) for name in spans.drop("key").columns
    }
    return keyed.attach(spans).withColumns(filled_columns)


def _find_maximal_spans(rows: DataFrame, window: int, width: int = 1) -> DataFrame:
    """Find the maximal spans covered by repeats of ``window`` tokens of ``width`` bytes each."""
    data = col("text").cast("binary").alias("data")
    texts = rows.select("key", lit(0).cast("long").alias("offset"), data)
    with Workspace(rows.sparkSession) as workspace:
        spans = _find_repeated_ranges(
            texts, window, math.ceil(window * 2 / 3), width, workspace
        )
        boundaries = (
            sort_array(collect_list(name)).alias(name) for name in ("start", "stop")
        )
        merged = (
            spans.groupBy("key")
            .agg(*boundaries)
            .selectExpr(
                "key",
                "filter(start, (edge, i) -> coalesce(edge > get(stop, i - 1), true)) AS span_starts",
                "filter(stop, (edge, i) -> coalesce(edge < get(start, i + 1), true)) AS span_stops",
            )
        )
        merged = stage(merged)
    release_shuffles(rows.sparkSession)
    return merged


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_length: int, width: int, workspace: Workspace
) -> DataFrame:
    """Find ranges covering all repeated windows of ``data``, a slice starting at ``offset``."""
    segments = _find_candidate_segments(texts, window, anchor_length, width, workspace)
    location_columns = [
        first(name).alias(name) for name in ("key", "offset", "start", "length")
    ]
    distinct_segments = workspace.stage(
        segments.groupBy("anchor", "digest").agg(
            count("*").alias("copies"), *location_columns
        )
    )
    duplicate_keys = distinct_segments.filter("copies > 1").select("anchor", "digest")
    ranges = lookup_join(
        segments, duplicate_keys, ["anchor", "digest"], salt_by="key", how="inner"
    ).selectExpr("key", "start", "start + length AS stop")

    # Exact duplicates are already covered, so only sort anchors that have a unique segment.
    num_symbols = col("length") - anchor_length + HASH_SYMBOLS
    anchor_loads = workspace.stage(
        distinct_segments.groupBy("anchor")
        .agg(F.sum(num_symbols).alias("load"), F.min("copies").alias("fewest"))
        .filter("fewest = 1")
        .drop("fewest")
    )

    def fetch_segments(anchors: DataFrame) -> DataFrame:
        locations = lookup_join(
            distinct_segments, anchors, ["anchor"], salt_by="digest", how="inner"
        )
        locations = workspace.stage(
            locations.select("key", "offset", "start", "length", "anchor")
        )
        data_expr = f"substring(data, int(start - offset) * {width} + 1, int(length) * {width}) AS data"
        joined_df = lookup_join(
            texts, locations, ["key", "offset"], salt_by="key", how="inner"
        )
        return joined_df.selectExpr("key", "start AS offset", data_expr, "anchor")

    fits_in_shard = col("load") <= SHARD_SYMBOLS
    regular_anchors = anchor_loads.filter(fits_in_shard)
    skewed_anchors = anchor_loads.filter(~fits_in_shard)
    if total_symbols := regular_anchors.agg(F.sum("load")).first()[0]:
        shards = fetch_segments(regular_anchors).repartition(
            math.ceil(total_symbols / SHARD_SYMBOLS), "anchor"
        )
        ranges = ranges.union(
            _find_repeats_in_shards(shards, window, anchor_length, width)
        )
    if not skewed_anchors.isEmpty():
        next_anchor_length = window - (window - anchor_length) // 4
        skewed_segments = workspace.stage(fetch_segments(skewed_anchors).drop("anchor"))
        ranges = ranges.union(
            _find_repeated_ranges(
                skewed_segments, window, next_anchor_length, width, workspace
            )
        )
    return ranges


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_length: int, width: int, workspace: Workspace
) -> DataFrame:
    """Return metadata for the segments that share an anchor with another segment."""
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    def extract_metadata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", _BLOCK_BYTES * width):
            data, sizes = _concat_with_lengths(batch["data"], width)
            starts, lengths, anchors = split_into_segments(
                data, sizes, window, anchor_length, width
            )
            bounds = zip(
                (starts * width).tolist(), ((starts + lengths) * width).tolist()
            )
            contents = (data[a:b] for a, b in bounds)
            digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(
                np.int64
            )
            row_idx = np.cumsum(sizes).searchsorted(starts, "right")
            keys, offsets = (
                batch[name].to_numpy()[row_idx] for name in ("key", "offset")
            )
            starts = offsets + starts - (np.cumsum(sizes) - sizes)[row_idx]
            columns = [keys, offsets, starts, lengths, anchors, digests]
            yield pa.record_batch(columns, schema)

    eligible_texts = texts.filter(length("data") >= window * width)
    segments = workspace.stage(
        eligible_texts.mapInArrow(extract_metadata, _SEGMENTS_SCHEMA)
    )
    shared_anchors = workspace.stage(
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = workspace.stage(
        lookup_join(segments, shared_anchors, ["anchor"], salt_by="key", how="inner")
    )
    workspace.discard(segments, shared_anchors)
    return candidates


def _concat_with_lengths(values: pa.Array, width: int) -> tuple[bytes, np.ndarray]:
    items = values.to_numpy(zero_copy_only=False)
    return b"".join(items), np.fromiter(map(len, items), np.int64, len(items)) // width


def _rank_encode(text: BlockSequence) -> tuple[BlockSequence, int]:
    """Return a shard's 64-bit symbols encoded as dense ranks, along with the alphabet size."""
    block_symbols = (sorted_distinct(block) for _, block in text.blocks())
    symbols = sorted_distinct(
        np.concatenate([np.array([SEPARATOR], np.uint64), *block_symbols])
    )
    ranks = (
        symbols.searchsorted(block).astype(np.uint32) for _, block in text.blocks()
    )
    return BlockSequence(text.store, ranks), len(symbols)


def _find_repeats_in_shards(
    shards: DataFrame, window: int, anchor_length: int, width: int
) -> DataFrame:
    spill_path = new_scratch_path(shards.sparkSession, "suffix-sort")
    memory_bytes = SORTER_MEMORY_BYTES

    def process_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with SpillStore(spill_path, memory_bytes) as store:
            yield from find_shard_repeats(batches, window, anchor_length, store, width)

    return shards.mapInArrow(process_shard, _SPANS_SCHEMA)


def find_shard_repeats(
    batches: Iterable[pa.RecordBatch],
    window: int,
    anchor_length: int,
    store: SpillStore,
    width: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's ranges where adjacent sorted suffixes share a prefix of a full window."""
    segment_queue = PriorityQueue(store, 3)
    repeat_queue = PriorityQueue(store, 1)

    def encode_blocks() -> Iterator[np.ndarray]:
        symbols_written = 0
        for batch in slice_batches(
            batches, "data", min(_BLOCK_BYTES, 4 * store.batch_rows) * width
        ):
            data, sizes = _concat_with_lengths(batch["data"], width)
            symbols = encode_segments(
                data, sizes, batch["anchor"].to_numpy(), anchor_length, width
            )
            segment_starts = symbols_written + np.flatnonzero(
                np.roll(symbols, 1) == SEPARATOR
            )
            segment_queue.push(
                np.stack(
                    [
                        segment_starts,
                        batch["key"].to_numpy(),
                        batch["offset"].to_numpy(),
                    ]
                )
            )
            symbols_written += len(symbols)
            yield symbols

    text = BlockSequence(store, encode_blocks())
    encoded_window = window - anchor_length + HASH_SYMBOLS
    text, alphabet_size = (text, ALPHABET_SIZE) if width == 1 else _rank_encode(text)
    last_position, last_matched = -1, False
    for positions, lcp in sorted_suffixes(
        text, alphabet_size, max_prefix=encoded_window
    ):
        matched = lcp >= encoded_window
        if matched[0] and not last_matched:
            repeat_queue.push(np.array([[last_position]]))
        repeat_queue.push(positions[None, matched | np.append(matched[1:], False)])
        last_position = positions[-1]
        last_matched = matched[-1]

    for start, block in text.blocks():
        segment_starts, keys, offsets = segment_queue.pop_below(start + len(block))
        (window_starts,) = repeat_queue.pop_below(start + len(block))
        is_run_start = np.diff(window_starts, prepend=-2) > 1
        starts = window_starts[is_run_start]
        stops = window_starts[np.roll(is_run_start, -1)] + window
        segment_idx = segment_starts.searchsorted(starts, "right") - 1
        shift = offsets[segment_idx] - segment_starts[segment_idx]
        yield pa.record_batch(
            [keys[segment_idx], starts + shift, stops + shift], ["key", "start", "stop"]
        )
