"""Encode text columns to token ids and decode them using a byte-level BPE ``tokenizer.json``.

Texts are split into words, and the automaton encodes only those missing from the task's cache.
Both directions are projections and require no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from hashlib import sha256
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tunesift.llm.bpe.automaton import Merge, TokenAutomaton
from tunesift.llm.bpe.splitting import WordSplitter, byte_level_alphabet
from tunesift.llm.rows import TaskLocal, named, text_or_empty, with_computed_columns

# Size limits, in words, for the per-task token cache and for each batch sent to the automaton.
WORD_CACHE_SIZE = 400_000
WORD_BATCH_SIZE = 20_000

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BpeCodec:
    """A BPE codec compiled from a tokenizer file. Its size depends only on the vocabulary."""

    def __init__(self, path: str | Path) -> None:
        raw_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        tokenizer = tokenizers.Tokenizer.from_str(raw_json)
        _require_plain_bpe(config)
        self._splitter = WordSplitter(config, tokenizer)
        self._decoder = tokenizer.decoder
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            Merge(vocab[left], vocab[right], vocab[left + right])
            for left, right in pairs
        ]
        self._inner_symbols = np.array(
            [vocab[label] for label in byte_level_alphabet()]
        )
        self._final_symbols = np.array(
            [vocab[label + suffix] for label in byte_level_alphabet()]
        )
        symbols = np.union1d(self._inner_symbols, self._final_symbols)
        self._automaton = TokenAutomaton(symbols.tolist(), merges)

        labels = {token: label for label, token in (vocab | self._special).items()}
        self._labels = pa.array([labels.get(token) for token in range(max(labels) + 1)])

    def encode(self, texts: pa.Array, cache: dict[str | int, bytes]) -> pa.ListArray:
        """Return the token ids of each text. ``cache`` stores recent words' ids across calls."""
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        split_texts = [
            self._split(special_pattern.split(text)) for text in texts.to_pylist()
        ]

        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        cache.update(
            {token: np.int32(token).tobytes() for token in self._special.values()}
        )
        for words in batched(
            set().union(*split_texts).difference(cache), WORD_BATCH_SIZE
        ):
            cache.update(zip(words, self._encode_words(words)))
        packed = (b"".join(map(cache.__getitem__, words)) for words in split_texts)
        return pa.array(
            [np.frombuffer(ids, np.int32) for ids in packed], pa.list_(pa.int32())
        )

    def _split(self, parts: list[str]) -> list[str | int]:
        """Convert alternating plain text and special tokens into words and special token ids."""
        words = self._splitter.words(parts[0])
        for special_token, text in batched(parts[1:], 2):
            words += [self._special[special_token], *self._splitter.words(text)]
        return words

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        word_bytes = [word.encode() for word in words]
        data, word_ends = np.frombuffer(b"".join(word_bytes), np.uint8), np.cumsum(
            [*map(len, word_bytes)]
        )
        symbols = self._inner_symbols[data]
        symbols[word_ends - 1] = self._final_symbols[data[word_ends - 1]]
        tokens, word_ends = self._automaton.encode(symbols, word_ends)
        packed = tokens.astype(np.int32).tobytes()
        return [
            packed[start:stop]
            for start, stop in pairwise([0, *(4 * word_ends).tolist()])
        ]

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Map ids to token strings and join them with the configured decoder, skipping unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        labels = self._labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        )
        offsets = token_ids.offsets.to_numpy() - token_ids.offsets[0].as_py()
        null_indices = pc.indices_nonzero(labels.is_null()).to_numpy()
        rows = pa.ListArray.from_arrays(
            offsets - null_indices.searchsorted(offsets), labels.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(rows, " ")
        token_lists = (
            row.values.to_numpy(zero_copy_only=False).tolist() for row in rows
        )
        return pa.array(list(map(self._decoder.decode, token_lists)), pa.string())


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(x[option] for x in added_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"expected a plain BPE tokenizer, not {model['type']} with {unsupported}"
        )


def encode(
    documents: DataFrame, codec: BpeCodec, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with ``token_ids``. Null or empty text yields an empty array.

    Special tokens in the text are encoded as their ids; none are added automatically.
    """
    cache = TaskLocal(dict)

    def encode_batch(texts: pa.Array) -> list:
        return [codec.encode(texts, cache.get())]

    source = text_or_empty(text_column)
    return with_computed_columns(
        documents, source, "token_ids array<int>", encode_batch, drop=[text_column]
    )


def decode(
    encoded: DataFrame, codec: BpeCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column. Null arrays yield empty text; null and unknown ids are skipped."""
    source = coalesce(named(ids_column), array()).cast("array<long>")
    return with_computed_columns(
        encoded, source, "decoded string", lambda ids: [codec.decode(ids)]
    )


def round_trip(
    documents: DataFrame,
    codec: BpeCodec,
    text_column: str = "text",
    *,
    keep_ids: bool = True,
) -> DataFrame:
    """Encode and decode in one pass, replacing the text column with audit columns for both steps.

    Adds ``n_tokens``, ``ids_sha256`` over the ids as little-endian 32-bit integers,
    ``decoded_sha256`` over the decoded text in UTF-8, and ``token_ids`` if ``keep_ids`` is set.
    """
    cache = TaskLocal(dict)

    def compute_audit_columns(texts: pa.Array) -> list:
        ids = codec.encode(texts, cache.get())
        columns = [
            ids.value_lengths(),
            [sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids],
            [sha256(text.as_buffer()).hexdigest() for text in codec.decode(ids)],
        ]
        return [*columns, ids] if keep_ids else columns

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", token_ids array<int>"
    return with_computed_columns(
        documents,
        text_or_empty(text_column),
        schema,
        compute_audit_columns,
        drop=[text_column],
    )
