"""Tests comparing the tokenization automaton with naive BPE and the tokenizers library."""

import os
import struct
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    stored,
    with_clashing_columns,
)
from tunesift.llm.bpe.automaton import Merge, TokenAutomaton
from tunesift.llm.bpe.codec import BpeCodec, decode, encode, round_trip
from tunesift.llm.queries import TOKENIZER_FILE, bpe_round_trip
from tunesift.session import create_small_dataframe

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 2024:  they'll PAY $1,000!!\n\n  Won't they? ",
    "ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u212b ẞ 東京 \U0001e4d0",
    "<|endoftext|>a <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "a" * 3001 + " " + "ab" * 1500,
    "same",
    "same",
    "many words " * 20_000,
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizer(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BpeCodec(path), Tokenizer.from_file(path)


def _apply_merges_in_order(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12))
def test_automaton_matches_sequential_merges(draws):
    merges = []
    for draw in draws:
        pair = tuple(x % (2 + len(merges)) for x in draw)
        if pair not in [merge[:2] for merge in merges]:
            merges.append(Merge(*pair, 2 + len(merges)))
    words = [word for length in range(1, 9) for word in product((0, 1), repeat=length)]
    tokens, end_offsets = TokenAutomaton([0, 1], merges).encode(
        np.concatenate(words), np.cumsum([len(word) for word in words])
    )
    actual = [
        word_tokens.tolist() for word_tokens in np.split(tokens, end_offsets[:-1])
    ]
    assert actual == [_apply_merges_in_order(word, merges) for word in words]


def test_rejects_merge_of_unknown_tokens():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton([0, 1], [Merge(0, 3, 2)])


def test_encoding_matches_reference_across_unicode_scripts(tokenizer):
    codec, reference = tokenizer
    code_points = [*range(0x3400), *range(0xA000, 0xAC80), *range(0xF900, 0x20000, 3)]
    texts = [f"a{x}1{x} .{x}\u0323\u0301" for x in map(chr, code_points)]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts), {}).to_pylist() == expected


def test_encode_and_decode_match_reference_and_preserve_other_columns(spark, tokenizer):
    codec, reference = tokenizer
    df = with_clashing_columns(documents(spark, TEXTS)).selectExpr(
        "*", "1 AS token_ids"
    )
    rows = collect_by_id(decode(encode(df, codec), codec))
    for doc_id, text in enumerate(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id]["token_ids"] == ids
        assert rows[doc_id]["decoded"] == reference.decode(
            ids, skip_special_tokens=False
        )
        assert all(rows[doc_id][name] == "mine" for name in CLASHING_COLUMNS)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    codec, reference = tokenizer
    id_lists = [None, [], [None, 500, -1, 10**6, 600]]
    rows = collect_by_id(
        decode(
            create_small_dataframe(
                spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
            ),
            codec,
        )
    )
    assert [rows[doc_id]["decoded"] for doc_id in range(3)] == [
        "",
        "",
        reference.decode([500, 600]),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert round_trip(documents(spark, []), tokenizer[0]).collect() == []


def test_query_digests_match_reference(spark, small_dir):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = set()
    for doc_id, text in stored(small_dir, "documents", ["doc_id", "text"]):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference.decode(ids, False).encode()
        expected.add(
            (doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest())
        )
    assert set(bpe_round_trip(spark, small_dir).collect()) == expected
