"""Tests that dynamic-programming BPE encoding matches standard merge-based encoding."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import BPE

from layerflow import ConfigError
from layerflow.llm import word_cache
from layerflow.llm.bpe import BytePairEncoding, Codec, MergeTable
from layerflow.llm.workers import as_bytes
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_reference_tokenizer,
    generate_text,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = st.sampled_from(
    [" ", "\n", "the", "aa", "'s", "<|endoftext|>", "́", "Σ", "1", "!"]
)
TEXTS = st.lists(PIECES | st.text(max_size=5)).map("".join)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@cache
def codecs(name):
    return Codec(word_cache.read_tokenizer(name)), load_reference_tokenizer(name)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0), st.integers(0)), max_size=25),
    st.text("ab", min_size=1),
)
def test_merge_table_matches_reference_for_arbitrary_merges(merge_indices, word):
    tokens, merges = ["a", "b"], []
    for left, right in merge_indices:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if "".join(pair) not in tokens and len("".join(pair)) < 20:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    for text in (word, word * 3, "".join(tokens)):
        expected = [token.id for token in BPE(vocabulary, merges).tokenize(text)]
        assert MergeTable(vocabulary, merges, "").encode(text) == expected


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_encode_and_decode_match_reference_for_arbitrary_text(name, text):
    codec, reference = codecs(name)
    ids = codec.encode(as_bytes(pa.array([text])))
    expected = reference.encode(text).ids
    assert ids.to_pylist() == [expected]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(expected, skip_special_tokens=False)
    ]


def test_encode_matches_reference_for_entire_vocabulary():
    codec, reference = codecs(WORD_BPE)
    text = " ".join(reference.get_vocab()).replace("</w>", "")
    assert codec.encode(as_bytes(pa.array([text]))).to_pylist() == [
        reference.encode(text).ids
    ]


def test_word_cache_handles_slot_collisions_and_shared_prefixes():
    _, reference = codecs(WORD_BPE)

    def encode(words):
        return [
            np.array(reference.encode(w.decode()).ids, word_cache.ID).tobytes()
            for w in words
        ]

    similar_words = " ".join(
        "a" * length + suffix for length in range(20, 27) for suffix in ("", "\0", "b")
    )
    for cache in (word_cache.WordCache(encode, 49_407, bits) for bits in (2, 12)):
        for text in (
            generate_text(1, 99),
            similar_words,
            generate_text(2, 99),
            similar_words,
            "1" * 12,
            "1" * 12,
            "",
        ):
            assert cache(as_bytes(pa.array([text]))).to_pylist() == [
                reference.encode(text).ids
            ]


def test_encodes_edge_case_documents_without_truncation(spark):
    bpe = BytePairEncoding(WORD_BPE)
    reference = load_reference_tokenizer(WORD_BPE)
    text_col = F.col("text")
    actual = (
        documents(spark, EDGE_CASE_DOCUMENTS)
        .select(text_col, bpe.round_trip(text_col))
        .collect()
    )
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    for original, (ids, decoded) in actual:
        assert ids == reference.encode(original or "").ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
    assert documents(spark, []).select(bpe.encode(text_col)).collect() == []


def test_decode_round_trips_and_skips_invalid_ids(spark):
    bpe = BytePairEncoding(BYTE_BPE)
    cases = [("é 😀\n", [None, -1, 64, 10**6]), ("", None)]
    input_df = documents(spark, cases, "a string, b array<int>").coalesce(1)
    decoded_df = input_df.select(
        bpe.decode(bpe.encode(F.col("a"))), bpe.decode(F.col("b"))
    )
    assert [tuple(row) for row in decoded_df.collect()] == [("é 😀\n", "a"), ("", "")]


def test_added_token_can_contain_a_space():
    reference = load_reference_tokenizer(WORD_BPE)
    reference.add_special_tokens(["<next turn>"])
    actual = Codec(reference.to_str()).encode(as_bytes(pa.array(["a<next turn>b"])))
    assert actual.to_pylist() == [reference.encode("a<next turn>b").ids]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(word_cache.read_tokenizer(WORD_BPE))
    config["model"] |= {"dropout": 0.1, "vocab": {}, "merges": []}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ConfigError, match="dropout"):
        BytePairEncoding(str(tmp_path / "other.json"))
