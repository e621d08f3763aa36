"""Byte-pair encoding by dynamic programming over prefixes, without applying merges one by one.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text (Berglund and van der Merwe, 2023). Each prefix of a word therefore has a unique
last token: the one that ends there and is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and backtracking
recovers the encoding. Runtime is linear in the word length.
"""

import json
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerflow.errors import ConfigError
from layerflow.llm import arrays
from layerflow.llm.word_cache import read_tokenizer, make_text_encoder
from layerflow.llm.workers import (
    SLICE_BYTES,
    apply_text_kernel,
    prepare_workers,
    slice_by_size,
)

# Byte-level vocabularies map these bytes to their own code points, and the rest in order to U+0100+.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=0x100)
)

_WORD_END = " "
"""Sentinel for the vocabulary's end-of-word suffix; a byte-level word never contains a space."""

_MAX_CACHED_PAIRS = 2**18


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    decoder = definition.get("decoder") or {}
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag
        for flag in flags
        if any(token[flag] for token in definition["added_tokens"])
    ]
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        definition["pre_tokenizer"]
    ):
        unsupported.append("anything but byte-level BPE")
    if decoder.get("type") not in (None, "ByteLevel"):
        unsupported.append(f"decoder {decoder['type']}")
    if unsupported:
        raise ConfigError(f"tokenizers with {', '.join(unsupported)} are not supported")


class MergeTable:
    """A vocabulary's merge rules, indexed for encoding individual words."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]], suffix: str
    ):
        vocab_size = self._size = max(vocabulary.values()) + 1
        self._ending = _WORD_END if suffix else ""
        self._rank_of_pair: dict[int, int] = {}
        self._made_at = [-1] * vocab_size
        self._parts = [(-1, -1)] * vocab_size
        self._verdicts: dict[int, bool] = {}
        token_texts = {
            token: text[0] + self._ending * (len(text) > 1)
            for text, token in vocabulary.items()
            if text[1:] in ("", suffix)
        }
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in token_texts
                and right in token_texts
                and self.compatible(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._rank_of_pair[left * vocab_size + right] = self._made_at[token] = (
                    rank
                )
                self._parts[token] = left, right
        self._lengths = [len(token_texts.get(token, "")) for token in range(vocab_size)]
        self._suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, text in token_texts.items():
            self._suffixes.add_word(text, token)
        self._suffixes.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two tokens' concatenated text as exactly this pair.

        Undo their merges in reverse order. At each step, the pair spanning the token boundary must
        not have a merge that takes priority over the one just undone. For equal ranks, the
        leftmost merge is applied first.
        """
        ranks = self._made_at
        parts = self._parts
        rank_limit = inf
        while self._rank_of_pair.get(left * self._size + right, inf) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], parts[left][1]
            elif ranks[right] >= 0:
                rank_limit = ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        word += self._ending
        lengths = self._lengths
        pair_cache = self._verdicts
        vocab_size = self._size
        last_token: list[int | None] = [None] * len(word)
        for end, token in self._suffixes.iter(word):
            if last_token[end] is not None:
                continue
            prev_end = end - lengths[token]
            if prev_end >= 0:
                pair = last_token[prev_end] * vocab_size + token
                if (is_compatible := pair_cache.get(pair)) is None:
                    is_compatible = pair_cache[pair] = self.compatible(
                        last_token[prev_end], token
                    )
                if not is_compatible:
                    continue
            last_token[end] = token
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(token := last_token[end])
            end -= lengths[token]
        return ids[::-1]


class Codec:
    """Worker-side encoder and decoder. Uses ``tokenizers`` only to normalise and pre-tokenize."""

    def __init__(self, text: str):
        definition = json.loads(text)
        model = definition["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        splitter_config = definition | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        splitter = Tokenizer.from_str(json.dumps(splitter_config))
        self._normalise = (
            str if splitter.normalizer is None else splitter.normalizer.normalize_str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._to_bytes = definition.get("decoder") is not None
        token_texts = {
            token: text for text, token in (model["vocab"] | self._added).items()
        }
        self._pieces = pa.array(
            [
                self._piece(token_texts.get(token))
                for token in range(max(token_texts) + 1)
            ],
            pa.binary(),
        )
        self.encode = make_text_encoder(self._packed_ids, self._added, max(token_texts))

    def _piece(self, token_text: str | None) -> bytes | None:
        if token_text is None:
            return None
        if self._to_bytes and all(
            ord(char) in _CODEPOINT_TO_BYTE for char in token_text
        ):
            return token_text.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        return token_text.encode()

    def _ids(self, text: bytes) -> bytes:
        ids = []
        for part in self._around_added.split(text.decode(errors="replace")):
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                for word, _ in self._split(self._normalise(part)):
                    ids += self._merges.encode(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _packed_ids(self, texts: Sequence[bytes]) -> list[bytes]:
        return list(map(self._ids, texts))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._pieces)))
        )
        offsets = arrays.sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        if pieces.null_count:
            offsets = arrays.sizes_to_offsets(np.asarray(pieces.is_valid()))[offsets]
            pieces = pieces.drop_null()
        joined = pc.binary_join(
            arrays.make_list_array(offsets, pieces), b"" if self._to_bytes else b" "
        )
        if self._to_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return joined.view(pa.string())

    def round_trip(self, texts: pa.BinaryArray) -> pa.StructArray:
        ids = self.encode(texts)
        return arrays.make_struct_array(ids=ids, decoded=self.decode(ids))


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    return Codec(definition)


class BytePairEncoding:
    """Column functions whose token ids and decoded text exactly match the ``tokenizers`` library.

    ``path`` points to a byte-level BPE file in that library's format, with merges in training
    order. No special tokens are added or skipped, and text of any length is encoded without
    truncation or padding. Null text produces no ids. The functions need no shuffle and depend only
    on the input column, so duplicate rows get identical results and an empty table stays empty.
    """

    def __init__(self, path: str):
        self._definition = read_tokenizer(path)
        _validate_tokenizer(json.loads(self._definition))

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        return apply_text_kernel(
            lambda: _get_codec(self._definition).encode, "array<int>", text
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids, skipping null and unknown ids. A null array gives an empty string."""
        prepare_workers(SparkSession.active())

        @F.arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _get_codec(self._definition)
            for batch in batches:
                for chunk in slice_by_size(
                    pc.list_value_length(batch).fill_null(0).to_numpy(), SLICE_BYTES
                ):
                    yield codec.decode(batch[chunk])

        return decode_batches(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        result_type = "struct<ids: array<int>, decoded: string>"
        return apply_text_kernel(
            lambda: _get_codec(self._definition).round_trip, result_type, text
        )
