"""Word-level token caching for tokenizers that never merge across whitespace."""

import os
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from layerflow.llm import arrays

ID = np.dtype("<u4")

EncodeFunction = Callable[[Sequence[bytes]], list[bytes]]
"""Maps each UTF-8 text to its token ids, packed as :data:`ID`."""

TextEncoder = Callable[[pa.BinaryArray], pa.ListArray]

_KEY_BYTES = 24
_MAX_IDS_PER_WORD = 10

# Fragments that would merge into other tokens if whitespace were stripped or encoded with them.
_WHITESPACE_PROBE = b" th e\tin\ng  1 2 . .\r\nit 's\x0b\x0cA \xcc\x81 "


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file's JSON, resolving relative paths against ``$TOKENIZER_DIR`` if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def ignores_whitespace(encode: EncodeFunction, added_tokens: Iterable[str]) -> bool:
    """Check whether encoding word by word gives the same ids as encoding the whole text."""
    probe = _WHITESPACE_PROBE + " ".join(added_tokens).encode()
    return encode([probe]) == [b"".join(encode(probe.split()))]


def _encode_to_list_array(
    encode: EncodeFunction, texts: pa.BinaryArray
) -> pa.ListArray:
    packed = encode(texts.to_numpy(zero_copy_only=False))
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // ID.itemsize
    return arrays.make_list_array(
        arrays.sizes_to_offsets(sizes), np.frombuffer(b"".join(packed), "<i4")
    )


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Convert a ragged array to a matrix, truncating or zero-padding each row to ``width``."""
    windows = sliding_window_view(np.pad(values, (0, width)), width)
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])


class WordCache:
    """Encodes texts word by word, caching the token ids of short words in 2^bits slots.

    The cache is direct-mapped: each word hashes to one slot and evicts its previous entry. A slot
    takes 45 bytes with 16-bit token ids.
    """

    def __init__(self, encode: EncodeFunction, max_token_id: int, bits: int = 21):
        self._encode, self._bits = encode, bits
        self._keys = np.zeros((2**bits, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (2**bits, _MAX_IDS_PER_WORD), np.min_scalar_type(max_token_id)
        )
        self._sizes = np.zeros(2**bits, np.uint8)

    def _look_up(self, words: pa.BinaryArray) -> tuple[pa.ListArray, np.ndarray]:
        """Return token ids for distinct words (cache hits first) and each word's index in them."""
        data, offsets = arrays.flatten_bytes(arrays.wrap_texts(words, b"", b" "))
        # Cached keys are space-terminated, so a truncated word can never match one.
        keys = _to_padded_matrix(data, offsets, _KEY_BYTES).view(np.uint64)
        slots = arrays.top_bits(
            reduce(lambda acc, x: arrays.mix64(acc + x), keys.T, 0), self._bits
        )
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        sizes = self._sizes[slots[hits]]
        cached_ids = self._ids.take(slots[hits], axis=0)[
            np.arange(_MAX_IDS_PER_WORD) < sizes[:, None]
        ]

        encoded = _encode_to_list_array(self._encode, words.take(misses))
        id_offsets = encoded.offsets.to_numpy()
        cacheable = np.flatnonzero(
            (np.diff(offsets)[misses] <= _KEY_BYTES)
            & (np.diff(id_offsets) <= _MAX_IDS_PER_WORD)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._sizes[target_slots] = (
            keys[misses[to_cache]],
            np.diff(id_offsets)[to_cache],
        )
        self._ids[target_slots] = _to_padded_matrix(
            encoded.values.to_numpy(), id_offsets, _MAX_IDS_PER_WORD
        )[to_cache]

        positions = np.empty(len(words), np.int32)
        positions[np.concatenate([hits, misses])] = np.arange(len(words))
        cached = arrays.make_list_array(
            arrays.sizes_to_offsets(sizes), cached_ids.astype(np.int32)
        )
        return pa.concat_arrays([cached, encoded]), positions

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        words = arrays.words_and_end(texts, lower=False)
        dict_encoded = words.values.dictionary_encode()
        token_ids, positions = self._look_up(dict_encoded.dictionary)
        ids_by_word = token_ids.take(positions.take(dict_encoded.indices.to_numpy()))
        return arrays.make_list_array(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )


def make_text_encoder(
    encode: EncodeFunction, added_tokens: Iterable[str], max_token_id: int
) -> TextEncoder:
    """Build a text encoder, using a word cache if that leaves the token ids unchanged."""
    can_cache = ignores_whitespace(encode, added_tokens)
    return (
        WordCache(encode, max_token_id)
        if can_cache
        else partial(_encode_to_list_array, encode)
    )
