"""NumPy views of Arrow binary and list arrays, and vectorised helpers for ragged data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
"""2^64 divided by the golden ratio, the multiplier used in Fibonacci hashing."""


def flatten_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of each text, including the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_texts(texts: pa.BinaryArray, prefix: bytes, suffix: bytes) -> pa.BinaryArray:
    return pc.binary_join_element_wise(prefix, texts, suffix, b"")


def sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` (at most 8) bytes starting at each position into a big-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(
        64 - 8 * width
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values * GOLDEN_RATIO_64


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def words_and_end(texts: pa.BinaryArray, lower: bool = True) -> pa.ListArray:
    """Split each text on ASCII whitespace and append an empty word as an end-of-text marker."""
    padded = pc.ascii_ltrim_whitespace(wrap_texts(texts, b"", b" ").view(pa.string()))
    words = pc.ascii_split_whitespace(pc.ascii_lower(padded) if lower else padded)
    return pa.ListArray.from_arrays(words.offsets, words.values.view(pa.binary()))
