"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (here k bytes of UTF-8) is a closed syncmer if its smallest s-mer is its first or last.
Selection depends only on the k-mer, so a passage has the same anchors regardless of position.
Anchors are at most k - s bytes apart, so texts with a common run of 2k - s - 1 bytes share one.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from layerflow.errors import ConfigError
from layerflow.llm import arrays
from layerflow.llm.workers import apply_text_kernel

_PASSAGES_SCHEMA = "array<struct<start: long, other_start: long, length: long>>"
_MATCH_SCHEMA = (
    f"struct<fingerprint: string, likeness: double, passages: {_PASSAGES_SCHEMA}>"
)


@dataclass
class _Anchors:
    """The anchors of one text, ordered by position."""

    positions: np.ndarray
    hashes: np.ndarray
    width: int

    @cached_property
    def ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes and their anchor indices; the n-th duplicate is incremented by n."""
        order = self.hashes.argsort()
        hashes = self.hashes[order]
        if (hashes[1:] == hashes[:-1]).any():
            order = self.hashes.argsort(kind="stable")
            hashes += (np.arange(len(hashes)) - hashes.searchsorted(hashes)).view(
                np.uint64
            )
        return hashes, order


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum over ``width`` values by repeatedly doubling the window."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def _match_anchors(own: _Anchors, other: _Anchors) -> tuple[float, np.ndarray]:
    """Return the anchors' Jaccard similarity and shared passages (start, other start, length).

    A passage is a run of consecutive anchors whose matches all have the same relative offset.
    """
    (own_hashes, own_order), (other_hashes, other_order) = own.ranked, other.ranked
    indices = other_hashes[:-1].searchsorted(own_hashes)
    (matches,) = (other_hashes[indices] == own_hashes).nonzero()
    if not len(matches):
        return 0.0, np.empty((0, 3), np.int64)
    matches = matches[own_order[matches].argsort()]
    shared = own_order[matches]
    own_pos = own.positions[shared]
    other_pos = other.positions[other_order[indices[matches]]]
    shifts = own_pos - other_pos
    is_boundary = np.ones(len(matches) + 1, bool)
    is_boundary[1:-1] = (shared[1:] != shared[:-1] + 1) | (shifts[1:] != shifts[:-1])
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    passages = np.array(
        [
            own_pos[is_first],
            other_pos[is_first],
            own_pos[is_last] - own_pos[is_first] + own.width,
        ]
    )
    return (
        len(matches) / (len(own_hashes) + len(other_hashes) - len(matches)),
        passages.T,
    )


def _compute_digests(text_anchors: list[_Anchors]) -> pa.Array:
    return pa.array(
        [
            xxhash.xxh3_128_hexdigest(anchors.hashes.astype("<u8"))
            for anchors in text_anchors
        ]
    )


def _match_text_pairs(
    text_anchors: list[_Anchors], other_anchors: list[_Anchors]
) -> pa.StructArray:
    similarities, passages = zip(*map(_match_anchors, text_anchors, other_anchors))
    start, other_start, length = np.concatenate(passages).T
    return arrays.make_struct_array(
        fingerprint=_compute_digests(other_anchors),
        likeness=pa.array(similarities),
        passages=arrays.make_list_array(
            arrays.sizes_to_offsets([len(pair_passages) for pair_passages in passages]),
            arrays.make_struct_array(
                start=start, other_start=other_start, length=length
            ),
        ),
    )


@dataclass(frozen=True)
class Syncmers:
    """Column functions that fingerprint whole texts; about 2 / (k - s + 1) of the k-mers are kept.

    They run row by row with no shuffle and read no other columns, so duplicate rows get identical
    results and empty input stays empty. Null text is treated as empty. A text too short to have a
    syncmer becomes a single anchor. If several s-mers tie for the minimum, one at either end is
    enough. Memory use is linear in text length, about 40 bytes per input byte.
    """

    k: int = 20
    s: int = 5

    def __post_init__(self):
        if not (1 <= self.s <= 8 <= self.k and self.s < self.k):
            raise ConfigError("syncmers need 1 <= s <= 8 <= k and s < k")

    def _select(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of all closed syncmers in a byte array."""
        windows = arrays.sliding_byte_windows(data, 8)
        smers = windows >> np.uint64(64 - 8 * self.s)
        smers *= arrays.GOLDEN_RATIO_64
        smers >>= np.uint64(32)
        ranks = smers.astype(np.uint32)
        last_offset = self.k - self.s
        minima = _window_minima(ranks, last_offset + 1)
        positions = np.flatnonzero(
            (ranks[: len(minima)] == minima) | (ranks[last_offset:] == minima)
        )
        positions = positions[positions + self.k <= len(data)]
        hashes = np.zeros(len(positions), np.uint64)
        for shift in [*range(0, self.k - 8, 8), self.k - 8]:
            hashes = arrays.mix64(hashes ^ windows[positions + shift])
        return positions, hashes

    def _anchors(self, texts: pa.BinaryArray) -> list[_Anchors]:
        data, offsets = arrays.flatten_bytes(texts)
        positions, hashes = self._select(data)
        anchor_starts = np.searchsorted(positions, offsets[:-1]).tolist()
        anchor_ends = np.searchsorted(positions, offsets[1:] - self.k, "right").tolist()
        text_anchors = []
        for lo, hi, (start, stop) in zip(
            anchor_starts, anchor_ends, pairwise(offsets.tolist())
        ):
            if lo < hi:
                text_anchors.append(
                    _Anchors(positions[lo:hi] - start, hashes[lo:hi], self.k)
                )
            else:
                text_hash = np.array(
                    [xxhash.xxh64_intdigest(data[start:stop])], np.uint64
                )
                text_anchors.append(
                    _Anchors(np.zeros(1, np.int64), text_hash, stop - start)
                )
        return text_anchors

    def anchors(self, text: Column) -> Column:
        """Return the text's anchors as an array of (byte ``position``, ``hash``) for indexing."""

        def kernel(texts: pa.BinaryArray) -> pa.Array:
            text_anchors = self._anchors(texts)
            structs = arrays.make_struct_array(
                position=np.concatenate(
                    [anchors.positions for anchors in text_anchors]
                ),
                hash=np.concatenate([anchors.hashes for anchors in text_anchors]).view(
                    np.int64
                ),
            )
            return arrays.make_list_array(
                arrays.sizes_to_offsets(
                    [len(anchors.hashes) for anchors in text_anchors]
                ),
                structs,
            )

        return apply_text_kernel(
            lambda: kernel, "array<struct<position: long, hash: long>>", text
        )

    def fingerprint(self, text: Column, **others: Column) -> Column:
        """Return a struct of the text's ``fingerprint`` (its anchor digest) and ``n_anchors``.

        Each keyword argument adds a field of that name with the other text's ``fingerprint``, the
        Jaccard similarity as ``likeness`` (0 to 1) and the shared ``passages``, in bytes.
        """
        names = list(others)

        def kernel(texts: pa.BinaryArray, *other_texts: pa.BinaryArray) -> pa.Array:
            text_anchors = self._anchors(texts)
            matches = [
                _match_text_pairs(text_anchors, self._anchors(other))
                for other in other_texts
            ]
            return arrays.make_struct_array(
                fingerprint=_compute_digests(text_anchors),
                n_anchors=pa.array([len(anchors.hashes) for anchors in text_anchors]),
                **dict(zip(names, matches)),
            )

        fields = "".join(f", `{name}`: {_MATCH_SCHEMA}" for name in names)
        result_type = f"struct<fingerprint: string, n_anchors: long{fields}>"
        return apply_text_kernel(lambda: kernel, result_type, text, *others.values())
