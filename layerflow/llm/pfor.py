"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in independently decodable blocks of 256. The block layout is little-endian:

- a header: the base (minimum value, 4 bytes), then the bit width, the number of exceptions and the
  bytes per exception (1 byte each);
- the low ``width`` bits of each value minus the base, as 32-byte bit planes, lowest first;
- the positions of the exceptions, the values that need more bits (1 byte each);
- their remaining high bits, as byte planes, lowest first.

Each call lays out its blocks as the rows of one matrix, padded to the widest block. A mask of the
non-padding bytes converts between that matrix and the byte stream.
"""

import numpy as np

from layerflow.llm.arrays import sizes_to_offsets

BLOCK_SIZE = 256

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _prefix_mask(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.max()) < lengths[:, None]


def _layout(headers: np.ndarray) -> list[np.ndarray]:
    """Return a mask of the non-padding bytes for each of the four block sections."""
    exception_mask = _prefix_mask(headers["exceptions"])
    high_byte_mask = (
        _prefix_mask(headers["high_bytes"])[:, :, None] & exception_mask[:, None, :]
    )
    return [
        np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
        np.repeat(_prefix_mask(headers["width"]), _PLANE_BYTES, axis=1),
        exception_mask,
        high_byte_mask.reshape(len(headers), -1),
    ]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def encode(
    values: np.ndarray, percentile: float = 90.0
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array, returning the bytes and the size of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. A partial
    final block is padded with its last value.
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    blocks -= headers["base"][:, None]
    rank = min(max(int(np.ceil(BLOCK_SIZE * percentile / 100)), 1), BLOCK_SIZE) - 1
    headers["width"] = _bit_lengths(np.partition(blocks, rank, axis=1)[:, rank])
    overflow = blocks >> headers["width"][:, None]
    rows, cols = np.nonzero(overflow != 0)
    headers["exceptions"] = np.bincount(rows, minlength=len(blocks))
    headers["high_bytes"] = (_bit_lengths(overflow.max(axis=1)) + 7) // 8

    layout = _layout(headers)
    exception_mask = layout[2]
    positions = np.zeros(exception_mask.shape, np.uint8)
    high_bits = np.zeros(exception_mask.shape, np.uint32)
    positions[exception_mask], high_bits[exception_mask] = cols, overflow[rows, cols]
    width = int(headers["width"].max())
    byte_lanes = [(blocks >> shift).astype(np.uint8) for shift in range(0, width, 8)]
    sections = [
        headers.view(np.uint8).reshape(len(blocks), -1),
        *(
            np.packbits(byte_lanes[bit // 8] & (1 << bit % 8), axis=1)
            for bit in range(width)
        ),
        positions,
        *(
            (high_bits >> 8 * byte).astype(np.uint8)
            for byte in range(headers["high_bytes"].max())
        ),
    ]
    byte_mask = np.hstack(layout)
    return np.hstack(sections)[byte_mask], np.count_nonzero(byte_mask, axis=1)


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks at ``block_offsets``, which must span all of ``data``."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    layout = _layout(headers)
    byte_mask = np.hstack(layout)
    matrix = np.zeros(byte_mask.shape, np.uint8)
    matrix[byte_mask] = data
    section_offsets = sizes_to_offsets([section.shape[1] for section in layout])[1:-1]
    _, planes, positions, high_planes = np.split(matrix, section_offsets, axis=1)

    width = planes.shape[1] // _PLANE_BYTES
    planes = planes.reshape(len(headers), width, _PLANE_BYTES)
    blocks = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for shift in range(0, width, 8):
        byte_lane = np.zeros(blocks.shape, np.uint8)
        for bit in reversed(range(shift, min(shift + 8, width))):
            byte_lane += byte_lane + np.unpackbits(planes[:, bit], axis=1)
        blocks |= byte_lane.astype(np.uint32) << shift

    rows, slots = np.nonzero(layout[2])
    high_bits = np.zeros(len(rows), np.uint32)
    for byte in range(headers["high_bytes"].max()):
        high_bits |= (
            high_planes[rows, byte * positions.shape[1] + slots].astype(np.uint32)
            << 8 * byte
        )
    blocks[rows, positions[rows, slots]] |= high_bits << headers["width"][rows]
    return (blocks + headers["base"][:, None]).ravel()
