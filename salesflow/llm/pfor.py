"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block of 128 values is stored little-endian, with this layout:

- a header: the minimum (4 bytes), then the bit width, exception count and bytes per exception (1 byte each);
- the low ``width`` bits of each value's delta from the minimum, as one 16-byte bit plane per bit;
- the positions of the exceptions, the values that need more bits (1 byte each), followed by their high bits.
"""

import math

import numpy as np

BLOCK = 128

_HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_VALUE = np.dtype("<u4")


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more full blocks, returning the bytes and each block's encoded size.

    Each block's bit width is chosen to cover ``percentile`` percent of its values.
    """
    blocks = values.reshape(-1, BLOCK)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    num_covered = max(1, math.ceil(BLOCK * percentile / 100))
    width, max_width = np.frexp(np.sort(deltas, axis=1)[:, [num_covered - 1, -1]].T)[1]
    overflow = deltas >> width[:, None].astype(_VALUE)
    is_exception = overflow > 0
    headers["width"], headers["exceptions"] = width, is_exception.sum(axis=1)
    headers["exception_bytes"] = (max_width - width + 7) // 8

    layout = _BlockLayout(headers)
    planes = [
        np.packbits((deltas >> bit).astype(np.uint8) & 1, axis=1, bitorder="little")
        for bit in layout.bits
    ]
    positions = np.zeros(layout.listed.shape, np.uint8)
    high_bits = np.zeros(layout.listed.shape, _VALUE)
    positions[layout.listed], high_bits[layout.listed] = (
        np.flatnonzero(is_exception) % BLOCK,
        overflow[is_exception],
    )
    padded = np.hstack(
        (headers[:, None].view(np.uint8), *planes, positions, high_bits.view(np.uint8))
    )
    return padded[layout.stored], layout.stored.sum(axis=1)


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks that make up ``data``, given their starting byte ``offsets``."""
    headers = data[offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    layout = _BlockLayout(headers)
    padded = np.zeros(layout.stored.shape, np.uint8)
    padded[layout.stored] = data
    section_sizes = [
        _HEADER.itemsize,
        *[BLOCK // 8] * len(layout.bits),
        layout.listed.shape[1],
    ]
    _, *planes, positions, high_bits = np.hsplit(padded, np.cumsum(section_sizes))
    deltas = np.zeros((len(headers), BLOCK), _VALUE)
    for plane in reversed(planes):
        deltas <<= 1
        deltas |= np.unpackbits(plane, axis=1, bitorder="little")
    block_ids = np.nonzero(layout.listed)[0]
    overflow = np.ascontiguousarray(high_bits).view(_VALUE)[layout.listed]
    deltas[block_ids, positions[layout.listed]] |= (
        overflow << headers["width"][block_ids]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


class _BlockLayout:
    """Matrix layout with one row per block and each section padded to its maximum. ``stored`` marks non-padding."""

    def __init__(self, headers: np.ndarray):
        self.bits = range(headers["width"].max())
        self.listed = (
            np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
        )
        plane_mask = np.repeat(
            np.arange(len(self.bits)) < headers["width"][:, None], BLOCK // 8, axis=1
        )
        high_mask = self.listed[:, :, None] & (
            np.arange(_VALUE.itemsize) < headers["exception_bytes"][:, None, None]
        )
        header_mask = np.ones((len(headers), _HEADER.itemsize), bool)
        self.stored = np.hstack(
            (header_mask, plane_mask, self.listed, high_mask.reshape(len(headers), -1))
        )
