"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block holds 128 values, and each call is vectorised across all its blocks. The block layout, in bytes, is:

====================  ==========================================================================
base (4)              the block's minimum, which is subtracted from every value
width (1)             bits stored per value: enough for the chosen percentile of the differences
exceptions (1)        number of differences that need more bits
patch bytes (1)       bytes needed for the high bits of the largest exception
planes (16 * width)   bit 0 of all 128 differences, then bit 1, and so on
exception list        per exception, its index in the block (1) and its high bits (patch bytes)
====================  ==========================================================================
"""

import math

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)

_BIT_PLANE_DTYPE = np.dtype(f"V{BLOCK_SIZE // 8}")


def _unaligned_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view whose element ``i`` is the value at byte offset ``i``."""
    return np.ndarray(max(len(data) - dtype.itemsize + 1, 0), dtype, data, strides=(1,))


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]


def _locate_exceptions(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each exception's block index and the byte offset of its entry."""
    counts = headers["exceptions"].astype(int)
    block_idx = parent_indices(counts)
    list_offsets = (
        block_offsets
        + HEADER_DTYPE.itemsize
        + _BIT_PLANE_DTYPE.itemsize * headers["width"].astype(int)
    )
    return block_idx, list_offsets[block_idx] + concat_ranges(
        np.zeros_like(counts), counts
    ) * (1 + headers["patch_bytes"][block_idx])


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. A partial final block is padded with its last value."""
    padded = (
        np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(padded), HEADER_DTYPE)
    headers["base"] = padded.min(axis=1)
    differences = padded - headers["base"][:, None]
    sorted_differences = np.sort(differences, axis=1)
    widths = _bit_lengths(
        sorted_differences[:, max(math.ceil(percentile / 100 * BLOCK_SIZE), 1) - 1]
    )
    is_exception = (
        differences > ((1 << widths.astype(np.int64)) - 1).astype(np.uint32)[:, None]
    )
    exception_counts = is_exception.sum(axis=1)
    patch_bytes = (_bit_lengths(sorted_differences[:, -1]) - widths + 7) // 8
    headers["width"], headers["exceptions"], headers["patch_bytes"] = (
        widths,
        exception_counts,
        patch_bytes,
    )

    sizes = (
        HEADER_DTYPE.itemsize
        + _BIT_PLANE_DTYPE.itemsize * widths
        + exception_counts * (1 + patch_bytes)
    )
    block_offsets = lengths_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    _unaligned_view(data, HEADER_DTYPE)[block_offsets] = headers
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            byte = (differences >> bit).astype(np.uint8)
        planes = np.packbits(byte & (1 << bit % 8), bitorder="little").view(
            _BIT_PLANE_DTYPE
        )
        mask = widths > bit
        _unaligned_view(data, _BIT_PLANE_DTYPE)[
            block_offsets[mask]
            + HEADER_DTYPE.itemsize
            + _BIT_PLANE_DTYPE.itemsize * bit
        ] = planes[mask]

    block_idx, entry_offsets = _locate_exceptions(headers, block_offsets)
    exception_idx = np.flatnonzero(is_exception)
    high_bits = differences.ravel()[exception_idx] >> widths[block_idx]
    data[entry_offsets] = exception_idx % BLOCK_SIZE
    for byte_idx in range(patch_bytes.max(initial=0)):
        mask = patch_bytes[block_idx] > byte_idx
        data[entry_offsets[mask] + 1 + byte_idx] = (
            high_bits[mask] >> 8 * byte_idx & 0xFF
        )
    return data, sizes


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets without reading any other block."""
    headers = _unaligned_view(data, HEADER_DTYPE)[block_offsets]
    widths = headers["width"].astype(int)
    values = np.zeros(len(block_offsets) * BLOCK_SIZE, "<u4")
    for low_bit in range(0, widths.max(initial=0), 8):
        byte = np.zeros(len(values), np.uint8)
        for bit in range(low_bit, min(low_bit + 8, widths.max())):
            planes = np.zeros(len(block_offsets), _BIT_PLANE_DTYPE)
            mask = widths > bit
            planes[mask] = _unaligned_view(data, _BIT_PLANE_DTYPE)[
                block_offsets[mask]
                + HEADER_DTYPE.itemsize
                + _BIT_PLANE_DTYPE.itemsize * bit
            ]
            byte |= np.unpackbits(planes.view(np.uint8), bitorder="little") * np.uint8(
                1 << bit - low_bit
            )
        values |= byte.astype(np.uint32) << low_bit

    block_idx, entry_offsets = _locate_exceptions(headers, block_offsets)
    high_bits = np.zeros(len(entry_offsets), np.uint32)
    for byte_idx in range(headers["patch_bytes"].max(initial=0)):
        mask = headers["patch_bytes"][block_idx] > byte_idx
        high_bits[mask] |= (
            data[entry_offsets[mask] + 1 + byte_idx].astype(np.uint32) << 8 * byte_idx
        )
    values[block_idx * BLOCK_SIZE + data[entry_offsets]] |= (
        high_bits << headers["width"][block_idx]
    )
    return (values.reshape(-1, BLOCK_SIZE) + headers["base"][:, None]).ravel()
