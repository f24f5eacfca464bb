"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., "Super-scalar RAM-CPU cache
compression", ICDE 2006).

Each block holds `IDS_PER_BLOCK` ids and can be decoded independently. All values are little-endian.

    4 bytes      base: the minimum id, subtracted from every id to get the residuals
    1 byte       bit width: enough for the given percentile of the residuals
    1 byte       number of exceptions (residuals that exceed the bit width)
    1 byte       number of bytes used for each exception's high bits
    bit planes   one plane per low bit, holding that bit of every residual
    exceptions   the position of each exception (one byte each), followed by the high bits of each
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fareloom.llm import arrays

IDS_PER_BLOCK = 256
PLANE_BYTES = IDS_PER_BLOCK // 8
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids and return the bytes and block bounds. The last block is padded by repeating its last id."""
    blocks = (
        np.append(ids, np.repeat(ids[-1:], -len(ids) % IDS_PER_BLOCK))
        .astype(np.uint32)
        .reshape(-1, IDS_PER_BLOCK)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    residuals = blocks - bases[:, None]
    widths = _bit_lengths(
        sorted_blocks[:, max(0, math.ceil(percentile / 100 * IDS_PER_BLOCK) - 1)]
        - bases
    )
    high_bytes = (_bit_lengths(sorted_blocks[:, -1] - bases) - widths + 7) // 8
    block_indices, positions = np.nonzero(
        residuals > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    exception_counts = np.bincount(block_indices, minlength=len(blocks))

    bounds = arrays.lengths_to_bounds(
        HEADER_DTYPE.itemsize
        + widths * PLANE_BYTES
        + exception_counts * (1 + high_bytes)
    )
    data = np.zeros(bounds[-1] + PLANE_BYTES, np.uint8)
    headers = np.rec.fromarrays(
        [bases, widths, exception_counts, high_bytes], dtype=HEADER_DTYPE
    )
    _sliding_windows(data, HEADER_DTYPE.itemsize)[bounds[:-1]] = np.frombuffer(
        headers, np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    plane_offsets, position_offsets, high_offsets = _compute_block_layout(
        bounds[:-1], headers
    )
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            byte = (residuals >> bit).astype(np.uint8)
        has_plane = widths > bit
        _sliding_windows(data, PLANE_BYTES)[
            plane_offsets[has_plane] + bit * PLANE_BYTES
        ] = np.packbits(byte[has_plane] & 1 << bit % 8, axis=1)

    data[position_offsets] = positions
    high_bits = residuals[block_indices, positions] >> widths[block_indices]
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_indices] > byte
        data[high_offsets[has_byte] + byte] = high_bits[has_byte] >> 8 * byte & 0xFF
    return data[: bounds[-1]], bounds


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in `starts` and return their ids."""
    headers = (
        _sliding_windows(data, HEADER_DTYPE.itemsize)[starts].view(HEADER_DTYPE).ravel()
    )
    widths = headers["width"]
    plane_offsets, position_offsets, high_offsets = _compute_block_layout(
        starts, headers
    )
    residuals = np.zeros((len(starts), IDS_PER_BLOCK), np.uint32)
    for start_bit in range(0, widths.max(), 8):
        byte = np.zeros(residuals.shape, np.uint8)
        for bit in range(start_bit, min(start_bit + 8, widths.max())):
            has_plane = widths > bit
            plane = np.zeros((len(starts), PLANE_BYTES), np.uint8)
            plane[has_plane] = _sliding_windows(data, PLANE_BYTES)[
                plane_offsets[has_plane] + bit * PLANE_BYTES
            ]
            byte |= np.unpackbits(plane, axis=1) * np.uint8(1 << bit % 8)
        residuals |= byte.astype(np.uint32) << start_bit

    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    high_bits = np.zeros(len(block_indices), np.uint32)
    for byte in range(headers["high_bytes"].max()):
        has_byte = headers["high_bytes"][block_indices] > byte
        high_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    residuals[block_indices, data[position_offsets]] |= (
        high_bits << widths[block_indices]
    )
    return (residuals + headers["base"][:, None]).ravel()


def _compute_block_layout(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offsets of each block's bit planes and of each exception's position and high bits."""
    widths, exception_counts, high_bytes = (
        headers[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    plane_offsets = starts + HEADER_DTYPE.itemsize
    exception_offsets = plane_offsets + widths * PLANE_BYTES
    block_indices = np.repeat(np.arange(len(starts)), exception_counts)
    ordinals = arrays.expand_ranges(np.zeros_like(exception_offsets), exception_counts)
    return (
        plane_offsets,
        exception_offsets[block_indices] + ordinals,
        (exception_offsets + exception_counts)[block_indices]
        + ordinals * high_bytes[block_indices],
    )


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
