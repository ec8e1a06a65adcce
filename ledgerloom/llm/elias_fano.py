"""Elias-Fano encoding of non-decreasing integers, with random access.

n values up to u take about ``2 + log2(u / n)`` bits each. The low bits of each value are stored
verbatim. The high bits are stored in unary: value i sets bit ``high + i`` of a bit vector. The
position of every 128th set bit is sampled, so a select query scans only one block of the vector.
"""

import struct
from collections.abc import Sequence

import numpy as np

_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_EVERY = 128
_MAX_VALUES = 2**30


def encode(values: Sequence[int] | np.ndarray) -> bytes:
    """Encode values as count, low-bit width, select samples, low and upper bits (little-endian)."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    if count > _MAX_VALUES or np.any(values[1:] < values[:-1]):
        raise ValueError(f"need at most {_MAX_VALUES} values that never descend")
    max_value = int(values[-1]) if count else 0
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)

    set_positions = (values >> low_width).astype(np.int64) + np.arange(count)
    upper_bits = np.zeros((max_value >> low_width) + count, bool)
    upper_bits[set_positions] = True
    bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )
    return b"".join(
        [
            struct.pack(_HEADER, count, low_width),
            np.append(set_positions[::_SAMPLE_EVERY], len(upper_bits))
            .astype("<u4")
            .tobytes(),
            np.packbits(bits[:, :low_width], bitorder="little").tobytes(),
            np.packbits(upper_bits, bitorder="little").tobytes(),
        ]
    )


class EliasFano(Sequence):
    """A read-only sequence over the output of ``encode`` that decodes values lazily."""

    def __init__(self, data: bytes):
        self._count, self._width = struct.unpack_from(_HEADER, data)
        n_samples = -(-self._count // _SAMPLE_EVERY) + 1
        low_start = _HEADER_BYTES + 4 * n_samples
        upper_start = low_start + -(-self._count * self._width // 8)
        self._samples = np.frombuffer(data, "<u4", n_samples, _HEADER_BYTES)
        self._low = data[low_start:upper_start]
        self._upper = np.frombuffer(data, np.uint8, offset=upper_start)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        byte_offset, bit_offset = divmod(index * self._width, 8)
        low = (
            int.from_bytes(self._low[byte_offset : byte_offset + 9], "little")
            >> bit_offset
        )
        return (self._select(index) - index) << self._width | low & (
            (1 << self._width) - 1
        )

    def _select(self, index: int) -> int:
        """Return the position of the set bit with zero-based rank ``index``."""
        block, rank = divmod(index, _SAMPLE_EVERY)
        start, end = self._samples[block : block + 2].tolist()
        block_bits = np.unpackbits(
            self._upper[start // 8 : end // 8 + 1], bitorder="little"
        )
        return start + int(block_bits[start % 8 :].nonzero()[0][rank])
