"""Elias-Fano encoding of non-decreasing integers, with vectorised search on the encoded data.

Each value's low bits are bit-packed and its high bits are unary-coded: the value at index `i` sets
bit `high + i` of a bit vector. This takes about `2 + log2(max_value / count)` bits per value.
"""

from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, unaligned_uint64_view

_HEADER_BYTES = 16

# Lookup table: entry `8 * byte + n` is the position of the byte's n-th set bit (zero-based).
_NTH_SET_BIT = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)]
).ravel()


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers in the binary format read by `EliasFano`."""
    values = np.ascontiguousarray(values, "<i8")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
    low = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), 1, low_bits, bitorder="little"
    )
    high = np.zeros(count + (max_value >> low_bits) + 1, bool)
    high[(values >> low_bits) + np.arange(count)] = True
    header = np.array([count, low_bits], "<i8")
    low = np.packbits(low, bitorder="little")
    high = np.packbits(high, bitorder="little")
    return b"".join([header, low, bytes(8), high])


class EliasFano:
    """A view of encoded bytes, such as a memory-mapped file slice, read without decompression."""

    def __init__(self, encoded: np.ndarray):
        self._count, self._low_bits = encoded[:_HEADER_BYTES].view("<i8").tolist()
        high_start = _HEADER_BYTES + (self._count * self._low_bits + 7) // 8 + 8
        self._low_words = unaligned_uint64_view(encoded[_HEADER_BYTES:high_start])
        self._low_mask = (1 << self._low_bits) - 1
        self._high = encoded[high_start:]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._low_bits | self._low(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match.

        Zeros in the high bit vector delimit the value's bucket, which is then binary searched.
        """
        bucket = values >> self._low_bits
        query_low = values & self._low_mask
        start = self._before_bucket(bucket)
        bucket_end = self._before_bucket(bucket + 1)
        end = bucket_end.copy()
        is_equal = np.zeros(len(values), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            left = start[active]
            right = end[active]
            target = query_low[active]
            middle = (left + right) >> 1
            low = self._low(middle)
            is_equal[active[low == target]] = True
            start[active] = left = np.where(low < target, middle + 1, left)
            end[active] = right = np.where(low < target, right, middle)
            active = active[left < right]
        return start, is_equal

    @cached_property
    def _ones(self) -> "_Selector":
        return _Selector(self._high)

    @cached_property
    def _zeros(self) -> "_Selector":
        return _Selector(~self._high)

    def _before_bucket(self, buckets: np.ndarray) -> np.ndarray:
        """Count the elements whose high bits are less than each bucket's."""
        zero_rank = np.clip(buckets - 1, 0, self._zeros.total - 1)
        return (self._zeros.select(zero_rank) - zero_rank) * (buckets > 0)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._low_bits
        return self._low_words[bit_offset >> 3] >> (bit_offset & 7) & self._low_mask


class _Selector:
    """Answers select queries on a bit vector: the position of the set bit with a given rank."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = lengths_to_offsets(np.bitwise_count(bits))
        self.total = int(self._before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_index = self._before[1:].searchsorted(ranks, "right")
        lookup_index = (
            ranks
            - self._before[byte_index]
            + (self._bits[byte_index].astype(np.int16) << 3)
        )
        return (byte_index << 3) + _NTH_SET_BIT[lookup_index]
