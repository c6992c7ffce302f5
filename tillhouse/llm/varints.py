"""LEB128 varint encoding for lists of non-negative integers. Frequent words' ids fit in one byte."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import binary_array, flatten_binary, lengths_to_offsets

_VALUES_PER_BATCH = 1 << 15


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each row of a ragged array as a binary value. Without offsets, encode a single row."""
    max_bytes = max((int(values.max(initial=0)).bit_length() + 6) // 7, 1)
    chunks, sizes = [], np.ones(len(values), np.uint8)
    for start in range(0, len(values), _VALUES_PER_BATCH):
        remaining = values[start : start + _VALUES_PER_BATCH]
        encoded = np.empty((len(remaining), max_bytes), np.uint8)
        byte_mask = np.ones((len(remaining), max_bytes), bool)
        for byte_index in range(max_bytes - 1):
            byte_mask[:, byte_index + 1] = has_more = remaining > 0x7F
            encoded[:, byte_index] = (
                remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
            )
            sizes[start : start + _VALUES_PER_BATCH] += has_more
            remaining = remaining >> 7
        encoded[:, -1] = remaining
        chunks.append(encoded.ravel().compress(byte_mask.ravel()))
    row_offsets = [0, len(values)] if offsets is None else offsets
    return binary_array(b"".join(chunks), lengths_to_offsets(sizes)[row_offsets])


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` back into values and offsets."""
    data, offsets = flatten_binary(packed)
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    for start in range(0, len(ends), _VALUES_PER_BATCH):
        active = np.arange(start, min(start + _VALUES_PER_BATCH, len(ends)))
        positions = ends[active]
        while len(incomplete := np.flatnonzero(data[positions - 1] >= 0x80)):
            active = active[incomplete]
            positions = positions[incomplete] - 1
            values[active] = values[active] << 7 | data[positions] & 0x7F
    return values, ends.searchsorted(offsets)
