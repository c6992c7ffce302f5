"""Vectorized word tokenization of UTF-8 texts, without allocating a Python object per token."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import binary_array, flatten_binary

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = re.sub(rb"[0-9A-Za-z]", b"", bytes(range(128)))

_ASCII_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text `i` are `spellings[codes[offsets[i]:offsets[i + 1]]]`."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(
    texts: pa.Array, separators: bytes, keep_case: bool = False
) -> TokenizedTexts:
    """Split texts on ASCII `separators`, lowercasing A-Z unless `keep_case` is set."""
    data, text_offsets = flatten_binary(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_continuation = np.zeros(len(raw) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts
    word_bytes = raw.translate(None if keep_case else _ASCII_LOWER_CASE, separators)
    words = binary_array(word_bytes, np.append(0, lengths.cumsum())).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
