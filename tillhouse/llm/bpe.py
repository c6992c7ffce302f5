"""Byte-level BPE encoding and decoding over Arrow batches, using the `tokenizers` library.

The library operates on characters, so each byte is mapped to one printable character, and decoding
inverts the mapping. A token can end in the middle of a UTF-8 character, so bytes are always
concatenated before being decoded as text, and offsets are expanded to character boundaries.
"""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    struct_array,
    flatten_lists,
)
from tillhouse.llm.tasks import apply_text_udf, prepare_session

_SEGMENTS_PER_CALL = 256
_CHUNK_BYTES = 3 << 20
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}".encode()


def _build_byte_table() -> dict[int, int]:
    """Map visible Latin-1 bytes to themselves and all others to code points starting at 256."""
    extra_code_points = count(256)
    return {
        b: b if chr(b).isprintable() and chr(b) != " " else next(extra_code_points)
        for b in range(256)
    }


_BYTE_TO_CHARACTER = _build_byte_table()
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with GPT-2 pre-tokenization and no special tokens."""

    tokenizer: Tokenizer

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line.

        The format has no merge list, so merges are inferred: any two tokens merge if their
        concatenation is also a token, lowest rank first.
        """
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(_BYTE_TO_CHARACTER): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final entry for unknown ids."""
        token_to_id = self.tokenizer.get_vocab()
        table = [_REPLACEMENT_CHARACTER] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            table[token_id] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        return pa.array(table, pa.binary())

    def _byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(np.diff(flatten_binary(self._token_bytes)[1])[ids])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text to token ids. Duplicate segments in a batch are encoded once."""
        data, text_offsets = flatten_binary(texts)
        segment_offsets = _segment_offsets(data, text_offsets)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        ids, offsets = flatten_lists(
            self._encode_each(segments.dictionary).take(segments.indices)
        )
        return list_array(ids, offsets[np.searchsorted(segment_offsets, text_offsets)])

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            batch = texts[start : start + _SEGMENTS_PER_CALL]
            ids += self.tokenizer.encode_batch_fast([batch], is_pretokenized=True)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        return list_array(
            ids, np.searchsorted(self._byte_offsets(ids), flatten_binary(segments)[1])
        )

    def character_offsets(self, texts: pa.Array, encoded: pa.Array) -> pa.Array:
        """Return the span of characters that each token overlaps in its source text."""
        (ids, offsets), (data, text_offsets) = flatten_lists(encoded), flatten_binary(
            texts
        )
        cumulative_chars = lengths_to_offsets(_is_utf8_start_byte(data))
        byte_offsets = self._byte_offsets(ids)
        text_char_starts = np.repeat(
            cumulative_chars[text_offsets[:-1]], np.diff(offsets)
        )
        spans = struct_array(
            start=(
                cumulative_chars[byte_offsets[:-1] + 1] - 1 - text_char_starts
            ).astype(np.int32),
            end=(cumulative_chars[byte_offsets[1:]] - text_char_starts).astype(
                np.int32
            ),
        )
        return list_array(spans, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = flatten_lists(id_lists)
        unknown_id = len(self._token_bytes) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = flatten_binary(self._token_bytes.take(ids))
        return binary_array(data, token_offsets[offsets])


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before spaces next to a visible ASCII character.

    A pre-tokenizer match always starts at such a space, and splitting there affects no other match.
    """
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids`, encoding each row independently and in full. Null or empty text has no ids.

    With `offsets`, `token_offsets` holds each token's zero-based `start` and exclusive `end` in
    code points. A character split across tokens is included in each of their spans. With
    `round_trip`, the same worker decodes the ids into `decoded_bytes`, which uses half the memory
    of a separate `decode`.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    output_types = {"token_ids": "array<int>"}
    if offsets:
        output_types["token_offsets"] = "array<struct<start: int, end: int>>"
    if round_trip:
        output_types["decoded_bytes"] = "binary"

    def encode_batch(texts: pa.Array) -> pa.Array:
        results = {"token_ids": broadcast_vocab.value.encode(texts)}
        if offsets:
            results["token_offsets"] = broadcast_vocab.value.character_offsets(
                texts, results["token_ids"]
            )
        if round_trip:
            results["decoded_bytes"] = broadcast_vocab.value.decode(
                results["token_ids"]
            )
        return struct_array(**results)

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in output_types.items()
    )
    encoded = apply_text_udf(
        spark, text_column, encode_batch, f"struct<{fields}>", _CHUNK_BYTES
    )
    return documents.withColumn("token_ids", encoded).withColumns(
        {name: col("token_ids")[name] for name in output_types}
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded_bytes`, the exact bytes of the tokens, and `decoded_text`.

    If the ids start or end mid-character, as a slice may, the text contains U+FFFD. Unknown or null
    ids also decode to U+FFFD. A null or empty list produces empty output.
    """
    prepare_session(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return df.withColumn("decoded_bytes", decode_batch(ids_column)).withColumn(
        "decoded_text", text
    )
