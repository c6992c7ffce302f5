"""An exact edit-distance self-join that avoids an all-pairs comparison within each block.

Candidate pairs must share a signature, which two strings within the maximum distance always do.
Short strings use symmetric deletion: their signatures are the variants with up to `max_edits`
characters deleted. Long strings would have too many variants, so they are split into
`max_edits + 1` segments, at least one of which must match exactly.
"""

import json
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    floor,
    from_json,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from tillhouse.operators.joins import never_broadcast, null_safe_semi_join
from tillhouse.operators.rows import repartition_for_fanout
from tillhouse.scratch import materialize

_SHORT_TEXT_THRESHOLD = 24


def find_similar_pairs(
    df: DataFrame, blocking_cols: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Return pairs of distinct strings in a block with Levenshtein distance at most `max_edits`.

    The output columns are `blocking_cols`, `text_a` < `text_b` and `edits`. Strings in `df` must be
    unique within each block. `df` is read twice.
    """
    texts_df = df.select(
        struct(*blocking_cols).alias("block"), col(text_col).alias("text")
    ).dropna()
    multi_text_blocks_df = texts_df.groupBy("block").count().filter("count > 1")
    texts_df = materialize(
        repartition_for_fanout(
            null_safe_semi_join(texts_df, multi_text_blocks_df, ["block"]),
            "block",
            "text",
        )
    )
    short_texts_df = texts_df.filter(
        F.length("text") <= _SHORT_TEXT_THRESHOLD + max_edits
    )
    long_texts_df = texts_df.filter(F.length("text") > _SHORT_TEXT_THRESHOLD)

    def build_signatures(text_alias: str, segment_hashes: Column) -> DataFrame:
        deletions_df = short_texts_df.select("*", explode(_deletion_hashes(max_edits)))
        segments_df = long_texts_df.select("*", explode(segment_hashes))
        return deletions_df.union(segments_df).toDF("block", text_alias, "signature")

    growths = range(max_edits + 1)
    shifts = range(-max_edits, max_edits + 1)
    index_df = build_signatures(
        "one", _segment_hashes(max_edits + 1, growths=[0], shifts=[0])
    )
    probe_df = build_signatures(
        "other", _segment_hashes(max_edits + 1, growths, shifts)
    )
    pair_cols = (
        least("one", "other").alias("text_a"),
        greatest("one", "other").alias("text_b"),
    )
    return (
        index_df.join(never_broadcast(probe_df), ["signature", "block"])
        .filter("one <> other")
        .select("block", *pair_cols)
        .distinct()
        .select(
            "block.*",
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b").alias("edits"),
        )
        .filter(col("edits") <= max_edits)
    )


def _deletion_hashes(max_edits: int) -> Column:
    """Hash every variant of `text` with up to `max_edits` characters deleted."""

    def generate_single_deletions(text: Column) -> Column:
        # The position after the last character deletes nothing, which keeps the original string.
        positions = sequence(lit(0), F.length(text))
        return transform(
            positions, lambda pos: concat(left(text, pos), substr(text, pos + 2))
        )

    variants = array("text")
    for _ in range(max_edits):
        variants = array_distinct(
            flatten(transform(variants, generate_single_deletions))
        )
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_hashes(
    num_segments: int, growths: Sequence[int], shifts: Sequence[int]
) -> Column:
    """Hash `num_segments` segments of `text` for each combination of length delta and offset.

    Segment boundaries are computed from the text length plus a delta from `growths`, then moved by
    an offset from `shifts`.
    """

    def hash_segment(spec: Column) -> Column:
        length = F.length("text") + spec[0]
        index = spec[1]
        shift = spec[2]
        start = floor(length * index / num_segments).cast("int")
        end = floor(length * (index + 1) / num_segments).cast("int")
        return xxhash64(length, index, substr("text", start + shift + 1, end - start))

    specs_json = json.dumps(list(product(growths, range(num_segments), shifts)))
    return array_distinct(
        transform(from_json(lit(specs_json), "array<array<int>>"), hash_segment)
    )
