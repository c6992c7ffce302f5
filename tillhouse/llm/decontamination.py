"""Benchmark contamination detection in training documents, using winnowing.

Follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Each window of words is fingerprinted by the minimum hash of its k-grams. Identical windows
have the same fingerprint, so there are no false negatives, and adjacent windows usually share one,
which keeps the fingerprint count low. Training and benchmark fingerprints are joined, then each
match is expanded to its windows and compared exactly, so hash collisions cause no false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.arrays import (
    list_array,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    struct_array,
)
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import ASCII_NON_ALPHANUMERICS, hash_words, split_words
from tillhouse.operators.joins import null_safe_anti_join, never_broadcast
from tillhouse.scratch import materialize

_WINNOWED_SCHEMA = """struct<
    n_words: long,
    seeds: array<struct<length: long, fingerprint: long, position: long, words: array<binary>>>
>"""
_WINDOWS_PER_SEED = 64
_MAX_PREFILTER_BITS = 2**28


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_hit`, matched `spans` and `item_ids` for each document row.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    any non-ASCII characters, with A to Z lowercased. A word is a hit if it is part of a match of
    `window` consecutive words from an item, or of an entire shorter item. `spans` are the maximal
    runs of hits, as zero-based, end-exclusive word positions. `gram` affects only performance.

    Null and empty texts have no words in either input. Duplicate rows and rows with null ids are
    evaluated independently. An item with a null id produces hits but is omitted from `item_ids`.
    An empty benchmark produces no hits.
    """
    spark = documents.sparkSession
    item_winnower = _Winnower(range(1, window + 1), gram, longest_only=True)
    items = benchmark.select(
        "item_id", apply_text_udf(spark, "text", item_winnower, _WINNOWED_SCHEMA).seeds
    )
    item_seeds = items.toDF("item_id", "seeds").select("item_id", inline("seeds"))
    item_windows = materialize(
        _extend_seeds(item_seeds, "item_id").drop("start").distinct()
    )
    fingerprints = materialize(item_windows.select("length", "fingerprint").distinct())

    lengths, fingerprint_count = fingerprints.agg(
        collect_set("length"), count("*")
    ).first()
    prefilter = spark.sparkContext.broadcast(
        _Screen.of(fingerprints, fingerprint_count)
    )
    doc_winnower = _Winnower(sorted(lengths) or [window], gram)
    winnowed = apply_text_udf(
        spark,
        text_column,
        lambda texts: doc_winnower(texts, prefilter.value),
        _WINNOWED_SCHEMA,
    )
    winnowed_df = documents.select(
        col(id_column).alias("id"), winnowed.alias("winnowed")
    )
    row_id = monotonically_increasing_id().alias("row")
    winnowed_df = materialize(winnowed_df.select(row_id, "id", "winnowed.*"))

    seeds = winnowed_df.select("row", inline("seeds"))
    candidates = seeds.join(fingerprints, ["length", "fingerprint"], "left_semi")
    matched_windows = never_broadcast(_extend_seeds(candidates, "row")).join(
        item_windows, ["length", "fingerprint", "passage"]
    )
    contamination = winnowed_df.drop("seeds").join(
        _merge_matched_windows(matched_windows), "row", "left"
    )
    return contamination.select(
        col("id").alias(id_column),
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop contaminated documents and all rows that share their id, treating null ids as equal."""
    contamination = find_contamination(
        documents, benchmark, window, id_column=id_column, text_column=text_column
    )
    contaminated_ids = materialize(
        contamination.filter("n_hit > 0").select(col(id_column).alias("id")).distinct()
    )
    keyed_df = documents.select(col(id_column).alias("id"), struct("*").alias("row"))
    return null_safe_anti_join(keyed_df, contaminated_ids, ["id"]).select("row.*")


def window_minima(word_hashes: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Return the minimum k-gram hash in each sliding window of `length` words."""
    gram, minima = min(gram, length), word_hashes
    for step in range(1, gram):
        minima = mix64(minima[:-1]) + word_hashes[step:]
    for _ in range(length - gram):
        minima = np.minimum(minima[:-1], minima[1:])
    return minima.view(np.int64)


@dataclass(frozen=True)
class _Screen:
    """A bitset of benchmark fingerprints that filters out most non-matches before the join.

    It is capped at 32 MiB. A larger benchmark causes more false positives, but no false negatives.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame, fingerprint_count: int) -> "_Screen":
        num_bits = min(_MAX_PREFILTER_BITS, 1024 << fingerprint_count.bit_length())
        nonzero_cells = (
            fingerprints.groupBy(
                expr(f"(fingerprint & {num_bits - 1}) div 64").alias("cell")
            )
            .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("value"))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["value"].to_numpy()
        return cls(cells)

    def admits(self, fingerprints: np.ndarray) -> np.ndarray:
        cells = self.cells[(fingerprints >> 6) & (len(self.cells) - 1)]
        return (cells >> (fingerprints & 63)) & 1 == 1


@dataclass(frozen=True)
class _Winnower:
    """Extracts seeds: a fingerprint plus the words of the consecutive windows that share it.

    Documents are winnowed at every window length in use, benchmark items at the longest that fits.
    """

    lengths: Sequence[int]
    gram: int
    longest_only: bool = False

    def __call__(self, texts: pa.Array, prefilter: _Screen | None = None) -> pa.Array:
        words = split_words(texts, ASCII_NON_ALPHANUMERICS)
        hashes = hash_words(words.spellings)[words.codes]
        text_indices = offsets_to_row_indices(words.offsets)
        seeds, seed_text_indices = [], []
        for length in self.lengths:
            minima = window_minima(hashes, length, self.gram)
            start_text_indices = text_indices[: len(minima)]
            end_text_indices = text_indices[length - 1 :]
            chunk_ids = np.arange(len(minima)) // _WINDOWS_PER_SEED
            runs = run_offsets(minima, start_text_indices, end_text_indices, chunk_ids)
            starts = runs[:-1]
            sizes = np.diff(runs) + length - 1
            keep_mask = start_text_indices[starts] == end_text_indices[starts]
            if self.longest_only:
                keep_mask &= (
                    np.minimum(words.counts, max(self.lengths))[text_indices[starts]]
                    == length
                )
            if prefilter:
                keep_mask &= prefilter.admits(minima[starts])
            starts = starts[keep_mask]
            sizes = sizes[keep_mask]
            context = words.spellings.take(words.codes[concat_ranges(starts, sizes)])
            seed_text_indices.append(text_indices[starts])
            seeds.append(
                struct_array(
                    length=np.full(len(starts), length),
                    fingerprint=minima[starts],
                    position=starts - words.offsets[text_indices[starts]],
                    words=list_array(context, np.append(0, sizes.cumsum())),
                )
            )
        seed_text_indices = np.concatenate(seed_text_indices)
        sort_order = np.argsort(seed_text_indices, kind="stable")
        offsets = np.searchsorted(
            seed_text_indices[sort_order], np.arange(len(texts) + 1)
        )
        seeds_by_text = list_array(pa.concat_arrays(seeds).take(sort_order), offsets)
        return struct_array(n_words=words.counts, seeds=seeds_by_text)


def _extend_seeds(seeds: DataFrame, key_column: str) -> DataFrame:
    """Explode each seed into the full windows around its k-gram, with `start` and `passage`."""
    length = col("length").cast("int")
    shifted = seeds.withColumn(
        "shift", explode(sequence(lit(0), size("words") - length))
    )
    words = F.slice("words", col("shift") + 1, length).cast("array<string>")
    return shifted.select(
        key_column,
        "length",
        "fingerprint",
        (col("position") + col("shift")).alias("start"),
        array_join(words, " ").alias("passage"),
    )


def _merge_matched_windows(matched_windows: DataFrame) -> DataFrame:
    """Merge each document's matched windows into maximal spans and collect their item ids."""
    doc_window = Window.partitionBy("row").orderBy("start", "length")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    end = col("start") + col("length")
    is_span_start = coalesce(col("start") > F.max(end).over(preceding_rows), lit(True))
    spans = (
        matched_windows.withColumn("opens_span", is_span_start)
        .withColumn("span", count_if("opens_span").over(doc_window))
        .groupBy("row", "span")
        .agg(
            F.min("start").alias("start"),
            F.max(end).alias("end"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return spans.groupBy("row").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
