"""Resolve misspelt, padded and incomplete location paths to canonical places.

There is no external reference data, so the most frequent values in the order lines are assumed to
be correct. A path passes through four forms, each an array of six values from market to postal code:

- `written`: without padding and trailing remarks;
- `key`: also case-folded, without accents and a postal code's leading zeros;
- `corrected`: with misspelt names replaced;
- `place`: with missing values imputed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    struct,
    transform,
    upper,
    when,
)

from tillhouse.functions.measures import sum_columns
from tillhouse.functions.text import fold, concat_matching_labels, normalise_whitespace
from tillhouse.model.hierarchy import GEO_HIERARCHY
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.scratch import materialize

_LEVELS = range(len(GEO_HIERARCHY.path))
_CITY, _POSTAL = _LEVELS[-2:]
_NAME_LEVELS = _LEVELS[:_POSTAL]
_REPAIRED_COLUMNS = [f"repaired_{name}" for name in GEO_HIERARCHY.path]
# Names are compared only if they share a level and a context (the other names in the path).
_BLOCKING_KEY = ("level", "context")

# A dash followed by lowercase words is a data entry remark, not part of the name.
_REMARK_PATTERN = r" - \p{Ll}+ \p{Ll}.*"
# Skip short names and names with digits: they are too often one edit away from a different place.
_CORRECTABLE_PATTERN = r"\A[^0-9]{5,}\z"


def repair_paths(staged: DataFrame) -> DataFrame:
    """Return one row per distinct location in the order lines, mapped to its canonical place.

    `place_id` numbers the distinct repaired paths. `repairs` lists the fixes applied (`format`,
    `spelling`, `completion`) and is null if none were needed.
    """
    paths = materialize(_distinct_paths(staged))
    paths = materialize(_correct_spelling(paths))
    paths = materialize(_fill_missing_levels(paths))
    places = number_rows(
        _select_canonical_spellings(paths), "place_id", _REPAIRED_COLUMNS
    )

    def is_reformatted(level: int) -> Column:
        same_name = col("key")[level].eqNullSafe(col("place")[level])
        return same_name & ~col(GEO_HIERARCHY.path[level]).eqNullSafe(
            col(_REPAIRED_COLUMNS[level])
        )

    repairs = {
        "format": greatest(*map(is_reformatted, _LEVELS)),
        "spelling": col("key") != col("corrected"),
        "completion": col("corrected") != col("place"),
    }
    return lookup(paths, places, ["place"]).select(
        *GEO_HIERARCHY.path,
        "line_count",
        "place_id",
        *_REPAIRED_COLUMNS,
        concat_matching_labels(repairs).alias("repairs"),
    )


def _distinct_paths(staged: DataFrame) -> DataFrame:
    """Return each distinct raw path with its `line_count` and its `written` and `key` forms."""
    cleaned_path = array(
        *(
            normalise_whitespace(regexp_replace(name, _REMARK_PATTERN, ""))
            for name in GEO_HIERARCHY.path
        )
    )
    folded_names = transform(F.slice("written", 1, len(_NAME_LEVELS)), fold)
    postal_code = regexp_replace(upper(col("written")[_POSTAL]), r"\A0+(?=.)| ", "")
    return (
        staged.groupBy(*GEO_HIERARCHY.line_path)
        .count()
        .toDF(*GEO_HIERARCHY.path, "line_count")
        .withColumn("written", cleaned_path)
        .withColumn("key", concat(folded_names, array(postal_code)))
    )


def _correct_spelling(paths: DataFrame) -> DataFrame:
    """Add the `corrected` column: `key` with misspelt names replaced."""
    other_names = (
        when(col("level") != level, col("key")[level]) for level in _NAME_LEVELS
    )
    exploded = paths.select(
        "key", "line_count", posexplode("key").alias("level", "name")
    )
    exploded = exploded.withColumn("context", array(*other_names))
    corrections = materialize(_find_spelling_corrections(exploded))
    # Apply twice so that two typos of the same name converge even if a typo is the most frequent form.
    for _ in range(2):
        exploded = lookup(exploded, corrections, [*_BLOCKING_KEY, "name"])
        exploded = exploded.withColumn("name", coalesce("better", "name")).drop(
            "better"
        )
    corrected = exploded.groupBy("key").agg(
        array(*_pivot_by_level("name")).alias("corrected")
    )
    return lookup(paths, corrected, ["key"])


def _find_spelling_corrections(exploded: DataFrame) -> DataFrame:
    """Map names to a more frequent spelling (`better`) one edit away with the same blocking key.

    Names in different postal districts are not merged. A district is a postal code without its last
    two characters.
    """
    postal_code = col("key")[_POSTAL]
    district = left(postal_code, length(postal_code) - 2)
    name_stats = materialize(
        exploded.filter(
            (col("level") != _POSTAL) & col("name").rlike(_CORRECTABLE_PATTERN)
        )
        .groupBy(*_BLOCKING_KEY, "name")
        .agg(
            *sum_columns("line_count"),
            F.min(district).alias("low"),
            F.max(district).alias("high"),
        )
    )
    pairs = find_similar_pairs(name_stats, _BLOCKING_KEY, "name", max_edits=1)
    stats_lookup = name_stats.select(
        *_BLOCKING_KEY, "name", struct("line_count", "name", "low", "high")
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            stats_lookup.toDF(*_BLOCKING_KEY, f"text_{side}", side),
            [*_BLOCKING_KEY, f"text_{side}"],
        )
    return (
        pairs.filter("coalesce(a.low <= b.high AND b.low <= a.high, true)")
        .groupBy(*_BLOCKING_KEY, least("a", "b")["name"].alias("name"))
        .agg(F.max(greatest("a", "b"))["name"].alias("better"))
    )


def _fill_missing_levels(paths: DataFrame) -> DataFrame:
    """Add the `place` column, imputing a missing value if all matching complete paths agree on it.

    Imputing a name requires a known lower level, and imputing a postal code requires a known city.
    If the postal code occurs in no complete path, fall back to matching on names only.
    """
    path = col("corrected")
    lookup_keys = {
        "by_all": path,
        "by_names": when(path[_CITY].isNotNull(), _mask_path_to_levels(_NAME_LEVELS)),
    }
    consensus = materialize(_find_consensus_values(paths, lookup_keys.values()))
    enriched = paths
    for name, lookup_key in lookup_keys.items():
        enriched = enriched.withColumn("clue", lookup_key)
        enriched = lookup(enriched, consensus.toDF("clue", name), ["clue"])

    def impute_level(level: int) -> Column:
        source_levels = [_CITY] if level == _POSTAL else _LEVELS[level + 1 :]
        can_impute = coalesce(
            *(path[source_level] for source_level in source_levels)
        ).isNotNull()
        return coalesce(path[level], when(can_impute, coalesce(*lookup_keys)[level]))

    return enriched.select(
        *paths.columns, array(*map(impute_level, _LEVELS)).alias("place")
    )


def _find_consensus_values(
    paths: DataFrame, lookup_keys: Iterable[Column]
) -> DataFrame:
    """For each lookup key (`clue`), return the values on which all matching complete paths agree."""
    path = col("corrected")
    # Six levels give at most 64 null patterns, so they are safe to collect.
    known_levels = array(
        *(when(col("clue")[level].isNotNull(), level) for level in _LEVELS)
    )
    requested_keys = paths.select(explode(array(*lookup_keys)).alias("clue")).dropna()
    patterns = [
        row[0] for row in requested_keys.select(known_levels).distinct().collect()
    ]

    level_bounds = [(F.min(path[level]), F.max(path[level])) for level in _LEVELS]
    return (
        paths.filter(forall(F.slice(path, 1, len(_NAME_LEVELS)), isnotnull))
        .select(
            path,
            explode(array(path, *map(_mask_path_to_levels, patterns))).alias("clue"),
        )
        .groupBy("clue")
        .agg(
            array(*(when(low == high, low) for low, high in level_bounds)).alias(
                "agreed"
            )
        )
    )


def _select_canonical_spellings(paths: DataFrame) -> DataFrame:
    """Return each `place` with the most frequent spelling of each name, preferring mixed case."""
    level = col("level")
    spelling = col("spelling")
    exploded = paths.select("*", posexplode("written").alias("level", "spelling"))
    exploded = exploded.withColumn("member", F.slice("place", 1, level + 1))
    spelling_counts = (
        exploded.filter(get("key", level) == get("place", level))
        .groupBy("member", "level", "spelling")
        .agg(*sum_columns("line_count"))
    )
    is_mixed_case = (spelling != upper(spelling)) & (spelling != lower(spelling))
    # Prefer the longest postal code, since shorter variants may have lost their leading zeros.
    format_score = when(level == _POSTAL, length(spelling)).otherwise(
        is_mixed_case.cast("int")
    )
    ranking_key = struct(format_score, "line_count", -length(spelling), "spelling")
    canonical_names = spelling_counts.groupBy("member").agg(
        F.max(ranking_key)["spelling"].alias("usual")
    )
    canonical_paths = (
        lookup(exploded, canonical_names, ["member"])
        .groupBy("place")
        .agg(*_pivot_by_level("usual"))
    )
    return canonical_paths.toDF("place", *_REPAIRED_COLUMNS)


def _mask_path_to_levels(levels: Iterable[int | None]) -> Column:
    """Return the corrected path with every level outside `levels` set to null."""
    path = col("corrected")
    return array(*(when(lit(level in levels), path[level]) for level in _LEVELS))


def _pivot_by_level(column: str) -> list[Column]:
    """Return aggregate expressions that pivot one row per level into one column per level."""
    return [F.max(when(col("level") == level, col(column))) for level in _LEVELS]
