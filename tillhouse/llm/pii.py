"""Replace PII with surrogates that are consistent across a corpus.

Mentions are deduplicated into entities. Each pass generates keyed candidates per entity, anti-joins
away those that match a real entity or are already assigned, and resolves collisions in favour of a
single entity. The mapping from entities to surrogates is therefore one-to-one. It stays a
distributed table, and only texts that contain PII are shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substring_index,
    when,
)

from tillhouse.llm.pii_detection import FINDERS, find_mentions
from tillhouse.llm.pii_names import UNKNOWN
from tillhouse.llm.pii_surrogates import generate_surrogate, format_surrogate
from tillhouse.llm.tasks import apply_text_udf, prepare_session
from tillhouse.operators.joins import null_safe_anti_join, lookup, never_broadcast
from tillhouse.scratch import materialize

_ENTITY_KEY = ["kind", "value"]
_ROLE_KEY = ["role", "value"]
_MAX_PASSES = 6
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}


def pseudonymise(
    documents: DataFrame, key: bytes, text_column: str = "text"
) -> DataFrame:
    """Replace PII in each text and add `surrogates`: each replacement's `start`, `end` and `kind`.

    Covers personal names, e-mail and IP addresses, phone, card, bank account and social security
    numbers, and access secrets. Surrogates preserve format, checksum validity, script and gender.
    The result is deterministic for a given key and corpus. Across corpora, surrogates differ only
    for colliding entities and for names whose gender is inferred from a title alone.

    Texts without PII, including null and empty ones, are unchanged and get an empty `surrogates`
    array. Duplicate rows are each rewritten, no id column is required, and empty input gives empty
    output.
    """
    spark = documents.sparkSession
    scanned = documents.select(
        struct("*").alias("row"),
        apply_text_udf(spark, text_column, _detect_mentions, _MENTIONS_SCHEMA).alias(
            "found"
        ),
    )
    with_pii = scanned.filter(size("found") > 0).withColumn(
        "number", monotonically_increasing_id()
    )
    with_pii = materialize(with_pii)
    mentions = with_pii.select("number", inline("found")).select("*", _role())
    surrogates = assign_surrogates(_resolve_entities(mentions), key).select(
        _role(), "value", "surrogate"
    )
    edits = (
        lookup(never_broadcast(mentions), surrogates, _ROLE_KEY)
        .groupBy("number")
        .agg(collect_list(struct("start", "end", "kind", "surrogate")).alias("edits"))
    )
    row = col("row")
    rewrite_udf = arrow_udf(
        _rewrite_texts, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    ).asNondeterministic()
    rewritten = rewrite_udf(make_valid_utf8(row[text_column]), "edits").alias("new")
    edited = with_pii.join(edits, "number").select(row, rewritten).select(row, "new.*")
    new_row = row.withField(text_column, col("text")).withField(
        "surrogates", col("spans")
    )
    # Rescanning the texts without PII is cheaper than materializing or shuffling them.
    no_pii = scanned.filter(size("found") == 0)
    unchanged_row = row.withField("surrogates", array().cast(_SPANS_SCHEMA))
    return (
        no_pii.select(unchanged_row.alias("row"))
        .union(edited.select(new_row))
        .select("row.*")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a unique `surrogate` that matches no entity's value.

    Each pass tries four times as many candidates as the previous one. If a fixed format has no free
    value after the last pass, the job fails rather than map two entities to one surrogate.
    """
    if not key:
        raise ValueError("The key must not be empty")
    prepare_session(entities.sparkSession)

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = materialize(entities.select(*_ENTITY_KEY).distinct())
    reserved = pending.select(col("value").alias("surrogate"))
    assignments = []
    for pass_index in range(_MAX_PASSES):
        attempts = sequence(
            lit(4**pass_index // 3), lit(4 ** (pass_index + 1) // 3 - 1)
        )
        candidates = pending.withColumn("attempt", explode(attempts)).withColumn(
            "surrogate", generate_candidates(*_ENTITY_KEY, "attempt")
        )
        new_assignments = materialize(
            null_safe_anti_join(candidates, reserved, ["surrogate"])
            .groupBy(*_ENTITY_KEY)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("surrogate")
            .agg(F.min(struct(*_ENTITY_KEY)).alias("entity"))
            .select("entity.*", "surrogate")
        )
        assignments.append(new_assignments)
        if new_assignments.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        pending = materialize(
            null_safe_anti_join(pending, new_assignments, _ENTITY_KEY)
        )
        reserved = reserved.union(new_assignments.select("surrogate"))
    raise RuntimeError(f"No free surrogate is left for {pending.count()} entities")


def _role() -> Column:
    """Return the entity's `kind` without its gender suffix."""
    return substring_index("kind", ":", 1).alias("role")


def _resolve_entities(mentions: DataFrame) -> DataFrame:
    """Deduplicate mentions. A name's gender is unknown unless all its gendered mentions agree."""
    known_kind = when(~col("kind").endswith(UNKNOWN), col("kind"))
    entities = mentions.groupBy(*_ROLE_KEY).agg(collect_set(known_kind).alias("kinds"))
    neutral_kind = concat_ws(":", "role", lit(UNKNOWN))
    kind = when(size("kinds") == 1, get("kinds", 0)).otherwise(neutral_kind)
    return entities.select(kind.alias("kind"), "value")


def _detect_mentions(texts: pa.Array) -> pa.Array:
    """Prefilter the batch with RE2 in linear time, then run each finder on its flagged texts."""
    texts = texts.view(pa.string())
    flags = np.column_stack(
        [pc.match_substring_regex(texts, prefilter) for prefilter in FINDERS]
    )
    mentions: list[list] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(flags.any(axis=1)).tolist():
        finders = [
            finder for finder, flagged in zip(FINDERS.values(), flags[row]) if flagged
        ]
        mentions[row] = list(map(tuple, find_mentions(texts[row].as_py(), finders)))
    return pa.array(
        mentions, pa.list_(pa.struct({**_SPAN_FIELDS, "value": pa.string()}))
    )


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    rewritten = list(map(_apply_edits, texts.to_pylist(), edits.to_pylist()))
    spans_type = pa.list_(pa.struct(_SPAN_FIELDS))
    return pa.array(rewritten, pa.struct({"text": pa.string(), "spans": spans_type}))


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in sorted(tuple(edit.values()) for edit in edits):
        replacement = format_surrogate(kind, text[start:end], surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
