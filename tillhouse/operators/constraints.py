"""Data quality checks for declared table constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    shiftright,
    when,
)

from tillhouse.functions.measures import sum_columns
from tillhouse.operators.joins import null_safe_anti_join, lookup
from tillhouse.operators.rows import values_to_df, union_by_name
from tillhouse.schema import Field, Table
from tillhouse.scratch import materialize

_AUDIT_METRICS = ("row_count", "distinct_keys", "orphan_rows", "faulty_rows")


class ConstraintViolation(Exception):
    """Raised when invalid rows abort a load. Nothing is published."""


def value_violations(
    table: Table, among: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return the conditions for not-null and max-length violations, keyed by rejection reason."""
    violations = {}
    for field in table.fields:
        if among and field.name not in among:
            continue
        if field.required or field.name in table.key:
            violations[f"missing:{field.name}"] = isnull(field.name)
        if field.max_length:
            violations[f"too_long:{field.name}"] = length(field.name) > field.max_length
    return violations


def find_conflicting_keys(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that have multiple candidate rows, with `candidates` and `line_count`.

    Each row counts as a candidate. If `attributes` are given, each distinct combination does instead.
    """
    line_counts = df.groupBy(*key, *attributes).agg(count("*").alias("line_count"))
    candidate_count = count("*") if attributes else F.sum("line_count")
    return (
        line_counts.groupBy(*key)
        .agg(
            candidate_count.alias("candidates"), F.sum("line_count").alias("line_count")
        )
        .filter("candidates > 1")
    )


def flag_parent_references(
    df: DataFrame, table: Table, parent_keys: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Flag references to `parent_keys`, returning the DataFrame and a condition per parent table.

    `parent_keys` must have a column for each of the table's foreign keys, with no duplicate values.
    """
    conditions = {}
    for field in table.foreign_keys:
        flag_column = f"_listed_{field.name}"
        df = lookup(
            df,
            parent_keys.select(field.name, lit(True).alias(flag_column)).dropna(),
            [field.name],
        )
        conditions[field.parent] = isnotnull(flag_column)
    return df, conditions


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def audit_tables(
    table_defs: Sequence[Table],
    tables: Mapping[str, DataFrame],
    inherited: Mapping[str, DataFrame] | None = None,
    check_parents: bool = True,
) -> DataFrame:
    """Return `row_count`, `distinct_keys`, `orphan_rows` and `faulty_rows` for each declared table.

    Rows that are unchanged from `inherited` are excluded from the foreign key and value checks.
    """
    changed_rows = {table: tables[table.name] for table in table_defs}
    violations = {
        table: reduce(or_, value_violations(table).values()) for table in table_defs
    }
    metric_dfs = []
    for table in table_defs:
        if table.name in (inherited or {}):
            changed_rows[table] = null_safe_anti_join(
                changed_rows[table], inherited[table.name], table.columns
            )
            invalid_rows = changed_rows[table].filter(violations.pop(table))
            metric_dfs.append(
                _select_audit_metrics(invalid_rows, table, faulty_rows=lit(1))
            )
    metric_dfs.append(_count_keys(table_defs, tables, violations))
    if check_parents:
        metric_dfs += _count_orphans(changed_rows, tables)

    table_names = values_to_df(
        metric_dfs[0].sparkSession, "table_name", (table.name for table in table_defs)
    )
    zero_metrics = table_names.withColumns(dict.fromkeys(_AUDIT_METRICS, lit(0)))
    return (
        union_by_name([zero_metrics, *metric_dfs])
        .groupBy("table_name")
        .agg(*sum_columns(*_AUDIT_METRICS))
    )


def require_audit_passed(report: DataFrame) -> None:
    """Raise if an `audit_tables` report shows duplicate keys, orphan rows or invalid values."""
    failures = report.filter(
        "row_count > distinct_keys OR orphan_rows + faulty_rows > 0"
    ).collect()
    if failures:
        raise ConstraintViolation(
            f"Constraints do not hold: {[row.asDict() for row in failures]}"
        )


def require_no_rejects(rejected: DataFrame) -> None:
    """Enforce strict mode: raise with an example row if any rows were rejected."""
    if example := rejected.first():
        raise ConstraintViolation(
            f"Strict mode refuses a row for {example.reason}: {example}"
        )


def _count_keys(
    table_defs: Sequence[Table],
    tables: Mapping[str, DataFrame],
    violations: Mapping[Table, Column],
) -> DataFrame:
    """Return partial counts of rows, distinct keys and invalid rows, scanning each table once.

    Key columns are aliased by type and position so that all tables share one shuffle. Keys that
    start with a `bigint` are counted in blocks of 64, using its low six bits to index a bitmask.
    """

    def select_keys(table: Table) -> DataFrame:
        df = tables[table.name]
        mask = lit(1).cast("long")
        key_dtypes = enumerate(df.select(*table.key).dtypes)
        keys = {
            f"{dtype}_{position}": col(name) for position, (name, dtype) in key_dtypes
        }
        if "bigint_0" in keys:
            mask = coalesce(expr(f"shiftleft(1L, int(`{table.key[0]}` & 63))"), mask)
            keys["bigint_0"] = shiftright(keys["bigint_0"], 6)
        return _select_audit_metrics(
            df, table, mask=mask, faulty=violations.get(table, lit(False)), **keys
        )

    all_keys = union_by_name(map(select_keys, table_defs))
    table_names = lit([table_def.name for table_def in table_defs])
    # Group by table index, which takes less space in the aggregate than the table name.
    table_index = (
        array_position(table_names, col("table_name")).cast("int").alias("number")
    )
    key_columns = all_keys.drop("table_name", "mask", "faulty").columns
    block_counts = all_keys.groupBy(table_index, *key_columns).agg(
        count("*").alias("row_count"),
        bit_count(bit_or("mask")).alias("distinct_keys"),
        count_if("faulty").alias("faulty_rows"),
    )
    table_name = element_at(table_names, col("number")).alias("table_name")
    return block_counts.select(table_name, "row_count", "distinct_keys", "faulty_rows")


def _count_orphans(
    children: Mapping[Table, DataFrame], parents: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return partial counts of rows with a non-null foreign key missing from the parent table.

    Each table is scanned once for all its foreign keys, and the distinct values are checked against
    the parents in a single anti join. The tables are rescanned only if a key is missing.
    """
    children = {table: df for table, df in children.items() if table.foreign_keys}
    if not children:
        return []
    key_by_parent = {
        key.parent: key for table in children for key in table.foreign_keys
    }
    child_keys = union_by_name(
        _explode_foreign_keys(df, table.foreign_keys) for table, df in children.items()
    )
    parent_keys = union_by_name(
        _explode_foreign_keys(parents[name], [key])
        for name, key in key_by_parent.items()
    )
    unmatched_keys = materialize(
        null_safe_anti_join(child_keys.distinct(), parent_keys, ["value", "parent"])
    )
    if unmatched_keys.isEmpty():
        return []
    orphan_counts = []
    for table, df in children.items():
        key_columns = [
            when(col("parent") == key.parent, col("value"))
            .cast(key.type)
            .alias(key.name)
            for key in table.foreign_keys
        ]
        flagged, orphan_conditions = flag_parent_references(
            df, table, unmatched_keys.select(key_columns)
        )
        orphans = flagged.filter(reduce(or_, orphan_conditions.values()))
        orphan_counts.append(_select_audit_metrics(orphans, table, orphan_rows=lit(1)))
    return orphan_counts


def _explode_foreign_keys(df: DataFrame, keys: Sequence[Field]) -> DataFrame:
    """Unpivot non-null foreign keys into rows of `parent` table name and string `value`."""
    string_keys = df.select(
        [col(key.name).cast("string").alias(key.parent) for key in keys]
    )
    return string_keys.unpivot([], string_keys.columns, "parent", "value").filter(
        isnotnull("value")
    )


def _select_audit_metrics(df: DataFrame, table: Table, **metrics: Column) -> DataFrame:
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return df.select(lit(table.name).alias("table_name"), *metric_columns)
