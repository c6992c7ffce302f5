"""Validate the star schema against its table definitions before anything is written."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_json

from tillhouse.functions.dates import year_from_date_key
from tillhouse.functions.text import concat_matching_labels
from tillhouse.model import star
from tillhouse.model.tables import DIMENSION_TABLES, FCT_SALES, SALES_YEARS, STAR_TABLES
from tillhouse.operators.constraints import (
    audit_tables,
    flag_parent_references,
    require_no_rejects,
    require_audit_passed,
    value_violations,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently, map_concurrently

OUT_OF_RANGE = "out_of_range:date_id"
"""Rejection reason for a fact whose year has no partition."""


@dataclass(frozen=True)
class ValidatedTables:
    """Star schema tables by name. Each row has a rejection `reason`, which is null if it is valid."""

    tables: Mapping[str, DataFrame]
    last_sales_id: int = 0
    """The highest `sales_id` assigned by `build_star`, including rejected facts."""

    def accepted(self) -> dict[str, DataFrame]:
        """Return the valid rows of each table, preserving their assigned keys."""
        return {
            table.name: self.tables[table.name]
            .filter(isnull("reason"))
            .select(*table.columns)
            for table in STAR_TABLES
            if table.name in self.tables
        }

    def rejected(self) -> DataFrame:
        """Return the rejected rows of all tables: `table_name`, `reason` and the `row` as JSON."""
        return union_by_name(
            df.filter(isnotnull("reason")).select(
                lit(name).alias("table_name"),
                "reason",
                to_json(struct("*").dropFields("reason")).alias("row"),
            )
            for name, df in self.tables.items()
        )


def build_star(
    lines: DataFrame, strict: bool = False, years: range = SALES_YEARS
) -> ValidatedTables:
    """Build and validate all seven tables from cleansed lines. If `strict`, raise on any reject."""
    dimensions, numbering = run_concurrently(
        lines.sparkSession,
        lambda: validate_dimensions(lines),
        lambda: star.build_fact_numbering(lines),
    )
    facts = materialize(
        star.assign_sales_ids(validate_facts(lines, dimensions, years), numbering)
    )
    validated = ValidatedTables(
        {**dimensions.tables, FCT_SALES.name: facts}, numbering.total
    )
    if strict:
        require_no_rejects(validated.rejected())
    require_audit_passed(
        audit_tables(STAR_TABLES, validated.accepted(), check_parents=False)
    )
    return validated


def validate_dimensions(lines: DataFrame) -> ValidatedTables:
    """Build the six dimensions, rejecting rows with a missing ID or a string that is too long."""

    def build_and_validate(dimension) -> tuple[str, DataFrame]:
        df = dimension.build(lines)
        # Dimensions with a surrogate key were already materialized during key assignment.
        df = df if dimension in star.KEYED_DIMENSIONS else materialize(df)
        reason = concat_matching_labels(value_violations(dimension.table))
        return dimension.table.name, df.withColumn("reason", reason)

    return ValidatedTables(
        dict(map_concurrently(lines.sparkSession, build_and_validate, star.DIMENSIONS))
    )


def validate_facts(
    lines: DataFrame, dimensions: ValidatedTables, years: range = SALES_YEARS
) -> DataFrame:
    """Build facts from the dated lines, with `arrival` and `reason` but no `sales_id` yet.

    Every foreign key comes from a built dimension, so a fact is orphaned only if its dimension row
    was rejected. Joining the rejected keys, usually few, avoids a join with each full dimension.
    """
    rejected_keys = materialize(
        union_by_name(
            dimensions.tables[table.name].filter(isnotnull("reason")).select(*table.key)
            for table in DIMENSION_TABLES
        )
    )
    keyed_lines = star.attach_keys(star.filter_dated_lines(lines), dimensions.tables)
    facts, rejected_parents = flag_parent_references(
        keyed_lines, FCT_SALES, rejected_keys
    )
    violations = {
        **value_violations(FCT_SALES, among=star.FACT_VALUE_COLUMNS),
        "bad_number": col("bad_number"),
        OUT_OF_RANGE: ~has_year_partition(years),
        **{
            f"rejected_parent:{name}": condition
            for name, condition in rejected_parents.items()
        },
    }
    return facts.select(
        "arrival",
        *star.FACT_VALUE_COLUMNS,
        concat_matching_labels(violations).alias("reason"),
    )


def has_year_partition(years: range = SALES_YEARS) -> Column:
    """Check whether a fact's `date_id` falls in a yearly partition. There is no default partition."""
    return year_from_date_key(col("date_id")).between(years[0], years[-1])
