"""Check lines against the warehouse constraints before violations can fail a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    map_from_arrays,
    substring_index,
    when,
)

from tillhouse.functions.text import explode_matching_labels
from tillhouse.model import products, star
from tillhouse.model.lines import (
    GEO_PATH,
    LINEAGE_COLUMNS,
    bounds_violations,
    is_within_bounds,
)
from tillhouse.operators.constraints import find_conflicting_keys
from tillhouse.operators.joins import null_safe_anti_join, lookup, null_safe_semi_join
from tillhouse.operators.numbering import with_lead
from tillhouse.operators.rows import filter_without_pushdown, union_by_name
from tillhouse.scratch import materialize
from tillhouse.session import with_bounded_tasks
from tillhouse.sources.feeds import is_online

_REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    *products.REQUIRED_COLUMNS,
    *(name for name in GEO_PATH if name != "geo_postalcode"),
    "quantity",
    "sales_amount",
)
_REQUIRED_OFFLINE_COLUMNS = ("store_id", "cashier_id")

# Each entity's key, and the attributes that must be the same wherever the key occurs.
_ENTITIES = {
    "product": ("product_id", star.PRODUCT.attributes),
    "store": ("store_id", star.STORE.attributes),
    "cashier": ("cashier_id", star.CASHIER.attributes),
    "order": ("order_id", ("channel", "customer_id", "order_date", "ship_date")),
}


def find_missing_values(lines: DataFrame) -> DataFrame:
    """Return one row for each null in a required column of the cleansed lines."""
    null_checks = {
        **{name: isnull(name) for name in _REQUIRED_COLUMNS},
        **{name: isnull(name) & ~is_online() for name in _REQUIRED_OFFLINE_COLUMNS},
    }
    return lines.select(
        *LINEAGE_COLUMNS, explode_matching_labels(null_checks).alias("column_name")
    )


def find_out_of_bounds_values(lines: DataFrame) -> DataFrame:
    """Return one row for each overlong string or invalid number in the cleansed lines."""
    invalid_lines = filter_without_pushdown(lines, ~is_within_bounds())
    return invalid_lines.select(
        *LINEAGE_COLUMNS, explode_matching_labels(bounds_violations()).alias("fault")
    ).select(
        *LINEAGE_COLUMNS,
        substring_index("fault", ":", -1).alias("column_name"),
        substring_index("fault", ":", 1).alias("problem"),
    )


def find_duplicate_keys(lines: DataFrame, lines_per_task: int = 250_000) -> DataFrame:
    """Find duplicate line ids in staging, and entity keys with conflicting attributes.

    Each task aggregates the keys of at most about `lines_per_task` lines, regardless of input size.
    """
    spark = lines.sparkSession
    lines = with_bounded_tasks(lines, lines_per_task)
    duplicate_ids = find_conflicting_keys(
        lines.dropna(subset="row_id"), ["channel", "row_id"]
    )
    staging_table = concat(lit("stg_"), lower("channel"))
    violations = [duplicate_ids.withColumn("channel", staging_table)]
    for entity, (key, attributes) in _ENTITIES.items():
        conflicts = find_conflicting_keys(lines.dropna(subset=key), [key], attributes)
        violations.append(conflicts.select(lit(entity), "*"))
    columns = ("target", "key_value", "candidates", "line_count")
    return materialize(union_by_name(df.toDF(*columns) for df in violations), spark)


def find_missing_dimension_members(
    new_lines: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return one row per foreign key of a new line missing from the dimensions built from `staged`.

    Null ids and dates pass, but locations are always looked up, using null-safe equality. The six
    lookups share one scan of the staged lines and one join.
    """

    def explode_members(lines: DataFrame) -> DataFrame:
        natural_keys = {star.DATE.table.name: array(col("order_date").cast("string"))}
        natural_keys |= {
            dim.table.name: array(*dim.identity) for dim in star.MEMBER_DIMENSIONS
        }
        keys_by_table = map_from_arrays(
            lit(list(natural_keys)), array(*natural_keys.values())
        )
        return lines.select(
            *LINEAGE_COLUMNS, explode(keys_by_table).alias("parent_table", "member")
        )

    references = explode_members(new_lines).filter(
        "size(member) > 1 OR member[0] IS NOT NULL"
    )
    references = materialize(references)
    join_keys = ["parent_table", "member"]
    # Staging is far larger than a delivery, so filter it to the referenced keys before any shuffle.
    referenced_keys = materialize(references.select(*join_keys).distinct())
    existing_keys = materialize(
        null_safe_semi_join(
            explode_members(staged).select(*join_keys), referenced_keys, join_keys
        ).distinct()
    )
    return null_safe_anti_join(references, existing_keys, join_keys).drop("member")


def find_facts_outside_partitions(facts: DataFrame, start: int, end: int) -> DataFrame:
    """Return facts whose `date_id` is outside `[start, end)`, with `side` set to before or after."""
    side = when(col("date_id") < start, "before").when(col("date_id") >= end, "after")
    return facts.filter((col("date_id") < start) | (col("date_id") >= end)).select(
        "sales_id", "date_id", "order_id", "channel", "sales_amount", side.alias("side")
    )


def find_history_violations(versions: DataFrame) -> DataFrame:
    """Return one row per validity period or active flag violation of each customer version."""
    periods = versions.select(
        "customer_surr_id", "customer_id", "start_dt", "end_dt", "is_active"
    )
    with_next_start = with_lead(
        periods,
        ["customer_id"],
        ["start_dt", "customer_surr_id"],
        {"next_start": "start_dt"},
    )
    active_counts = periods.groupBy("customer_id").agg(
        count_if("is_active").alias("active_versions")
    )
    end = col("end_dt")
    next_start = col("next_start")
    violations = {
        "inverted": end <= col("start_dt"),
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "gap": end < next_start,
        "flag_mismatch": col("is_active") != end.isNull(),
        "active_count": next_start.isNull() & (col("active_versions") != 1),
    }
    return lookup(with_next_start, active_counts, ["customer_id"]).select(
        "customer_surr_id",
        explode_matching_labels(violations).alias("problem"),
        "customer_id",
        "start_dt",
    )
