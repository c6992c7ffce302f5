"""SCD Type 2 customer history: one version per attribute change, valid from `start_dt` until `end_dt`.

Order lines are first deduplicated to one observation per customer and day. This limits each window
partition to one row per calendar day, even for high-volume customers.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from tillhouse.model.tables import CUSTOMER_VERSIONS
from tillhouse.operators.dedupe import last_per_key, reduce_hot_keys
from tillhouse.operators.joins import as_of_join, lookup
from tillhouse.operators.numbering import get_max_key, number_rows
from tillhouse.operators.rows import conform_to_schema, union_by_name
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import source_system

TRACKED_COLUMNS = ("first_name", "last_name", "phone", "segment")
"""The attributes that trigger a new version when they change."""
TRACKED_SOURCE_COLUMNS = tuple(f"customer_{name}" for name in TRACKED_COLUMNS)
"""The order line columns that hold the tracked attributes."""
VERSION_KEY = ("customer_id", "start_dt")
"""The natural key of a version."""

_SURROGATE_KEY = "customer_surr_id"
_CUSTOMER_DAY_KEY = ("customer_id", "order_date")
_INTRADAY_ORDER = ("arrival", *TRACKED_COLUMNS, "source_system")


def extract_observations(lines: DataFrame) -> DataFrame:
    """Extract customer attributes from each order line that has a customer id and an order date."""
    return (
        lines.dropna(subset=_CUSTOMER_DAY_KEY)
        .withColumnsRenamed(dict(zip(TRACKED_SOURCE_COLUMNS, TRACKED_COLUMNS)))
        .withColumn("source_system", source_system())
        .select(*_CUSTOMER_DAY_KEY, *_INTRADAY_ORDER)
    )


def observations(lines: DataFrame) -> DataFrame:
    """Return customer attributes from the latest order line per customer and order date."""
    return last_observations(extract_observations(lines))


def last_observations(candidates: DataFrame) -> DataFrame:
    """Deduplicate observations across batches, keeping the latest per customer and day."""
    return last_per_key(candidates, _CUSTOMER_DAY_KEY, _INTRADAY_ORDER)


def deduplicate_observations(raw_observations: DataFrame) -> DataFrame:
    """Apply `last_observations` to materialized input, with a shuffle `derive_versions` can reuse."""
    reduced = reduce_hot_keys(raw_observations, ["customer_id"], last_observations)
    # Sort each customer's rows together so that repeated strings compress well in the shuffle.
    sorted_observations = reduced.sortWithinPartitions(F.hash("customer_id"))
    return last_observations(sorted_observations.repartition("customer_id"))


def derive_versions(daily_observations: DataFrame) -> DataFrame:
    """Derive versions without surrogate keys. The attribute sequence A, B, A yields three versions."""
    flagged = daily_observations.withColumn(
        "changed", _differs_from(lag(_tracked_struct()).over(_customer_date_window()))
    )
    return _build_validity_periods(flagged.filter("changed"))


def assign_version_keys(
    versions: DataFrame,
    run_time: datetime,
    existing: DataFrame | None = None,
    after: int = 0,
) -> DataFrame:
    """Assign surrogate keys. Versions already in `existing` keep their key and insert time.

    New versions are numbered from `after + 1`, which must exceed every key ever assigned.
    """
    if existing is None:
        return conform_to_schema(
            number_rows(versions, _SURROGATE_KEY, VERSION_KEY, after),
            CUSTOMER_VERSIONS,
            run_time,
        )
    joined = materialize(
        lookup(
            versions,
            existing.select(*VERSION_KEY, _SURROGATE_KEY, "ta_insert_dt"),
            VERSION_KEY,
        )
    )
    new_versions = joined.filter(isnull(_SURROGATE_KEY)).drop(
        _SURROGATE_KEY, "ta_insert_dt"
    )
    return union_by_name(
        [
            assign_version_keys(new_versions, run_time, after=after),
            joined.filter(isnotnull(_SURROGATE_KEY)),
        ]
    )


def derive_history(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Build the full customer history, with surrogate keys, from order lines."""
    return assign_version_keys(derive_versions(observations(lines)), run_time)


def lookup_version_as_of(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add `start_dt` and `customer_surr_id` of the version valid on each row's `order_date`.

    The history must have no gaps, which holds for the output of `derive_versions`. Reads `df` twice.
    """
    return as_of_join(
        df,
        history.select(*VERSION_KEY, _SURROGATE_KEY),
        "customer_id",
        "order_date",
        "start_dt",
    )


def merge_history(
    existing: DataFrame, daily_observations: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge observations into a history that cannot be rebuilt, such as one migrated from another system.

    Only observations after a customer's latest existing version apply. The first that differs from
    the current version opens a new one and expires all the customer's active rows. Other existing
    rows are left unchanged, even invalid ones. The merge is idempotent.
    """
    active_version = when(
        col("is_active"),
        struct("start_dt", _SURROGATE_KEY, _tracked_struct().alias("state")),
    )
    current_state = existing.groupBy("customer_id").agg(
        F.max("start_dt").alias("latest_start"),
        F.max(active_version)["state"].alias("current"),
    )
    new_observations = lookup(
        daily_observations, current_state, ["customer_id"]
    ).filter("latest_start IS NULL OR order_date > latest_start")
    previous_state = coalesce(
        lag(_tracked_struct()).over(_customer_date_window()), "current"
    )
    changes = new_observations.withColumn(
        "changed", _differs_from(previous_state)
    ).filter("changed")
    new_versions = assign_version_keys(
        _build_validity_periods(changes),
        run_time,
        after=get_max_key(existing, _SURROGATE_KEY),
    )

    expiry_dates = new_versions.groupBy("customer_id").agg(
        F.min("start_dt").alias("superseded_on")
    )
    should_expire = col("is_active") & isnotnull("superseded_on")
    updated_history = lookup(existing, expiry_dates, ["customer_id"]).withColumns(
        {
            "end_dt": when(should_expire, col("superseded_on")).otherwise(
                col("end_dt")
            ),
            "is_active": col("is_active") & ~should_expire,
        }
    )
    return union_by_name([updated_history.drop("superseded_on"), new_versions])


def _tracked_struct() -> Column:
    return struct(*TRACKED_COLUMNS)


def _differs_from(previous_state: Column) -> Column:
    return ~_tracked_struct().eqNullSafe(previous_state)


def _customer_date_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("order_date")


def _build_validity_periods(changes: DataFrame) -> DataFrame:
    next_start = lead("order_date").over(_customer_date_window())
    return changes.select(
        "customer_id",
        *TRACKED_COLUMNS,
        col("order_date").alias("start_dt"),
        next_start.alias("end_dt"),
        next_start.isNull().alias("is_active"),
        "source_system",
    )
