"""Incrementally maintain the SCD2 customer history as new lines arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from tillhouse.model import customers, orders
from tillhouse.model.tables import CUSTOMER_VERSIONS
from tillhouse.operators.joins import null_safe_anti_join, lookup
from tillhouse.operators.numbering import get_max_key
from tillhouse.operators.rows import union_by_name
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.layer import Layer
from tillhouse.sources.rework import LayerUpsert, read_current_rows

HISTORY = CUSTOMER_VERSIONS.name
OBSERVATIONS = "customer_observations"
ORDER_LINKS = "order_versions"

_LAST_KEY_COUNTER = "last_customer_surr_id"
_ORDER_COLUMNS = ("order_id", "customer_id", "order_date")


def merge_into_history(
    lines_df: DataFrame,
    location: str,
    run_time: datetime,
    prior_df: DataFrame | None = None,
) -> Layer:
    """Merge newer observations into the stored history. `prior_df` seeds a new layer."""
    layer = Layer(lines_df.sparkSession, location)
    if prior_df is None or HISTORY in layer:
        prior_df = layer.read_or_empty(HISTORY, CUSTOMER_VERSIONS.schema)
    with scratch_scope(layer.spark):
        layer.replace(
            HISTORY,
            customers.merge_history(
                prior_df, customers.observations(lines_df), run_time
            ),
        )
    layer.commit()
    return layer


def repair_history(lines_df: DataFrame, location: str, run_time: datetime) -> Layer:
    """Merge lines, including late-arriving ones, as if all lines had arrived in date order.

    Only customers in `lines_df` are rebuilt. Their retained versions keep their keys, and their
    existing orders are relinked to the version that is now valid on the order date.
    """
    layer = Layer(lines_df.sparkSession, location)
    with scratch_scope(layer.spark):
        lines_df = materialize(
            lines_df.select(
                *orders.ORDER_SOURCE_COLUMNS, *customers.TRACKED_SOURCE_COLUMNS
            )
        )
        observations_df, new_orders_df = run_concurrently(
            layer.spark,
            lambda: materialize(customers.observations(lines_df)),
            lambda: materialize(_find_new_orders(layer, lines_df)),
        )
        upsert = LayerUpsert(layer, observations_df, ["customer_id"])
        existing_orders_df = upsert.stored(ORDER_LINKS, new_orders_df.schema).select(
            *_ORDER_COLUMNS
        )
        affected_orders_df = existing_orders_df.union(new_orders_df)
        history_df = rebuild_versions(layer, upsert, observations_df, run_time)
        upsert.replace(
            ORDER_LINKS, customers.lookup_version_as_of(affected_orders_df, history_df)
        )
    layer.commit()
    return layer


def rebuild_versions(
    layer: Layer, upsert: LayerUpsert, observations_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Append new observations and rebuild the affected customers' versions.

    Observations are persisted because versions alone do not show whether the previous attribute
    values were observed again after a late-arriving line.
    """
    prior_observations_df = upsert.stored(OBSERVATIONS, observations_df.schema)
    versions_df = customers.derive_versions(
        customers.last_observations(
            union_by_name([prior_observations_df, observations_df])
        )
    )
    existing_df = (
        upsert.stored(HISTORY, CUSTOMER_VERSIONS.schema) if HISTORY in layer else None
    )
    history_df, _ = run_concurrently(
        layer.spark,
        lambda: allocate_version_keys(layer, versions_df, existing_df, run_time),
        lambda: layer.append(OBSERVATIONS, observations_df),
    )
    upsert.replace(HISTORY, history_df)
    return history_df


def allocate_version_keys(
    layer: Layer,
    versions_df: DataFrame,
    existing_df: DataFrame | None,
    run_time: datetime,
) -> DataFrame:
    """Assign surrogate keys from the layer's counter, so deleted keys are never reused."""
    last_key = layer.progress.get(_LAST_KEY_COUNTER, 0)
    history_df = customers.assign_version_keys(
        versions_df, run_time, existing_df, after=last_key
    )
    layer.progress[_LAST_KEY_COUNTER] = max(
        last_key, get_max_key(history_df, "customer_surr_id")
    )
    return history_df


def compare_histories(old_layer: Layer, new_layer: Layer) -> DataFrame:
    """Report each version's change type after a repair and the number of orders relinked to it."""

    def read_versions(layer: Layer, alias: str) -> DataFrame:
        return read_current_rows(layer, HISTORY).select(
            *customers.VERSION_KEY,
            struct(*customers.TRACKED_COLUMNS, "end_dt").alias(alias),
        )

    old_links_df = read_current_rows(old_layer, ORDER_LINKS).selectExpr(
        "order_id", "start_dt AS former_start"
    )
    relinked_counts_df = (
        read_current_rows(new_layer, ORDER_LINKS)
        .join(old_links_df, "order_id")
        .filter("start_dt <> former_start")
        .groupBy(*customers.VERSION_KEY)
        .agg(count("*").alias("orders_gained"))
    )
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    joined_df = read_versions(old_layer, "old").join(
        read_versions(new_layer, "new"), list(customers.VERSION_KEY), "full"
    )
    return lookup(joined_df, relinked_counts_df, customers.VERSION_KEY).select(
        *customers.VERSION_KEY,
        change_kind.alias("change_kind"),
        col("old.end_dt").alias("old_end_dt"),
        col("new.end_dt").alias("new_end_dt"),
        coalesce("orders_gained", lit(0)).alias("orders_gained"),
    )


def _find_new_orders(layer: Layer, lines_df: DataFrame) -> DataFrame:
    """Return the headers of orders not yet stored. Existing orders keep their customer and date."""
    incoming_df = orders.headers(lines_df).select(*_ORDER_COLUMNS)
    return null_safe_anti_join(
        incoming_df, layer.read_or_empty(ORDER_LINKS, incoming_df.schema), ["order_id"]
    )
