"""The normalised product table, maintained as SCD Type 1: changes overwrite old attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.model.hierarchy import PRODUCT_HIERARCHY
from tillhouse.model.tables import PRODUCTS
from tillhouse.operators.dedupe import first_per_key, reduce_hot_keys
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.feeds import source_system

REQUIRED_COLUMNS = ("product_id", "product_name", *PRODUCT_HIERARCHY.line_path)
"""The columns that must be non-null for a line to define a product."""

_ATTRIBUTES = ("product_name", "product_supplier", *PRODUCT_HIERARCHY.path)
_WITHIN_LOAD_ORDER = ("arrival", *_ATTRIBUTES, "channel")
_PRODUCT_KEY = ["product_id"]
_HOT_PRODUCT_THRESHOLD = 1_000


def upsert_products(
    existing_products: DataFrame, lines: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Upsert the products in `lines` into `existing_products`, in staging load order.

    Within each load, a product's first complete line is used. A new product is inserted with the
    load timestamp. An existing one is updated only if an attribute differs, which sets
    `ta_update_dt` and preserves `ta_insert_dt`. `subcategories` are the leaves of the extended
    product hierarchy.

    Instead of replaying each load, a single shuffle sorts each product's versions, and the last one
    that differs from its predecessor is kept. `lines` is read three times, so materialize it first.
    """
    existing_df = lookup(
        existing_products, subcategories, ["subcategory_id"]
    ).withColumn("incoming", lit(False))
    versions = union_by_name(
        [existing_df, _get_upsert_candidates(lines).withColumn("incoming", lit(True))]
    )

    order_by = ("incoming", "ta_update_dt", *map(asc_nulls_last, _WITHIN_LOAD_ORDER))
    window = Window.partitionBy("_hash", *_PRODUCT_KEY).orderBy(*order_by)
    load_key = struct("incoming", "ta_update_dt")
    attributes = struct(*_ATTRIBUTES)
    is_incoming = col("incoming")
    insert_time = when(is_incoming, col("ta_update_dt")).otherwise(col("ta_insert_dt"))
    derived_columns = {
        "ta_insert_dt": first(insert_time).over(window),
        "source_system": when(is_incoming, source_system()).otherwise(
            col("source_system")
        ),
        "stands": lead("incoming").over(window).isNull(),
    }
    current_products = (
        versions.withColumn("_hash", F.hash(*_PRODUCT_KEY))
        # Sorting makes a product's repeated strings adjacent, so they compress well in the shuffle.
        .sortWithinPartitions("_hash")
        .withColumn("counts", ~load_key.eqNullSafe(lag(load_key).over(window)))
        .filter("counts")
        .withColumn("changes", ~attributes.eqNullSafe(lag(attributes).over(window)))
        .filter("changes")
        .withColumns(derived_columns)
        .filter("stands")
    )
    return _with_subcategory_id(current_products, subcategories).select(
        *PRODUCTS.columns
    )


def _with_subcategory_id(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Fill `subcategory_id` for incoming products with the lowest id for their hierarchy path."""
    ids_by_path = subcategories.groupBy(*PRODUCT_HIERARCHY.path).agg(
        F.min("subcategory_id").alias("path_id")
    )
    joined_df = lookup(products, ids_by_path, PRODUCT_HIERARCHY.path)
    return joined_df.withColumn("subcategory_id", coalesce("subcategory_id", "path_id"))


def _get_upsert_candidates(lines: DataFrame) -> DataFrame:
    """Return the complete lines, reducing hot keys to their first line per load to limit skew."""
    renames = dict(
        zip(PRODUCT_HIERARCHY.line_path, PRODUCT_HIERARCHY.path),
        ta_insert_dt="ta_update_dt",
    )
    dedupe_key = [*_PRODUCT_KEY, "ta_update_dt"]
    complete_lines = lines.dropna(subset=REQUIRED_COLUMNS).withColumnsRenamed(renames)
    complete_lines = complete_lines.select(*dedupe_key, *_WITHIN_LOAD_ORDER)
    return reduce_hot_keys(
        complete_lines,
        _PRODUCT_KEY,
        lambda hot_df: first_per_key(hot_df, dedupe_key, _WITHIN_LOAD_ORDER),
    )
