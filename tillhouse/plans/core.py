"""Load the fourteen tables of the normalised layer, from geography down to order items.

Each run incrementally merges new staging loads into the layer. The result matches a full reload,
except that existing rows keep their keys and insert timestamps. Historical lines are reprocessed
only for customers and products that appear in the new lines. Nothing is written if there are no
new loads.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tillhouse.dataset import Dataset
from tillhouse.functions.text import concat_matching_labels
from tillhouse.model import customers, orders, tables
from tillhouse.model.hierarchy import GEO_HIERARCHY, PRODUCT_HIERARCHY, Hierarchy
from tillhouse.model.lines import (
    LINE_COLUMNS,
    LOAD_KEY,
    LINEAGE_COLUMNS,
    bounds_violations,
)
from tillhouse.model.products import upsert_products
from tillhouse.operators.constraints import (
    audit_tables,
    require_no_rejects,
    require_audit_passed,
)
from tillhouse.operators.joins import null_safe_anti_join, lookup, null_safe_semi_join
from tillhouse.operators.numbering import get_max_key, number_rows_where
from tillhouse.operators.rows import conform_to_schema, union_by_name
from tillhouse.plans.history import HISTORY, allocate_version_keys
from tillhouse.plans.ledger import claim_new_lines
from tillhouse.plans.screening import QUARANTINE
from tillhouse.schema import Table
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.feeds import PRODUCT_COLUMNS
from tillhouse.sources.layer import Layer

ITEM_SOURCES = "order_item_sources"
"""Lineage table mapping each order item to its staged line, since items have no natural key."""
PRODUCT_ORIGINS = "product_origins"
"""The layer's initial product snapshot, used as the baseline when replaying a product's loads."""
AUDIT = "audit"

_ITEM_LINE_COLUMNS = (*LINEAGE_COLUMNS, "order_date", *orders.ITEM_VALUE_COLUMNS)
_CUSTOMER_KEY = ["customer_id"]
_DROPPED_COLUMNS = ("session_id", "store_address", "total_cost")


def load_core(
    spark: SparkSession,
    staging_location: str,
    core_location: str,
    run_time: datetime | None = None,
    prior: Mapping[str, DataFrame] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the layer at `core_location` from staging and return the audit of the written tables.

    `prior` seeds the three product tables in a new layer. Lines that produce no order item are
    quarantined; with `strict`, any such line fails the load.
    """
    loader = CoreLoader(Layer(spark, core_location), run_time or datetime.now(), prior)
    with scratch_scope(spark):
        cleansed_df = Dataset(spark, staging_location).lines()
        if (new_lines_df := claim_new_lines(loader.layer, cleansed_df)) is None:
            return loader.layer.read(AUDIT)
        flagged_df = materialize(
            _flag_out_of_bounds(new_lines_df).drop(*_DROPPED_COLUMNS), dense=True
        )
        valid_df = flagged_df.filter(isnull("misfit"))
        staged_df = (
            _flag_out_of_bounds(cleansed_df).filter(isnull("misfit"))
            if loader.continues
            else valid_df
        )

        headers_df, addresses_df, products_df, history_df, _ = run_concurrently(
            spark,
            lambda: loader.first_lines(tables.ORDERS, orders.headers, valid_df),
            lambda: loader.write_places_and_stores(valid_df),
            lambda: loader.write_catalogue(staged_df, valid_df),
            lambda: loader.write_customers(staged_df, valid_df),
            lambda: loader.write_cashiers(valid_df),
        )
        run_concurrently(
            spark,
            lambda: loader.write_items(flagged_df, headers_df, products_df, strict),
            lambda: loader.write_orders(headers_df, history_df, addresses_df),
        )
    return loader.audit_and_commit()


class CoreLoader:
    """Runs the steps of one load. Each merges into its tables and returns what later steps need."""

    def __init__(
        self,
        layer: Layer,
        run_time: datetime,
        prior: Mapping[str, DataFrame] | None = None,
    ):
        self.layer = layer
        self.continues = tables.ORDERS.name in layer
        self._run_time = run_time
        self._before = layer.read_all(tables.CORE_TABLES)
        if prior and tables.PRODUCTS.name not in layer:
            self._before.update(prior)

    def first_lines(
        self,
        table: Table,
        deduplicate: Callable[[DataFrame], DataFrame],
        new_lines_df: DataFrame,
    ) -> DataFrame:
        """Return the first source line per key and save it in a state table for the next run.

        Deduplicating the saved lines together with the new ones is equivalent to deduplicating all
        lines, so a late-arriving load can take precedence without rescanning staging.
        """
        state_table = f"{table.name}_first_lines"
        previous_dfs = [self.layer.read(state_table)] if self.continues else []
        self.layer.replace(
            state_table, deduplicate(union_by_name([new_lines_df, *previous_dfs]))
        )
        return self.layer.read(state_table)

    def write_places_and_stores(self, lines_df: DataFrame) -> DataFrame:
        """Write the six geography tables and then the stores, and return the addresses."""
        addresses_df = self._write_hierarchy(GEO_HIERARCHY, lines_df)
        first_lines_df = self.first_lines(
            tables.STORES, orders.first_store_lines, lines_df
        )
        self.overwrite(tables.STORES, orders.build_stores(first_lines_df, addresses_df))
        return addresses_df

    def write_cashiers(self, lines_df: DataFrame) -> None:
        """Merge cashiers from the new lines into the cashiers table."""
        first_lines_df = self.first_lines(
            tables.CASHIERS, orders.first_cashier_lines, lines_df
        )
        self.overwrite(tables.CASHIERS, orders.build_cashiers(first_lines_df))

    def write_catalogue(
        self, staged_df: DataFrame, new_lines_df: DataFrame
    ) -> DataFrame:
        """Write categories, sub-categories and products, and return the products.

        `staged_df` holds all staged lines, including `new_lines_df`. Loads can arrive out of order,
        so products in the new lines are replayed from the initial snapshot. Other products are
        unchanged.
        """
        layer = self.layer
        table_name = tables.PRODUCTS.name
        key_cols = tables.PRODUCTS.key
        baseline_df = self._before[table_name]
        unchanged_dfs = []
        if PRODUCT_ORIGINS in layer:
            affected_keys_df = materialize(new_lines_df.select(*key_cols).distinct())
            unchanged_dfs = [
                null_safe_anti_join(
                    self._before[table_name], affected_keys_df, key_cols
                )
            ]
            baseline_df = null_safe_semi_join(
                layer.read(PRODUCT_ORIGINS), affected_keys_df, key_cols
            )
            product_lines_df = staged_df.select(*PRODUCT_COLUMNS, *LOAD_KEY, "arrival")
            staged_df = materialize(
                null_safe_semi_join(product_lines_df, affected_keys_df, key_cols)
            )
        else:
            layer.replace(PRODUCT_ORIGINS, baseline_df)
        replayed_df = upsert_products(
            baseline_df,
            staged_df,
            self._write_hierarchy(PRODUCT_HIERARCHY, new_lines_df),
        )
        layer.replace(table_name, union_by_name([replayed_df, *unchanged_dfs]))
        return layer.read(table_name)

    def write_customers(
        self, staged_df: DataFrame, new_lines_df: DataFrame
    ) -> DataFrame:
        """Rebuild and return the SCD2 versions of the customers in `new_lines_df`."""
        existing_df, unchanged_dfs = self._before[HISTORY], []
        if self.continues:
            affected_keys_df = materialize(
                new_lines_df.select(*_CUSTOMER_KEY).dropna().distinct()
            )
            unchanged_dfs = [
                null_safe_anti_join(existing_df, affected_keys_df, _CUSTOMER_KEY)
            ]
            existing_df, staged_df = (
                null_safe_semi_join(df, affected_keys_df, _CUSTOMER_KEY)
                for df in (existing_df, staged_df)
            )
        elif HISTORY not in self.layer:
            existing_df = None
        observations_df = customers.extract_observations(staged_df)
        observations_df = (
            materialize(observations_df) if self.continues else observations_df
        )
        versions_df = customers.derive_versions(
            customers.deduplicate_observations(observations_df)
        )
        if existing_df is None:
            # Numbering reads its input twice, which would sort and compare all observations again.
            versions_df = materialize(versions_df)
        history_df = allocate_version_keys(
            self.layer, versions_df, existing_df, self._run_time
        )
        self.layer.replace(HISTORY, union_by_name([history_df, *unchanged_dfs]))
        return history_df

    def write_orders(
        self, headers_df: DataFrame, history_df: DataFrame, addresses_df: DataFrame
    ) -> None:
        """Re-resolve foreign keys for the orders of customers in `history_df`.

        Other orders are unchanged. A new or changed header always comes from a new line, so its
        customer is in `history_df`.
        """
        table, unchanged_dfs = tables.ORDERS, []
        if self.continues:
            headers_df = materialize(
                null_safe_semi_join(headers_df, history_df, _CUSTOMER_KEY)
            )
            unchanged_dfs = [
                null_safe_anti_join(self._before[table.name], headers_df, table.key)
            ]
        self.overwrite(
            table,
            orders.resolve_order_foreign_keys(headers_df, history_df, addresses_df),
            *unchanged_dfs,
        )

    def overwrite(self, table: Table, df: DataFrame, *unchanged_dfs: DataFrame) -> None:
        """Replace a table that has a natural key, preserving existing rows' insert timestamps."""
        existing_df = self._before[table.name].select(
            *table.key, col("ta_insert_dt").alias("since")
        )
        df = lookup(
            conform_to_schema(df, table, self._run_time), existing_df, table.key
        )
        df = df.withColumn("ta_insert_dt", coalesce("since", "ta_insert_dt"))
        self.layer.replace(
            table.name, union_by_name([df.drop("since"), *unchanged_dfs])
        )

    def write_items(
        self,
        flagged_df: DataFrame,
        headers_df: DataFrame,
        products_df: DataFrame,
        strict: bool,
    ) -> None:
        """Append order items from new lines and from quarantined lines whose parents now exist."""
        layer = self.layer
        key_col = tables.ORDER_ITEMS.key[0]
        last_key = 0
        complete_df = flagged_df.filter(orders.provides_parents()).select(
            *_ITEM_LINE_COLUMNS, "misfit"
        )
        pending_df = flagged_df.filter(~orders.provides_parents()).select(
            *_ITEM_LINE_COLUMNS, "misfit"
        )
        if self.continues:
            non_retryable_reason = when(
                ~col("reason").contains("no_parent:"), col("reason")
            )
            pending_df = pending_df.union(
                layer.read(QUARANTINE).select(*_ITEM_LINE_COLUMNS, non_retryable_reason)
            )
            last_key = get_max_key(layer.read(ITEM_SOURCES), key_col)
        reason = coalesce(
            "misfit", concat_matching_labels(orders.item_violations())
        ).alias("reason")
        parent_checked_df = orders.flag_existing_parents(
            pending_df, headers_df, products_df
        )
        candidates_df = union_by_name(
            [orders.flag_self_provided_parents(complete_df), parent_checked_df]
        ).select(*_ITEM_LINE_COLUMNS, reason)
        numbered_df = number_rows_where(
            candidates_df, key_col, isnull("reason"), after=last_key
        )
        # Rejected lines are clustered within each file. Unlike `dropna`, these filters are pushed
        # down to the Parquet scan, which can then skip non-matching pages.
        valid_df = numbered_df.filter(isnull("reason"))
        rejected_df = numbered_df.filter(isnotnull("reason")).drop(key_col)
        if strict:
            require_no_rejects(rejected_df)
        items_df = conform_to_schema(
            valid_df.drop("ta_insert_dt"), tables.ORDER_ITEMS, self._run_time
        )
        lineage_df = valid_df.select(
            key_col, *LINEAGE_COLUMNS, "order_id", "product_id"
        )
        run_concurrently(
            layer.spark,
            lambda: layer.append(tables.ORDER_ITEMS.name, items_df),
            lambda: layer.append(ITEM_SOURCES, lineage_df),
            lambda: layer.replace(QUARANTINE, rejected_df),
        )

    def audit_and_commit(self) -> DataFrame:
        """Commit the tables if the rows loaded by this run satisfy every constraint."""
        written_tables = self.layer.read_all(tables.CORE_TABLES)
        inherited_tables = {
            table.name: self._before[table.name] for table in tables.PRODUCT_TABLES
        }
        self.layer.replace(
            AUDIT, audit_tables(tables.CORE_TABLES, written_tables, inherited_tables)
        )
        require_audit_passed(self.layer.read(AUDIT))
        self.layer.commit()
        return self.layer.read(AUDIT)

    def _write_hierarchy(self, hierarchy: Hierarchy, lines_df: DataFrame) -> DataFrame:
        members_df = materialize(
            hierarchy.extend(lines_df, self._run_time, self._before)
        )
        levels = hierarchy.split(members_df).items()
        map_concurrently(
            self.layer.spark, lambda level: self.layer.replace(*level), levels
        )
        return hierarchy.leaves(members_df)


def _flag_out_of_bounds(cleansed_df: DataFrame) -> DataFrame:
    """Add a `misfit` column listing any violations of the warehouse's column bounds."""
    return cleansed_df.select(
        *LINE_COLUMNS,
        "arrival",
        concat_matching_labels(bounds_violations()).alias("misfit"),
    )
