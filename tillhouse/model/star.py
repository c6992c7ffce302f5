"""The star schema: six dimensions and the sales fact table at line grain.

Dimensions are built from all lines, so a member that appears only on invalid lines still has a key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, left

from tillhouse.functions.dates import calendar_attributes, date_key
from tillhouse.functions.text import full_name
from tillhouse.model import tables
from tillhouse.model.lines import GEO_PATH, MEASURES
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import null_safe_anti_join, lookup
from tillhouse.operators.numbering import (
    BlockNumbering,
    assign_new_member_keys,
    number_rows,
)
from tillhouse.operators.rows import (
    conform_to_schema,
    filter_without_pushdown,
    union_by_name,
)
from tillhouse.schema import Table
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.feeds import is_online


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members take all their attributes from the first line per natural key.

    `identity` (the natural key) and `attributes` are line columns; `attributes` also break ties
    between lines, in the order given. `sources` maps table columns to their source line columns
    where the names differ.
    """

    table: Table
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    sources: Mapping[str, str] = field(default_factory=dict)
    derived: Callable[[], dict[str, Column]] = dict
    offline_only: bool = False

    @property
    def key(self) -> str:
        return self.table.key[0]

    def members(self, lines: DataFrame) -> DataFrame:
        """Return one row per member with its attributes, without assigning surrogate keys."""
        members = self._conform(self._first_lines(lines))
        return members if self.key in self.identity else members.drop(self.key)

    def build(self, lines: DataFrame) -> DataFrame:
        """Build the dimension. Any surrogate keys run from 1, without gaps, by first appearance."""
        first_lines = self._first_lines(lines)
        if self.key in self.identity:
            return self._conform(first_lines)
        # Numbering reads its input twice, so materialize the much smaller deduplicated result.
        first_lines = materialize(first_lines)
        return self._conform(
            number_rows(first_lines, self.key, ["arrival", *self.identity])
        )

    def additions(self, existing_df: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the new members to append to `existing_df`, continuing its key sequence."""
        first_lines = self._first_lines(lines)
        existing_members = self._as_in_lines(existing_df)
        if self.key in self.identity:
            return self._conform(
                null_safe_anti_join(first_lines, existing_members, self.identity)
            )
        order_by = ["arrival", *self.identity]
        return self._conform(
            assign_new_member_keys(
                existing_members, first_lines, self.identity, self.key, order_by
            )
        )

    def attach_key(self, lines: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Add each line's surrogate key with a null-safe join; unmatched lines get a null key."""
        key_mapping = self._as_in_lines(dimension_df).select(*self.identity, self.key)
        return lookup(lines, key_mapping, self.identity)

    def _first_lines(self, lines: DataFrame) -> DataFrame:
        if self.offline_only:
            lines = lines.filter(~is_online())
        return first_per_key(lines, self.identity, ["arrival", *self.attributes])

    def _conform(self, first_lines: DataFrame) -> DataFrame:
        return conform_to_schema(
            first_lines.withColumns(self.derived()), self.table, sources=self.sources
        )

    def _as_in_lines(self, dimension_df: DataFrame) -> DataFrame:
        return dimension_df.withColumnsRenamed(dict(self.sources))


class DateDimension:
    """A dimension of distinct order dates; ship dates are ignored and gaps are not filled."""

    table = tables.DIM_DATE

    def build(self, lines: DataFrame) -> DataFrame:
        """Build one row per distinct order date in the cleansed lines."""
        order_dates = (
            filter_dated_lines(lines)
            .select(col("order_date").alias("full_date"))
            .distinct()
        )
        date_columns = {
            "date_id": date_key("full_date"),
            **calendar_attributes("full_date"),
        }
        return order_dates.withColumns(date_columns).select(*self.table.columns)

    def additions(self, existing_df: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the rows to append for dates missing from `existing_df`."""
        return null_safe_anti_join(self.build(lines), existing_df, self.table.key)


DATE = DateDimension()
PRODUCT = Dimension(
    tables.DIM_PRODUCT,
    identity=("product_id",),
    attributes=("product_name", "sub_category", "category", "product_supplier"),
    sources={"subcategory_name": "sub_category", "category_name": "category"},
)
CUSTOMER = Dimension(
    tables.DIM_CUSTOMER,
    identity=("customer_id",),
    attributes=("customer_first_name", "customer_last_name", "customer_segment"),
    sources={"segment": "customer_segment"},
    derived=lambda: {
        "customer_name": full_name("customer_first_name", "customer_last_name")
    },
)
GEOGRAPHY = Dimension(
    tables.DIM_GEOGRAPHY,
    identity=GEO_PATH,
    sources=dict(zip(tables.DIM_GEOGRAPHY.columns[1:], GEO_PATH)),
)
STORE = Dimension(
    tables.DIM_STORE,
    identity=("store_id",),
    attributes=("store_address", "store_type", "store_phone"),
    offline_only=True,
)
CASHIER = Dimension(
    tables.DIM_CASHIER,
    identity=("cashier_id",),
    attributes=(
        "cashier_first_name",
        "cashier_last_name",
        "cashier_email",
        "cashier_phone",
    ),
    sources={
        name: f"cashier_{name}"
        for name in ("first_name", "last_name", "email", "phone")
    },
    offline_only=True,
)
MEMBER_DIMENSIONS = (PRODUCT, CUSTOMER, GEOGRAPHY, STORE, CASHIER)
DIMENSIONS = (DATE, *MEMBER_DIMENSIONS)
KEYED_DIMENSIONS = (CUSTOMER, PRODUCT, GEOGRAPHY)
"""The dimensions that the fact table references by surrogate key."""

FACT_KEYS = ("date_id", *(dimension.key for dimension in KEYED_DIMENSIONS))
"""The foreign keys required on every fact row."""
FACT_VALUE_COLUMNS = tuple(tables.FCT_SALES.columns[1:])
"""The fact table's columns other than `sales_id`."""
_MEMBER_COLUMNS = [
    name
    for dimension in MEMBER_DIMENSIONS
    for name in dimension.identity + dimension.attributes
]
SOURCE_COLUMNS = (
    "arrival",
    "channel",
    "order_id",
    "order_date",
    *MEASURES,
    *_MEMBER_COLUMNS,
)
"""The columns of a cleansed line from which the star schema is built."""
_FACT_SORT_ORDER = (
    "arrival",
    *(name for name in FACT_VALUE_COLUMNS if name not in ("channel", "total_cost")),
)


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the cleansed lines that have an order date, which the date key requires."""
    return filter_without_pushdown(lines, isnotnull("order_date"))


def build_dimensions(
    lines: DataFrame, dimensions: Sequence[Dimension | DateDimension] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Build dimensions concurrently and return them keyed by table name."""
    dimension_dfs = map_concurrently(
        lines.sparkSession, lambda dimension: dimension.build(lines), dimensions
    )
    return {
        dimension.table.name: df for dimension, df in zip(dimensions, dimension_dfs)
    }


def union_surrogate_keys(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the keys that facts can reference: a column per keyed dimension, a row per member."""
    return union_by_name(
        dimensions[dimension.table.name].select(dimension.key)
        for dimension in KEYED_DIMENSIONS
    )


def attach_keys(lines: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add `date_id` and the three surrogate keys to cleansed lines."""
    # Join geography first to avoid carrying its six string columns through the other two joins.
    for dimension in reversed(KEYED_DIMENSIONS):
        lines = dimension.attach_key(lines, dimensions[dimension.table.name])
    return lines.withColumn("date_id", date_key("order_date"))


def filter_fully_keyed(
    lines: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `FACT_KEYS` to cleansed lines and drop the lines where any of them is null."""
    return attach_keys(filter_dated_lines(lines), dimensions).dropna(subset=FACT_KEYS)


def build_fact_numbering(lines: DataFrame) -> BlockNumbering:
    """Build the fact numbering by counting dated lines per load and per 10,000 line numbers."""
    row_id_prefix = left("arrival.row_id", col("arrival.id_length") - 4)
    return BlockNumbering(
        filter_dated_lines(lines), col("arrival").withField("row_id", row_id_prefix)
    )


def assign_sales_ids(
    facts: DataFrame, numbering: BlockNumbering, id_offset: int = 0
) -> DataFrame:
    """Prepend `sales_id`, numbered from `id_offset + 1` by `arrival` and then the other columns."""
    tie_breakers = (name for name in facts.columns if name not in _FACT_SORT_ORDER)
    return numbering.number(
        facts, "sales_id", [*_FACT_SORT_ORDER, *tie_breakers], id_offset
    )


def build_fact(
    lines: DataFrame,
    dimensions: Mapping[str, DataFrame] | None = None,
    id_offset: int = 0,
) -> DataFrame:
    """Build one unvalidated fact row per line that resolves all four keys, with gapless ids.

    If `dimensions` is omitted, the dimensions are built from `lines`.
    """
    return build_fact_with_lineage(lines, dimensions, id_offset).drop("arrival")


def build_fact_with_lineage(
    lines: DataFrame,
    dimensions: Mapping[str, DataFrame] | None = None,
    id_offset: int = 0,
    all_members_known: bool = False,
) -> DataFrame:
    """Build facts like `build_fact`, keeping `arrival` to trace each row back to its source line.

    Set `all_members_known` if `dimensions` contain every member that the lines reference. The facts
    can then be counted without being materialized first.
    """
    if dimensions and all_members_known:
        keyed_df = attach_keys(filter_dated_lines(lines), dimensions)
        numbering = build_fact_numbering(lines)
    elif dimensions:
        keyed_df = filter_fully_keyed(lines, dimensions).select(
            "arrival", "order_date", *FACT_VALUE_COLUMNS
        )
        keyed_df = materialize(keyed_df)
        numbering = build_fact_numbering(keyed_df)
    else:
        # Dimensions built from these lines contain every member, so counting can run concurrently.
        dimensions, numbering = run_concurrently(
            lines.sparkSession,
            lambda: build_dimensions(lines, KEYED_DIMENSIONS),
            lambda: build_fact_numbering(lines),
        )
        keyed_df = attach_keys(filter_dated_lines(lines), dimensions)
    return assign_sales_ids(
        keyed_df.select("arrival", *FACT_VALUE_COLUMNS), numbering, id_offset
    )
