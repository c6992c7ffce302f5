"""Apply feed corrections, which the append-only staging load skips, to a stored fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit

from tillhouse.dataset import Dataset
from tillhouse.functions.measures import MONEY_TOTAL_TYPE, sum_where
from tillhouse.functions.text import concat_matching_labels
from tillhouse.model import star
from tillhouse.model.lines import (
    cleanse,
    is_valid_sale,
    raw_text_columns,
    sale_violations,
    union_channels,
)
from tillhouse.model.tables import FCT_SALES
from tillhouse.operators.dedupe import last_per_key
from tillhouse.operators.joins import (
    null_safe_anti_join,
    bloom_semi_join,
    null_safe_semi_join,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.mart import (
    APPLIED_CORRECTIONS,
    FACT_SOURCES,
    WAITING_SALES,
    append_sales,
)
from tillhouse.plans.years import withdraw_facts
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import map_concurrently
from tillhouse.sources.facts import YEAR, live_years
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.layer import Layer

REJECTED_CORRECTIONS = "rejected_corrections"

_LINE_KEY = ["channel", "row_id"]
_RECORD_ORDER = ["ta_insert_dt", "file_name", "record_no"]


def find_corrections(dataset: Dataset) -> DataFrame:
    """Return, as cleansed lines, delivered records whose id is staged only with other values."""

    def find_changed_records(feed: Feed) -> tuple[Feed, DataFrame]:
        records = dataset.delivered_records(feed).withColumnRenamed(
            "delivered_at", "ta_insert_dt"
        )
        records = materialize(records.select(*feed.columns, *_RECORD_ORDER)).dropna(
            subset="row_id"
        )
        staged = materialize(
            bloom_semi_join(dataset.staging(feed), records, ["row_id"])
        )
        redelivered = bloom_semi_join(records, staged, ["row_id"])
        return feed, null_safe_anti_join(
            redelivered, staged.select(*feed.columns).distinct(), feed.columns
        )

    return cleanse(
        union_channels(
            dict(map_concurrently(dataset.spark, find_changed_records, FEEDS))
        ),
        *_RECORD_ORDER[1:]
    )


def restate_facts(corrections: DataFrame, location: str) -> Layer:
    """Replace all facts of each corrected line with one built from its latest valid correction.

    Other facts keep their keys and values, and only year partitions with a removed fact are
    rewritten. Corrections that are not valid sales are quarantined. The operation is idempotent:
    previously applied corrections are skipped.
    """
    mart = Layer(corrections.sparkSession, location)
    years = live_years(mart)
    with scratch_scope(mart.spark):
        corrections = materialize(corrections)
        violations = {
            "missing:order_date": isnull("order_date"),
            **sale_violations(years),
        }
        rejected = corrections.filter(~is_valid_sale(years)).select(
            *raw_text_columns(),
            *_RECORD_ORDER[1:],
            concat_matching_labels(violations).alias("reason")
        )
        already_rejected = mart.read_or_empty(REJECTED_CORRECTIONS, rejected.schema)
        rejected = materialize(
            null_safe_anti_join(rejected, already_rejected, _LINE_KEY + _RECORD_ORDER)
        )

        valid = corrections.filter(is_valid_sale(years))
        incoming = valid.select(*_LINE_KEY, *_RECORD_ORDER)
        applied = mart.read_or_empty(APPLIED_CORRECTIONS, incoming.schema)
        latest = last_per_key(incoming.union(applied), _LINE_KEY, _RECORD_ORDER)
        pending = materialize(null_safe_anti_join(latest, applied, incoming.columns))
        if pending.isEmpty() and rejected.isEmpty():
            return mart

        mart.append(REJECTED_CORRECTIONS, rejected)
        mart.append(APPLIED_CORRECTIONS, pending)
        withdraw_facts(
            mart,
            materialize(bloom_semi_join(mart.read(FACT_SOURCES), pending, _LINE_KEY)),
        )
        if WAITING_SALES in mart:
            mart.replace(
                WAITING_SALES, _exclude_lines(mart.read(WAITING_SALES), pending)
            )
        sales = (
            null_safe_semi_join(valid, pending, incoming.columns)
            .select(*star.SOURCE_COLUMNS)
            .distinct()
        )
        append_sales(mart, materialize(sales))
    mart.commit()
    return mart


def compute_monthly_deltas(before: Layer, after: Layer) -> DataFrame:
    """Compare row counts, quantity and sales of two fact table versions by month and channel."""
    month = (expr("date_id div 100") % 100).cast("int").alias("sales_month")
    columns = [YEAR, month, "channel", "sales_id", "quantity", "sales_amount"]
    versions = (
        layer.read(FCT_SALES.name).select(
            *columns, lit(layer is after).alias("is_after")
        )
        for layer in (before, after)
    )
    combined = union_by_name(versions)
    in_before, in_after = col("was"), col("stays")
    return (
        combined.groupBy(*combined.columns[:-1])
        .agg((~F.min("is_after")).alias("was"), F.max("is_after").alias("stays"))
        .groupBy(YEAR, "sales_month", "channel")
        .agg(
            count_if(in_before).alias("rows_before"),
            count_if(~in_after).alias("rows_withdrawn"),
            count_if(~in_before).alias("rows_added"),
            count_if(in_after).alias("rows_after"),
            sum_where(in_before, "quantity").alias("quantity_before"),
            sum_where(in_after, "quantity").alias("quantity_after"),
            sum_where(in_before, "sales_amount")
            .cast(MONEY_TOTAL_TYPE)
            .alias("sales_before"),
            sum_where(in_after, "sales_amount")
            .cast(MONEY_TOTAL_TYPE)
            .alias("sales_after"),
        )
    )


def _exclude_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    return null_safe_anti_join(
        sales.select("*", "arrival.row_id"), lines, _LINE_KEY
    ).drop("row_id")
