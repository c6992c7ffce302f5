"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import count

from tillhouse.operators.joins import null_safe_anti_join, with_group_aggregates
from tillhouse.registry import QUERIES

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "join",
    [
        lambda df: with_group_aggregates(df, ["key"], size=count("*")),
        lambda df: null_safe_anti_join(
            df, df.filter("key > 0").select("key").distinct(), ["key"]
        ),
    ],
    ids=["group totals", "anti-join"],
)
def test_aqe_splits_skewed_partition_in_self_join_with_aggregate(
    spark, configure, join
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join(
        spark.range(30_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, NULL, id) AS key", "md5(string(id))"
        )
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "fct_sales",
        "core_orders",
        "sales_by_segment_as_of",
        "web_to_store_follow_up",
        "product_abc_classes",
        "row_id_gaps",
        "return_matches",
    ],
)
def test_plans_avoid_single_partition_nested_loop_joins_and_python_udfs(
    spark, small_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(QUERIES[name](spark, small_dir)))
    assert len(plans) > 1
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|EvalPython", "".join(plans)
    )


def test_fact_numbering_reuses_offset_join_partitioning(spark, small_dir):
    plan_above_join = get_physical_plan(
        QUERIES["fct_sales"](spark, small_dir)
    ).partition("SortMergeJoin")[0]
    assert "Window" in plan_above_join and "Exchange" not in plan_above_join


def test_report_prunes_columns_and_parses_each_once(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(QUERIES["monthly_channel_sales"](spark, small_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [schema.count(":") for schema in read_schemas] == [9, 9]
    assert plan.count("as date)") == 2


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES["top_products_by_market"](spark, small_dir)),
    )


def test_exploded_recommendation_candidates_are_not_broadcast(
    spark, small_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert "BuildLeft" not in get_physical_plan(
        QUERIES["product_recommendations"](spark, small_dir)
    )
