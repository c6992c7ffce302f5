"""Tests for the number of rows jobs scan, shuffle and write with auto-broadcast joins disabled."""

from datetime import timedelta

import pytest

from tests.builders import (
    BASE_LOAD_TIME,
    make_archived_records,
    create_df,
    make_staging_row,
    lines,
    write_tables,
)
from tests.comparison import to_multiset
from tests.effort import effort
from tillhouse.dataset import Dataset
from tillhouse.model import tables
from tillhouse.model.products import upsert_products
from tillhouse.operators import joins
from tillhouse.operators.constraints import audit_tables
from tillhouse.operators.dedupe import first_per_key, last_per_key
from tillhouse.operators.rows import conform_to_schema
from tillhouse.plans import core, restatement
from tillhouse.quality.checks import find_duplicate_keys
from tillhouse.registry import QUERIES
from tillhouse.schema import empty_dataframe
from tillhouse.sources.feeds import ONLINE
from tillhouse.sources.layer import Layer

NUM_ROWS = 4_000


@pytest.fixture(autouse=True)
def no_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    """Build one large staged order and an incoming batch with a changed, an unchanged and a new line."""
    staged = [make_staging_row(row_id=str(number)) for number in range(NUM_ROWS)]
    incoming = [
        make_staging_row(row_id="7", quantity="5"),
        make_staging_row(row_id="8"),
        make_staging_row(row_id="new"),
    ]
    records = make_archived_records(ONLINE, incoming)
    return Dataset(
        spark, write_tables(tmp_path / "in", stg_online=staged, online_csv=records)
    )


@pytest.mark.parametrize("most_words", [1, 2**20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, most_words):
    keys = [(None,), *((number,) for number in range(-500, 500))]
    probe_df = create_df(spark, "key long", keys * 2)
    build_df = create_df(spark, "key long", keys[::7])
    bloom_filter = joins.KeyBloomFilter(build_df, ["key"], most_words)
    candidates = to_multiset(bloom_filter.candidates(probe_df))
    assert all(candidates[key] == 2 for key in keys[::7])
    assert candidates + to_multiset(bloom_filter.others(probe_df)) == to_multiset(
        probe_df
    )


def test_finding_corrections_does_not_shuffle_staging(spark, data):
    with effort(spark) as metrics:
        ignored = QUERIES["ignored_corrections"](spark, data.location).collect()
        corrections = (
            restatement.find_corrections(data).select("row_id", "quantity").collect()
        )
    assert ignored == [("Online", "a.csv", 2, "7", 1, "quantity")]
    assert corrections == [("7", 5)]
    assert metrics.shuffled < NUM_ROWS / 4


@pytest.mark.parametrize(
    ("choose", "chosen"), [(first_per_key, 0), (last_per_key, NUM_ROWS - 1)]
)
def test_hot_key_deduplication_shuffles_one_row_per_task(spark, choose, chosen):
    df = spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        f"id div {NUM_ROWS} AS key", "id"
    )
    with effort(spark) as metrics:
        assert choose(df, ["key"], ["id"]).collect() == [(0, chosen)]
    assert metrics.shuffled == 4


def test_audit_counts_distinct_integer_keys_exactly_with_minimal_shuffle(spark):
    edge_cases_df = create_df(
        spark, "id long", [(None,), (None,), (63,), (-1,), (-(2**63),), (2**63 - 1,)]
    )
    categories_df = conform_to_schema(
        spark.range(NUM_ROWS).union(edge_cases_df).toDF("category_id"),
        tables.CATEGORIES,
    )
    with effort(spark) as metrics:
        (report,) = audit_tables(
            [tables.CATEGORIES], {tables.CATEGORIES.name: categories_df}
        ).collect()
    assert (report.row_count, report.distinct_keys) == (NUM_ROWS + 6, NUM_ROWS + 4)
    assert metrics.shuffled < NUM_ROWS / 10


def test_layer_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path, configure):
    layer = Layer(spark, str(tmp_path))
    layer.replace("zstd", spark.range(3))
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    layer.replace("snappy", spark.range(3))
    for codec in ("zstd", "snappy"):
        assert {name.split(".")[-2] for name in layer.read(codec).inputFiles()} == {
            codec
        }
        assert to_multiset(layer.read(codec)) == to_multiset(spark.range(3))


def test_complete_lines_load_as_order_items_without_shuffle(spark, data):
    with effort(spark) as metrics:
        report = QUERIES["core_layer_load"](spark, data.location).collect()
    assert (tables.ORDER_ITEMS.name, NUM_ROWS, NUM_ROWS, 0) in report
    assert metrics.shuffled < NUM_ROWS / 4


@pytest.mark.parametrize("products", [2, 8], ids=["busy", "quiet"])
def test_upsert_finds_latest_change_without_writing_intermediate_versions(
    spark, products
):
    load_times = [
        BASE_LOAD_TIME + timedelta(days=day) for day in range(NUM_ROWS // products)
    ]
    names = dict.fromkeys(load_times, "pan") | {load_times[5]: "pot"}
    staged = [
        make_staging_row(
            product_id=str(product), product_name=name, ta_insert_dt=load_time
        )
        for product in range(products)
        for load_time, name in names.items()
    ]
    staged.append(
        make_staging_row(
            row_id="2", product_id="0", product_name="lid", ta_insert_dt=load_times[-1]
        )
    )
    target_df = empty_dataframe(spark, tables.PRODUCTS.schema)
    subcategories_df = create_df(
        spark, "subcategory_id long, category_name string, subcategory_name string", []
    )
    with effort(spark) as metrics:
        result = upsert_products(target_df, lines(spark, staged), subcategories_df)
        actual = to_multiset(
            result.select("product_name", "ta_insert_dt", "ta_update_dt")
        )
    assert actual == {("pan", load_times[0], load_times[6]): products}
    assert metrics.written <= products


def test_duplicate_key_check_scales_task_count_with_input_size(spark, data):
    staged = data.lines().union(data.lines().filter("row_id = '7'"))
    with effort(spark) as metrics:
        assert find_duplicate_keys(staged, lines_per_task=200).collect() == [
            ("stg_online", "7", 2, 2)
        ]
    assert 0 < metrics.read_per_task <= 200
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_audit_distinguishes_parent_tables_and_counts_null_and_duplicate_rows(spark):
    items = [
        (1, "1", "2", 1, 1),
        (1, "1", "2", 1, 1),
        (2, "2", "1", 1, 1),
        (3, "01", "2", 1, 1),
        (3, "01", "2", None, 1),
        (4, "1", "", 1, 1),
        (None, None, None, 1, 1),
    ]
    item_schema = "order_item_id long, order_id string, product_id string, quantity int, sales_amount int"
    stores = [("a", 1, "ERP"), ("b", 2, "ERP"), ("c", None, "ERP"), ("d", 1, "E" * 51)]
    store_schema = "store_id string, address_id long, source_system string"
    input_dfs = {
        tables.ORDER_ITEMS: create_df(spark, item_schema, items),
        tables.STORES: create_df(spark, store_schema, stores),
        tables.ORDERS: create_df(spark, "order_id string", [("1",), ("1",), (None,)]),
        tables.PRODUCTS: create_df(spark, "product_id string", [("2",)]),
        tables.ADDRESSES: create_df(spark, "address_id long", [(1,)]),
        tables.CASHIERS: create_df(spark, "cashier_id string", []),
    }
    conformed_dfs = {
        table.name: conform_to_schema(df, table) for table, df in input_dfs.items()
    }
    assert set(
        audit_tables(
            [tables.ORDER_ITEMS, tables.STORES, tables.CASHIERS], conformed_dfs
        ).collect()
    ) == {
        (tables.ORDER_ITEMS.name, 7, 5, 4, 2),
        (tables.STORES.name, 4, 4, 1, 1),
        (tables.CASHIERS.name, 0, 0, 0, 0),
    }


def test_initial_load_computes_customer_versions_once(spark, tmp_path):
    staged = [
        make_staging_row(customer_id=str(number % 8)) for number in range(NUM_ROWS)
    ]
    staged += [
        make_staging_row(customer_id=None),
        make_staging_row(customer_id="undated", order_date=None),
    ]
    staged += [
        make_staging_row(
            customer_id="7", order_date="06.01.2024", customer_segment=None
        )
    ] * 2
    lines_df = lines(spark, staged)
    loader = core.CoreLoader(Layer(spark, str(tmp_path)), BASE_LOAD_TIME)
    with effort(spark) as metrics:
        history = loader.write_customers(lines_df, lines_df)
    assert sorted(
        history.select("customer_surr_id", "customer_id", "is_active").collect()
    ) == [
        *((number + 1, str(number), number != 7) for number in range(8)),
        (9, "7", True),
    ]
    assert metrics.fetched < 1.5 * NUM_ROWS
