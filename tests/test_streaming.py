"""Streaming tests with out-of-order rows, arbitrary batch boundaries and post-commit crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.builders import make_staging_row, create_staging_df
from tests.comparison import assert_tables_equal, connect_duckdb
from tillhouse.dataset import Dataset
from tillhouse.definitions import load_sql
from tillhouse.model import star
from tillhouse.plans.history import HISTORY
from tillhouse.sources.feeds import FEEDS, ONLINE
from tillhouse.sources.layer import Layer
from tillhouse.sources.rework import read_current_rows
from tillhouse.sources.staging import StagingTable
from tillhouse.streaming import loads, sink, views

VIEWS = {
    "stream_daily_sales": (views.daily_sales, views.DAILY_SALES),
    "stream_reject_rate": (views.reject_rates, views.REJECT_RATES),
    "stream_purchase_runs": (views.purchase_runs, views.PURCHASE_RUNS),
    "stream_cross_channel_visits": (
        views.cross_channel_visits,
        views.CROSS_CHANNEL_VISITS,
    ),
    "stream_product_upsert": (loads.upsert_products, loads.LATEST_PRODUCTS),
    "stream_customer_history": (loads.maintain_history, HISTORY),
}


def crash_after_commit(monkeypatch, sink_cls, start_query) -> None:
    """Run a stream that fails after its sink commits but before Spark records the batch commit."""
    original_commit = sink_cls.commit

    def commit_and_raise(self):
        original_commit(self)
        raise ConnectionError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(sink_cls, "commit", commit_and_raise)
        start_query().awaitTermination()


@pytest.fixture
def stream_shuffled(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job on the edge-case data in two arbitrary batches, injecting a crash in the second."""
    staging_dir = tmp_path / "staging"
    output_dir = tmp_path / "output"

    def run_job(job) -> Layer:
        def start_query():
            feed_groups = zip(FEEDS) if job is views.cross_channel_visits else [FEEDS]
            return job(
                *(
                    loads.read_staging_stream(spark, staging_dir, *feeds)
                    for feeds in feed_groups
                ),
                str(output_dir)
            )

        for batch_index in range(2):
            for feed in FEEDS:
                staging_df = Dataset(spark, awkward_dir).staging(feed)
                in_batch = col("_metadata.row_index") % 2 == batch_index
                StagingTable(spark, staging_dir, feed).import_rows(
                    staging_df.filter(in_batch)
                )
            if batch_index:
                crash_after_commit(monkeypatch, Layer, start_query)
            start_query().awaitTermination()
        return Layer(spark, output_dir)

    return run_job


@pytest.mark.parametrize("name", VIEWS)
def test_streaming_view_matches_batch_result(stream_shuffled, awkward_dir, name):
    job, table = VIEWS[name]
    expected = connect_duckdb(awkward_dir).sql(load_sql(name)).to_arrow_table()
    result_df = read_current_rows(stream_shuffled(job), table)
    assert_tables_equal(result_df.select(expected.column_names).toArrow(), expected)


def test_every_sale_is_appended_or_deferred_exactly_once(
    spark, stream_shuffled, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    dimensions = star.build_dimensions(dataset.staged(ONLINE), star.KEYED_DIMENSIONS)
    layer = stream_shuffled(partial(loads.append_facts, dimensions=dimensions))
    facts = layer.read("fct_sales").collect()
    deferred = layer.read(loads.DEFERRED_LINES).collect()
    assert sorted(row.sales_id for row in facts + deferred) == list(
        range(1, dataset.sales().count() + 1)
    )
    assert {row.channel for row in deferred} == {"Offline"}


def test_running_stream_processes_new_loads_and_caps_state_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "500"})
    table = StagingTable(spark, tmp_path, ONLINE)
    output_dir = tmp_path / "output"
    table.import_rows(create_staging_df(spark, ONLINE, [make_staging_row()]))
    query = views.daily_sales(
        loads.read_staging_stream(spark, tmp_path, ONLINE), output_dir, "1 second"
    )
    try:
        for line_count in (1, 2):
            query.processAllAvailable()
            assert (
                Layer(spark, output_dir).read(views.DAILY_SALES).first().line_count
                == line_count
            )
            table.import_rows(create_staging_df(spark, ONLINE, [make_staging_row()]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list(output_dir.glob("_checkpoint/state/0/[0-9]*"))) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_stream_does_not_modify_caller_session_config(
    spark, tmp_path, configure, monkeypatch
):
    config_key = "spark.sql.shuffle.partitions"
    configure({config_key: "500"})
    monkeypatch.setattr(sink, "start", lambda *_: spark.conf.get(config_key))
    StagingTable(spark, tmp_path, ONLINE).import_rows(
        create_staging_df(spark, ONLINE, [make_staging_row()])
    )
    assert (
        views.daily_sales(loads.read_staging_stream(spark, tmp_path, ONLINE), tmp_path)
        == "500"
    )
