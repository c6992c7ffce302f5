"""End-to-end CLI tests, from file ingestion to the data mart and streaming output."""

from pathlib import Path

import pytest

from tests.builders import make_staging_row, write_feed_file
from tillhouse.cli import main
from tillhouse.registry import QUERIES
from tillhouse.sources.feeds import FEEDS, OFFLINE, ONLINE
from tillhouse.sources.layer import Layer


def run(command: str) -> None:
    main(command.split())


def test_end_to_end_workflow(spark, tmp_path, capsys):
    online_dir = write_feed_file(
        tmp_path / "web/a.csv",
        ONLINE,
        [make_staging_row(), make_staging_row(row_id="2", quantity="2.5")],
    )
    offline_dir = write_feed_file(tmp_path / "erp/a.csv", OFFLINE, [make_staging_row()])
    incremental_dir = write_feed_file(
        tmp_path / "more/a.csv",
        ONLINE,
        [make_staging_row(), make_staging_row(row_id="3", order_date="2.1.2028")],
    )
    staging = tmp_path / "staging"
    mart = tmp_path / "mart"

    run(f"run --online {online_dir} --offline {offline_dir}/a.csv --output {tmp_path}")
    assert "fct_sales|3|1|2" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit, match="missing:quantity"):
        run(f"refresh --staging {staging} --mart {mart} --strict")

    run(f"stage --feed online --files {incremental_dir} --staging {staging}")
    run(f"extend --staging {staging} --mart {mart} --last-year 2028")
    assert Layer(spark, mart).read("fct_sales").count() == 3

    run(
        f"stream daily-sales --staging {staging} --output {tmp_path}/daily --batch-bytes 1"
    )
    assert Layer(spark, tmp_path / "daily").read("daily_sales").count() == 2
    run(f"query dim_date --data {staging} --save {tmp_path}/dates")
    assert spark.read.parquet(f"{tmp_path}/dates").count() == 2


def test_lists_all_queries_with_descriptions(capsys):
    run("queries")
    listing = [row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listing] == list(QUERIES)
