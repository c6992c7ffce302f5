"""Command-line interface with one subcommand per job."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.dataset import Dataset
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model.tables import DIMENSION_TABLES, STAR_TABLES
from tillhouse.operators.constraints import ConstraintViolation, count_rows
from tillhouse.plans import (
    core,
    database,
    erasure,
    mart,
    publishing,
    restatement,
    warehouse,
)
from tillhouse.registry import QUERIES
from tillhouse.session import build_session
from tillhouse.sources.database import Connection, Database
from tillhouse.sources.facts import compact_facts, live_years
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.layer import Layer
from tillhouse.sources.records import read_records
from tillhouse.sources.staging import StagingTable
from tillhouse.streaming import loads, views

_FEEDS = {feed.name: feed for feed in FEEDS}
_VIEWS = {
    "daily-sales": views.daily_sales,
    "reject-rates": views.reject_rates,
    "purchase-runs": views.purchase_runs,
    "products": loads.upsert_products,
    "customer-history": loads.maintain_history,
}

_OPTIONS = {
    "--feed": {"required": True, "choices": _FEEDS},
    "--files": {
        "required": True,
        "help": "a file, a folder of files, or a landing area",
    },
    "--online": {"required": True, "help": "the web store's files"},
    "--offline": {"required": True, "help": "the ERP's files"},
    "--staging": {"required": True, "help": "the folder of the two staging tables"},
    "--mart": {"required": True, "help": "the folder of the star schema"},
    "--layer": {"required": True, "help": "the folder of the layer"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--save": {"help": "a new folder for the result, which is otherwise shown"},
    "--prior": {
        "help": "a folder with the prior_* tables from which a new layer starts"
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "names the delivery; default: now",
    },
    "--first-year": {
        "type": int,
        "help": "the fact's first live year; default: as it is",
    },
    "--last-year": {
        "type": int,
        "help": "the fact's last live year; default: as it is",
    },
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a time without a zone",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of quarantining it",
    },
    "--every": {
        "help": "a trigger interval such as '5 minutes'; default: catch up and stop"
    },
    "--batch-bytes": {
        "type": int,
        "help": "the most staged data per feed in one batch",
    },
    "--url": {"help": "a JDBC URL; the password comes from the environment"},
    "--user": {},
    "--staging-schema": {"default": "staging"},
    "--mart-schema": {"default": "dm"},
    "view": {"choices": [*_VIEWS, "cross-channel-visits"]},
    "name": {"choices": QUERIES, "metavar": "name"},
}
_COMMANDS: dict[Callable[[Namespace], None], Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if getattr(args, "load_time", None) and args.load_time.tzinfo:
        parser.error("--load-time takes a time without a zone")
    try:
        args.job(args)
    except (ConstraintViolation, FileExistsError, FileNotFoundError) as exc:
        raise SystemExit(str(exc)) from exc
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise SystemExit(exc.getMessage()) from exc
        raise


def _register_command(*options: str):
    def register(job: Callable[[Namespace], None]):
        _COMMANDS[job] = options
        return job

    return register


@_register_command("--online", "--offline", "--output", "--load-time", "--strict")
def run(args: Namespace) -> None:
    """Stage both feeds' files and rebuild the mart."""
    spark = build_session()
    paths = (args.online, args.offline)
    _show_report(
        warehouse.run_warehouse(spark, *paths, args.output, args.load_time, args.strict)
    )


@_register_command("--feed", "--files", "--staging", "--load-time", "--strict")
def stage(args: Namespace) -> None:
    """Append one feed's new lines to its staging table."""
    spark, feed = build_session(), _FEEDS[args.feed]
    table = StagingTable(spark, args.staging, feed)
    already_loaded = table.loaded_deliveries()
    warehouse.stage_files(
        spark, feed, args.files, args.staging, args.load_time, args.strict
    )
    newly_loaded = [
        timestamp_ntz_literal(ts) for ts in table.loaded_deliveries() - already_loaded
    ]
    _show_report(table.load_report().filter(col("delivered_at").isin(newly_loaded)))


@_register_command("--feed", "--files", "--data", "--load-time")
def archive(args: Namespace) -> None:
    """Append a delivery's raw records to the archive table used by the feed checks."""
    delivered_at = timestamp_ntz_literal(args.load_time or datetime.now())
    records = read_records(build_session(), args.files).withColumn(
        "delivered_at", delivered_at
    )
    records.write.mode("append").parquet(
        f"{args.data}/{_FEEDS[args.feed].record_table}.parquet"
    )


@_register_command("--staging", "--mart", "--last-year", "--strict")
def refresh(args: Namespace) -> None:
    """Rebuild the mart from staging."""
    _show_report(
        mart.refresh_mart(
            build_session(), args.staging, args.mart, args.strict, _get_year_range(args)
        )
    )


@_register_command("--staging", "--mart", "--last-year")
def extend(args: Namespace) -> None:
    """Incrementally load newly staged lines into the mart."""
    staged_df = Dataset(build_session(), args.staging).staged()
    layer = mart.extend_mart(staged_df, args.mart, _get_year_range(args))
    _show_report(count_rows(layer.read_all(STAR_TABLES)))


@_register_command("--mart", "--first-year", "--last-year")
def roll_over(args: Namespace) -> None:
    """Shift the fact table's live years, archiving out-of-range years and loading deferred rows."""
    layer = mart.roll_over(
        _open_published_layer(args.mart).spark, args.mart, _get_year_range(args)
    )
    print("Live years:", list(live_years(layer)))


@_register_command("--data", "--mart")
def restate(args: Namespace) -> None:
    """Restate the fact table with corrections to staged lines found in archived deliveries."""
    previous_layer = _open_published_layer(args.mart)
    corrections = restatement.find_corrections(_open_dataset(args))
    deltas = restatement.compute_monthly_deltas(
        previous_layer, restatement.restate_facts(corrections, args.mart)
    )
    _show_report(deltas.filter("rows_withdrawn + rows_added > 0"))


@_register_command("--mart")
def compact(args: Namespace) -> None:
    """Compact and recluster the fact table's year partitions fragmented by appends."""
    print("Compacted years:", compact_facts(_open_published_layer(args.mart)))


@_register_command("--staging", "--layer", "--prior", "--strict")
def normalise(args: Namespace) -> None:
    """Load the normalised layer from staging."""
    spark = build_session()
    prior = Dataset(spark, args.prior).prior_catalogue() if args.prior else None
    _show_report(
        core.load_core(spark, args.staging, args.layer, prior=prior, strict=args.strict)
    )


@_register_command("--layer", "--mart")
def publish(args: Namespace) -> None:
    """Build a mart with customer versions from the normalised layer."""
    layer = publishing.publish_from_core(build_session(), args.layer, args.mart)
    _show_report(count_rows(layer.read_all(STAR_TABLES)))


@_register_command("--staging", "--output", "--mart", "--layer", "--cutoff")
def erase(args: Namespace) -> None:
    """Erase the names and phone numbers of customers last staged before a cutoff."""
    paths = (args.staging, args.output, args.mart, args.layer)
    result = erasure.erase_lapsed_customers(build_session(), *paths, args.cutoff)
    _show_report(result.report)
    print(
        f"Stage into {args.output} from now on, and remove:",
        *result.superseded,
        sep="\n",
    )


@_register_command("--mart", "--url", "--user", "--mart-schema")
def deliver(args: Namespace) -> None:
    """Copy the published mart into a database."""
    target = _open_database(args, args.mart_schema)
    print(
        database.deliver_mart(
            _open_published_layer(args.mart).read_all(STAR_TABLES), target
        )
    )


@_register_command(
    "--online",
    "--offline",
    "--url",
    "--user",
    "--staging-schema",
    "--load-time",
    "--strict",
)
def stage_database(args: Namespace) -> None:
    """Append both feeds' new lines to the staging tables of a database."""
    target = _open_database(args, args.staging_schema)
    paths = (args.online, args.offline)
    load_time = args.load_time or datetime.now()
    database.stage_in_database(target, dict(zip(FEEDS, paths)), load_time, args.strict)
    print(
        {feed.name: target.count(database.staging_table(feed).name) for feed in FEEDS}
    )


@_register_command("--url", "--user", "--staging-schema", "--mart-schema", "--strict")
def refresh_database(args: Namespace) -> None:
    """Rebuild a database's mart from the staging tables in the same database."""
    source = _open_database(args, args.staging_schema)
    target = _open_database(args, args.mart_schema)
    print(database.refresh_database(source, target, args.strict))


@_register_command("--feed", "--files", "--staging", "--every")
def stream_stage(args: Namespace) -> None:
    """Stage deliveries as they appear in a landing area."""
    feed = _FEEDS[args.feed]
    loads.stage_feed(
        build_session(), feed, args.files, args.staging, args.every
    ).awaitTermination()


@_register_command("--staging", "--mart", "--output", "--every", "--batch-bytes")
def stream_facts(args: Namespace) -> None:
    """Load deferred and newly staged lines as facts, looking up keys in a mart's dimensions."""
    dimensions = _open_published_layer(args.mart).read_all(DIMENSION_TABLES)
    loads.retry_deferred_lines(Layer(build_session(), args.output), dimensions)
    loads.append_facts(
        _read_staging_stream(args), args.output, dimensions, args.every
    ).awaitTermination()


@_register_command("view", "--staging", "--output", "--every", "--batch-bytes")
def stream(args: Namespace) -> None:
    """Maintain a materialised view from the stream of staged lines."""
    if args.view in _VIEWS:
        job = _VIEWS[args.view]
        streams = [_read_staging_stream(args)]
    else:
        job = views.cross_channel_visits
        streams = [_read_staging_stream(args, feed) for feed in FEEDS]
    job(*streams, args.output, every=args.every).awaitTermination()


@_register_command("name", "--data", "--save")
def query(args: Namespace) -> None:
    """Run a named query."""
    result = QUERIES[args.name](build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


@_register_command()
def queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32} {query_fn.__doc__.splitlines()[0]}")


@_register_command("--layer")
def unlisted(args: Namespace) -> None:
    """List the directories in a layer that its latest version does not reference."""
    print(*_open_published_layer(args.layer).unlisted_folders(), sep="\n")


def _show_report(report: DataFrame) -> None:
    report.orderBy(report.columns[0]).show(100, truncate=False)


def _open_dataset(args: Namespace) -> Dataset:
    return Dataset(build_session(), args.data)


def _open_published_layer(location: str) -> Layer:
    layer = Layer(build_session(), location)
    if not layer.version:
        raise SystemExit(f"Nothing has been published in {location}")
    return layer


def _get_year_range(args: Namespace) -> range:
    stored_years = live_years(Layer(build_session(), args.mart))
    first = getattr(args, "first_year", None) or stored_years[0]
    last = args.last_year or stored_years[-1]
    if last < first:
        raise SystemExit(f"The last year must not come before {first}")
    return range(first, last + 1)


def _read_staging_stream(args: Namespace, *feeds: Feed) -> DataFrame:
    spark = build_session()
    return loads.read_staging_stream(
        spark, args.staging, *feeds, max_bytes_per_batch=args.batch_bytes
    )


def _open_database(args: Namespace, schema: str) -> Database:
    connection = Connection.resolve(args.url, args.user)
    if connection is None:
        raise SystemExit(
            "Name a database with --url, TILLHOUSE_JDBC_URL or PGDATABASE."
        )
    return Database(build_session(), connection, schema)
