"""Deduplicate lines across documents using an LSM-style index of sorted runs of line hashes.

Each batch is sort-merge anti-joined with the runs to discard lines already known to be repeated,
and the rest is stored as a new run. Runs are bucketed and sorted by hash, so the join shuffles only
the batch. When a level fills up, its runs are compacted into one run at the next level.
Only built-in DataFrame operations are used.
"""

import json
import string
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnull,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize, new_scratch_location, scratch_scope
from tillhouse.session import apply_runtime_settings, get_shuffle_partitions
from tillhouse.sources.files import Folder

_RUN_SCHEMA = "line_hash binary, documents bigint, keeper bigint, batch int"
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class LineRule:
    """Thresholds for treating a line as repeated.

    Its key must have at least `min_length` code points and occur in at least `min_documents`
    documents. The key is the line with ASCII whitespace trimmed and A to Z lowercased.
    """

    min_length: int = 40
    min_documents: int = 5


def deduplicate_lines(
    documents: DataFrame,
    rule: LineRule = LineRule(),
    num_batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop repeated lines, keeping each only in the highest-id document that contains it.

    Returns every row with its text rewritten, `n_lines` before dropping, and `n_dropped`. The
    corpus is loaded into a new index in `num_batches` descending id ranges; the batch count does
    not affect the result.

    A null or empty text counts as one empty line and is unchanged. Rows that share an id count as
    one document, and a null id sorts lowest. Empty input produces an empty result.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, new_scratch_location(spark, "line-index"), rule)
    lines = materialize(hash_lines(documents, rule, id_column, text_column))
    for batch_id, batch_filter in enumerate(_descending_id_ranges(lines, num_batches)):
        index.add(lines.filter(batch_filter), batch_id)
    return drop_lines(documents, lines, index.repeated(), id_column, text_column)


class LineIndex:
    """An incremental index of line hashes, stored at `location` as runs named by batch range.

    A run at level `n` covers `fan_in ** n` batches. Runs are immutable and published with a single
    rename, so a failed batch can be retried safely. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rule: LineRule = LineRule(),
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be 2 or more")
        apply_runtime_settings(spark)
        self._spark = spark
        self._folder = Folder(spark, location)
        self._rule, self._fan_in = rule, fan_in
        expected_settings = {**asdict(rule), "fan_in": fan_in}
        if not (self._folder / _SETTINGS_FILE).exists():
            settings = {**expected_settings, "buckets": get_shuffle_partitions(spark)}
            self._folder.write_text(_SETTINGS_FILE, json.dumps(settings))
        settings = json.loads(self._folder.read_text(_SETTINGS_FILE))
        self._buckets = settings.pop("buckets")
        if settings != expected_settings:
            raise ValueError(f"The index at {location} was built with {settings}")

    def runs(self) -> list[range]:
        """Return the batch range of each run not superseded by compaction, oldest first."""
        stored_runs = [
            range(*map(int, name.split("-")[1:]))
            for name in self._folder.names("run-*")
        ]
        live_runs: list[range] = []
        for run in sorted(stored_runs, key=lambda run: (run.start, -run.stop)):
            if not live_runs or run.start >= live_runs[-1].stop:
                live_runs.append(run)
        return live_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch of `hash_lines` output, unless already indexed. Batch ids count from 0."""
        next_batch_id = max((run.stop for run in self.runs()), default=0)
        if batch_id > next_batch_id:
            raise ValueError(f"Batch {next_batch_id} must come before batch {batch_id}")
        if batch_id == next_batch_id:
            with scratch_scope(self._spark):
                entries = self.unsettled(lines).withColumn("batch", lit(batch_id))
                self._write(entries, range(batch_id, batch_id + 1))
        self._compact()

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Aggregate a batch by line hash, excluding hashes that a run already shows as repeated."""
        # Materialize, or the optimizer pushes the joins below the aggregation, causing hot-key skew.
        entries = materialize(
            lines.select("line_hash", "id")
            .distinct()
            .groupBy("line_hash")
            .agg(count("*").alias("documents"), F.max("id").alias("keeper"))
        )
        for run in self.runs():
            known_repeated = self._read(run).filter(
                col("documents") >= self._rule.min_documents
            )
            entries = entries.join(
                known_repeated.hint("merge"), "line_hash", "left_anti"
            )
        return entries

    def repeated(self) -> DataFrame:
        """Return each repeated `line_hash` and its `keeper`, the max id in its earliest batch."""
        entries = self._merged(self.runs()).filter(
            col("documents") >= self._rule.min_documents
        )
        return materialize(entries.select("line_hash", "keeper"))

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in:
            if len(latest_runs[0]) != len(latest_runs[-1]):
                return
            self._write(
                self._merged(latest_runs),
                range(latest_runs[0].start, latest_runs[-1].stop),
            )

    def _merged(self, runs: list[range]) -> DataFrame:
        # Use one unbucketed scan: Spark 4.1 wrongly treats a union of bucketed scans as co-located.
        return (
            self._spark.read.schema(_RUN_SCHEMA)
            .parquet(*(self._run_folder(run).location for run in runs))
            .groupBy("line_hash")
            .agg(
                F.sum("documents").alias("documents"),
                min_by("keeper", "batch").alias("keeper"),
                F.min("batch").alias("batch"),
            )
        )

    def _write(self, entries: DataFrame, run: range) -> None:
        table_name = _temp_table_name()
        staging_folder = self._folder / f"draft-{table_name}"
        (
            entries.repartition(self._buckets, "line_hash")
            .write.bucketBy(self._buckets, "line_hash")
            .sortBy("line_hash")
            .saveAsTable(table_name, format="parquet", path=staging_folder.qualified)
        )
        self._spark.sql(f"DROP TABLE {table_name}")
        staging_folder.publish_as(self._run_folder(run))

    def _read(self, run: range) -> DataFrame:
        table_name = _temp_table_name()
        location = (
            self._run_folder(run).qualified.replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return entries

    def _run_folder(self, run: range) -> Folder:
        return self._folder / f"run-{run.start}-{run.stop}"


def _temp_table_name() -> str:
    """Return a unique name for temporarily registering a run as an external table.

    Spark only tracks bucketing metadata through its catalog.
    """
    return f"line_run_{uuid.uuid4().hex}"


def hash_lines(
    documents: DataFrame,
    rule: LineRule = LineRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `id`, `text_hash`, `position` and a 128-bit `line_hash` for each line.

    Lines shorter than `rule.min_length` after trimming are excluded.
    """
    lines = documents.select(
        *_row_key(id_column, text_column),
        posexplode(split(text_column, "\n")).alias("position", "line"),
    )
    stripped = btrim("line", lit(string.whitespace))
    # `lower` is much faster, but also changes non-ASCII letters, so use it only on ASCII lines.
    key = when(octet_length("line") == length("line"), lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )
    line_hash = unhex(substring(sha2(key, 256), 1, 32))
    long_lines = lines.filter(length(stripped) >= rule.min_length)
    return long_lines.select(
        "id", "text_hash", "position", line_hash.alias("line_hash")
    )


def drop_lines(
    documents: DataFrame,
    lines: DataFrame,
    repeated_lines: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each repeated line from all documents except its `keeper`.

    `lines` is the `hash_lines` output for `documents`; `repeated_lines` is from `LineIndex.repeated`.
    """
    positions_to_drop = materialize(
        lines.join(repeated_lines, "line_hash")
        .filter("NOT id <=> keeper")
        .groupBy("id", "text_hash")
        .agg(collect_set("position").alias("dropped"))
    )
    rows = documents.select(*_row_key(id_column, text_column), struct("*").alias("row"))
    text = col("row")[text_column]
    # The positions grow with the corpus, so never broadcast them. A hash join avoids sorting texts.
    rows = lookup(
        rows, positions_to_drop.hint("shuffle_hash"), ["id", "text_hash"]
    ).select("row", "dropped", split(coalesce(text, lit("")), "\n").alias("lines"))
    positions_to_keep = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(positions_to_keep, lambda pos: get("lines", pos)), "\n"
    )
    row = (
        col("row")
        .withField(text_column, when(isnull("dropped"), text).otherwise(deduped_text))
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("long"))
    )
    return rows.select(row.alias("row")).select("row.*")


def _row_key(id_column: str, text_column: str) -> list[Column]:
    """Return the join key columns: the id and a hash that distinguishes texts sharing that id."""
    return [
        col(id_column).cast("long").alias("id"),
        xxhash64(text_column).alias("text_hash"),
    ]


def _descending_id_ranges(lines: DataFrame, num_batches: int) -> list[Column]:
    """Return filters for roughly equal-sized batches of whole documents, largest ids first."""
    quantiles = [step / num_batches for step in range(1, num_batches)]
    boundaries = (
        lines.agg(percentile_approx("id", quantiles)).first()[0] if quantiles else None
    )
    conditions, remaining_filter = [], lit(True)
    for boundary in sorted(set(boundaries or []), reverse=True):
        conditions.append(remaining_filter & (col("id") >= boundary))
        remaining_filter = col("id") < boundary
    return [*conditions, remaining_filter | isnull("id")]
