"""Atomic multi-table commits for job output.

Each table is written as Parquet to a new directory ``<output>/<table>/<attempt>``. A small manifest
under ``_commits`` then lists the directories that make up every table. Readers use the latest
manifest, so they never see a failed attempt, and nothing is ever overwritten or deleted. Dated
tables are partitioned by month. If only some files in a directory were replaced, the manifest lists
the remaining files individually.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.sieve import should_prefilter
from roadledger.session import (
    COMPRESSED_PARQUET_OPTIONS,
    run_concurrently,
    create_empty_df,
    scratch_space,
    get_shared_dir,
)
from roadledger.sources.files import Location
from roadledger.sources.formats import get_bloom_filter_options
from roadledger.sources.schema import DATE_COLUMNS, month_partition_expr

PARTITION_COLUMN = "part"

# Tasks whose rows span more output partitions than this would write too many small files.
_MAX_PARTITIONS_PER_TASK = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedRows:
    """Rows to write to a table partitioned by the SQL expression ``by``.

    Partitions listed in ``replacing`` are overwritten; all others are appended to.
    """

    rows: DataFrame
    by: str
    replacing: Collection[str] = ()


@dataclass(frozen=True)
class Changes:
    """The writes a job commits together: table overwrites, appends and partition writes.

    ``absorbed`` maps a table to the labels of existing directories merged into its new rows.
    ``kept`` maps a table to the labelled paths to append to, instead of all its current paths.
    ``sources`` maps a table to a scan that supplies nearly all its new rows without a shuffle.
    If that scan is large and each task spans few partitions, the write skips rebalancing.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    parts: Mapping[str, PartitionedRows] = field(default_factory=dict)
    absorbed: Mapping[str, Collection[str]] = field(default_factory=dict)
    kept: Mapping[str, dict[str, str]] = field(default_factory=dict)
    sources: Mapping[str, DataFrame] = field(default_factory=dict)

    def plus(self, others: Iterable["Changes"]) -> "Changes":
        """Return these changes merged with ``others``, which must target different tables."""
        merged = {field_name: dict(tables) for field_name, tables in vars(self).items()}
        for other in others:
            for field_name, tables in vars(other).items():
                merged[field_name].update(tables)
        return Changes(**merged)


class Output:
    """A directory of committed tables that supports one writer at a time.

    If ``out_dir`` is omitted, a new directory under the session's shared directory is used.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = Location(
            spark, out_dir or f"{get_shared_dir(spark)}/out-{uuid.uuid4().hex}"
        )
        commits = [
            name
            for name in (self.folder / "_commits").names()
            if name.endswith(".json")
        ]
        self._latest = {"number": 0, "run": None, "step": None, "tables": {}}
        if commits:
            self._latest = json.loads(
                (self.folder / f"_commits/{commits[-1]}").read_text()
            )

    @property
    def tables(self) -> dict[str, dict]:
        """The ``schema`` and the labelled ``paths`` of every committed table."""
        return self._latest["tables"]

    @property
    def n_commits(self) -> int:
        """The number of commits made to this output."""
        return self._latest["number"]

    def has_finished(self, run: str, step: int = 0) -> bool:
        """Return whether the latest commit already includes the given step of ``run``."""
        return self._latest["run"] == run and self._latest["step"] >= step

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a committed table, optionally limited to the given partitions."""
        labels = self.tables[table]["paths"]
        selected = [
            label
            for label in labels
            if partitions is None or parse_partition_label(label) in partitions
        ]
        return self.read_folders(table, selected)

    def read_folders(self, table: str, labels: Collection[str]) -> DataFrame:
        """Read the directories of a committed table that have the given labels."""
        schema = self.tables[table]["schema"]
        paths = self.tables[table]["paths"]
        if not labels:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(paths[label] for label in labels)
        )

    def folders_since(self, table: str, commit_number: int) -> list[str]:
        """Return the labels of directories this output added to ``table`` after a given commit."""
        labels = self.tables.get(table, {}).get("paths", {})
        return [
            label for label in labels if int(label.partition("-")[0]) > commit_number
        ]

    def commit_once(
        self,
        plan_changes: Callable[[], Changes],
        run: str,
        step: int = 0,
        base: Mapping[str, dict] | None = None,
    ) -> None:
        """Plan and commit the changes for a step of a run, unless it is already committed."""
        if self.has_finished(run, step):
            _log.info("%s already holds step %d of this run", self.folder.uri, step)
            return
        with scratch_space(self.spark):
            self.commit(plan_changes(), run, step, base)

    def commit(
        self,
        changes: Changes,
        run: str,
        step: int = 0,
        base: Mapping[str, dict] | None = None,
    ) -> None:
        """Write ``changes`` and commit them atomically on top of ``base`` or the current tables."""
        commit_number = self.n_commits + 1
        attempt_id = f"{commit_number:08d}-{uuid.uuid4().hex[:8]}"
        tables = dict(self.tables if base is None else base)

        def write(table: str) -> dict:
            previous_entry = {} if table in changes.replace else tables.get(table, {})
            return _write_table(
                changes,
                table,
                previous_entry,
                self.folder / f"{table}/{attempt_id}",
                attempt_id,
            )

        changed_tables = [*changes.replace, *changes.append, *changes.parts]
        tables.update(run_concurrently(self.spark, write, changed_tables))
        manifest = {"number": commit_number, "run": run, "step": step, "tables": tables}
        (self.folder / f"_commits/{commit_number:08d}.json").create_text(
            json.dumps(manifest, indent=1)
        )
        self._latest = manifest
        _log.info(
            "commit %d in %s: %s",
            commit_number,
            self.folder.uri,
            ", ".join(changed_tables),
        )


def parse_partition_label(label: str) -> str:
    """Return the partition value in a path label, or an empty string if it is unpartitioned."""
    return label.partition(f"/{PARTITION_COLUMN}=")[2].partition("/")[0]


def _write_table(
    changes: Changes,
    table: str,
    previous_entry: dict,
    target: Location,
    attempt_id: str,
) -> dict:
    """Write the new rows of one table and return its entry for the commit manifest."""
    if table in changes.parts:
        df, partition_expr, replaced_partitions = vars(changes.parts[table]).values()
    else:
        df = (
            changes.append[table] if table in changes.append else changes.replace[table]
        )
        partition_expr, replaced_partitions = (
            month_partition_expr(table) if table in DATE_COLUMNS else None
        ), ()
    paths = {
        label: path
        for label, path in changes.kept.get(
            table, previous_entry.get("paths", {})
        ).items()
        if parse_partition_label(label) not in replaced_partitions
        and label not in changes.absorbed.get(table, ())
    }
    options = COMPRESSED_PARQUET_OPTIONS | get_bloom_filter_options(table)
    if partition_expr is None:
        df.write.options(**options).parquet(target.uri)
        paths[attempt_id] = target.uri
    else:
        partitioned_df = df.selectExpr("*", f"{partition_expr} AS {PARTITION_COLUMN}")
        source_df = changes.sources.get(table)
        if source_df is None or not (
            should_prefilter(source_df) and _is_clustered(source_df, partition_expr)
        ):
            partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
        partitioned_df.write.options(**options).parquet(
            target.uri, partitionBy=PARTITION_COLUMN
        )
        partition_dirs = (
            name for name in target.names() if name.startswith(f"{PARTITION_COLUMN}=")
        )
        paths |= {
            f"{attempt_id}/{name}": f"{target.uri}/{name}" for name in partition_dirs
        }
    return {"schema": df.schema.toDDL(), **previous_entry, "paths": paths}


def _is_clustered(df: DataFrame, partition_expr: str) -> bool:
    """Return whether tasks span few enough output partitions on average to write a file for each."""
    files_df = df.selectExpr("spark_partition_id() AS task", partition_expr).distinct()
    return files_df.selectExpr(
        f"count(*) <= {_MAX_PARTITIONS_PER_TASK} * count(DISTINCT task)"
    ).first()[0]
