"""DataFrame access to a data directory, and the publish workflow for jobs that write output."""

import copy
import hashlib
from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate, groupby
from threading import Lock
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.text import all_not_null, is_in, quote
from roadledger.operators.keys import first_per_key, union_all
from roadledger.operators.sieve import Sifted, prefilter_rows, find_duplicate_candidates
from roadledger.session import get_scratch_dir, create_empty_df
from roadledger.sources.entities import extract_employee_subtype, select_sites_by_kind
from roadledger.sources.files import Location
from roadledger.sources.formats import (
    FORMAT_OPTIONS,
    empty_strings_to_null,
    format_of,
    scan_table,
)
from roadledger.sources.output import Changes, Output, parse_partition_label
from roadledger.sources.schema import (
    DATA_TABLES,
    DATE_COLUMNS,
    EMPLOYEE_SUBTYPES,
    SITE_KINDS,
    TABLES,
    get_storage_table,
    get_key_columns,
    month_partition_expr,
)
from roadledger.sources.search import build_pushdown_filter

Derived = TypeVar("Derived")

# Jobs that process requests or changes publish their ``seq`` and ``status`` in these tables.
OUTCOMES = "outcomes"
CHANGE_OUTCOMES = "change_outcomes"
_OUTCOME_TABLES = {"requests": OUTCOMES, "changes": CHANGE_OUTCOMES}
_FILE_TABLES = (*DATA_TABLES, *_OUTCOME_TABLES)


class Dataset:
    """The tables in a directory; ``data[name]`` returns the stored rows of a table or entity.

    The directory either contains ``<table>.parquet``, ``.csv`` or ``.json`` for each table a job
    reads, or is the output of an upstream job. In that case it represents the job's input with its
    changes applied, excluding the requests or changes it processed. ``requests`` and ``changes``
    are optional paths that override the corresponding tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        requests: str | None = None,
        changes: str | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, data_dir)
        published = Output(spark, data_dir).tables
        self.files = (
            _list_published_files(published)
            if published
            else _list_raw_files(self.folder)
        )
        for log_table, path in {"requests": requests, "changes": changes}.items():
            if path:
                self.files.pop(f"served_{log_table}", None)
                self.files[log_table] = build_raw_table_entry(
                    log_table, {"given": Location(spark, path).uri}
                )
        self._scans: dict[str, DataFrame] = {}
        self._derived: dict[tuple, dict] = {}
        self._arrived = "true"

    def until(self, seq: int) -> "Dataset":
        """Return a snapshot that excludes requests and changes after ``seq``."""
        snapshot = copy.copy(self)
        snapshot._arrived = f"seq <= {seq}"
        return snapshot

    def reopened(self) -> "Dataset":
        """Reload the directory to pick up new files and commits."""
        return Dataset(self.spark, self.folder.uri)

    def with_tables_of(self, output: Output, tables: Iterable[str]) -> "Dataset":
        """Return a copy that reads ``tables`` from ``output``, treating missing ones as empty."""
        return self._with_files(
            {name: output.tables.get(name, {"paths": {}}) for name in tables}
        )

    def apart_from(self, other: "Dataset") -> "Dataset":
        """Return a copy without the data files shared with ``other``. Raw tables are unchanged."""
        overrides = {}
        for table in self.files.keys() & other.files.keys() & set(DATA_TABLES):
            if not (self._is_submitted(table) or other._is_submitted(table)):
                own_files, other_files = (
                    set(data._scan(table).inputFiles()) for data in (self, other)
                )
                if own_files & other_files:
                    paths = {file: unquote(file) for file in own_files - other_files}
                    overrides[table] = self.files[table] | {"paths": paths}
        return self._with_files(overrides)

    def raw(self, table: str, where: str = "true") -> DataFrame:
        """Return the raw rows of ``table``, including duplicates, with empty strings as null.

        ``where`` applies to the original file values, so it can be pushed down to the scan.
        """
        return empty_strings_to_null(self._scan(table).filter(where), table)

    def records(self, table: str) -> DataFrame:
        """Return one submitted row per ``seq``, deduplicating records that a feed redelivered."""
        if self.may_hold_copies(table):
            return self.repeats(table).apply(lambda df: df.distinct())
        return self.raw(table)

    def may_hold_copies(self, table: str) -> bool:
        """Return whether the `raw` rows may contain redelivered duplicates."""
        return TABLES[table].redelivers and self._is_submitted(table)

    def repeats(self, table: str) -> Sifted:
        """Prefilter the `raw` rows; the candidates include at least all with a duplicate key."""
        return self._once(
            "repeats",
            table,
            lambda: find_duplicate_candidates(self.raw(table), get_key_columns(table)),
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Return the stored rows: the first record for each fully non-null key, valid or not."""
        return self._once("stored", name, lambda: self._entity(name))

    def candidates(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match a row of ``keys`` on all its columns.

        Filters are pushed down to the scan unless that could drop the first record for a key in a
        raw table. Tables partitioned by month are pruned to the months in ``keys``.
        """
        table = get_storage_table(name)
        predicates = ["true"]
        data = self
        for key in keys.columns:
            column = key
            if name in SITE_KINDS and key in get_key_columns(name):
                column = "site_id"
            elif name in EMPLOYEE_SUBTYPES and key in TABLES[name].columns:
                column = f"{EMPLOYEE_SUBTYPES[name]}.{key}"
            if column in get_key_columns(table) or not self._is_submitted(table):
                predicates.append(build_pushdown_filter(keys, key, column))
                if column == DATE_COLUMNS.get(table):
                    data = self._in_months_of(table, keys)
        return data._entity(name, " AND ".join(predicates))

    def is_at_most(self, tables: Iterable[str], max_bytes: int) -> bool:
        """Return whether the total file size of ``tables`` is at most ``max_bytes``."""
        paths = (path for table in tables for path in self._paths(table))
        sizes = (Location(self.spark, path).signature()[1] for path in paths)
        return all(total <= max_bytes for total in accumulate(sizes))

    def requests(self, *kinds: str, entity: str | None = None) -> DataFrame:
        """Return unprocessed requests, optionally filtered by ``kinds`` and ``entity``."""
        predicates = [is_in("kind", kinds) if kinds else "true"]
        if entity:
            predicates.append(f"entity = {quote(entity)}")
        return self._unserved("requests", " AND ".join(predicates))

    def changes(self, where: str = "true") -> DataFrame:
        """Return the keyed changes that have not yet been applied or rejected."""
        return self._unserved("changes", where)

    def as_new_rows(self, table: str, df: DataFrame) -> DataFrame:
        """Project ``df`` to the columns of ``table``, offsetting ``seq`` to follow its records."""
        max_existing_seq = self.raw(table).selectExpr("coalesce(max(seq), 0)").scalar()
        min_new_seq = df.selectExpr("min(seq)").scalar()
        return df.select(TABLES[table].columns).withColumn(
            "seq", F.col("seq") - min_new_seq + max_existing_seq + 1
        )

    def revise(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        affected_keys: DataFrame,
        inserts: DataFrame | None = None,
    ) -> Changes:
        """Plan the minimal writes to ``transform`` the rows of ``table`` and append ``inserts``.

        ``transform`` may only update or delete rows whose keys are in ``affected_keys``. A key scan
        finds the files containing them, and only those files are rewritten (copy-on-write). Raw
        tables are always fully overwritten, since they contain more than the stored rows.
        """
        inserts = [] if inserts is None or inserts.isEmpty() else [inserts]
        affected_keys = affected_keys.select(get_key_columns(table))
        if self._is_submitted(table):
            df = union_all(
                [prefilter_rows(self[table], affected_keys).apply(transform), *inserts]
            )
            return Changes(replace={table: df}, sources={table: self._scan(table)})
        affected_files = self._files_holding(table, affected_keys)
        if affected_files:
            df = scan_table(self.spark, affected_files, table, "parquet")
            inserts.insert(0, prefilter_rows(df, affected_keys).apply(transform))
        retained_paths = _exclude_files(
            self.spark, self.files[table]["paths"], set(affected_files)
        )
        return (
            Changes(append={table: union_all(inserts)}, kept={table: retained_paths})
            if inserts
            else Changes()
        )

    def run_key(self, *parameters: object) -> str:
        """Return an idempotency key hashed from the file signatures and ``parameters``."""
        paths = sorted(
            path for entry in self.files.values() for path in entry["paths"].values()
        )
        signatures = [Location(self.spark, path).signature() for path in paths]
        return hashlib.sha256(repr((signatures, parameters)).encode()).hexdigest()

    def open_output(self, out_dir: str | None) -> Output:
        """Open the output directory, which must differ from this dataset's directory."""
        output = Output(self.spark, out_dir)
        if output.folder.uri == self.folder.uri:
            raise ValueError("the output folder must differ from the data folder")
        return output

    def _once(self, kind: str, name: str, compute: Callable[[], Derived]) -> Derived:
        """Memoize a result across threads for the lifetime of the scratch tables it depends on."""
        entry = self._derived.setdefault(
            (get_scratch_dir(), kind, name), {"lock": Lock()}
        )
        with entry["lock"]:
            if "result" not in entry:
                entry["result"] = compute()
        return entry["result"]

    def _is_submitted(self, table: str) -> bool:
        return self.files[table].get("submitted", False)

    def _in_months_of(self, table: str, keys: DataFrame) -> "Dataset":
        """Return a copy with the monthly partitions of ``table`` pruned to the months in ``keys``.

        Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so it would otherwise read all.
        """
        months = {
            month
            for (month,) in keys.selectExpr(month_partition_expr(table))
            .distinct()
            .collect()
        }
        entry = self.files[table]
        partitions = months | {""}
        paths = {
            label: path
            for label, path in entry["paths"].items()
            if parse_partition_label(label) in partitions
        }
        return self._with_files({table: entry | {"paths": paths}})

    def _with_files(self, files: dict[str, dict]) -> "Dataset":
        updated = copy.copy(self)
        updated.files, updated._scans, updated._derived = self.files | files, {}, {}
        return updated

    def _unserved(self, log_table: str, where: str) -> DataFrame:
        df = self.raw(log_table, f"{self._arrived} AND ({where})")
        if f"served_{log_table}" not in self.files:
            return df
        processed = self.spark.read.schema("seq bigint").parquet(
            *self._paths(f"served_{log_table}")
        )
        return df.join(processed, "seq", "left_anti")

    def _paths(self, table: str) -> list[str]:
        if table not in self.files:
            raise FileNotFoundError(f"{self.folder.uri} holds no table {table}")
        return sorted(self.files[table]["paths"].values(), key=format_of)

    def _scan(self, table: str) -> DataFrame:
        if table not in self._scans:
            scans = [
                scan_table(self.spark, list(paths), table, file_format)
                for file_format, paths in groupby(self._paths(table), format_of)
            ]
            self._scans[table] = union_all(
                scans or [create_empty_df(self.spark, TABLES[table].ddl)]
            )
        return self._scans[table]

    def _entity(self, name: str, where: str = "true") -> DataFrame:
        """Load one row per key. Job outputs are already deduplicated, so they skip the shuffle."""
        if name in EMPLOYEE_SUBTYPES:
            return extract_employee_subtype(self._entity("employees", where), name)
        if name in SITE_KINDS:
            sites = self._entity(
                "sites", f"kind = '{SITE_KINDS[name].kind}' AND {where}"
            )
            return select_sites_by_kind(sites, name)
        df = self.raw(name, where)
        if not self._is_submitted(name):
            return df
        key_cols = get_key_columns(name)
        prefiltered = self.repeats(name) if where == "true" else Sifted(df)
        return prefiltered.apply(partial(first_per_key, key=key_cols)).filter(
            all_not_null(key_cols)
        )

    def _files_holding(self, table: str, keys: DataFrame) -> list[str]:
        """Collect the files containing any of ``keys``, bounded by the driver's file listing."""
        if not self._paths(table):
            return []
        key_cols = get_key_columns(table)
        candidates = prefilter_rows(
            self._scan(table).select(*key_cols, "_metadata.file_path"), keys
        ).suspects
        matched_files = (
            candidates.join(keys, key_cols, "left_semi").select("file_path").distinct()
        )
        return [
            Location(self.spark, unquote(path)).uri
            for (path,) in matched_files.collect()
        ]


def publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    plan: Callable[..., Changes],
    *parameters: object,
    requests: str | None = None,
) -> Output:
    """Publish ``plan(data, *parameters)`` to ``out_dir``, unless it is already committed.

    Changes always apply to the input, never to a previous result in ``out_dir``, so reruns and
    restarts are idempotent.
    """
    data = Dataset(spark, data_dir, requests)
    output = data.open_output(out_dir)
    run_key = data.run_key(plan.__module__, plan.__qualname__, *parameters)
    output.commit_once(lambda: plan(data, *parameters), run_key, base=data.files)
    return output


def build_raw_table_entry(table: str, paths: dict[str, str]) -> dict:
    """Build the commit entry for an unvalidated table, which may have null or duplicate keys."""
    return {"schema": TABLES[table].ddl, "paths": paths, "submitted": True}


def _list_raw_files(data_dir: Location) -> dict[str, dict]:
    existing_names = set(data_dir.names())
    files = {}
    for table in _FILE_TABLES:
        names = sorted(
            existing_names & {f"{table}.{suffix}" for suffix in FORMAT_OPTIONS}
        )
        if names:
            files[table] = build_raw_table_entry(
                table, {name: f"{data_dir.uri}/{name}" for name in names}
            )
    return files


def _list_published_files(tables: dict[str, dict]) -> dict[str, dict]:
    files = {name: tables[name] for name in _FILE_TABLES if name in tables}
    for log_table, outcome_table in _OUTCOME_TABLES.items():
        outcome_paths = [
            tables[name]["paths"]
            for name in (f"served_{log_table}", outcome_table)
            if name in tables
        ]
        if outcome_paths:
            paths = {
                label: path for entry in outcome_paths for label, path in entry.items()
            }
            files[f"served_{log_table}"] = {
                "schema": "seq bigint, status string",
                "paths": paths,
            }
    return files


def _exclude_files(
    spark: SparkSession, paths: dict[str, str], files: set[str]
) -> dict[str, str]:
    """Return labelled ``paths`` without ``files``, expanding any directory that contains one."""
    parent_dirs, expanded = {file.rpartition("/")[0] for file in files}, {}
    for label, path in paths.items():
        if path in parent_dirs:
            names = (
                name
                for name in Location(spark, path).names()
                if name.endswith(".parquet")
            )
            expanded |= {f"{label}/{name}": f"{path}/{name}" for name in names}
        else:
            expanded[label] = path
    if unlisted := files.difference(expanded.values()):
        raise RuntimeError(
            f"files were read that the table does not list: {sorted(unlisted)}"
        )
    return {label: path for label, path in expanded.items() if path not in files}
