"""A month-partitioned archive of the dated tables that supports late-arriving records."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.keys import define, first_per_key, summarize, union_all
from roadledger.session import run_concurrently, create_empty_df
from roadledger.sources.dataset import Dataset
from roadledger.sources.deliveries import split_by_arrival
from roadledger.sources.files import Location
from roadledger.sources.schema import DATE_COLUMNS, TABLES, month_partition_expr


def write_monthly_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Archive the dated tables in incremental loads and return statistics per table and month."""
    dataset = Dataset(spark, data_dir)
    archive_uri = dataset.open_output(out_dir).folder.uri

    def archive_table(table: str) -> DataFrame:
        for batch_df in split_by_arrival(dataset.raw(table), n_loads):
            archive_records(batch_df, archive_uri, table)
        return define(read_archive(spark, archive_uri, table), table_name=f"'{table}'")

    archived_df = union_all(
        run_concurrently(spark, archive_table, DATE_COLUMNS).values()
    )
    aggregations = {"n_rows": "count(*)", "min_seq": "min(seq)", "max_seq": "max(seq)"}
    return summarize(archived_df, ["table_name", "data_month"], **aggregations)


def archive_records(df: DataFrame, archive_uri: str, table: str) -> None:
    """Append the first record of each new key to ``<table>/data_month=<month>``.

    Keys are deduplicated across all months. Each load is staged, then moved into place as one
    ``load=<id>`` directory per month. Months without new rows are therefore untouched, reruns are
    idempotent, and a failed write leaves the archive unchanged. An interruption between moves
    exposes only some of the new months until the next call, which first commits the rest.
    """
    spark = df.sparkSession
    key_columns = list(TABLES[table].key)
    archive_dir = Location(spark, archive_uri)
    _commit_staged_loads(archive_dir, table)
    existing_keys_df = read_archive(spark, archive_uri, table).select(key_columns)
    new_df = first_per_key(df, key_columns).join(
        existing_keys_df, key_columns, "left_anti"
    )
    dated_df = new_df.selectExpr(
        *TABLES[table].columns, f"{month_partition_expr(table)} AS data_month"
    )
    staging_dir = archive_dir / f"_staging/{table}/{uuid.uuid4().hex}"
    dated_df.hint("rebalance", "data_month").write.parquet(
        staging_dir.uri, partitionBy="data_month"
    )
    _commit_staged_loads(archive_dir, table)


def _commit_staged_loads(archive_dir: Location, table: str) -> None:
    staging_dir = archive_dir / f"_staging/{table}"
    for load_id in staging_dir.names():
        if "_SUCCESS" in (names := (staging_dir / load_id).names()):
            for month in (name for name in names if name.startswith("data_month=")):
                (staging_dir / f"{load_id}/{month}").move_to(
                    archive_dir / f"{table}/{month}/load={load_id}"
                )


def read_archive(spark: SparkSession, archive_uri: str, table: str) -> DataFrame:
    """Read an archived table with its ``data_month`` column, which supports partition pruning."""
    schema = f"{TABLES[table].ddl}, data_month string"
    table_dir = Location(spark, f"{archive_uri}/{table}")
    if not table_dir.exists():
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(f"{schema}, load string").parquet(table_dir.uri).drop("load")
    )
