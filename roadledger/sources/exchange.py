"""Lossless import and export of tables as CSV or JSON Lines."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.keys import define
from roadledger.session import materialize
from roadledger.sources.dataset import Dataset, build_raw_table_entry
from roadledger.sources.formats import FORMAT_OPTIONS, empty_strings_to_null, parse_csv
from roadledger.sources.output import Changes
from roadledger.sources.quoting import read_csv_records
from roadledger.sources.schema import TABLES


def export_table(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to the new directory ``path`` as UTF-8 text, with timezone-naive timestamps."""
    df.write.options(**FORMAT_OPTIONS[file_format]).save(path, format=file_format)


def import_table(
    spark: SparkSession, path: str, table: str, file_format: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the text files at ``path``; return typed rows and corrupt lines with their source file.

    Always uses the declared schema, without inference or constraint checks. A CSV line with an
    unclosed quote counts as one corrupt record, and the following lines are parsed normally.
    """
    schema = f"{TABLES[table].ddl}, line string"
    options = FORMAT_OPTIONS[file_format] | {"columnNameOfCorruptRecord": "line"}
    if file_format == "csv":
        parsed = parse_csv(read_csv_records(spark, path), schema, options)
        parsed = define(parsed, line="IF(is_whole AND line IS NULL, NULL, text)").drop(
            "text"
        )
    else:
        parsed = (
            spark.read.schema(schema).options(**options).load(path, format=file_format)
        )
        parsed = define(parsed, file="_metadata.file_path")
    # Spark only detects malformed values in the columns a query reads, so parse them all up front.
    parsed = materialize(parsed)
    corrupt_records = parsed.filter("line IS NOT NULL").select("file", "line")
    return empty_strings_to_null(parsed.filter("line IS NULL"), table), corrupt_records


def import_lots_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all lots as CSV, re-import the files, and return the typed rows.

    Publishes ``lots`` and a ``quarantine`` table of corrupt records.
    """
    return _export_and_import(spark, data_dir, out_dir, "lots", "csv")


def import_shipments_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all shipments as JSON Lines, re-import the files, and return the typed rows.

    Publishes ``shipments`` and a ``quarantine`` table of corrupt records.
    """
    return _export_and_import(spark, data_dir, out_dir, "shipments", "json")


def _export_and_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: str,
    file_format: str,
) -> DataFrame:
    data = Dataset(spark, data_dir)
    output = data.open_output(out_dir)
    run_key = data.run_key("exchange", table, file_format)

    def plan_changes() -> Changes:
        export_dir = (
            output.folder / f"export/{uuid.uuid4().hex[:8]}/{table}.{file_format}"
        )
        export_table(data.raw(table), export_dir.uri, file_format)
        imported, corrupt_records = import_table(
            spark, export_dir.uri, table, file_format
        )
        return Changes(
            append={table: imported}, replace={"quarantine": corrupt_records}
        )

    output.commit_once(
        plan_changes,
        run_key,
        base={**data.files, table: build_raw_table_entry(table, {})},
    )
    return output.read(table)
