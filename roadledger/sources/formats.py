"""Schema-enforced readers for the declared tables in Parquet, CSV and JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.sources.quoting import read_csv_records
from roadledger.sources.schema import DATA_TABLES, TABLES, Field, get_identifier_columns

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# Options shared by readers and writers, chosen so that every value round-trips unchanged.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "lineSep": "\n",
        "escape": '"',
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def format_of(path: str) -> str:
    """Infer the format from a file or directory extension, defaulting to Parquet."""
    suffix = path.rsplit(".", 1)[-1]
    return suffix if suffix in FORMAT_OPTIONS else "parquet"


def get_bloom_filter_options(table: str) -> dict[str, object]:
    """Return Parquet write options that let identifier lookups skip unrelated row groups.

    Each row group of a data table gets Bloom filters, sized adaptively to its cardinality.
    """
    if table not in DATA_TABLES:
        return {}
    column_options = {"enabled": True, "fpp": 1e-4, "candidates.number": 10}
    return {
        "parquet.block.row.count.limit": 350_000,
        "parquet.bloom.filter.adaptive.enabled": True,
        **{
            f"parquet.bloom.filter.{setting}#{column}": value
            for column in get_identifier_columns(table)
            for setting, value in column_options.items()
        },
    }


def read_table(
    spark: SparkSession, path: str | list[str], table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``table`` with its declared schema, converting empty strings to null.

    Large files are split across tasks in every format. A malformed line fails the job;
    ``sources.exchange`` quarantines such lines instead.
    """
    return empty_strings_to_null(scan_table(spark, path, table, file_format), table)


def scan_table(
    spark: SparkSession, path: str | list[str], table: str, file_format: str
) -> DataFrame:
    """Read like `read_table`, but keep the raw values so that filters can be pushed down."""
    schema = TABLES[table].ddl
    options = FORMAT_OPTIONS[file_format] | {"mode": "FAILFAST"}
    if file_format != "csv":
        return (
            spark.read.schema(schema).options(**options).load(path, format=file_format)
        )
    text_expr = "IF(is_whole, text, raise_error('stray quote in ' || file || ': ' || text)) AS text"
    return parse_csv(
        read_csv_records(spark, path).selectExpr(text_expr), schema, options
    ).drop("text")


def parse_csv(df: DataFrame, schema: str, options: dict[str, str]) -> DataFrame:
    """Parse the ``text`` column as CSV and append the columns of ``schema``.

    A dummy trailing field is added because the parser strips NUL characters from the last field.
    """
    parsed = F.from_csv(F.concat("text", F.lit(",0")), f"{schema}, _spare int", options)
    return df.select("*", F.inline(F.array(parsed))).drop("_spare")


def empty_strings_to_null(df: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Select the declared columns of ``table``, nulling empty strings, plus ``extra_columns``."""

    def build_field_expr(field: Field, prefix: str = "") -> str:
        column = prefix + field.name
        cleaned = f"nullif({column}, '')" if field.type == "string" else column
        return f"{cleaned} AS {field.name}"

    columns = [build_field_expr(field) for field in TABLES[table].fields]
    for name, nested_table in TABLES[table].nested.items():
        fields = ", ".join(
            build_field_expr(field, f"{name}.") for field in TABLES[nested_table].fields
        )
        columns.append(f"IF({name} IS NULL, NULL, struct({fields})) AS {name}")
    return df.selectExpr("seq", *columns, *extra_columns)
