"""Read and write CSV files with a header, where quotes inside a quoted field are escaped by doubling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from panelmend.functions.rules import sentinel_to_null
from panelmend.operators.names import quoted
from panelmend.operators.tables import union_by_name
from panelmend.sources.file_order import number_in_file_order
from panelmend.sources.storage import join_path, overwrite_writer

# Whole-field values that are read as null in raw files; the same as the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Multiline CSV files are not splittable across tasks, so cap the size of each output file.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    na_values: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
    row_number: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header. Strings in `na_values` are read as null.

    Without a `schema` every column is a string; with one, a mismatched header is an error. `multi_line` allows line
    breaks inside quotes, but uses one task per file. `row_number` names an added column of row numbers in file order.
    """
    df = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=multi_line
    ).csv(path, schema=schema)
    if row_number:
        df = number_in_file_order(df, row_number)
    return tokens_to_null(df, na_values) if na_values else df


def tokens_to_null(
    df: DataFrame, na_values: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    tokens = [lit(token) for token in na_values]
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    return df.withColumns(
        {name: sentinel_to_null(col(quoted(name)), tokens) for name in string_cols}
    )


def read_landing_csv(
    spark: SparkSession,
    folder: str,
    sources: Mapping[str, str],
    multi_line: bool = False,
) -> DataFrame:
    """Union several CSV sources by column name, as strings. `sources` maps each `src` label to a name in `folder`.

    `row_no` numbers the rows of each source in file order.
    """
    scan = partial(csv_scan, spark, multi_line=multi_line, row_number="row_no")
    return union_by_name(
        scan(join_path(folder, name)).withColumn("src", lit(src))
        for src, name in sources.items()
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV part files. Nulls and empty strings both become empty fields; nothing is trimmed."""
    overwrite_writer(df, path).options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. Only empty fields are null, so strings such as `NA` are preserved."""
    return csv_scan(spark, path, schema, na_values=(), multi_line=True)
