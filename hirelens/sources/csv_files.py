"""Read and write UTF-8 CSV with a header row, in the dialect used by spreadsheets and DataFrame libraries.

Quotes are escaped by doubling, backslashes are literal, and quoted fields may span lines. Spark's
defaults differ on all three and also trim values, so all CSV I/O goes through this module.
Multiline CSV is not splittable, so each file is read by one task; deliver large feeds as multiple files.
"""

import csv
from collections.abc import Sequence
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirelens.runtime import create_scratch_dir
from hirelens.sources import files

# Strings treated as null, in addition to the empty string.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {**CSV_DIALECT, "multiLine": True, "enforceSchema": False}
MAX_HEADER_BYTES = 1 << 16
SCAN_POSITION_COLUMN = "_place"


def scan_position() -> Column:
    """Return a row's position in a file scan: its file path, block offset and a monotonically increasing ID."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line"),
    )


def read_header_line(spark: SparkSession, path: str) -> bytes:
    """Return the first line of the first file in ``path``, without the trailing LF."""
    first_bytes = files.read_first_bytes(spark, path, MAX_HEADER_BYTES)
    if len(first_bytes) == MAX_HEADER_BYTES and b"\n" not in first_bytes:
        raise ValueError(
            f"The header of {path} does not end within {MAX_HEADER_BYTES} bytes"
        )
    return first_bytes.partition(b"\n")[0]


def read_csv(
    spark: SparkSession,
    *paths: str,
    null_words: Sequence[str] = NULL_TOKENS,
    with_place: bool = False,
) -> DataFrame:
    """Read CSV files or directories as string columns, treating empty fields and ``null_words`` as null.

    All files must have the same header. A mismatch fails the read, whereas by default Spark would
    bind the columns by position. ``with_place`` adds each row's position as ``SCAN_POSITION_COLUMN``.
    """
    header = read_header_line(spark, paths[0])
    columns = next(csv.reader([header.decode("utf-8-sig")]))
    rows = _scan(spark, list(paths), header, columns, with_place)
    return replace_null_tokens(rows, columns, null_words) if null_words else rows


def _scan(
    spark: SparkSession,
    paths: list[str],
    header: bytes,
    columns: list[str],
    with_place: bool,
) -> DataFrame:
    # Split records on LF only, because Spark rewrites quoted CRLF when CRLF is the line separator. In a
    # CRLF file, this leaves a trailing CR on each record's last field unless that field is quoted.
    is_crlf = header.endswith(b"\r")
    raw_columns = (
        [*columns[:-1], columns[-1] + "\r"]
        if is_crlf and not header.endswith(b'"\r')
        else columns
    )
    rows = spark.read.csv(
        paths,
        StructType([StructField(name, StringType()) for name in raw_columns]),
        **READ_OPTIONS,
    )
    rows = (
        rows.withColumn(SCAN_POSITION_COLUMN, scan_position()) if with_place else rows
    )
    return (
        _strip_carriage_returns(
            rows.withColumnRenamed(raw_columns[-1], columns[-1]), columns
        )
        if is_crlf
        else rows
    )


def _strip_carriage_returns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip the trailing CR from the last column, and drop blank lines that contain only a CR."""
    first_col, *other_cols = [F.col(_quote_identifier(name)) for name in columns]
    is_blank = (
        first_col.eqNullSafe("\r") & F.coalesce(*other_cols, F.lit(None)).isNull()
    )
    stripped_last_col = F.nullif(
        F.regexp_replace(_quote_identifier(columns[-1]), r"\r\z", ""), F.lit("")
    )
    return rows.filter(~is_blank).withColumn(columns[-1], stripped_last_col)


def replace_null_tokens(
    rows: DataFrame, columns: Sequence[str], null_words: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace exact matches of ``null_words`` with null in the given string ``columns``."""
    null_tokens = F.lit(np.array(null_words))
    cols_by_name = {name: F.col(_quote_identifier(name)) for name in columns}
    return rows.withColumns(
        {
            name: F.when(~F.array_contains(null_tokens, col), col)
            for name, col in cols_by_name.items()
        }
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files. Nulls are written as empty fields and dates as YYYY-MM-DD."""
    files.require_safe_overwrite(rows.sparkSession, path)
    rows.write.csv(path, mode="overwrite", emptyValue="", **CSV_DIALECT)


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a DataFrame to a single CSV file at ``path``. Use only for data known to be small."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "csv")
    write_csv(rows.coalesce(1), scratch_dir)
    files.copy_single_data_file(rows.sparkSession, scratch_dir, path)


def write_stage(
    rows: DataFrame, staging_dir: str, name: str | None = None
) -> str | None:
    """Overwrite the staged CSV dataset ``name`` in ``staging_dir`` and return its path.

    The default name is based on the current UTC time. If the input is empty, nothing is written,
    any existing dataset with that name is kept, and None is returned.
    """
    if rows.isEmpty():
        return None
    path = files.join(staging_dir, name or f"jobs_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}")
    write_csv(rows, path)
    return path
