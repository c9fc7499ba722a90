"""Read Parquet or CSV with a declared schema, and write Parquet."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens import schemas
from hirelens.operators.bounded import broadcast_if_small
from hirelens.runtime import create_local_df, materialize
from hirelens.schemas import conform_to_schema
from hirelens.sources import files
from hirelens.sources.csv_files import (
    SCAN_POSITION_COLUMN,
    read_header_line,
    scan_position,
    read_csv,
)

PARQUET_MAGIC = b"PAR1"

# The ordering columns that each ingest job writes for raw listings. The first set that is fully present is used.
LISTING_ORDERS = (
    ("row_no",),
    ("src_ord", "salary_ord"),
    ("page_id", "card_no"),
    ("src_ord",),
)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a table is Parquet rather than CSV, based on its magic bytes instead of its file extension."""
    return files.read_first_bytes(spark, path, len(PARQUET_MAGIC)) == PARQUET_MAGIC


def read_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored types, or a CSV table as strings."""
    return (
        spark.read.parquet(path) if is_parquet(spark, path) else read_csv(spark, path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet or CSV table with exactly the columns of ``schema``. See :func:`conform_to_schema`."""
    return conform_to_schema(read_as_stored(spark, path), schema)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep: Column | None = None,
    shorten: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like :func:`read_table`, for a feed whose first declared column is its row position.

    If the column is missing, as in third-party downloads, positions are assigned in file order. ``keep`` is a
    row filter, and ``shorten`` maps column names to replacement expressions. Both are applied before anything
    is materialized, and neither affects row positions.
    """
    df, from_parquet = _scan(spark, path)
    return _conform_with_order_columns(
        df,
        from_parquet,
        schema.names[:1],
        StructType(schema.fields[1:]),
        keep=keep,
        shorten=shorten,
    )


def read_listings(spark: SparkSession, path: str) -> tuple[DataFrame, tuple[str, ...]]:
    """Read the output of any ingest job and return it with the names of its ordering columns.

    ``seniority`` and ``date_posted`` are optional. Salary bounds keep their stored type, string or numeric.
    """
    df, from_parquet = _scan(spark, path)
    order_cols = next(
        (names for names in LISTING_ORDERS if set(names) <= set(df.columns)),
        LISTING_ORDERS[-1],
    )
    salary_types = {
        field.name: field.dataType
        for field in df.schema
        if field.name in ("salary_min", "salary_max")
    }
    schema = schemas.build_schema(schemas.LISTING, **salary_types)
    return (
        _conform_with_order_columns(
            df, from_parquet, order_cols, schema, optional=("seniority", "date_posted")
        ),
        order_cols,
    )


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, positions_after: int
) -> DataFrame:
    """Like :func:`read_feed`, for individual CSV files whose headers may differ. Empty files are skipped."""
    paths_by_header = defaultdict(list)
    for path in paths:
        if files.size(spark, path):
            paths_by_header[read_header_line(spark, path)].append(path)
    position_col = schema.names[0]
    feed_dfs = [create_local_df(spark, [], schema)]
    unnumbered_dfs = []
    for group_paths in paths_by_header.values():
        df = read_csv(spark, *group_paths, with_place=True)
        if position_col in df.columns:
            feed_dfs.append(conform_to_schema(df, schema))
        else:
            unnumbered_dfs.append(
                conform_to_schema(
                    df,
                    StructType([*schema.fields[1:], df.schema[SCAN_POSITION_COLUMN]]),
                )
            )
    if unnumbered_dfs:
        numbered_df = _conform_with_order_columns(
            reduce(DataFrame.union, unnumbered_dfs),
            False,
            [position_col],
            StructType(schema.fields[1:]),
        )
        feed_dfs.append(
            numbered_df.withColumn(position_col, F.col(position_col) + positions_after)
        )
    return reduce(DataFrame.union, feed_dfs)


def _scan(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """Return the stored table with ``SCAN_POSITION_COLUMN`` added, and whether it is Parquet."""
    if is_parquet(spark, path):
        return (
            spark.read.parquet(path).withColumn(SCAN_POSITION_COLUMN, scan_position()),
            True,
        )
    return read_csv(spark, path, with_place=True), False


def _conform_with_order_columns(
    df: DataFrame,
    from_parquet: bool,
    order_cols: Sequence[str],
    schema: StructType,
    optional: Collection[str] = (),
    keep: Column | None = None,
    shorten: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Conform ``df`` to ``order_cols`` followed by ``schema``, deriving a missing ordering column from file order.

    Jobs scan their input more than once, so CSV is parsed once and materialized as Parquet.
    """
    keep = F.lit(True) if keep is None else keep
    if set(order_cols) <= set(df.columns):
        df = conform_to_schema(
            df,
            schemas.build_schema(
                schemas.build_schema(**dict.fromkeys(order_cols, schemas.LONG)), schema
            ),
            optional,
        )
        df = df.filter(keep).withColumns(dict(shorten or {}))
        return df if from_parquet else materialize(df, "landed")

    # Filtered-out rows still affect the positions of later rows, so store their scan position but not their data.
    df = conform_to_schema(
        df, StructType([*schema, df.schema[SCAN_POSITION_COLUMN]]), optional
    ).withColumn("_kept", keep)
    payload = F.when(F.col("_kept"), F.struct(*schema.names))
    df = df.withColumns(dict(shorten or {})).select(
        SCAN_POSITION_COLUMN, payload.alias("row")
    )
    return (
        _add_file_order_position(materialize(df, "landed"), *order_cols)
        .filter("row IS NOT NULL")
        .select(*order_cols, "row.*")
    )


def _add_file_order_position(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based position column, ordered by file name and then position in the file, without shuffling rows."""
    lines_df = df.withColumns(
        {
            "_block": F.col(SCAN_POSITION_COLUMN).dropFields("line"),
            "_line": F.col(SCAN_POSITION_COLUMN)["line"],
        }
    )
    blocks_df = lines_df.groupBy("_block").agg(
        F.expr("min(_line) AS first"), F.expr("max(_line) - min(_line) + 1 AS span")
    )
    # The unpartitioned window holds only one row per file block.
    offsets_df = blocks_df.selectExpr(
        "_block", "sum(span) OVER (ORDER BY _block) - span - first + 1 AS _shift"
    )
    return lines_df.join(broadcast_if_small(offsets_df), "_block").withColumn(
        name, F.expr("_line + _shift")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table."""
    files.require_safe_overwrite(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
