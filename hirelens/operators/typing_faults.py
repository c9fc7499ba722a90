"""Detection of values that would silently become null when a table is cast to its declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType, StructType

from hirelens import schemas
from hirelens.functions.numbers import finite_or_null, numeric_text_or_null
from hirelens.sources.csv_files import NULL_TOKENS

CAST_ERROR_COLUMNS = ("column_name", "given_text", "reason")
CAST_ERRORS_SCHEMA = ArrayType(
    schemas.build_schema(**dict.fromkeys(CAST_ERROR_COLUMNS, schemas.TEXT))
)


def get_columns_to_cast(df: DataFrame, schema: StructType) -> list[str]:
    """Return the columns of ``schema`` that have a different type in ``df``, ignoring casts to string, which cannot fail."""
    source_types = {field.name: field.dataType for field in df.schema}
    return [
        field.name
        for field in schema
        if field.name in source_types
        and field.dataType not in (source_types[field.name], schemas.TEXT)
    ]


def find_cast_errors(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the ``column_name``, ``given_text`` and ``reason`` of each value that cannot be cast to ``schema``.

    The schema's first column, cast to its declared type, identifies the source row. The reasons are 'not_a_number',
    'not_whole', 'too_large' and 'not_a_date'. Nulls, empty strings and null tokens are not errors, nor are
    decimal places beyond the target type's scale.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    id_field = schema.fields[0]
    checks = [
        F.struct(
            F.lit(name),
            F.col(name).cast("string"),
            _cast_error_reason(name, source_types[name], schema[name].dataType),
        )
        for name in get_columns_to_cast(df, schema)
    ]
    typed_id = schemas.try_cast_column(
        id_field.name, source_types[id_field.name], id_field.dataType
    )
    return df.select(
        typed_id, F.inline(F.array(*checks).cast(CAST_ERRORS_SCHEMA))
    ).filter("reason IS NOT NULL")


def _cast_error_reason(
    name: str, source_type: DataType, target_type: DataType
) -> Column:
    text = F.col(name).cast("string")
    cast_value = schemas.try_cast_column(name, source_type, target_type)
    reason = F.when(text.isNull() | text.isin("", *NULL_TOKENS), None)
    if not isinstance(target_type, NumericType):
        return reason.when(cast_value.isNull(), "not_a_date")
    number = finite_or_null(numeric_text_or_null(text).try_cast("double"))
    reason = reason.when(number.isNull(), "not_a_number")
    if isinstance(target_type, IntegralType):
        return reason.when(number.try_cast(target_type).isNull(), "too_large").when(
            ~cast_value.eqNullSafe(number), "not_whole"
        )
    return reason.when(cast_value.isNull(), "too_large")
