"""Mapping source columns to warehouse types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

_PASSTHROUGH_TYPES = (
    BooleanType,
    DecimalType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def warehouse_type(source_type: DataType) -> DataType:
    """Return the warehouse type: integers widen to long, floats to double, and unsupported types become string."""
    if isinstance(source_type, IntegralType):
        return LongType()
    if isinstance(source_type, (FloatType, DoubleType)):
        return DoubleType()
    return source_type if isinstance(source_type, _PASSTHROUGH_TYPES) else StringType()


def warehouse_schema(source_schema: StructType) -> StructType:
    """Return the warehouse table schema for a source schema."""
    return StructType(
        [
            StructField(field.name, warehouse_type(field.dataType))
            for field in source_schema
        ]
    )


def as_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a `StructType`, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def conform_schema(df: DataFrame, target: StructType | str | None = None) -> DataFrame:
    """Cast ``df`` to the ``target`` schema, which defaults to its own `warehouse_schema`.

    Missing columns are filled with null. Columns not in ``target`` raise a `ValueError`, because their
    data would be lost.
    """
    target = warehouse_schema(df.schema) if target is None else as_struct_type(target)
    source_types = {field.name: field.dataType for field in df.schema}
    if extra_cols := [name for name in source_types if name not in target.names]:
        raise ValueError(f"the target has no column for {', '.join(extra_cols)}")
    return df.select(
        [_cast_field(field, source_types.get(field.name)) for field in target]
    )


def with_declared_types(df: DataFrame, declared_schema: StructType | str) -> DataFrame:
    """Apply the names and types of ``declared_schema``, matching columns case-insensitively.

    Undeclared columns follow unchanged. Source ``timestamp_ntz`` columns keep their type instead of becoming strings.
    """
    fields = {field.name.lower(): field for field in as_struct_type(declared_schema)}
    extra_cols = [name for name in df.columns if name.lower() not in fields]
    names = [*(field.name for field in fields.values()), *extra_cols]
    ordered = df.select(*map(quoted, names)).toDF(*names)
    keep_type = [
        field.name in extra_cols or field.dataType == TimestampNTZType()
        for field in ordered.schema
    ]
    target_fields = [
        field if keep else fields[field.name.lower()]
        for field, keep in zip(ordered.schema, keep_type)
    ]
    return conform_schema(ordered, StructType(target_fields))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_schema(spark.range(0).limit(0).select(), schema)


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _cast_field(field: StructField, source_type: DataType | None) -> Column | str:
    if source_type == field.dataType:
        return quoted(field.name)
    value = F.lit(None) if source_type is None else F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        if isinstance(source_type, _NESTED_TYPES):
            value = F.to_json(value)
        elif isinstance(source_type, BinaryType):
            value = F.hex(value)
    return value.cast(field.dataType).alias(field.name)
