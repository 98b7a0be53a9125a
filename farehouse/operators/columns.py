"""Schema-wide operators for numeric cleanup and schema evolution."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"if(abs(`{name}`) < double('inf'), `{name}`, NULL) AS `{name}`"
                if dtype in ("double", "float")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


@dataclass(frozen=True)
class SchemaChange:
    """The names of the columns added, removed or retyped between a stored schema and a target schema."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    @classmethod
    def between(
        cls, stored_schema: StructType, target_schema: StructType
    ) -> SchemaChange:
        old_types = {field.name: field.dataType for field in stored_schema}
        new_types = {field.name: field.dataType for field in target_schema}
        return cls(
            added=tuple(name for name in new_types if name not in old_types),
            removed=tuple(name for name in old_types if name not in new_types),
            retyped=tuple(
                name
                for name in new_types
                if name in old_types and old_types[name] != new_types[name]
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def sync_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to `schema`, matching columns by name.

    Missing columns are filled with null. Values that cannot be cast without loss also become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _cast_column(
                field.name, source_types.get(field.name), field.dataType
            ).alias(field.name)
            for field in schema
        )
    )


def widen_numeric_types(df: DataFrame, other_schema: StructType | None) -> DataFrame:
    """Widen each numeric column to a type that also fits the column of the same name in `other_schema`."""
    other_types = {field.name: field.dataType for field in other_schema or ()}
    target_schema = StructType(
        [
            StructField(
                field.name, _get_wider_type(field.dataType, other_types.get(field.name))
            )
            for field in df.schema
        ]
    )
    return (
        sync_columns(df, target_schema)
        if SchemaChange.between(df.schema, target_schema)
        else df
    )


def _get_wider_type(left: DataType, right: DataType | None) -> DataType:
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return max(
            left, right, key=lambda dtype: _INTEGER_TYPES.index(dtype.simpleString())
        )
    return (
        DoubleType()
        if left != right
        and isinstance(left, NumericType)
        and isinstance(right, NumericType)
        else left
    )


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        return lit(None).cast(target_type)
    value = col(name)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        # An unguarded cast would truncate fractions and clamp 2^63 to the maximum bigint.
        return when((value % 1 == 0) & (value < 2.0**63), value.try_cast(target_type))
    return value if source_type == target_type else value.try_cast(target_type)
