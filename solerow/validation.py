"""Schema checks that make a job fail fast instead of hours into a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from solerow.errors import SchemaError


def require_columns(df: DataFrame, **column_args: Sequence[str]) -> None:
    """Check that each argument, such as ``keys=[...]``, lists one or more columns of ``df``."""
    available = df.columns
    for arg_name, names in column_args.items():
        if isinstance(names, str) or not names:
            raise SchemaError(
                f"{arg_name} must be a non-empty list of column names, got {names!r}"
            )
        missing = [name for name in names if name not in available]
        if missing:
            raise SchemaError(
                f"unknown columns {missing} in {arg_name}; the table has {available}"
            )


def require_comparable(df: DataFrame, **column_args: Sequence[str]) -> None:
    """Run ``require_columns`` and check that the column types support equality and ordering."""
    require_columns(df, **column_args)
    for arg_name, names in column_args.items():
        for name in names:
            data_type = df.schema[name].dataType
            if not is_comparable(data_type):
                raise SchemaError(
                    f"column {name!r} in {arg_name} has type {data_type.simpleString()}; "
                    "map and variant values cannot be compared"
                )


def require_same_schema(expected: StructType, actual: StructType) -> None:
    """Check that column names and types match, ignoring column order and nullability."""
    expected_types = _types_by_name(expected)
    actual_types = _types_by_name(actual)
    differences = [
        f"{name}: expected {expected_types.get(name, 'no column')}, found {actual_types.get(name, 'no column')}"
        for name in sorted(expected_types.keys() | actual_types.keys())
        if expected_types.get(name) != actual_types.get(name)
    ]
    if differences:
        raise SchemaError(
            "columns differ in name or type (" + "; ".join(differences) + ")"
        )


def is_comparable(data_type: DataType) -> bool:
    """Return True if the type contains no map or variant at any nesting level."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
