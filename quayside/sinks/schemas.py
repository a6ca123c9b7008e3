"""Conform a batch to a table's schema losslessly, matching fields by name at every nesting level.

Spark's own inserts match nested fields by position and silently truncate fractional values. This module
first reconciles the two schemas, which may require a scan of the data, and then rebuilds the rows by name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.names import column
from quayside.sinks.modes import WriteRejectedError

# Decimal precision required to represent each integral type.
_INTEGER_PRECISION = {"byte": 3, "short": 5, "integer": 10, "long": 19}
# Path to a nested value: field names, plus the markers below for array elements, map keys and map values.
_FieldPath = tuple[str | int, ...]
_ELEMENTS, _KEYS, _VALUES = range(3)


class ColumnMismatchError(WriteRejectedError):
    """Raised when a batch's columns do not match those of the target table."""


class LossyWriteError(WriteRejectedError):
    """Raised when casting to the target type would change a value."""


@dataclass(frozen=True)
class _TypeConflict:
    """A field path at which the source and target schemas have different types."""

    path: _FieldPath
    source: DataType
    target: DataType


def conform_to_schema(
    df: DataFrame, schema: StructType, table: str, allow_missing: bool = False
) -> DataFrame:
    """Cast ``df`` to exactly ``schema``. Potentially lossy casts are validated in one extra pass over the data."""
    missing = _find_missing_fields(schema, df.schema)
    extra = _find_missing_fields(df.schema, schema)
    if missing and not allow_missing:
        raise ColumnMismatchError(f"The batch for {table} lacks the columns {missing}")
    if extra:
        raise ColumnMismatchError(f"Table {table} does not have the columns {extra}")
    unsafe_casts = [
        c
        for c in _find_type_conflicts(df.schema, schema)
        if not _is_safe_cast(c.source, c.target)
    ]
    for lossy_cast in _find_matching_conflicts(df, unsafe_casts, _is_lossy_cast):
        name = _format_field_path(lossy_cast.path)
        target_type = lossy_cast.target.simpleString()
        raise LossyWriteError(
            f"Values of {name} in {table} would change if they were stored as {target_type}"
        )
    return df.select(*_cast_fields(column, df.schema, schema))


def merge_schemas(existing_df: DataFrame, batch_df: DataFrame) -> StructType:
    """Return the existing schema with the batch's new fields added at any depth and types widened to fit both.

    Integers widen to fractional types, and other primitives to strings. If a field is entirely null on
    one side, that side is ignored when choosing its type.
    """
    conflicts = list(_find_type_conflicts(batch_df.schema, existing_df.schema))
    to_widen = [c for c in conflicts if _wider_type(c.target, c.source) != c.target]
    to_widen = _find_matching_conflicts(
        batch_df, to_widen, lambda value, _: value.isNotNull()
    )
    non_null_in_both = _find_matching_conflicts(
        existing_df, to_widen, lambda value, _: value.isNotNull()
    )
    resolved_types = {
        c.path: _wider_type(c.target, c.source) if c in non_null_in_both else c.source
        for c in to_widen
    }

    def merge_types(old: DataType, new: DataType, path: _FieldPath) -> DataType:
        match old, new:
            case StructType(), StructType():
                new_fields = _fields_by_name(new)
                fields = [
                    StructField(
                        field.name,
                        merge_types(
                            field.dataType,
                            new_fields.pop(name, field).dataType,
                            (*path, name),
                        ),
                    )
                    for name, field in _fields_by_name(old).items()
                ]
                return StructType([*fields, *new_fields.values()])
            case ArrayType(), ArrayType():
                return ArrayType(
                    merge_types(old.elementType, new.elementType, (*path, _ELEMENTS))
                )
            case MapType(), MapType():
                return MapType(
                    old.keyType,
                    merge_types(old.valueType, new.valueType, (*path, _VALUES)),
                )
        return old if resolved_types.get(path) is None else resolved_types[path]

    return merge_types(existing_df.schema, batch_df.schema, ()).toNullable()


def with_new_columns(existing: StructType, incoming: StructType) -> StructType:
    """Return ``existing`` followed by the top-level columns found only in ``incoming``."""
    existing_fields = _fields_by_name(existing)
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_fields),
        ]
    ).toNullable()


def _iter_leaf_type_pairs(
    source: DataType, target: DataType, path: _FieldPath = ()
) -> Iterator[tuple[_FieldPath, DataType, DataType | None]]:
    """Yield the path, source type and target type (``None`` if missing) for each leaf of ``source``."""
    match source, target:
        case StructType(), StructType():
            target_fields = _fields_by_name(target)
            for name, field in _fields_by_name(source).items():
                yield from _iter_leaf_type_pairs(
                    field.dataType,
                    target_fields[name].dataType if name in target_fields else None,
                    (*path, name),
                )
        case ArrayType(), ArrayType():
            yield from _iter_leaf_type_pairs(
                source.elementType, target.elementType, (*path, _ELEMENTS)
            )
        case MapType(), MapType():
            yield from _iter_leaf_type_pairs(
                source.keyType, target.keyType, (*path, _KEYS)
            )
            yield from _iter_leaf_type_pairs(
                source.valueType, target.valueType, (*path, _VALUES)
            )
        case _:
            yield path, source, target


def _find_missing_fields(expected: StructType, actual: StructType) -> list[str]:
    return [
        _format_field_path(path)
        for path, _, actual_type in _iter_leaf_type_pairs(expected, actual)
        if actual_type is None
    ]


def _find_type_conflicts(
    source: StructType, target: StructType
) -> Iterator[_TypeConflict]:
    return (
        _TypeConflict(*leaf)
        for leaf in _iter_leaf_type_pairs(source, target)
        if leaf[2] is not None and leaf[1] != leaf[2]
    )


def _find_matching_conflicts(
    df: DataFrame,
    conflicts: Sequence[_TypeConflict],
    predicate: Callable[[Column, _TypeConflict], Column],
) -> list[_TypeConflict]:
    """Return the conflicts whose field has any value satisfying ``predicate``, using one pass over ``df``."""

    def any_match(value: Column, path: _FieldPath, conflict: _TypeConflict) -> Column:
        if not path:
            return predicate(value, conflict)
        segment, rest = path[0], path[1:]
        if isinstance(segment, str):
            return any_match(value[segment], rest, conflict)
        items = (
            value
            if segment == _ELEMENTS
            else F.map_keys(value) if segment == _KEYS else F.map_values(value)
        )
        return F.exists(items, lambda item: any_match(item, rest, conflict))

    if not conflicts:
        return []
    flags = df.agg(
        *(F.bool_or(any_match(column(c.path[0]), c.path[1:], c)) for c in conflicts)
    ).first()
    return [c for c, has_match in zip(conflicts, flags, strict=True) if has_match]


def _cast_fields(
    get_field: Callable[[str], Column], source: StructType, target: StructType
) -> Iterator[Column]:
    source_fields = _fields_by_name(source)
    for name, field in _fields_by_name(target).items():
        if name in source_fields:
            yield _cast_value(
                get_field(source_fields[name].name),
                source_fields[name].dataType,
                field.dataType,
            ).alias(field.name)
        else:
            yield F.lit(None).cast(field.dataType).alias(field.name)


def _cast_value(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` to ``target``, returning null where the cast is not possible."""
    match source, target:
        case _ if source.simpleString() == target.simpleString():
            return value
        case StructType(), StructType():
            return F.when(
                value.isNotNull(),
                F.struct(*_cast_fields(value.getField, source, target)),
            )
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: _cast_value(item, source.elementType, target.elementType),
            )
        case MapType(), MapType():
            value = F.transform_keys(
                value, lambda key, _: _cast_value(key, source.keyType, target.keyType)
            )
            return F.transform_values(
                value,
                lambda _, item: _cast_value(item, source.valueType, target.valueType),
            )
        case DoubleType() | FloatType(), StringType():
            integer_value = value.try_cast("decimal(18,0)")
            return F.when(
                integer_value == value, integer_value.cast("string")
            ).otherwise(value.cast("string"))
    return (
        value.try_cast(target)
        if _is_castable(source, target)
        else F.lit(None).cast(target)
    )


def _is_lossy_cast(value: Column, conflict: _TypeConflict) -> Column:
    if not _is_castable(conflict.source, conflict.target):
        return value.isNotNull()
    converted = _cast_value(value, conflict.source, conflict.target)
    return ~_cast_value(converted, conflict.target, conflict.source).eqNullSafe(value)


def _is_castable(*dtypes: DataType) -> bool:
    return not any(map(_is_nested, dtypes)) and (
        any(isinstance(dtype, StringType) for dtype in dtypes)
        or all(isinstance(dtype, NumericType) for dtype in dtypes)
        or all(dtype.typeName().startswith(("date", "timestamp")) for dtype in dtypes)
    )


def _is_safe_cast(source: DataType, target: DataType) -> bool:
    if isinstance(target, DoubleType):
        return source.typeName() in ("void", "byte", "short", "integer", "float")
    return isinstance(source, NullType) or _wider_type(source, target) == target


def _wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return the common wider type, if any. Widening to double may lose precision for numbers with many digits."""
    dtypes = left, right
    if any(
        _is_nested(dtype) or isinstance(dtype, BinaryType | NullType)
        for dtype in dtypes
    ):
        return None
    if not all(isinstance(dtype, NumericType) for dtype in dtypes):
        return StringType()
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return max(dtypes, key=lambda kind: _INTEGER_PRECISION[kind.typeName()])
    if any(isinstance(dtype, DoubleType | FloatType) for dtype in dtypes):
        return DoubleType()
    decimals = [
        (
            t
            if isinstance(t, DecimalType)
            else DecimalType(_INTEGER_PRECISION[t.typeName()])
        )
        for t in dtypes
    ]
    scale = max(t.scale for t in decimals)
    integer_digits = max(t.precision - t.scale for t in decimals)
    return (
        DecimalType(integer_digits + scale, scale)
        if integer_digits + scale <= 38
        else None
    )


def _is_nested(kind: DataType) -> bool:
    return isinstance(kind, StructType | ArrayType | MapType)


def _fields_by_name(struct: StructType) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in struct}
    if len(fields) < len(struct):
        raise ColumnMismatchError(f"The names {struct.names} are not all different")
    return fields


def _format_field_path(path: _FieldPath) -> str:
    return ".".join(segment for segment in path if isinstance(segment, str))
