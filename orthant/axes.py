"""Axes: the columns on which rows are compared, with their direction and tie handling."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from orthant.functions.keys import quoted

_ORDERED_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)
_INT_TYPES = (ByteType, ShortType, IntegerType)
_FLOATS = (FloatType, DoubleType)


@dataclass(frozen=True)
class Axis:
    """A column to compare on. A plain column name is shorthand for ``Axis(name)``.

    ``minimize`` treats smaller values as better. ``strict`` requires a dominator to be strictly
    better on this axis; by default a tie is enough.
    """

    name: str
    minimize: bool = False
    strict: bool = False

    def best_first(self) -> Column:
        """Return the sort expression that puts the best value first."""
        return F.asc(self.name) if self.minimize else F.desc(self.name)


Axes = Sequence[str | Axis]


def normalize_axes(axes: Axes) -> list[Axis]:
    """Convert a mix of column names and ``Axis`` objects to ``Axis`` objects."""
    if isinstance(axes, str):
        raise TypeError(f"axes must be a list of columns, got the string {axes!r}")
    return [axis if isinstance(axis, Axis) else Axis(axis) for axis in axes]


def axis_names(axes: Axes) -> list[str]:
    """Return the column name of each axis."""
    return [axis.name for axis in normalize_axes(axes)]


def reverse_axes(axes: Axes) -> list[Axis]:
    """Flip the direction of each axis, which inverts the dominance relation."""
    return [replace(axis, minimize=not axis.minimize) for axis in normalize_axes(axes)]


def to_strict_axes(axes: Axes) -> list[Axis]:
    """Return the axes with ``strict`` set on each, so that ties do not count."""
    return [replace(axis, strict=True) for axis in normalize_axes(axes)]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless ``df`` has all the named columns."""
    columns = df.columns
    missing = [name for name in names if name not in columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {columns}")


def resolve_axes(df: DataFrame, axes: Axes) -> list[Axis]:
    """Resolve the axes against the schema of ``df``, rejecting missing or unorderable columns.

    Strings are rejected too: numbers loaded as strings would silently sort "10" before "9".
    """
    names = axis_names(axes)
    if not names or len(set(names)) < len(names):
        raise ValueError(f"need one or more different axes, got {names}")
    _require_types(df, names, _ORDERED_TYPES, "a number, a date or a timestamp")
    return normalize_axes(axes)


def require_int_axes(df: DataFrame, names: Sequence[str]) -> None:
    """Require integer axes of at most 32 bits, for operators that need exact arithmetic."""
    _require_types(df, names, _INT_TYPES, "an integer of at most 32 bits")


def drop_missing_coordinates(df: DataFrame, axes: Axes) -> DataFrame:
    """Drop rows with a null or NaN on any axis."""
    return drop_missing_values(df, axis_names(resolve_axes(df, axes)))


def drop_missing_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the named columns."""
    require_columns(df, names)
    fields = [df.schema[name] for name in names]
    # Unlike ``dropna``, plain null checks are pushed down to the file scan.
    not_null = [f"{quoted(f.name)} IS NOT NULL" for f in fields]
    not_nan = [
        f"NOT isnan({quoted(f.name)})"
        for f in fields
        if isinstance(f.dataType, _FLOATS)
    ]
    return df.filter(" AND ".join(not_null + not_nan) or "true")


def _require_types(
    df: DataFrame, names: Sequence[str], allowed: tuple, expected: str
) -> None:
    require_columns(df, names)
    for name in names:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, allowed):
            raise TypeError(
                f"axis {name!r} is {data_type.simpleString()}; it must be {expected}"
            )
