"""Expressions for key columns: identifier quoting, IN filters and numeric sort keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_in_integers(name: str, values: Iterable[int]) -> Column:
    """Like ``Column.isin``, but built in a single call regardless of the number of values."""
    in_list = ", ".join(map(str, values))
    return F.expr(f"{quoted(name)} IN ({in_list})" if in_list else "false")


def to_numeric_sort_key(field: StructField, descending: bool = False) -> Column:
    """Return a numeric sort key for a numeric or temporal column, reversed if ``descending``."""
    column = quoted(field.name)
    match field.dataType:
        case FractionalType():
            return F.expr(f"-{column}" if descending else column)
        case TimestampNTZType():
            # Casting to a zoned timestamp would make times in the DST gap collide with other times.
            int_expr = (
                f"({column} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND"
            )
        case TimestampType():
            int_expr = f"unix_micros({column})"
        case DateType():
            int_expr = f"unix_date({column})"
        case IntegralType():
            int_expr = column
        case _:
            raise TypeError(f"column {field.name!r} is neither numeric nor temporal")
    # The bitwise complement reverses the order of integers and, unlike negation, never overflows.
    return F.expr(f"~({int_expr})" if descending else int_expr)


def pack_int_pair(major: str, minor: str) -> Column:
    """Pack two 32-bit integers into one 64-bit integer that sorts by ``major``, then ``minor``."""
    high_bits = f"shiftleft(CAST({quoted(major)} AS bigint), 32)"
    return F.expr(f"{high_bits} | ({quoted(minor)} + {2**31}L)")


def unpack_major(packed: Column | str) -> Column:
    """Extract ``major`` from a value produced by ``pack_int_pair``."""
    return F.shiftright(packed, 32)
