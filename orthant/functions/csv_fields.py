"""Parsing for the strict CSV dialect of point files.

Lines are split at every comma, and one pair of enclosing double quotes is stripped from each field.
Whitespace is not trimmed, and numbers must use ASCII digits. Spark's CSV reader is more permissive
(it reads ``" 7"`` as 7) and applies one header to all files, so lines are read as text and parsed
here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'(?<![^,])"([^,]*)"(?![^,])'
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# From narrowest to widest: each type can hold all values of those before it.
FIELD_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. A blank line has one empty field."""
    unquoted = F.when(line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "$1"))
    return F.split(unquoted.otherwise(line), ",")


def to_integer(field: Column, sql_type: str) -> Column:
    """Cast a field to ``int`` or ``bigint``, returning null if it is malformed or out of range."""
    return F.when(field.rlike(_INTEGER), field.try_cast(sql_type))


def infer_type_index(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of a field's narrowest type, or null if it is empty."""
    return (
        F.when(to_integer(field, "int").isNotNull(), 0)
        .when(to_integer(field, "bigint").isNotNull(), 1)
        .when(field.rlike(_DECIMAL), 2)
        .when(field != "", 3)
    )
