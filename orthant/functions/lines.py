"""Formatting and parsing of text report lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Downstream consumers of the reports depend on these exact formats.
SIZE_FORMAT = "Number of elements: %d"
REPORT_FORMAT = "%s(%s): %s greater elements."
CHECK_FORMAT = "%s, %s has %s greater points."

_INTEGER = "(-?[0-9]+)"


def report_line(
    id_column: str, axes: Sequence[str], count_column: str = "greater_count"
) -> Column:
    """A point's result, such as ``31(5, -7): 1 greater elements.``"""
    return _line(REPORT_FORMAT, id_column, axes, count_column)


def check_line(
    id_column: str, axes: Sequence[str], count_column: str = "greater_count"
) -> Column:
    """A probe's audited result, such as ``31, 5, -7 has 1 greater points.``"""
    return _line(CHECK_FORMAT, id_column, axes, count_column)


def _line(
    template: str, id_column: str, axes: Sequence[str], count_column: str
) -> Column:
    """Render ``template`` by concatenation, which is much faster than ``format_string``."""
    point_id = F.coalesce(F.col(id_column).cast("string"), F.lit("null"))
    coordinates = F.concat_ws(", ", *[F.col(name).cast("string") for name in axes])
    prefix, after_id, after_coordinates, suffix = map(F.lit, template.split("%s"))
    return F.concat(
        prefix, point_id, after_id, coordinates, after_coordinates, count_column, suffix
    )


def parse_report_line(line: str, axes: Sequence[str]) -> dict[str, Column]:
    """Parse a report line into ``point_id``, the axes and ``greater_count``; null if malformed."""
    coordinates = ", ".join([_INTEGER] * len(axes))
    pattern = _full_line_regex(REPORT_FORMAT) % (_INTEGER, coordinates, _INTEGER)
    types = {
        "point_id": "bigint",
        **dict.fromkeys(axes, "int"),
        "greater_count": "bigint",
    }
    return {
        name: _number(line, pattern, group, sql_type)
        for group, (name, sql_type) in enumerate(types.items(), 1)
    }


def parse_size_line(line: str) -> Column:
    """Parse the point count from a report's size line, returning null for any other line."""
    return _number(
        line, _full_line_regex(SIZE_FORMAT).replace("%d", _INTEGER), 1, "bigint"
    )


def _number(line: str, pattern: str, group: int, sql_type: str) -> Column:
    # Failed casts are slow, so turn non-matching lines into null before casting.
    return F.nullif(F.regexp_extract(line, pattern, group), F.lit("")).try_cast(
        sql_type
    )


def _full_line_regex(template: str) -> str:
    return rf"\A{re.escape(template)}\z"
