"""Small synthetic tables that cover data skew and edge cases.

A third of the rows share one dataset, one location and one ID. The tables also contain nulls in
every nullable column, integer boundary values, tied timestamps and deliberately malformed CSV lines.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orthant.sources.tables import SCHEMAS
from tests.support import INT_MAX, INT_MIN

_ALL_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_type string, p_size int, p_retailprice double",
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_FIELDS = (
    *(
        "",
        '""',
        '"',
        '"7"',
        '""7""',
        " 7",
        "7 ",
        "+7",
        "007",
        "-0",
        "7.5",
        "7.",
        "7e2",
        "NaN",
    ),
    *("null", "−7", "٧", "7 ", str(INT_MAX + 1), str(INT_MIN), str(2**63)),
)
_EDGE_CASE_PRICES = (
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    0.125,
    -0.125,
    1e12,
    2.675,
)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every table to ``data_dir`` as Parquet; those missing from ``tables`` are empty."""
    for name, ddl in _ALL_SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return data_dir


def make_edge_case_tables(n: int = 400, seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_coordinate():
        if rng.random() < 0.02:
            return rng.choice([INT_MIN, INT_MAX])
        return maybe_null(
            rng.choice([0, 50 * rng.randrange(-8, 8), *rng.sample(range(-600, 600), 3)])
        )

    def random_location(n_axes):
        return (
            (0,) * n_axes
            if rng.random() < 1 / 3
            else [random_coordinate() for _ in range(n_axes)]
        )

    def maybe_hot_key(value):
        return 1 if rng.random() < 1 / 3 else value

    def random_id():
        return maybe_hot_key(rng.randrange(n) * 2**24)

    def random_dataset_id():
        return maybe_hot_key(rng.randrange(2, 7))

    def random_point(n_axes):
        return maybe_null(random_id()), *random_location(n_axes), random_dataset_id()

    def random_time():
        return datetime(2025, 3, 25) + timedelta(hours=12 * rng.randrange(24))

    def random_price():
        return rng.choice([rng.choice(_EDGE_CASE_PRICES), rng.randrange(10_000) / 100])

    def random_box():
        bounds = [
            sorted(rng.sample([INT_MIN, INT_MAX, *range(-400, 400, 50)], 2))
            for _ in range(3)
        ]
        return [
            rng.choice([bound] * 9 + [random_coordinate()])
            for pair in bounds
            for bound in pair
        ]

    def random_weight():
        return maybe_null(
            rng.choice([INT_MAX, INT_MIN, rng.randrange(-5, 50), rng.randrange(50)])
        )

    def random_change_type():
        return rng.choice([*["upsert"] * 6, *["delete"] * 3, "DELETE", "", None])

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    row_ids = range(n)
    small_table_ids = range(n // 10)
    changes = [
        (
            i,
            random_id(),
            random_change_type(),
            *random_location(2),
            random_dataset_id(),
            random_time(),
        )
        for i in range(n // 2)
    ]
    return {
        "points_2d": with_duplicates(
            [
                (
                    *random_point(2),
                    random_weight(),
                    maybe_null(random_time()),
                    maybe_null(""),
                )
                for _ in row_ids
            ]
            + [
                (None, None, None, 90, None, None, None),
                (5, 5, 5, 91, 5, random_time(), "null"),
            ]
        ),
        "points_3d": with_duplicates(
            [
                (*random_point(3), maybe_null(random_time()), maybe_null(i % 3 == 0))
                for i in row_ids
            ]
        ),
        "queries_2d": with_duplicates(
            [
                (
                    maybe_null(random_id()),
                    *random_location(2),
                    random_dataset_id() + 1,
                    maybe_null(random_time()),
                )
                for _ in row_ids
            ]
        ),
        "queries_3d": with_duplicates(
            [(maybe_null(random_id()), *random_location(3)) for _ in row_ids]
        ),
        "point_changes": with_duplicates(changes),
        "probe_points": [(i, *random_location(3)) for i in small_table_ids],
        "query_boxes": [(i, *random_box()) for i in small_table_ids]
        + [(-1, *[None] * 6)],
        "datasets": [(i, maybe_null(f"set {i}"), 3, *random_box()) for i in range(6)],
        "csv_lines_2d": _make_csv_lines(rng, ["x", "y"], n),
        "csv_lines_3d": _make_csv_lines(rng, ["x", "y", "z"], n),
        "orders": [
            (
                i,
                maybe_null(maybe_hot_key(rng.randrange(n // 3))),
                random_price(),
                maybe_null(random_time()),
            )
            for i in row_ids
        ],
        "part": [
            (
                i,
                rng.choice(["A", "a", "A ", "", None]),
                random_coordinate(),
                random_price(),
            )
            for i in row_ids
        ],
    }


def _make_csv_lines(rng: random.Random, axes: list[str], n: int) -> list[tuple]:
    columns = ["index", *axes]
    file_specs = {
        "large.csv": (columns, n // 2),
        "reordered.csv": (columns[::-1], n // 10),
        "with space+plus%41=[x].csv": (["note", *columns], n // 10),
        "_quoted {é}.csv": ([f'"{name}"' for name in columns], n // 10),
        "007": (columns, 1),
        "header only.csv": (columns, 0),
        "twice.csv": ([*columns, "x"], 5),
        "byte order mark.csv": (["﻿index", *axes], 5),
        "semicolons.csv": ([";".join(columns)], 5),
        "blank header.csv": ([""], 5),
    }

    def random_line(header: list[str]) -> str:
        fields = [str(rng.choice([0, rng.randrange(-50, 50)])) for _ in header]
        if rng.random() < 0.25:
            fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
        return ",".join(
            rng.choice(
                [fields] * 20 + [[], fields[1:], [*fields, "1"], header, columns]
            )
        )

    files = {
        name: [",".join(header), *[random_line(header) for _ in range(n_lines)]]
        for name, (header, n_lines) in file_specs.items()
    }
    files["clean.csv"] = [
        ",".join(columns),
        *[",".join([str(i)] * len(columns)) for i in (2, 3, 1)],
    ]
    files["gap.csv"] = files["clean.csv"][:-1]
    rows = [
        (name, i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))
