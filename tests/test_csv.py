"""Tests for reading, validating, writing and generating CSV files. Corrupt lines are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orthant.operators.csv_lines import parse_lines
from orthant.sources import filesystem
from orthant.sources.csv_files import (
    publish_datasets,
    read_lines,
    read_points_csv,
    read_exported_points,
    write_line_files,
    write_points_csv,
)
from orthant.sources.generate import (
    COARSE_BOUNDS_3D,
    DEFAULT_BOUNDS_2D,
    generate_points,
)
from tests.guarantees import assert_uniform_points
from tests.support import INT_MAX, INT_MIN, to_multiset, configured

XY = ["x", "y"]
_SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 300,
    "spark.sql.files.openCostInBytes": 1,
}


def create_lines_df(spark, lines_by_file):
    rows = [
        (name, i + 1, line)
        for name, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(
        rows[::-1], "file_name string, line_no long, line_text string"
    )


def test_parse_lines_assigns_first_matching_status(spark):
    null_fields = (None, None, None)
    cases = {
        "1,2,3": ("ok", 1, 2, 3),
        '"+1",007,-0': ("ok", 1, 7, 0),
        f"{2**63 - 1},{INT_MIN},{INT_MAX}": ("ok", 2**63 - 1, INT_MIN, INT_MAX),
        "": ("field_count", *null_fields),
        ",,,": ("field_count", *null_fields),
        '1,"2,5",3': ("field_count", *null_fields),
        "1,,n/a": ("incomplete", *null_fields),
        '1,"",3': ("incomplete", *null_fields),
        "index,x,y": ("not_integer", *null_fields),
        "1, 2,3": ("not_integer", *null_fields),
        "1,2.0,3": ("not_integer", *null_fields),
        '1,""2"",3': ("not_integer", *null_fields),
        "1,−2,3": ("not_integer", *null_fields),
        f"1,{INT_MAX + 1},3": ("not_integer", *null_fields),
    }
    lines_df = create_lines_df(
        spark, {"a": ["index,x,y", *cases], "b": ["index,X,y", "4,5,6"]}
    )
    parsed_df = parse_lines(lines_df, XY).select("line_text", "status", "point_id", *XY)
    actual = {row[0]: row[1:] for row in parsed_df.collect()}
    assert actual == cases | {"4,5,6": ("bad_header", *null_fields)}


def test_read_points_csv_applies_per_file_header_across_splits(
    spark, tmp_path, any_limits
):
    long_file_lines = [
        "y,note,index,x",
        *[f"{-i},n,{i},{2 * i}" for i in range(200)],
        "1,,2,3",
    ]
    (tmp_path / "long 100%+.csv").write_text("\n".join(long_file_lines))
    (tmp_path / "windows.csv").write_bytes(b"\xef\xbb\xbfindex,x,y\r\n1,2,3\r\n")
    (tmp_path / "late header.csv").write_text("\nindex,x,y\n1,2,3\n")
    (tmp_path / "empty.csv").touch()
    with configured(spark, _SMALL_SPLITS_CONF):
        assert to_multiset(read_points_csv(spark, str(tmp_path), XY)) == to_multiset(
            [
                ("windows.csv", 1, 2, 3),
                *[("long 100%+.csv", i, 2 * i, -i) for i in range(200)],
            ]
        )


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f"line {i}" * (i % 3) for i in range(300)] + ["end"]
    (tmp_path / "a b.csv").write_text("\n".join(lines))
    with configured(spark, _SMALL_SPLITS_CONF):
        rows = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == list(enumerate(lines, 1))
    assert all(row.file_name.endswith("/a b.csv") for row in rows)


def test_write_line_files_repeats_header_in_each_part_file(
    spark, tmp_path, tight_limits
):
    data_lines = [f"{i:03d},0,0" if i % 9 else "" for i in range(200)]
    lines_df = create_lines_df(
        spark, {"a.csv": ["index,x,y", *data_lines], "b.csv": ["other"]}
    )
    write_line_files(
        lines_df.withColumn("line_no", lines_df.line_no + 5), str(tmp_path / "out")
    )
    parts = [
        p.read_text().splitlines() for p in (tmp_path / "out").glob("*=a.csv/part-*")
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {"index,x,y"}
    assert Counter(line for part in parts for line in part[1:]) == Counter(data_lines)
    assert all(
        list(filter(None, part[1:])) == sorted(filter(None, part[1:])) for part in parts
    )


def test_line_files_round_trip(spark, tmp_path, tight_limits):
    lines_by_file = {
        "a.csv": ["\ufeffindex,x,y", *map(str, range(200))],
        "b.csv": ["", "\ufeff1"],
    }
    write_line_files(create_lines_df(spark, lines_by_file), str(tmp_path / "out"))
    rows = read_lines(spark, str(tmp_path / "out")).collect()
    for name, expected in lines_by_file.items():
        line_numbers, actual = zip(
            *sorted(row[1:] for row in rows if row.file_name.endswith(name))
        )
        assert line_numbers == tuple(range(1, len(expected) + 1))
        assert (actual[0], sorted(actual)) == (expected[0], sorted(expected))


def test_published_datasets_round_trip_and_are_never_overwritten(spark, tmp_path):
    schema = "point_id long, x int, y int, dataset_id long"
    first_batch = [(2**40, INT_MIN, 0, 1)] * 2 + [
        (None, None, None, 1),
        (1, None, 2, -2),
    ]
    second_batch = [(9, 9, 9, 1), (8, 8, 8, 3)]
    target = (tmp_path / "sets").as_uri()
    assert (
        publish_datasets(spark.createDataFrame(first_batch, schema), target, XY) == []
    )
    assert publish_datasets(
        spark.createDataFrame(second_batch, schema), target, XY
    ) == ["-2", "1"]
    assert to_multiset(
        read_exported_points(spark, target, XY, "dataset_id")
    ) == to_multiset([*first_batch, second_batch[1]])
    assert all(
        f.read_text().startswith("index,x,y\n") for f in tmp_path.glob("sets/*/*.csv")
    )


def test_write_points_csv_does_not_overwrite_existing_target(spark, tmp_path, caplog):
    target = str(tmp_path / "points.csv")
    assert write_points_csv(
        generate_points(spark, 50, DEFAULT_BOUNDS_2D, seed=1), target, XY
    )
    assert not write_points_csv(
        generate_points(spark, 9, DEFAULT_BOUNDS_2D, seed=2), target, XY
    )
    assert "left untouched" in caplog.text
    expected_df = generate_points(spark, 50, DEFAULT_BOUNDS_2D, seed=1)
    assert to_multiset(read_exported_points(spark, target, XY)) == to_multiset(
        expected_df
    )
    assert to_multiset(read_points_csv(spark, target, XY)) == to_multiset(
        expected_df.selectExpr("'points.csv'", "*")
    )


parametrize_writers = pytest.mark.parametrize(
    "write", [write_points_csv, publish_datasets]
)


@parametrize_writers
def test_retry_after_failed_write_writes_all_rows(spark, tmp_path, write):
    points_df = generate_points(spark, 100, DEFAULT_BOUNDS_2D, seed=1).selectExpr(
        "*", "x % 3 AS dataset_id"
    )
    failing_df = points_df.withColumn("y", F.raise_error("stopped").cast("int"))
    with pytest.raises(PySparkException, match="stopped"):
        write(failing_df, str(tmp_path / "out"), XY)
    write(points_df, str(tmp_path / "out"), XY)
    assert read_exported_points(spark, str(tmp_path / "out"), XY).count() == 100
    assert not list(tmp_path.rglob("_staging-*"))


@parametrize_writers
def test_partially_moved_target_is_detected_as_incomplete(
    spark, tmp_path, monkeypatch, write
):
    def create_target_and_fail(spark, _, target):
        filesystem.make_dir(spark, target)
        raise OSError("stopped")

    points_df = generate_points(spark, 10, DEFAULT_BOUNDS_2D, seed=1).selectExpr(
        "*", "1L AS dataset_id"
    )
    monkeypatch.setattr(filesystem, "move", create_target_and_fail)
    for message in ("stopped", "is unfinished"):
        with pytest.raises(OSError, match=message):
            write(points_df, str(tmp_path / "out"), XY)


@pytest.mark.parametrize(
    "bounds", [DEFAULT_BOUNDS_2D, COARSE_BOUNDS_3D], ids=["plane", "space"]
)
def test_generated_points_are_uniform_and_independent(spark, bounds):
    assert_uniform_points(
        generate_points(spark, 50_000, bounds, seed=1).collect(), 50_000, bounds
    )


def test_generated_points_depend_on_seed_and_id_only(spark):
    baseline = to_multiset(generate_points(spark, 100, DEFAULT_BOUNDS_2D, seed=1))
    assert baseline == to_multiset(
        generate_points(spark, 999, DEFAULT_BOUNDS_2D, seed=1).filter("point_id <= 100")
    )
    assert not baseline & to_multiset(
        generate_points(spark, 100, DEFAULT_BOUNDS_2D, seed=2)
    )


def test_generate_points_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="negative"):
        generate_points(spark, -1, DEFAULT_BOUNDS_2D, seed=1)
    with pytest.raises(ValueError, match="empty"):
        generate_points(spark, 1, {"x": (5, 5)}, seed=1)
