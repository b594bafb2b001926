"""Tests for the report audit: the errors it detects and how many times it scans the report."""

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from orthant.jobs.report_audit import audit_report
from tests.support import to_multiset

POINTS = [(1, 0, 0), (1, 0, 0), (1, 5, -7), (2, 5, 5), (None, 9, 9), (3, None, 9)]
VALID_REPORT_LINES = [
    "1(0, 0): 1 greater elements.",
    "1(0, 0): 1 greater elements.",
    "1(5, -7): 1 greater elements.",
    "2(5, 5): 0 greater elements.",
    "Number of elements: 4",
]


def run_audit(spark, base_dir, points, lines):
    """Audit a report containing ``lines`` and return the result, differences and malformed lines."""
    paths = [str(base_dir / name) for name in ("points", "report.txt", "audit")]
    spark.createDataFrame(points, "point_id long, x int, y int").write.parquet(paths[0])
    (base_dir / "report.txt").write_text("".join(f"{line}\n" for line in lines))
    audit = audit_report(spark, *paths, ["x", "y"])
    differences, malformed, summary = (
        spark.read.parquet(f"{paths[2]}/{name}").collect()
        for name in ("differences", "unreadable", "verdict")
    )
    assert summary == [
        (audit.passed, len(differences), len(malformed), audit.size_is_right)
    ]
    return audit, differences, malformed


@pytest.mark.parametrize(
    "surplus", [[], [""]], ids=["sound", "with an unreadable line"]
)
def test_report_is_read_once(spark, tmp_path, monkeypatch, surplus):
    n_read = spark.sparkContext.accumulator(0)
    read_text = DataFrameReader.text

    @F.udf("boolean")
    def count_line(_line):
        n_read.add(1)
        return True

    # Mark the UDF nondeterministic, or Spark would push the audit's filters ahead of it.
    counting_filter = count_line.asNondeterministic()("value")
    monkeypatch.setattr(
        DataFrameReader, "text", lambda *args: read_text(*args).filter(counting_filter)
    )
    audit, _, _ = run_audit(spark, tmp_path, POINTS, VALID_REPORT_LINES + surplus)
    assert audit.passed == (not surplus)
    assert to_multiset(audit.comparison.select("status")) == {("match",): 3}
    assert n_read.value == len(VALID_REPORT_LINES + surplus)


def test_detects_all_errors_with_nulls_duplicates_and_malformed_lines(spark, tmp_path):
    # These corrupted lines are synthetic test data.
    corrupted_lines = [
        "",
        "2(5",
        "2(5",
        "2(5, 3000000000): 0 greater elements.",
        "Number of elements: x",
    ]
    incorrect_lines = ["1(5, -7): 2 greater elements.", "7(1, 1): 0 greater elements."]
    lines = [
        VALID_REPORT_LINES[0],
        *incorrect_lines,
        *corrupted_lines,
        *VALID_REPORT_LINES[3:],
    ]
    audit, differences, malformed = run_audit(spark, tmp_path, POINTS, lines)
    assert sorted(differences) == [
        (1, 0, 0, 2, 1, 1, 1, "missing"),
        (1, 5, -7, 1, 1, 1, 2, "differs"),
        (7, 1, 1, 0, 1, None, 0, "extra"),
    ]
    assert sorted(row.line for row in malformed) == sorted(corrupted_lines)
    assert all(row.path.endswith("/report.txt") for row in malformed)
    assert audit.size_is_right and not audit.passed


@pytest.mark.parametrize(
    ("sizes", "passed"), [([0], True), ([], False), ([1], False), ([0, 0], False)]
)
def test_empty_input_requires_exactly_one_zero_count_line(
    spark, tmp_path, sizes, passed
):
    lines = [f"Number of elements: {size}" for size in sizes]
    audit, differences, malformed = run_audit(spark, tmp_path, [], lines)
    assert audit.comparison.collect() == differences == malformed == []
    assert audit.passed == passed
