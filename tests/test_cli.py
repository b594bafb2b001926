"""End-to-end tests for the CLI commands. All corrupt lines are synthetic."""

import pytest

from orthant.cli import main
from tests.support import to_multiset, create_points_df


def run(*args):
    return main([str(arg) for arg in args])


def read_output_lines(output_dir):
    return sorted(
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


@pytest.fixture
def points_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    path = tmp_path / "in" / "points.csv"
    path.write_text("index,x,y,z\n31,5,-7,2\n32,5,0,1\n33,,1,1\n")
    return path


def test_count_prints_total_and_writes_one_line_per_point(
    points_file, tmp_path, capsys
):
    assert run("count", points_file, tmp_path / "2d") == 0
    assert capsys.readouterr().out == "Number of elements: 2\n"
    assert read_output_lines(tmp_path / "2d") == [
        "31(5, -7): 1 greater elements.",
        "32(5, 0): 0 greater elements.",
    ]

    assert (
        run("count", points_file.parent.as_uri(), tmp_path / "3d", "--axes", "x,y,z")
        == 0
    )
    assert read_output_lines(tmp_path / "3d")[0] == "31(5, -7, 2): 0 greater elements."
    with pytest.raises(FileExistsError):
        run("count", points_file, tmp_path / "2d")


def test_audit_writes_recomputed_counts(points_file, tmp_path):
    assert run("audit", points_file, points_file, tmp_path / "out") == 0
    assert read_output_lines(tmp_path / "out" / "recounts") == [
        "31, 5, -7 has 1 greater points.",
        "32, 5, 0 has 0 greater points.",
    ]


def test_audit_report_accepts_valid_report_and_detects_tampering(
    spark, points_file, tmp_path
):
    report_dir = tmp_path / "report"
    assert run("count", points_file, report_dir) == 0
    assert (
        run(
            "audit-report",
            points_file,
            report_dir,
            tmp_path / "sound",
            "--format",
            "csv",
        )
        == 0
    )

    (report_dir / "more.txt").write_text(
        "32(5, 0): 0 greater elements.\nNumber of elements: 3\n32(5\n"
    )
    assert (
        run(
            "audit-report", points_file, report_dir, tmp_path / "out", "--format", "csv"
        )
        == 1
    )
    differences, malformed_rows, verdict = (
        spark.read.parquet(str(tmp_path / "out" / name)).collect()
        for name in ("differences", "unreadable", "verdict")
    )
    assert differences == [(32, 5, 0, 1, 2, 0, 0, "extra")]
    assert [row.line for row in malformed_rows] == ["32(5"]
    assert verdict == [(False, 1, 1, False)]


def test_generated_input_passes_validation_and_can_be_counted(spark, tmp_path, capsys):
    source = tmp_path / "in" / "random.csv"
    assert run("generate", source, "--records", 40, "--range", -3, 3) == 0
    assert run("generate", source, "--records", 7) == 0
    assert f"{source} exists" in capsys.readouterr().out
    assert run("validate", source, tmp_path / "verdict") == 0
    assert run("count-each", source.parent, tmp_path / "out") == 0
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(result_df.select("file_name", "n_points")) == {
        ("random.csv", 40): 40
    }


def test_validate_fails_on_invalid_file(points_file, tmp_path):
    assert run("validate", points_file, tmp_path / "out") == 1


def test_load_quarantines_invalid_lines(spark, points_file, tmp_path):
    assert run("load", points_file, tmp_path / "out") == 0
    points_df = spark.read.parquet(f"{tmp_path}/out/points")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert to_multiset(points_df.drop("file_name")) == to_multiset(
        [(2, 31, 5, -7), (3, 32, 5, 0)]
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [(f"file:{points_file}", 4, "33,,1,1", "incomplete")]
    )


def test_answer_computes_query_counts_against_separate_dataset(spark, tmp_path):
    create_points_df(spark, [(0, 0), (1, 1)]).write.parquet(str(tmp_path / "queries"))
    create_points_df(spark, [(1, 1), (1, 1), (0, 5)]).write.parquet(
        str(tmp_path / "data")
    )
    assert run("answer", tmp_path / "queries", tmp_path / "data", tmp_path / "out") == 0
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(0, 0, 3), (1, 1, 0)]
    )


def test_answer_infers_csv_schema(spark, tmp_path):
    source = tmp_path / "offers.csv"
    source.write_text("name,x,y\na,9,0.5\nb,10,0.75\nc,,1\n")
    assert run("answer", source, source, tmp_path / "out", "--format", "csv") == 0
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(result_df) == to_multiset([("a", 9, 0.5, 1), ("b", 10, 0.75, 0)])


def test_look_up_returns_counts_from_index(spark, tmp_path):
    create_points_df(spark, [(1, 1), (1, 2), (0, 5)]).write.parquet(
        str(tmp_path / "data")
    )
    assert run("index", tmp_path / "data", tmp_path / "index", "--minimize", "y") == 0
    assert run("look-up", tmp_path / "data", tmp_path / "index", tmp_path / "out") == 0
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(1, 1, 0), (1, 2, 1), (0, 5, 2)]
    )


def test_shortlist_keeps_least_dominated_points_per_group(spark, tmp_path):
    source = tmp_path / "offers"
    target = tmp_path / "out"
    create_points_df(spark, [(1, 1, 7), (2, 2, 7), (3, 3, 7), (0, 0, 8)]).write.parquet(
        str(source)
    )
    with pytest.raises(ValueError, match="not among the axes"):
        run("shortlist", source, target, "--minimize", "z")
    assert run("shortlist", source, target, "--by", "z", "--below", 2) == 0
    assert to_multiset(spark.read.parquet(str(target))) == to_multiset(
        [(2, 2, 7, 1), (3, 3, 7, 0), (0, 0, 8, 0)]
    )


def test_query_runs_by_name_and_help_lists_descriptions(
    spark, data_dir, tmp_path, capsys
):
    assert run("query", "count_points", data_dir / "sf0.001", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["n_points", "summary"]
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert (
        "skyline_2d\n    The 2D points that no other point beats."
        in capsys.readouterr().out
    )


def test_watch_once_processes_existing_files(spark, points_file, tmp_path):
    export_dir = tmp_path / "export"
    assert (
        run(
            "watch",
            points_file.parent,
            tmp_path / "out",
            "--once",
            "--export",
            export_dir,
        )
        == 0
    )
    assert list(tmp_path.glob("out/*batch-0/_SUCCESS"))
    assert to_multiset(spark.read.parquet(str(export_dir))) == to_multiset(
        [(5, -7, 1, 1), (5, 0, 1, 1)]
    )


def test_publish_is_idempotent_per_dataset(spark, tmp_path, capsys):
    source = tmp_path / "points.csv"
    source.write_text("dataset_id,point_id,x,y\n7,1,2,3\n")
    for n_existing in (0, 1):
        assert run("publish", source, tmp_path / "out", "--format", "csv") == 0
        assert capsys.readouterr().out.endswith(f"already: {n_existing}\n")
    assert read_output_lines(tmp_path / "out" / "dataset_id=7") == [
        "1,2,3",
        "index,x,y",
    ]


def test_add_points_is_idempotent_per_label(spark, points_file, tmp_path, capsys):
    command = (
        "add-points",
        points_file,
        tmp_path / "store",
        "--format",
        "csv",
        "--label",
    )
    assert run(*command, "monday") == run(*command, "tuesday") == 0
    assert run(*command, "monday", "--export", tmp_path / "out") == 0
    assert capsys.readouterr().out == "Added monday\nAdded tuesday\nSkipped monday\n"
    exported_df = spark.read.parquet(str(tmp_path / "out")).select(
        "x", "y", "n_points", "greater_count"
    )
    assert to_multiset(exported_df) == to_multiset([(5, -7, 2, 2), (5, 0, 2, 0)])


def test_merge_changes_applies_upserts_and_deletes(spark, tmp_path):
    points_path, changes_path, export_dir = (
        tmp_path / name for name in ("points.csv", "changes.csv", "out")
    )
    points_path.write_text("point_id,x\n1,10\n2,20\n3,30\n")
    changes_path.write_text(
        "change_id,changed_at,change_kind,point_id,x\n"
        "7,2025-06-01,upsert,1,11\n"
        "8,2025-06-01,delete,2,\n"
    )
    options = "--format", "csv", "--label", "june", "--export", export_dir
    assert (
        run("merge-changes", points_path, changes_path, tmp_path / "store", *options)
        == 0
    )
    assert to_multiset(spark.read.parquet(str(export_dir))) == to_multiset(
        [(1, 11, 7), (3, 30, None)]
    )
