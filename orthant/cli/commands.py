"""CLI command handlers. Each takes a session and the parsed arguments, and returns an exit code."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from orthant.axes import Axis
from orthant.functions.lines import check_line
from orthant.jobs import report_audit
from orthant.jobs.answering import answer_queries, audit_probes
from orthant.jobs.csv_counts import count_csv, count_each_csv
from orthant.jobs.index import DominanceIndex
from orthant.jobs.loading import load_lines
from orthant.jobs.stores import CountStore, PointStore
from orthant.operators.csv_lines import infer_column_types, validate_files
from orthant.operators.skyline import skyband
from orthant.plans.workspace import checkpoint
from orthant.queries import all_queries
from orthant.sources.csv_files import (
    publish_datasets,
    read_lines,
    read_points_csv,
    read_text_stream,
    write_points_csv,
)
from orthant.sources.generate import (
    COARSE_BOUNDS_3D,
    DEFAULT_BOUNDS_2D,
    generate_points,
)
from orthant.sources.tables import read_path, write_table
from orthant.streaming.counts import ingest_csv

SUCCESS, CHECK_FAILED = 0, 1


def generate(spark: SparkSession, args: Namespace) -> int:
    """Write random points as CSV input, unless the target exists."""
    default_bounds = COARSE_BOUNDS_3D if len(args.axes) == 3 else DEFAULT_BOUNDS_2D
    bounds = dict.fromkeys(args.axes, args.range or default_bounds["x"])
    points = generate_points(spark, args.records, bounds, args.seed)
    written = write_points_csv(points, args.target, args.axes)
    print(
        f"Wrote {args.records} points to {args.target}"
        if written
        else f"{args.target} exists"
    )
    return SUCCESS


def count(spark: SparkSession, args: Namespace) -> int:
    """Compute the dominance count of every point in CSV input, and write a text report."""
    print(count_csv(spark, args.source, args.target, args.axes).summary)
    return SUCCESS


def count_each(spark: SparkSession, args: Namespace) -> int:
    """Compute dominance counts within each CSV file of a folder. Rerun to resume if interrupted."""
    _export_if_requested(
        count_each_csv(spark, args.source, args.target, args.axes), args
    )
    return SUCCESS


def audit(spark: SparkSession, args: Namespace) -> int:
    """Recount a short CSV list of probes by brute force, and fail if the fast count differs."""
    probes = checkpoint(read_points_csv(spark, args.probes, args.axes))
    data = checkpoint(read_points_csv(spark, args.data, args.axes).select(*args.axes))
    result = audit_probes(
        probes, data, args.axes, "point_id", f"{args.target}/differences"
    )
    result.recounts.select(check_line("point_id", args.axes)).write.text(
        f"{args.target}/recounts"
    )
    print(f"Probes that differ: {result.n_differences}")
    return CHECK_FAILED if result.n_differences else SUCCESS


def audit_report(spark: SparkSession, args: Namespace) -> int:
    """Check a stored report against its points, and fail on wrong, missing or extra lines."""
    paths = args.points, args.report, args.target
    result = report_audit.audit_report(spark, *paths, args.axes, args.format)
    print(
        f"Points that differ: {result.n_differences}, unreadable lines: {result.n_unreadable}"
    )
    print(
        f"The number of elements is {'right' if result.size_is_right else 'wrong or absent'}"
    )
    return SUCCESS if result.passed else CHECK_FAILED


def validate(spark: SparkSession, args: Namespace) -> int:
    """Write the validation result and column types of each CSV file, and fail if any is invalid."""
    lines = read_lines(spark, args.source)
    write_table(infer_column_types(lines), f"{args.target}/columns")
    file_results = write_table(validate_files(lines, args.axes), f"{args.target}/files")
    n_invalid = file_results.filter("NOT file_ok").count()
    print(f"Flawed files: {n_invalid}")
    return CHECK_FAILED if n_invalid else SUCCESS


def load(spark: SparkSession, args: Namespace) -> int:
    """Load CSV files into a Parquet table, and quarantine the rejected lines."""
    result = load_lines(read_lines(spark, args.source), args.target, args.axes)
    print(
        f"Points: {result.points.count()}, quarantined lines: {result.quarantine.count()}"
    )
    return SUCCESS


def publish(spark: SparkSession, args: Namespace) -> int:
    """Write a table of points as one CSV folder per dataset_id, skipping existing folders."""
    existing = publish_datasets(
        read_path(spark, args.source, args.format), args.target, args.axes
    )
    print(f"Data sets that were there already: {len(existing)}")
    return SUCCESS


def watch(spark: SparkSession, args: Namespace) -> int:
    """Maintain a table of point counts per location as CSV files arrive in a folder."""
    job = ingest_csv(
        read_text_stream(spark, args.source, args.files_per_batch),
        args.target,
        args.axes,
    )
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    job.start(**trigger).awaitTermination()
    _export_if_requested(job.table.read(), args)
    return SUCCESS


def answer(spark: SparkSession, args: Namespace) -> int:
    """Compute the dominance count of each row of a query table against a data table."""
    paths = args.queries, args.data, args.target
    answer_queries(
        spark, *paths, _build_axes(args), by=args.by, input_format=args.format
    )
    return SUCCESS


def index(spark: SparkSession, args: Namespace) -> int:
    """Build a bucketed index of a table, so that 'look-up' can query it without reshuffling it."""
    data = read_path(spark, args.data, args.format)
    DominanceIndex.build(args.target, data, _build_axes(args), args.by)
    return SUCCESS


def look_up(spark: SparkSession, args: Namespace) -> int:
    """Like 'answer', but against an index built by 'index'."""
    queries = read_path(spark, args.queries, args.format)
    write_table(DominanceIndex.open(spark, args.index).count(queries), args.target)
    return SUCCESS


def shortlist(spark: SparkSession, args: Namespace) -> int:
    """Write the skyband of a table: the rows with fewer than --below dominators."""
    df = read_path(spark, args.source, args.format)
    skyband_df = skyband(df, _build_axes(args), args.below, args.by)
    print(f"Rows kept: {write_table(skyband_df, args.target).count()}")
    return SUCCESS


def add_points(spark: SparkSession, args: Namespace) -> int:
    """Add a batch of points, such as a daily load, to the stored counts per location."""
    batch = read_path(spark, args.points, args.format)
    store = CountStore.open(args.store, batch.limit(0), args.axes)
    print(
        f"Added {args.label}"
        if store.add(args.label, batch)
        else f"Skipped {args.label}"
    )
    _export_if_requested(store.read(), args)
    return SUCCESS


def merge_changes(spark: SparkSession, args: Namespace) -> int:
    """Merge a change log into a store, initializing the store from the given points if it is new."""
    changes = read_path(spark, args.changes, args.format)
    store = PointStore.open(
        args.store, read_path(spark, args.points, args.format), changes
    )
    print(
        f"Merged {args.label}"
        if store.merge(args.label, changes)
        else f"Skipped {args.label}"
    )
    _export_if_requested(store.read(), args)
    return SUCCESS


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a predefined query over a data folder, and write its result as Parquet."""
    result = write_table(all_queries()[args.name](spark, args.folder), args.target)
    print(f"Rows written: {result.count()}")
    return SUCCESS


def _build_axes(args: Namespace) -> list[Axis]:
    if unknown := sorted(set(args.minimize) - set(args.axes)):
        raise ValueError(
            f"--minimize names {unknown}, which are not among the axes {args.axes}"
        )
    return [Axis(name, minimize=name in args.minimize) for name in args.axes]


def _export_if_requested(df: DataFrame, args: Namespace) -> None:
    if args.export is not None:
        write_table(df, args.export)
