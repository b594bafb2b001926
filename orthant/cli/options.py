"""The arguments and options of each command."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter

from orthant.cli import commands
from orthant.queries import all_queries
from orthant.sources.generate import COARSE_BOUNDS_3D, DEFAULT_BOUNDS_2D

_DESCRIPTION = "Dominance analytics on Spark. Paths may be local or on cluster storage."


def _columns(text: str) -> list[str]:
    return text.split(",")


_OPTIONS = {
    "--axes": {
        "type": _columns,
        "default": "x,y",
        "help": "the columns to compare (default: x,y)",
    },
    "--minimize": {
        "type": _columns,
        "default": [],
        "help": "the axes on which less is better",
    },
    "--by": {
        "type": _columns,
        "default": [],
        "help": "compare only within these groups",
    },
    "--format": {
        "choices": ["parquet", "csv", "json", "orc"],
        "default": "parquet",
        "help": "the format of the input (default: parquet)",
    },
    "--records": {"type": int, "required": True, "help": "the number of points"},
    "--seed": {
        "type": int,
        "default": 1,
        "help": "the same seed gives the same points",
    },
    "--range": {
        "type": int,
        "nargs": 2,
        "metavar": ("LOW", "HIGH"),
        "help": f"HIGH is excluded (default: {DEFAULT_BOUNDS_2D['x']}, and {COARSE_BOUNDS_3D['x']} for three axes)",
    },
    "--below": {
        "type": int,
        "default": 1,
        "help": "keep rows with fewer dominators (default: 1)",
    },
    "--label": {
        "required": True,
        "help": "names the batch; one that is known already is skipped",
    },
    "--export": {
        "help": "finally, also write the stored table as plain Parquet to this path"
    },
    "--files-per-batch": {"type": int, "help": "default: all that have arrived"},
    "--every": {
        "default": "1 minute",
        "help": "how often to look for files (default: 1 minute)",
    },
    "--once": {"action": "store_true", "help": "stop when no new file is left"},
}
_TABLE_OPTIONS = ["--axes", "--minimize", "--by", "--format"]
_STREAM_OPTIONS = ["--files-per-batch", "--every", "--once"]

_ARGUMENTS = {
    commands.generate: ["target", "--axes", "--records", "--seed", "--range"],
    commands.count: ["source", "target", "--axes"],
    commands.count_each: ["source", "target", "--axes", "--export"],
    commands.audit: ["probes", "data", "target", "--axes"],
    commands.audit_report: ["points", "report", "target", "--axes", "--format"],
    commands.validate: ["source", "target", "--axes"],
    commands.load: ["source", "target", "--axes"],
    commands.publish: ["source", "target", "--axes", "--format"],
    commands.watch: ["source", "target", "--axes", *_STREAM_OPTIONS, "--export"],
    commands.answer: ["queries", "data", "target", *_TABLE_OPTIONS],
    commands.index: ["data", "target", *_TABLE_OPTIONS],
    commands.look_up: ["queries", "index", "target", "--format"],
    commands.shortlist: ["source", "target", *_TABLE_OPTIONS, "--below"],
    commands.add_points: [
        "points",
        "store",
        "--label",
        "--axes",
        "--format",
        "--export",
    ],
    commands.merge_changes: [
        "points",
        "changes",
        "store",
        "--label",
        "--format",
        "--export",
    ],
}


def build_parser() -> ArgumentParser:
    """Build the parser for all commands. Parsing stores the selected handler in ``args.run``."""
    parser = ArgumentParser(prog="orthant", description=_DESCRIPTION)
    parser.add_argument(
        "--verbose", action="store_true", help="log the progress of the job"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler in (*_ARGUMENTS, commands.query):
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in _ARGUMENTS.get(handler, ()):
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    _add_query_arguments(subparsers.choices["query"])
    return parser


def _add_query_arguments(parser: ArgumentParser) -> None:
    summaries = {
        name: inspect.getdoc(func).splitlines()[0]
        for name, func in all_queries().items()
    }
    parser.add_argument("name", choices=sorted(summaries), metavar="name")
    parser.add_argument("folder")
    parser.add_argument("target")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {summaries[name]}" for name in sorted(summaries)
    )
