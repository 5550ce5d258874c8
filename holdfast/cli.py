"""Command-line interface for running a single analysis or combining several into one report."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from holdfast.errors import InputError
from holdfast.operators.forest import ForestSettings
from holdfast.plans.analysis import SUMMARY_TABLE, JobSettings
from holdfast.plans.portfolio.job import JOBS, portfolio_outcomes, run_portfolio
from holdfast.session import session_builder
from holdfast.sources.inputs import ReadOptions


def _add_settings_args(parser: argparse.ArgumentParser) -> None:
    job, forest = JobSettings(), ForestSettings()
    for option, default, help_text in (
        ("--segments", job.n_segments, "number of customer segments"),
        (
            "--horizon-months",
            job.horizon_months,
            "months that lifetime value looks ahead",
        ),
        (
            "--inactive-after-days",
            job.inactive_after_days,
            "days of silence beyond which a shop customer has churned",
        ),
        (
            "--targeted-share",
            job.targeted_share,
            "share of recipients that a mailing may reach",
        ),
        ("--trees", forest.trees, "trees per forest"),
        ("--depth", forest.depth, "greatest depth of a tree"),
        ("--min-leaf-rows", forest.min_leaf_rows, "fewest rows in a leaf"),
        (
            "--partitions",
            forest.partitions,
            "fewest tasks that share the fit of a forest",
        ),
        ("--seed", forest.seed, "seed of splits, segments and forests"),
    ):
        parser.add_argument(
            option,
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )


def _build_job_settings(args: argparse.Namespace) -> JobSettings:
    forest = ForestSettings(
        args.trees, args.depth, args.min_leaf_rows, args.partitions, args.seed
    )
    return JobSettings(
        forest,
        args.segments,
        args.horizon_months,
        args.inactive_after_days,
        args.targeted_share,
    )


def _parse_column_mapping(text: str) -> tuple[str, str]:
    source_col, _, target_col = text.rpartition("=")
    if not (source_col and target_col):
        raise argparse.ArgumentTypeError(f"expected THEIRS=OURS, got {text!r}")
    return source_col, target_col


def _add_read_options(
    parser: argparse.ArgumentParser, job_name: str, prefix: str
) -> None:
    """Add the read options for a job's input, prepending ``prefix`` to each flag name."""
    group = parser.add_argument_group(f"reading the {job_name} input")
    group.add_argument(
        f"--{prefix}column",
        dest=f"{job_name}_columns",
        action="append",
        type=_parse_column_mapping,
        metavar="THEIRS=OURS",
        help="read a column under another name; may be repeated",
    )
    group.add_argument(
        f"--{prefix}date-format",
        dest=f"{job_name}_date_format",
        metavar="PATTERN",
        help="such as 'dd/MM/yyyy HH:mm'",
    )
    group.add_argument(
        f"--{prefix}no-multiline",
        dest=f"{job_name}_multiline",
        action="store_false",
        help="no CSV field holds a line break, so many tasks can read one file",
    )


def _build_read_options(args: argparse.Namespace, name: str) -> ReadOptions:
    opts = vars(args)
    return ReadOptions(
        dict(opts[f"{name}_columns"] or ()),
        opts[f"{name}_date_format"],
        opts[f"{name}_multiline"],
    )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--output", required=True, help="location to publish the results at"
    )
    _add_settings_args(shared)

    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    portfolio_parser = subparsers.add_parser(
        "portfolio", parents=[shared], help="run several analyses into one report"
    )
    for name, job in JOBS.items():
        input_help = f"{job.table.replace('_', ' ')} as Parquet or CSV"
        portfolio_parser.add_argument(
            f"--{name}", metavar="PATH", help=f"{input_help}; skipped if left out"
        )
        _add_read_options(portfolio_parser, name, f"{name}-")
        job_parser = subparsers.add_parser(
            name, parents=[shared], help=f"run the {name} analysis"
        )
        job_parser.add_argument(
            "--input", dest=name, required=True, metavar="PATH", help=input_help
        )
        _add_read_options(job_parser, name, "")
    return parser


def _run(spark: SparkSession, args: argparse.Namespace, inputs: dict[str, str]) -> int:
    settings = _build_job_settings(args)
    options = {name: _build_read_options(args, name) for name in inputs}
    if args.command == "portfolio":
        published = run_portfolio(spark, inputs, args.output, settings, options).version
        outcomes = portfolio_outcomes(spark, published)
        outcomes.show(truncate=False)
        succeeded = outcomes.filter("status = 'failed'").isEmpty()
    else:
        name, succeeded = args.command, True
        published = (
            JOBS[name]
            .run(spark, inputs[name], args.output, settings, options[name])
            .version
        )
        print(spark.read.text(published.path(SUMMARY_TABLE)).first().value)
    print(f"Published {published.folder}", file=sys.stderr)
    return 0 if succeeded else 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if an analysis failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    inputs = {name: path for name, path in vars(args).items() if name in JOBS and path}
    if not inputs:
        parser.error("the input of at least one analysis is needed")

    logging.basicConfig(level=logging.WARNING)
    try:
        return _run(
            session_builder(f"holdfast {args.command}").getOrCreate(), args, inputs
        )
    except InputError as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
