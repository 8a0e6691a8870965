"""Nearest-neighbour classification and model evaluation on Spark."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from nearvote.experiment import Experiment, Settings
from nearvote.operators.search import CHEBYSHEV, COSINE, EUCLIDEAN, MANHATTAN, Distance
from nearvote.operators.validation import FOLD_SCHEMES
from nearvote.plans.registry import JOBS
from nearvote.roles import Roles
from nearvote.session import build_session
from nearvote.sources.curves import CurveFiles, read_curve_folder
from nearvote.sources.export import (
    INVESTMENTS_LAYOUT,
    Export,
    Layout,
    raise_if_malformed,
)
from nearvote.sources.tables import Output

MAX_DISPLAY_ROWS = 100
DISTANCES = {
    "euclidean": EUCLIDEAN,
    "manhattan": MANHATTAN,
    "chebyshev": CHEBYSHEV,
    "cosine": COSINE,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nearvote").setLevel(logging.INFO)
    try:
        result = arguments.action(arguments)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.show(MAX_DISPLAY_ROWS)


def _experiment(arguments: argparse.Namespace) -> DataFrame:
    """Evaluate the classifier on an export or a table: a hold-out split, then a cross-validated sweep."""
    settings = Settings(
        **{field.name: getattr(arguments, field.name) for field in fields(Settings)}
    )
    layout = _roles(arguments) or _layout(arguments)
    experiment = Experiment(
        build_session(), arguments.input, arguments.output, settings, layout
    )
    return experiment.run().orderBy("stage", "neighbors", experiment.roles.label)


def _load(arguments: argparse.Namespace) -> DataFrame:
    """Load an export into the tables features, labels and quarantine."""
    layout = _layout(arguments)
    spark = build_session()
    export = Export.read(spark, arguments.input, layout)
    if arguments.strict:
        raise_if_malformed(export.malformed())
    return export.store(Output(spark, arguments.output))


def _curves(arguments: argparse.Namespace) -> DataFrame:
    """Load a folder of score files into the tables series and skipped."""
    output = Output(build_session(), arguments.output)
    curves = CurveFiles.parse(read_curve_folder(output.spark, arguments.input))
    output["skipped"].replace(curves.skipped())
    return output["series"].replace(curves.series())


def _run(arguments: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of input tables, and store what it returns as the table result."""
    if arguments.job not in JOBS:
        raise ValueError(
            f"there is no job {arguments.job!r}; the command 'jobs' lists them"
        )
    job = JOBS[arguments.job]
    options = dict(arguments.set)
    parameters = inspect.signature(job).parameters
    if unknown := options.keys() - parameters.keys():
        raise ValueError(f"{arguments.job} has no option {min(unknown)!r}")
    if "output" in parameters:
        options["output"] = arguments.output
    spark = build_session()
    return Output(spark, arguments.output)["result"].replace(
        job(spark, arguments.input, **options)
    )


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs with their options."""
    for name, job in JOBS.items():
        parameters = inspect.signature(job).parameters.values()
        options = [
            f"{one.name}={one.default}"
            for one in parameters
            if isinstance(one.default, int | float)
        ]
        print(
            " ".join([name, *options]),
            inspect.getdoc(job).splitlines()[0],
            sep="\n    ",
        )


def _layout(arguments: argparse.Namespace) -> Layout:
    if (arguments.feature_fields is None) != (arguments.label_field is None):
        raise ValueError("give both --feature-fields and --label-field, or neither")
    if arguments.feature_fields is None:
        return INVESTMENTS_LAYOUT
    numbers = {f"field_{place}": place for place in arguments.feature_fields}
    return Layout(numbers, texts={"label": arguments.label_field}, label="label")


def _roles(arguments: argparse.Namespace) -> Roles | None:
    names = (arguments.id_column, arguments.feature_columns, arguments.label_column)
    if any(names) and not all(names):
        raise ValueError(
            "give all of --id-column, --feature-columns and --label-column, or none"
        )
    return Roles(*names) if all(names) else None


def _distance(name: str) -> Distance:
    try:
        distance = DISTANCES.get(name) or pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError):
        raise argparse.ArgumentTypeError(
            f"{name!r} is neither one of {', '.join(DISTANCES)} nor importable"
        ) from None
    return distance() if isinstance(distance, type) else distance


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        raise argparse.ArgumentTypeError(
            f"expected NAME=NUMBER, NAME=True or NAME=False, got {text!r}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nearvote", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, reads: str | None = None) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        if reads:
            added.add_argument("--input", required=True, help=reads)
            added.add_argument(
                "--output", required=True, help="the folder to write tables to"
            )
        return added

    def export_command(action) -> argparse.ArgumentParser:
        added = command(
            action,
            "a text file, a folder of text files, or a table of lines whose path ends in .parquet",
        )
        added.add_argument(
            "--strict", action="store_true", help="stop at a malformed line"
        )
        other = added.add_argument_group(
            "for files other than the investments export; fields count from 0"
        )
        other.add_argument("--feature-fields", type=int, nargs="+", metavar="N")
        other.add_argument("--label-field", type=int, metavar="N")
        return added

    experiment = export_command(_experiment)
    option = experiment.add_argument_group(
        "for a Parquet table of typed rows as the input"
    ).add_argument
    option("--id-column", metavar="NAME")
    option("--feature-columns", nargs="+", metavar="NAME")
    option("--label-column", metavar="NAME")

    option = experiment.add_argument
    option(
        "--sample-fraction",
        type=float,
        default=Settings.sample_fraction,
        help="the share of records to use",
    )
    option(
        "--train-share",
        type=float,
        default=Settings.train_share,
        help="the hold-out split's training share",
    )
    option(
        "--holdout-neighbors", type=int, default=Settings.holdout_neighbors, metavar="K"
    )
    option(
        "--sweep-neighbors",
        type=int,
        nargs="+",
        default=Settings.sweep_neighbors,
        metavar="K",
    )
    option("--folds", type=int, default=Settings.folds)
    option(
        "--metrics",
        nargs="+",
        default=Settings.metrics,
        metavar="NAME",
        help="the metrics that get a chart file",
    )
    option("--seed", type=int, default=Settings.seed)
    option(
        "--distance",
        type=_distance,
        default=EUCLIDEAN,
        help=f"{', '.join(DISTANCES)}, or your own as MODULE:NAME",
    )
    option("--fold-scheme", choices=FOLD_SCHEMES, default=Settings.fold_scheme)
    option(
        "--scaled-metrics",
        nargs="*",
        default=Settings.scaled_metrics,
        help="the others are swept on raw features",
    )
    option(
        "--f1-undefined",
        type=float,
        default=Settings.f1_undefined,
        help="F1 without a true positive, such as nan",
    )
    option(
        "--store-classifier",
        action="store_true",
        help="keep the hold-out classifier, and predict from that copy",
    )

    export_command(_load)
    command(_curves, "a folder of .txt score files, with a subfolder per experiment")

    option = command(_run, "the folder that holds the input tables").add_argument
    option("job")
    option(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )

    command(_jobs)
    return parser
