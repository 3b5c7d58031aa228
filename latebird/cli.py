"""Prepare, profile and model airline on-time records with Spark."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from latebird import plans, streaming
from latebird.catalog import JOBS, Job
from latebird.errors import RefusedInput
from latebird.models.algorithms import DEEP_GRID, TREE_GRID, parse_algorithm
from latebird.plans.exploration import explore, profile_csv
from latebird.plans.intake import validate_files
from latebird.plans.preparation import (
    is_prepared_csv,
    prepare_csv,
    read_any_prepared_csv,
    write_prepared_csv,
)
from latebird.plans.saved_models import inspect_linear_model, validate_on_delivery
from latebird.plans.scoring import list_saved_algorithms, score
from latebird.plans.training import FEATURE_SETS, train_from_csv, train_from_delivery
from latebird.record import FEATURES, REQUIRED_COLUMNS
from latebird.session import get_session
from latebird.sources.csv_files import validate_csv_path, read_text_csv
from latebird.sources.deliveries import read_delivery_folder
from latebird.sources.storage import write_table

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_CSV_HELP = "a headed flight CSV, plain or bzip2"
_DELIVERY_HELP = "a folder of flight CSV files, each with its own header"
_OUTPUT_HELP = "the folder in which to put the results"
_ALGORITHM_HELP = (
    "1 for linear regression, 2 for a decision tree, 3 for a random forest"
)
_FEATURES_HELP = "all four numbers, only those that are at most 80%% null, or carrier and hours as categories"


def get_all_jobs() -> dict[str, Job]:
    """Import all batch and streaming job modules and return the registered jobs by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return JOBS


def _require_trained(report: DataFrame, source: str) -> DataFrame:
    if report.isEmpty():
        raise RefusedInput("no_training_rows", source)
    return report


def _get_training_options(args: argparse.Namespace) -> dict:
    return {
        "feature_set": args.features,
        "tree_grid": DEEP_GRID if args.deep else TREE_GRID,
    }


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune a model on one CSV, save it and report its error metrics."""
    report = train_from_csv(
        spark,
        args.file,
        args.algorithm,
        args.models,
        args.multiline,
        **_get_training_options(args),
    )
    return _require_trained(report, args.file)


def _train_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune a model on all readable files in a delivery, save it and report its error metrics."""
    files = read_delivery_folder(spark, args.folder)
    report = train_from_delivery(
        files,
        parse_algorithm(args.algorithm),
        args.models,
        **_get_training_options(args),
    )
    return _require_trained(report, args.folder)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report whether each file in a delivery is valid for training."""
    return validate_files(read_delivery_folder(spark, args.folder))


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the completed flights, with departure timestamps, as the prepared CSV."""
    return prepare_csv(spark, args.file, args.output, args.multiline)


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Prepare a CSV if needed and write the data for the exploratory charts."""
    validate_csv_path(spark, args.file)
    if is_prepared_csv(spark, args.file):
        return explore(
            read_any_prepared_csv(spark, args.file, args.multiline), None, args.output
        )
    raw_df = read_text_csv(
        spark, args.file, required=REQUIRED_COLUMNS, multiline=args.multiline
    )
    return explore(write_prepared_csv(raw_df, args.output), raw_df, args.output)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute box plot statistics and delay correlations for every numeric column of a prepared CSV."""
    return profile_csv(spark, args.file, args.multiline)


def _require_models(spark: SparkSession, model_dir: str) -> None:
    if not list_saved_algorithms(spark, model_dir):
        raise RefusedInput("no_saved_model", model_dir)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the arrival delay of departures with every saved model."""
    validate_csv_path(spark, args.file)
    _require_models(spark, args.models)
    departures = read_text_csv(
        spark, args.file, required=[*FEATURES, "cancelled"], multiline=args.multiline
    )
    return score(departures, args.models, args.output)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate the saved models on a delivery of labelled flights, without retraining."""
    _require_models(spark, args.models)
    return validate_on_delivery(read_delivery_folder(spark, args.folder), args.models)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the saved linear model's coefficients and regularization, and its error on one CSV."""
    validate_csv_path(spark, args.file)
    raw_df = read_text_csv(
        spark, args.file, required=REQUIRED_COLUMNS, multiline=args.multiline
    )
    return inspect_linear_model(raw_df, args.models)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a registered job on a folder of Parquet tables."""
    job = get_all_jobs().get(args.job)
    if not job:
        raise RefusedInput("unknown_job", args.job)
    options = {
        name: vars(args)[name] for name in ("output", "every") if vars(args)[name]
    }
    unsupported = options.keys() - inspect.signature(job).parameters.keys()
    if unsupported:
        raise RefusedInput(
            "unknown_option", f"{args.job} takes no --{min(unsupported)}"
        )
    return job(spark, args.data_dir, **options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="latebird", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.").set_defaults(
        command=None
    )

    result_opts, csv_opts, model_opts, tuning_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    result_opts.add_argument(
        "--save",
        metavar="DIR",
        help="also write the whole result as DIR/result.parquet",
    )
    result_opts.add_argument(
        "--rows", type=int, default=30, help="how many rows of the result to print"
    )
    csv_opts.add_argument(
        "--multiline",
        action="store_true",
        help="values may span lines; a file is then not split",
    )
    model_opts.add_argument(
        "--models", default="models", metavar="DIR", help="the folder of saved models"
    )
    tuning_opts.add_argument(
        "--features", choices=FEATURE_SETS, default="numeric", help=_FEATURES_HELP
    )
    tuning_opts.add_argument(
        "--deep",
        action="store_true",
        help="grow trees 15 splits deep instead of 5 or 10",
    )

    def add_command(
        name: str, command: Command, parents: Sequence = (), **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            parents=[*parents, result_opts],
        )
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        subparser.set_defaults(command=command)
        return subparser

    add_command(
        "train",
        _train,
        [csv_opts, model_opts, tuning_opts],
        file=_CSV_HELP,
        algorithm=_ALGORITHM_HELP,
    )
    add_command(
        "train-delivery",
        _train_delivery,
        [model_opts, tuning_opts],
        folder=_DELIVERY_HELP,
        algorithm=_ALGORITHM_HELP,
    )
    add_command("check", _check, folder=_DELIVERY_HELP)
    add_command("prepare", _prepare, [csv_opts], file=_CSV_HELP, output=_OUTPUT_HELP)
    add_command("explore", _explore, [csv_opts], file=_CSV_HELP, output=_OUTPUT_HELP)
    add_command("profile", _profile, [csv_opts], file="a CSV that 'prepare' wrote")
    add_command(
        "score", _score, [csv_opts, model_opts], file=_CSV_HELP, output=_OUTPUT_HELP
    )
    add_command("validate", _validate, [model_opts], folder=_DELIVERY_HELP)
    add_command("inspect", _inspect, [csv_opts, model_opts], file=_CSV_HELP)
    run_parser = add_command(
        "run",
        _run,
        job="a name from 'jobs'",
        data_dir="the folder that holds flights.parquet and the others",
    )
    run_parser.add_argument(
        "--output",
        metavar="DIR",
        help="where the job keeps its tables, models and checkpoints",
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, as in '5 minutes'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 on invalid input."""
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, job in sorted(get_all_jobs().items()):
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("latebird").setLevel(logging.INFO)
    try:
        result = args.command(get_session(), args)
    except RefusedInput as exc:
        print(f"latebird: {exc}", file=sys.stderr)
        return 1
    if args.save:
        result = write_table(result, f"{args.save}/result.parquet")
    result.show(args.rows, truncate=40)
    return 0
