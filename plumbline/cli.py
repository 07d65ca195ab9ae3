"""The command line: train on raw files, predict with the result, or run any single job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from plumbline import plans, streaming
from plumbline.operators.model import Model, ModelError
from plumbline.operators.training_set import DEFAULT_SEED
from plumbline.plans.scoring import score_csv
from plumbline.plans.workflow import publish_and_predict, train_end_to_end
from plumbline.session import build_session
from plumbline.sources.model_store import (
    RunInfo,
    load_model,
    load_latest_model,
    get_run_dir,
)
from plumbline.sources.tables import write_table

logger = logging.getLogger(__name__)

_SUPPORT_MODULES = ("inputs", "running")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if module_info.name not in _SUPPORT_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    try:
        arguments.action(build_session(arguments.master), arguments).show(
            truncate=False
        )
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except (FileNotFoundError, ModelError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _train(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return train_end_to_end(
        spark, arguments.input_dir, arguments.output_dir, arguments.seed
    )


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    model, _ = _load_selected_run(spark, arguments)
    return score_csv(spark, model, arguments.input_dir, arguments.output_dir)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    _, run_info = _load_selected_run(spark, arguments)
    run_dir = get_run_dir(
        arguments.models_dir, run_info.model_type, run_info.training_date
    )
    return publish_and_predict(
        spark, run_dir, arguments.input_dir, arguments.output_dir
    )


def _load_selected_run(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[Model, RunInfo]:
    if arguments.run:
        model, run_info = load_model(spark, f"{arguments.models_dir}/{arguments.run}")
    else:
        model, run_info = load_latest_model(spark, arguments.models_dir)
    logger.info("using %s of %s", run_info.model_type, run_info.training_date)
    return model, run_info


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[arguments.job]
    options = dict(arguments.set)
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        options["output_dir"] = arguments.output_dir
    try:
        signature.bind(spark, arguments.data_dir, **options)
    except TypeError as error:
        raise argparse.ArgumentError(None, f"{arguments.job}: {error}") from error
    result_df = job(spark, arguments.data_dir, **options)
    return write_table(result_df, f"{arguments.output_dir}/results", arguments.job)


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    train_parser = subparsers.add_parser(
        "train", help="from labelled CSV files to reports and a model"
    )
    train_parser.add_argument("input_dir")
    train_parser.add_argument("output_dir")
    train_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    train_parser.set_defaults(action=_train)

    for name, action, help_text in (
        ("predict", _predict, "score unlabelled CSV files with a saved run"),
        (
            "publish",
            _publish,
            "add a saved run to the table saved_models and score new_blocks",
        ),
    ):
        scoring_parser = subparsers.add_parser(name, help=help_text)
        scoring_parser.add_argument(
            "models_dir", help="the folder 'models' that training wrote"
        )
        scoring_parser.add_argument("input_dir")
        scoring_parser.add_argument("output_dir")
        scoring_parser.add_argument(
            "--run", help="the saved run to use; by default the newest that loads"
        )
        scoring_parser.set_defaults(action=action)

    run_parser = subparsers.add_parser("run", help="run one job and store its result")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further parameter of the job, as text or JSON",
    )
    run_parser.set_defaults(action=_run)
    return parser
