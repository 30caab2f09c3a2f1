"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from starcast.plans import (
    bayes_experiments,
    bayes_scoring,
    bayes_training,
    evaluation,
    export,
    features,
    files,
    loading,
    text,
    text_models,
    tree_scoring,
    tree_training,
    updates,
)
from starcast.session import build_session
from starcast.sources.line_files import LineSource, SplitFiles
from starcast.sources.versions import publish_table
from starcast.streaming import arrivals, learning, retraining, scoring

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
JOB_MODULES = (
    *(files, loading, text, features, export, updates),
    *(bayes_training, bayes_scoring, bayes_experiments),
    *(tree_training, tree_scoring, text_models, evaluation),
    *(arrivals, scoring, learning, retraining),
)


def jobs() -> dict[str, Job]:
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starcast", description="Predict star ratings from reviews."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job, test=None)
        subparser.add_argument("source", help="folder of input tables or text files")
        if inspect.signature(job).parameters["source"].annotation == LineSource:
            subparser.add_argument(
                "--test", help="test files; the source then holds training files"
            )
        for parameter in _job_parameters(job):
            _add_options(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--result", help="location at which to publish the returned table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    source = (
        SplitFiles(options.source, options.test) if options.test else options.source
    )
    job_kwargs = {
        parameter.name: _resolve_option_value(options, parameter)
        for parameter in _job_parameters(options.job)
    }
    result = options.job(build_session(options.master), source, **job_kwargs)
    if options.result:
        result = publish_table(result, options.result, "result")
    if options.show:
        result.show(options.show, truncate=60)


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_options(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    if is_dataclass(default):
        for field in fields(default):
            _add_options(parser, field.name, field.type, getattr(default, field.name))
        return
    value_type = (get_args(annotation) or [annotation])[0]
    kwargs = {
        "type": value_type,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    elif default is not None:
        kwargs |= {"default": default, "help": "default: %(default)s"}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _resolve_option_value(options: argparse.Namespace, parameter: inspect.Parameter):
    if not is_dataclass(parameter.default):
        return getattr(options, parameter.name)
    overrides = {
        field.name: getattr(options, field.name) for field in fields(parameter.default)
    }
    return replace(parameter.default, **overrides)
