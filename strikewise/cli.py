"""Command-line interface: `python -m strikewise JOB DATA_DIR [options]`.

Each job parameter becomes a CLI option. Dataclass parameters, such as `TradingRules`, are expanded
into one option per field.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, fields, is_dataclass, replace
from datetime import date, datetime
from types import ModuleType
from typing import Any, get_args

from pyspark.sql import DataFrame

from strikewise.plans import (
    deliveries,
    evaluation,
    features,
    imports,
    nightly,
    nightly_advice,
    nightly_control,
    preparation,
    release,
    reports,
    serving,
    training,
)
from strikewise.runtime import session_builder
from strikewise.streaming import advice, quotes, settlement

Job = Callable[..., DataFrame | None]

BATCH_MODULES = (
    *(
        imports,
        deliveries,
        nightly,
        nightly_advice,
        nightly_control,
        preparation,
        features,
    ),
    *(training, release, evaluation, serving, reports),
)
STREAMING_MODULES = (quotes, settlement, advice)
JOB_MODULES = BATCH_MODULES + STREAMING_MODULES
# Settings that default to None, such as paths, are parsed as strings.
ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    type(None): str,
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    program: str = "strikewise",
    description: str = "Option-chain analytics on Spark.",
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job)
        summary = job_doc.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job_doc)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result", help="store the result in this new Parquet folder"
        )
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(
                        subparser, field.name, getattr(parameter.default, field.name)
                    )
            elif parameter.default in (None, parameter.empty):
                arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    _to_cli_flag(parameter.name), type=arg_type, required=is_required
                )
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add an option, inferring its type and number of values from its default."""
    if is_dataclass(default):
        values = astuple(default)
        kwargs = {"nargs": len(values), "default": values}
    elif isinstance(default, tuple):
        values = default
        kwargs = {"nargs": "+", "default": default}
    else:
        values, kwargs = (default,), {"default": default}
    arg_type = type(values[0])
    default_text = " ".join(map(str, values))
    parser.add_argument(
        _to_cli_flag(name),
        type=ARGUMENT_PARSERS.get(arg_type, arg_type),
        help=f"default: {default_text}",
        **kwargs,
    )


def build_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments, reconstructing dataclasses from their options."""

    def resolve_field(name: str, default: Any) -> Any:
        value = getattr(args, name)
        if is_dataclass(default):
            return type(default)(*value)
        return tuple(value) if isinstance(default, tuple) else value

    def resolve_argument(name: str, default: Any) -> Any:
        if not is_dataclass(default):
            return getattr(args, name)
        return replace(
            default,
            **{key: resolve_field(key, value) for key, value in vars(default).items()},
        )

    return {
        p.name: resolve_argument(p.name, p.default)
        for p in _get_job_parameters(args.job)
    }


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a job, then show the first rows of its result or write the full result to Parquet."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("strikewise").setLevel(logging.INFO)

    spark = session_builder(f"strikewise {args.job.__name__}").getOrCreate()
    result_df = args.job(spark, args.data_dir, **build_job_kwargs(args))
    if result_df is None:
        return
    if args.result:
        result_df.write.mode("errorifexists").parquet(args.result)
    else:
        result_df.show(truncate=False)
