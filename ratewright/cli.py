"""Command-line interface: ``python -m ratewright JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from ratewright import plans, streaming
from ratewright.session import build_session
from ratewright.sources.store import Store


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all batch and streaming ratings jobs, keyed by name."""
    return collect_jobs(
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if not module_info.name.startswith("_")
    )


def collect_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' jobs by name: public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_keyword_params(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a parameter annotated as a scalar, an optional scalar or a sequence of scalars."""
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=value_type,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratewright", description="Run a job and show the start of its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output", help="the folder in which to keep the job's tables"
        )
        for option, parameter in _get_keyword_params(job).items():
            if option != "output":
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one job. With ``--output``, publish its result under the job's name unless it writes its own tables."""
    jobs = jobs or find_jobs()
    args = _build_parser(jobs).parse_args(argv)
    job, spark = jobs[args.job], build_session()
    result = job(
        spark,
        args.data_dir,
        **{option: getattr(args, option) for option in _get_keyword_params(job)},
    )
    if args.output and "output" not in _get_keyword_params(job):
        result = Store(spark, args.output).publish(args.job, result)
    result.show(truncate=60)
