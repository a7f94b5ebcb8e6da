"""Command-line interface: ``python -m quotawatch JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with options generated from its function signature.
"""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from quotawatch import plans
from quotawatch.session import build_session, tune_shuffle_partitions
from quotawatch.sources.files import Location
from quotawatch.streaming import jobs as live_jobs

Job = Callable[..., DataFrame]

_DESCRIPTION = "Track employers against national hiring quotas."
_DEFAULT_HELP = "default: %(default)s"


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming quota jobs, keyed by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "common"
    ]
    return discover_jobs(
        *(import_module(f"{plans.__name__}.{name}") for name in names), live_jobs
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions in ``modules`` that have a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    jobs: Mapping[str, Job] | None = None, description: str = _DESCRIPTION
) -> ArgumentParser:
    parser = ArgumentParser(prog="quotawatch", description=description)
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or get_all_jobs()).items()):
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def _add_parameter(subparser: ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI argument for a job parameter, inferring its type from the default value."""
    default = parameter.default
    flag = f"--{parameter.name.replace('_', '-')}"
    if default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif default is None:
        subparser.add_argument(
            flag, help="optional; output without a folder is gone after the run"
        )
    elif isinstance(default, tuple):
        arg_type = type(default[0])
        subparser.add_argument(
            flag, type=arg_type, nargs="+", default=default, help=_DEFAULT_HELP
        )
    else:
        arg_type = date.fromisoformat if isinstance(default, date) else type(default)
        subparser.add_argument(flag, type=arg_type, default=default, help=_DEFAULT_HELP)


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> None:
    """Run one job, then print or save its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, master, num_rows, output_path = map(
        options.pop, ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quotawatch").setLevel(logging.INFO)
    spark = build_session(master)
    tune_shuffle_partitions(
        spark, Location(spark, options.get("data_dir") or options["store_dir"]).size()
    )
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)
