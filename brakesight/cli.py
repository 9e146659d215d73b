"""Command-line job runner: ``python -m brakesight JOB DATA_DIR [option=value ...]``."""

import argparse
import ast
import dataclasses
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from brakesight import plans, streaming
from brakesight.session import build_session

type Job = Callable[..., DataFrame]


def get_available_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith(("_sql", ".runner"))
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse assignments such as 'threshold=0.05' into keyword arguments for a job.

    A dotted name such as 'budget.trials=200' overrides a single field of a dataclass option.
    """
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    options, overrides = {}, {}
    for assignment in assignments:
        path, _, raw_value = assignment.partition("=")
        name, _, field = path.partition(".")
        if name not in defaults or (field and not hasattr(defaults[name], field)):
            raise ValueError(
                f"{job.__name__} has no option {path!r}; it takes: {', '.join(defaults) or 'none'}."
            )
        if field:
            overrides.setdefault(name, {})[field] = _parse_option_value(raw_value)
        else:
            options[name] = _parse_option_value(raw_value)
    return options | {
        name: dataclasses.replace(defaults[name], **values)
        for name, values in overrides.items()
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the requested job and show or save its result. ``jobs`` defaults to all available jobs."""
    jobs = jobs or get_available_jobs()
    parser = argparse.ArgumentParser(
        prog="brakesight", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "options",
            nargs="*",
            metavar="option=value",
            help="the job's keyword arguments",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    args = parser.parse_args(argv)
    try:
        options = parse_job_options(jobs[args.job], args.options)
    except ValueError as exc:
        parser.error(str(exc))

    # Reuse the caller's active session, if any; building a new one would overwrite its config.
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result_df = jobs[args.job](spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(50, truncate=40)


def _parse_option_value(text: str) -> object:
    try:
        return ast.literal_eval(
            text.capitalize() if text in ("true", "false", "none") else text
        )
    except (ValueError, SyntaxError):
        return text
