"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame

from ripplewatch.plans import (
    context,
    electrical,
    evaluation,
    features,
    fleet,
    ingest,
    live,
    lives,
    scoring,
    training,
)
from ripplewatch.session import session_builder
from ripplewatch.streaming.runner import Feed

_MODULES = (
    ingest,
    features,
    electrical,
    lives,
    training,
    scoring,
    evaluation,
    fleet,
    context,
    live,
)
_HELP = {
    "data_dir": "folder with the input tables",
    "output_dir": "folder for the job's tables",
    "model_dir": "model folder (scoring: defaults to the data folder; training: where to save)",
    "source_dir": "landing folder to read instead of the stored table",
    "last_day": "the last day to load, as YYYY-MM-DD",
    "log": "a CSV file, or a folder of its parts",
    "log_dir": "folder with one file or subfolder per log",
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``modules`` (default: :mod:`ripplewatch.plans`) by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _is_output_dir(job: Callable, param_name: str) -> bool:
    saves_models = job.__module__ in (training.__name__, features.__name__)
    return param_name == "output_dir" or (param_name == "model_dir" and saves_models)


def _add_option(
    subparser: argparse.ArgumentParser, job: Callable, param: inspect.Parameter
) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    default = param.default
    if param.name == "feed":
        subparser.add_argument("--source-dir", help=_HELP["source_dir"])
        subparser.add_argument(
            "--interval", help='keep running, with a trigger such as "10 seconds"'
        )
        subparser.add_argument(
            "--max-files", type=int, help="the most files in one micro-batch"
        )
    elif isinstance(default, bool):
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        subparser.add_argument(flag, type=type(default[0]), nargs="+", default=default)
    elif isinstance(default, (int, float)):
        subparser.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )
    else:
        # Output paths are required because a temporary directory would be deleted on exit.
        required = _is_output_dir(job, param.name) or default is inspect.Parameter.empty
        subparser.add_argument(flag, required=required, help=_HELP.get(param.name))


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ripplewatch", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, *params = inspect.signature(job).parameters.values()
        for param in params:
            _add_option(subparser, job, param)
        # Jobs that write no output of their own require either --save or --preview.
        writes_output = any(_is_output_dir(job, param.name) for param in params)
        output_group = subparser.add_mutually_exclusive_group(
            required=not writes_output
        )
        output_group.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
        output_group.add_argument(
            "--preview", action="store_true", help="only show its first rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job, save_path, _ = map(options.pop, ("job", "save", "preview"))
    if "feed" in inspect.signature(job).parameters:
        source = Feed(*(options.pop(field.name) for field in fields(Feed)))
        if not source.source_dir and (source.interval or source.max_files):
            parser.error("--interval and --max-files need --source-dir")
        options["feed"] = source if source.source_dir else None
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ripplewatch").setLevel(logging.INFO)

    result_df = job(
        session_builder(f"ripplewatch {job.__name__}").getOrCreate(), **options
    )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)
