"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wearcast.plans import (
    deliveries,
    diagnostics,
    evaluation,
    experiments,
    exports,
    features,
    ingest,
    profiling,
    scoring,
    training,
    validation,
)
from wearcast.session import build_session
from wearcast.sources.outputs import Outputs
from wearcast.streaming import jobs as streaming

_MODULES = (
    ingest,
    profiling,
    features,
    training,
    scoring,
    deliveries,
    evaluation,
    diagnostics,
    experiments,
    validation,
    exports,
    streaming,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> int:
    """Run one job from ``modules``, print the first rows of its result and return the exit code."""
    options = vars(_build_parser(modules).parse_args(argv))
    job_name = options["job"]
    output_dir = options["output_dir"]
    job = discover_jobs(modules)[job_name]
    spark = build_session(options["master"], dict(options["conf"]))
    try:
        result_df = job(
            spark,
            **{
                key: options[key]
                for key in inspect.signature(job).parameters
                if key in options
            },
        )
        if output_dir and not options["no_result"]:
            result_df = Outputs.of(spark, output_dir, job_name).table(
                f"{job_name}_result", result_df
            )
        result_df.show(options["show"], truncate=False)
    except (FileNotFoundError, ValueError) as error:
        print(f"{job_name} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearcast", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "data_dir", help="folder with the input tables or raw files"
        )
        command.add_argument(
            "--output-dir", help="folder for the result and the job's other outputs"
        )
        command.add_argument(
            "--no-result", action="store_true", help="write the other outputs only"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="Spark setting, as KEY=VALUE",
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
        for parameter in inspect.signature(job).parameters.values():
            option_type = _option_type(parameter.annotation)
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                command.add_argument(option, action="store_true")
            elif option_type and parameter.name not in ("data_dir", "output_dir"):
                help_text = (
                    None
                    if parameter.default is None
                    else f"default: {parameter.default}"
                )
                command.add_argument(
                    option, type=option_type, default=parameter.default, help=help_text
                )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _option_type(annotation: object) -> type | None:
    """Return ``int`` or ``str`` if ``annotation`` is that type or its optional form, otherwise ``None``."""
    return next(
        (
            candidate
            for candidate in (int, str)
            if annotation in (candidate, candidate | None)
        ),
        None,
    )
