"""Run a job from the command line: ``python -m reelmill <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any

from reelmill.operators.series import Selector
from reelmill.plans import Job, discover_jobs
from reelmill.session import build_session


def _parse_selectors(text: str) -> dict[str, Selector]:
    return {name: Selector(**fields) for name, fields in json.loads(text).items()}


# Maps a parameter's type annotation to its parser and the metavar shown in the help text.
_ARGUMENT_PARSERS: dict[str, tuple[Callable[[str], Any], str]] = {
    "str": (str, "TEXT"),
    "int": (int, "N"),
    "float": (float, "NUMBER"),
    "datetime": (datetime.fromisoformat, "ISO_TIME"),
    "timedelta": (lambda text: timedelta(seconds=float(text)), "SECONDS"),
    "Sequence[int]": (json.loads, "JSON_LIST"),
    "Sequence[float]": (json.loads, "JSON_LIST"),
    "Mapping[str, str]": (json.loads, "JSON_OBJECT"),
    "Mapping[str, Selector]": (
        _parse_selectors,
        '{"A": {"metric": ..., "labels": {...}}}',
    ),
}


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a command-line option for each of the job's optional parameters."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name == "bool":
            parser.add_argument(flag, action="store_true")
        else:
            parse_value, metavar = _ARGUMENT_PARSERS[type_name]
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag,
                type=parse_value,
                metavar=metavar,
                default=parameter.default,
                help=help_text,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        _add_parameters(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, output_path = (
        options.pop(name) for name in ("run", "data_dir", "save")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    result = job(build_session(), data_dir, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
