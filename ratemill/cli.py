"""Command-line interface: `python -m ratemill JOB INPUT_DIR [options]`."""

import argparse
import datetime as dt
import inspect
import typing
from collections.abc import Sequence

from ratemill.jobs import Job, get_all_jobs
from ratemill.session import start_session
from ratemill.sources.store import Store

PREVIEW_ROWS = 20

_OPTION_PARSERS = {
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = start_session(f"ratemill {job.__name__}", options.pop("local_cores"))
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, output_dir=output_dir, **options)
    elif output_dir:
        result = Store.open(spark, output_dir).save(job.__name__, job(spark, **options))
    else:
        result = job(spark, **options)
    result.show(PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratemill",
        description="Run one job and show the first rows of its result.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "input_dir",
            help="the folder of the landed tables, unless the job says otherwise",
        )
        subparser.add_argument(
            "--output-dir", help="the folder in which the job's tables are stored"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many cores of this machine"
        )
        _add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job-specific parameter. Date defaults are ignored, so scheduled runs must set them."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "input_dir", "output_dir"):
            continue
        option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        is_list = typing.get_origin(option_type) is list
        is_required = parameter.default is parameter.empty or isinstance(
            parameter.default, dt.date
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=str if is_list else _OPTION_PARSERS.get(option_type, option_type),
            nargs="+" if is_list else None,
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else "default: %(default)s",
        )
