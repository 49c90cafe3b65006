"""The command line: ``tallyproof JOB --data-dir DIR [--output-dir DIR]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from tallyproof.jobs import find_jobs
from tallyproof.session import build_session
from tallyproof.sources.store import TableStore

_OPTION_TYPES = {str: str, str | None: str, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its first result rows. Data-quality issues are reported without failing the command."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyproof").setLevel(logging.INFO)

    spark = build_session()
    result_df = job(spark, **options)
    if result_dir:
        result_df = TableStore(spark, result_dir).replace(job.__name__, result_df)
    result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyproof", description="Data-quality jobs for timesheets, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each string or numeric job parameter.

    ``output_dir`` is required even if it has a default, because a temporary directory would be deleted on exit.
    """
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation in _OPTION_TYPES:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_OPTION_TYPES[parameter.annotation],
                default=parameter.default,
                required=parameter.default is parameter.empty
                or parameter.name == "output_dir",
            )
    parser.add_argument(
        "--result-dir",
        help="also store the returned rows there, as a table named after the job",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=25,
        metavar="ROWS",
        help="how many returned rows to print",
    )
    parser.set_defaults(job=job)
