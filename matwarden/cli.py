"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import datetime
import inspect
import sys
from collections.abc import Callable, Sequence

from matwarden.jobs import discover_jobs
from matwarden.layout import DEFAULT_LAYOUT
from matwarden.operators.columns import InputError
from matwarden.session import build_session
from matwarden.sources.store import Store, publish


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print the paths of its output tables."""
    jobs = discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output = options.pop("output")
    show_rows = options.pop("show")
    if "rename" in options:
        layout = DEFAULT_LAYOUT.renamed(dict(options.pop("rename")))
        options["layout"] = layout.with_header_rows(dict(options.pop("header_row")))
    spark, job = build_session(), jobs[job_name]
    try:
        if "output" in inspect.signature(job).parameters:
            result = job(spark, output=output, **options)
        else:
            file_format = options.pop("file_format")
            result = publish(
                job(spark, **options), job_name, output, file_format=file_format
            )
    except InputError as error:
        print(f"matwarden: {error}", file=sys.stderr)
        return 1
    if show_rows:
        result.show(show_rows)
    for table, paths in Store(spark, output).locations().items():
        print(table, *paths, sep="\t")
    return 0


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "matwarden", description="Audit material master data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="folder with the input tables or workbooks"
        )
        subparser.add_argument("output", help="folder for the resulting tables")
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        _add_job_options(subparser, inspect.signature(job))
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    defaults = {
        name: parameter.default for name, parameter in signature.parameters.items()
    }
    if defaults.pop("file_format", None) or "output" not in defaults:
        parser.add_argument(
            "--file-format", choices=["parquet", "csv"], default="parquet"
        )
    if "layout" in defaults:
        parser.add_argument(
            "--rename",
            type=_parse_name_mapping,
            action="append",
            default=[],
            metavar="STANDARD=YOURS",
            help="a tab or normalised header that your files call differently",
        )
        parser.add_argument(
            "--header-row",
            type=_parse_header_row,
            action="append",
            default=[],
            metavar="SHEET=ROW",
            help="the row, from 0, of a header that has title rows above it",
        )
    if "sheets" in defaults:
        parser.add_argument(
            "--sheets", nargs="+", default=(), help="tabs to read; default: all"
        )
    if "every" in defaults:
        parser.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    for name, default in defaults.items():
        if isinstance(default, int | float | datetime.date):
            parse = getattr(type(default), "fromisoformat", type(default))
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )


def _parse_header_row(text: str) -> tuple[str, int]:
    sheet, _, row = text.rpartition("=")
    if not (sheet and row.isdecimal()):
        raise argparse.ArgumentTypeError("expected SHEET=ROW")
    return sheet, int(row)


def _parse_name_mapping(text: str) -> tuple[str, str]:
    standard_name, _, custom_name = text.partition("=")
    headers = [
        header for sheet in DEFAULT_LAYOUT.tables for header in sheet.headers.values()
    ]
    known = [*DEFAULT_LAYOUT.sheet_names, *headers]
    if standard_name not in known or not custom_name:
        raise argparse.ArgumentTypeError(
            f"expected STANDARD=YOURS, with one of {', '.join(known)}"
        )
    return standard_name, custom_name
