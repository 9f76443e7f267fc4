"""CLI for the corpus operators: ``python -m matwarden.llm QUERY TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from matwarden.llm import queries
from matwarden.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query from `queries` and write the result as Parquet."""
    parser = argparse.ArgumentParser("matwarden.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith(("_", "read_")):
            doc = inspect.getdoc(query).replace("`", "")
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.add_argument("tables", help="folder with the input tables")
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
