"""Run a corpus query on a directory of tables, and show or write its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tamis.llm import queries
from tamis.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tamis.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir")
            subparser.add_argument(
                "--into", help="a new folder for the whole result, as Parquet"
            )
            for option in list(inspect.signature(query).parameters)[2:]:
                subparser.add_argument(f"--{option}")
    arguments = vars(parser.parse_args(argv))
    query = arguments.pop("query")
    output_path = arguments.pop("into")
    result_df = query(build_session(f"tamis {query.__name__}"), **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
