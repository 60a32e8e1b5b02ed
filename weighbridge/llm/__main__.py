"""Run one operator over a corpus folder and save its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from weighbridge.llm.queries import QUERIES
from weighbridge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exposing each query as a subcommand and its additional parameters as options."""
    parser = argparse.ArgumentParser("weighbridge.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in QUERIES:
        docstring = inspect.getdoc(query)
        command = commands.add_parser(
            query.__name__, help=docstring.splitlines()[0].replace("%", "%%")
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--sources",
            required=True,
            metavar="FOLDER",
            help="holds each table as NAME.parquet",
        )
        command.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        for option in list(inspect.signature(query).parameters.values())[2:]:
            command.add_argument(f"--{option.name}", default=option.default)

    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
