"""Run a corpus report on the tables in a data directory."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from statustide.llm import queries
from statustide.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse ``arguments`` (default: ``sys.argv[1:]``) and run the selected report."""
    parser = ArgumentParser(prog="statustide.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: print its first rows",
    )
    options = parser.parse_args(arguments)
    result = REPORTS[options.report](
        build_session(f"statustide {options.report}"), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
