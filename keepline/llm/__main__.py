"""Run a predefined corpus query: `python -m keepline.llm <query> --source <table directory>`."""

from __future__ import annotations

import argparse
import inspect

from keepline.llm import queries
from keepline.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if "sf_dir" in inspect.signature(function).parameters
}


def main() -> None:
    """Run a query and show the result, or write it as Parquet to a new directory."""
    parser = argparse.ArgumentParser(
        prog="python -m keepline.llm", description="Run a ready-made corpus query."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--source", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    args = parser.parse_args()

    result = QUERIES[args.query](build_session(), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
