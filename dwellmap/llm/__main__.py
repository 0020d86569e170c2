"""Run a predefined query: ``python -m dwellmap.llm QUERY --tables FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from dwellmap.discovery import get_public_functions
from dwellmap.llm import queries
from dwellmap.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result as Parquet. Fails if the output path already exists."""
    queries_by_name = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        "dwellmap.llm", description="Prepare a text corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="a folder of <name>.parquet tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"dwellmap {args.query}")
    queries_by_name[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
