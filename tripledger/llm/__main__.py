"""Apply one corpus operator to the ``documents`` or ``pages`` table of a folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tripledger.llm import queries
from tripledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query, and show its first rows or write the full result to Parquet."""
    queries_by_name = {query.__name__: query for query in queries.ALL}
    parser = ArgumentParser(prog="tripledger.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder of the tables, as <name>.parquet"
    )
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(argv)
    result_df = queries_by_name[options.name](
        build_session(options.master), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
