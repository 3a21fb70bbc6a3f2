"""Run a standard corpus query over an input folder, and write or preview its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from staffledger.llm import queries
from staffledger.session import build_session

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="staffledger.llm", description=__doc__)
    parser.add_argument("name", choices=_QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder of tables named <table>.parquet"
    )
    parser.add_argument(
        "--output", help="new folder for the result (default: show a preview)"
    )
    args = parser.parse_args(argv)
    query = _QUERIES[args.name]
    spark = build_session()
    if query is queries.pii_surrogates and not spark.conf.get(
        queries.SURROGATE_SECRET, None
    ):
        parser.error(
            f"set {queries.SURROGATE_SECRET}; the trial key would protect nothing"
        )
    result = query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
