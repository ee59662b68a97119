"""Command-line interface that runs a corpus operator on a data folder and writes the result."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from costweave.llm import queries
from costweave.session import start_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write a report as Parquet and print a JSON status line. Errors terminate the process."""
    report_summaries = (
        f"{name}: {report.__doc__.splitlines()[0]}" for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        "python -m costweave.llm",
        epilog="\n".join(report_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.add_argument("folder", help="holds the Parquet tables of the corpus")
    parser.add_argument("output", help="a path that does not exist yet")
    parser.add_argument("--master", help="by default the one that spark-submit names")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or start_session(args.report, args.master)
    REPORTS[args.report](spark, args.folder).write.parquet(args.output)
    print(json.dumps({"status": "ok", "rows": spark.read.parquet(args.output).count()}))


if __name__ == "__main__":
    main()
