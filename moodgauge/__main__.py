"""Command line: run the report suite or one query over a folder of survey tables.

    spark-submit --py-files moodgauge.zip moodgauge/__main__.py suite IN_FOLDER OUT_FOLDER
    python -m moodgauge files answers.csv OUT_FOLDER
    python -m moodgauge query severity_distribution IN_FOLDER OUT_FOLDER

``suite`` erases withdrawn responses (unless ``--keep-withdrawn``), writes the
respondent table once and every report table under OUT_FOLDER, and prints
the manifest.  ``files`` writes the same reports from tab-separated files with a
header and no respondent key, scored as DASS-42.  ``query`` writes one query's result as Parquet.  The session
comes from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from moodgauge.plans import checks, comparisons, intake, reports, streams, suite
from moodgauge.spec import dass42

QUERY_MODULES = (reports, checks, comparisons, intake, streams, suite)


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodgauge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run_suite = sub.add_parser("suite", help="write every report table")
    run_suite.add_argument("input")
    run_suite.add_argument("output")
    run_suite.add_argument("--keep-withdrawn", action="store_true", help="do not erase withdrawn responses")
    run_files = sub.add_parser("files", help="write every report table from tab-separated survey files")
    run_files.add_argument("input")
    run_files.add_argument("output")
    run_query = sub.add_parser("query", help="write one query's result")
    run_query.add_argument("name")
    run_query.add_argument("input")
    run_query.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"moodgauge-{args.command}").getOrCreate()
    if args.command != "query":
        if args.command == "files":
            manifest = suite.run_file_suite(spark, args.input, dass42(), args.output)
        else:
            manifest = suite.run_report_suite(spark, args.input, args.output, erase_withdrawn=not args.keep_withdrawn)
        for row in manifest.collect():
            print(f"{row.report}\t{row.rows}\t{row.path}")
    else:
        find_query(args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)
        print(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
