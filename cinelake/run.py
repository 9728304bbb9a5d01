"""Command that takes one delivery of title feeds to published gold.

Submit it once per delivery: ``spark-submit run.py --bronze DIR --silver DIR --gold DIR``, or
``cinelake-run`` where the package is installed. It ends with exit code 1 if a required feed
is missing or the gold key is broken, and says so on standard error.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cinelake.plans import elt

FORMATS = {"tsv": elt.file_feeds, "tables": elt.table_feeds, "lines": elt.line_feeds}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinelake-run", description=__doc__.splitlines()[0])
    for layer in ("bronze", "silver", "gold"):
        # a flag beats the environment
        default = os.environ.get(f"{layer.upper()}_DIR")
        parser.add_argument(f"--{layer}", default=default, required=default is None, metavar="DIR",
                            help=f"{layer} location (default: ${layer.upper()}_DIR)")
    parser.add_argument("--format", choices=FORMATS, default="tsv", help="how the feeds lie in the bronze location")
    parser.add_argument("--delivery", help="name to record with what the run publishes")
    parser.add_argument("--silver-table", metavar="NAME", help="catalog name under which other sessions read silver")
    parser.add_argument("--gold-table", metavar="NAME", help="catalog name of the published gold")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job with command-line ``arguments``; returns the exit code."""
    options = _parser().parse_args(arguments)
    spark = SparkSession.builder.appName("cinelake-run").getOrCreate()
    result = elt.run_elt(spark, FORMATS[options.format](options.bronze), options.silver, options.gold,
                         options.gold_table, options.silver_table, options.delivery)
    for row in result.report.collect():
        print(f"{row.layer}: {'missing' if row.rows is None else f'{row.rows} rows'}")
    if result.failure:
        print(f"failed at {result.failed_stage}: {result.failure}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
