"""Command-line entry for the batch job, runnable with spark-submit.

    spark-submit --py-files reviewlens.zip reviewlens/cli.py INPUT_ROOT OUTPUT_ROOT [--classifiers A,B]

Reads CSV uploads under INPUT_ROOT, writes feature tables and models under
OUTPUT_ROOT and prints the comparison table.  Exits non-zero on the first
failure.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from reviewlens.plans.model_runs import sentiment_run


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job; a session passed in is used and left running."""
    parser = argparse.ArgumentParser(description="sentiment feature tables and classifier comparison")
    parser.add_argument("input_root")
    parser.add_argument("output_root")
    parser.add_argument("--classifiers", default="", help="comma-separated classifier names")
    args = parser.parse_args(argv)
    log = logging.getLogger("reviewlens")
    if not log.handlers:
        handler = logging.StreamHandler()
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s"))
        log.addHandler(handler)
    log.setLevel(logging.INFO)
    own = spark is None
    session = SparkSession.builder.appName("reviewlens-sentiment-run").getOrCreate() if own else spark
    try:
        names = [c for c in args.classifiers.split(",") if c] or None
        sentiment_run(session, args.input_root, args.output_root, names).show(100, truncate=False)
        return 0
    finally:
        if own:
            session.stop()


if __name__ == "__main__":
    sys.exit(main())
