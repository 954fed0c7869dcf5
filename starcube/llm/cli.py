"""Command-line interface for the corpus jobs: ``python -m starcube.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starcube.llm import queries
from starcube.session import session_builder

JOBS = (
    queries.balanced_shards,
    queries.substring_dedup,
    queries.toxicity_scores,
    queries.language_id,
    queries.rule_verdicts,
    queries.benchmark_contamination,
    queries.retrieval_packing,
    queries.secret_findings,
    queries.simhash_groups,
    queries.quality_scores,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m starcube.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data",
            required=True,
            help="a folder with the tables documents, labels and benchmark",
        )
        job_parser.add_argument(
            "--output",
            required=True,
            help="a new folder to write the result to as Parquet",
        )
        job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.job(spark, args.data).write.parquet(args.output)
