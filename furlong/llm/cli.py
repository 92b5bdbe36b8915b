"""Command-line interface that runs a corpus job on a directory of tables and writes the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from furlong.llm import queries
from furlong.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: Mapping[str, Job] = {
    "filter-urls": queries.url_verdicts,
    "identify-languages": queries.document_languages,
    "judge-quality": queries.quality_verdicts,
    "score-toxicity": queries.toxicity_scores,
    "scan-licences": queries.document_licences,
    "drop-boilerplate": queries.without_boilerplate,
    "group-copies": queries.near_copy_groups,
    "search": queries.best_matches,
    "mix": queries.source_mix,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named in the arguments. If the output directory already exists, fail without modifying it."""
    parser = argparse.ArgumentParser(description="Text corpus jobs on Apache Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)
