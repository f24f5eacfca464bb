"""Run one of the corpus queries and write its result as Parquet."""

from __future__ import annotations

import argparse

from fareloom.llm import queries
from fareloom.session import get_session

JOBS = (
    queries.repeated_bytes,
    queries.repeated_words,
    queries.near_duplicate_classes,
    queries.embedding_duplicates,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.packed_documents,
    queries.flat_token_counts,
    queries.stored_token_ids,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m fareloom.llm", description=__doc__)
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(job=job)
    options = parser.parse_args()
    options.job(get_session(), options.data_dir).write.parquet(options.output)
