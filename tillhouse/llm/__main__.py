"""Run one corpus operator on a data directory: `python -m tillhouse.llm <name> --data --save`."""

import argparse

from tillhouse.llm import queries
from tillhouse.session import build_session

_JOBS = (
    queries.line_dedup,
    queries.warc_round_trip,
    queries.benchmark_decontamination,
    queries.pii_surrogates,
    queries.simhash_near_dedup,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.exact_top_k,
    queries.bpe_round_trip,
    queries.language_model_scores,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=queries.__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="name")
    for job in _JOBS:
        subcommand = subcommands.add_parser(job.__name__, help=job.__doc__)
        subcommand.set_defaults(job=job)
        subcommand.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subcommand.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
    args = parser.parse_args()
    args.job(build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
