"""Run a corpus query on a data directory and publish its result."""

import argparse
from collections.abc import Sequence

from cradlewatch.cli import run_query
from cradlewatch.llm import queries
from cradlewatch.session import build_session

COMMANDS = {
    "archive": queries.archived_pages,
    "extract": queries.page_texts,
    "quality": queries.quality_verdicts,
    "personal-data": queries.personal_data_spans,
    "line-dedup": queries.deduplicated_lines,
    "near-dedup": queries.near_duplicate_groups,
    "contamination": queries.benchmark_contamination,
    "score": queries.language_model_scores,
    "count-tokens": queries.document_token_counts,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m cradlewatch.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run_query(spark, COMMANDS[args.command], args.data_dir, args.output_dir).show(
        truncate=60
    )


if __name__ == "__main__":
    main()
