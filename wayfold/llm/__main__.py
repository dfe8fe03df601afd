"""``python -m wayfold.llm QUERY DATA_DIR [--output FOLDER]``: run one corpus query."""

import argparse

from wayfold.llm import queries
from wayfold.scale.scratch import releasing_scratch
from wayfold.session import get_session

QUERIES = (
    queries.html_extraction,
    queries.quality_rules,
    queries.toxicity,
    queries.license_scan,
    queries.minhash_near_dedup,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.benchmark_decontamination,
    queries.token_counts,
    queries.source_mixing,
)


def main(argv: list[str] | None = None) -> None:
    """Run the query specified in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="wayfold.llm", description="Training-corpus preparation"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "data_dir", help="the folder of documents.parquet and other tables"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = get_session()
    with releasing_scratch(spark):
        result = args.query(spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=80)


if __name__ == "__main__":
    main()
