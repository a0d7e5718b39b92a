"""Run a corpus report on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ridgebeam.llm import queries
from ridgebeam.runtime import session_builder

REPORTS = (
    queries.warc_round_trip,
    queries.main_text,
    queries.languages,
    queries.rule_verdicts,
    queries.quality_grades,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridgebeam.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__
        )
        subparser.add_argument("tables", help="folder of <name>.parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    options.report(session_builder().getOrCreate(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
