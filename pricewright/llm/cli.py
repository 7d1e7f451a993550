"""Command-line interface that runs a job on a directory of tables and writes the result as Parquet.

A job takes the session, the input directory and any additional tables, each exposed as an option.
"""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pricewright.llm import queries
from pricewright.session import build_session
from pricewright.sources.files import Files
from pricewright.sources.scratch import temporary_scratch

Job = Callable[..., DataFrame]

JOBS = (
    queries.simhash_groups,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.document_languages,
    queries.pseudonymized_documents,
    queries.source_mix,
    queries.quality_ratings,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.similar_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job in ``JOBS`` named by the first argument."""
    parser = ArgumentParser(
        prog="pricewright.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _configure_parser(
            subparsers.add_parser(
                job.__name__.replace("_", "-"), help=_get_help_text(job)
            ),
            job,
        )
    _execute(parser, argv)


def run_job_cli(job: Job, argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run ``job`` as a standalone script."""
    _execute(_configure_parser(ArgumentParser(), job), argv)


def _configure_parser(parser: ArgumentParser, job: Job) -> ArgumentParser:
    table_names = list(inspect.signature(job).parameters)[2:]
    parser.description = _get_help_text(job)
    parser.set_defaults(job=job, tables=table_names)
    parser.add_argument("--source", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    for name in table_names:
        parser.add_argument(
            f"--{name}", required=True, help="the path of a further Parquet table"
        )
    return parser


def _execute(parser: ArgumentParser, argv: Sequence[str] | None) -> None:
    args = parser.parse_args(argv)
    spark = build_session()
    if Files(spark, args.output).exists(args.output):
        parser.error(f"{args.output} exists already")
    if args.job is queries.pseudonymized_documents and not spark.conf.get(
        queries.SECRET_CONFIG_KEY, None
    ):
        parser.error(
            f"set {queries.SECRET_CONFIG_KEY}, or anyone could reverse the pseudonyms"
        )
    tables = [spark.read.parquet(getattr(args, name)) for name in args.tables]
    with temporary_scratch():
        args.job(spark, args.source, *tables).write.parquet(args.output)


def _get_help_text(job: Job) -> str:
    return inspect.getdoc(job).replace("``", "")
