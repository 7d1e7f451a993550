"""Command-line interface with one subcommand per job and report.

A job is a public function that takes ``(spark, source, ...)`` and returns a DataFrame. To avoid
duplication, its docstring becomes the subcommand's help and its remaining parameters become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from importlib import import_module
from pkgutil import iter_modules
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from pricewright import models, plans, reports, streaming
from pricewright.params import ANY, PriceRule, RepriceParams
from pricewright.session import build_session
from pricewright.sources.book import Source
from pricewright.sources.files import Files
from pricewright.sources.scratch import temporary_scratch
from pricewright.sources.store import TableStore

Job = Callable[..., DataFrame]

_PACKAGES = (plans, streaming, reports, models)


def _allow_wildcard(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    def parse_value(text: str) -> Any:
        return ANY if text == str(ANY) else parse(text)

    return parse_value


def _integers(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


# Option parsers by parameter type; any other type receives the raw string.
_PARSERS = {
    int: int,
    int | None: int,
    date: date.fromisoformat,
    Sequence[int]: _integers,
}

_RUN_OPTIONS = {
    "start_date": (
        _allow_wildcard(date.fromisoformat),
        "only orders issued after this day, or *",
    ),
    "divisions": (_allow_wildcard(str), "comma-separated division ids, or *"),
    "order_types": (_allow_wildcard(str), "comma-separated order types, or *"),
    "price_lists": (str, "comma-separated price list ids, the preferred one first"),
    "product_type": (str, "only products of this type"),
    "order_number": (str, "only orders with this number"),
    "product_code": (str, "only this product"),
    "rule": (
        PriceRule,
        f"how to choose among prices: {', '.join(map(str, PriceRule))}",
    ),
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs and reports, keyed by subcommand name."""
    jobs = {}
    for package in _PACKAGES:
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module_info.name)).items():
                if getattr(member, "__module__", None) == module_info.name and _is_job(
                    member
                ):
                    jobs[name.replace("_", "-")] = member
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then print its first rows or write the full result as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "as_of_version", None) is not None and not args.store:
        parser.error("--as-of-version needs --store")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)

    spark = build_session()
    job_writes_output = "output" in inspect.signature(args.job).parameters
    if (
        args.output
        and not job_writes_output
        and Files(spark, args.output).exists(args.output)
    ):
        parser.error(f"{args.output} exists already")
    with temporary_scratch():
        result_df = args.job(spark, **_build_job_kwargs(spark, args))
        if not args.output:
            result_df.show(
                args.show, truncate=False, vertical=len(result_df.columns) > 12
            )
        elif not job_writes_output:
            result_df.write.parquet(args.output)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricewright",
        description="Keep open sales orders in step with the price lists.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.split("\n\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    def add(
        name: str,
        parse: Callable = str,
        text: str = "",
        default: Any = None,
        **kwargs: Any,
    ) -> None:
        text += "" if default is None else " (default: %(default)s)"
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=parse,
            help=text,
            default=default,
            **kwargs,
        )

    types = get_type_hints(job)
    add("source", str, "the folder of input tables", required=True)
    add(
        "output",
        str,
        (
            "see above"
            if "output" in types
            else "a new folder for the whole result as Parquet"
        ),
    )
    add("show", int, "the number of rows to print without --output", 20)
    if types["source"] == Source:
        add("store", str, "read the tables as published in this store")
        add("as_of_version", int, "the store's version to read, if not the latest")

    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        required = parameter.default is parameter.empty
        if name == "root":
            dry_run_note = (
                ""
                if required
                else "; without it this is a trial run that keeps nothing"
            )
            add(
                "store",
                str,
                f"the folder of published versions{dry_run_note}",
                required=required,
            )
        elif name == "run_id":
            add(
                name,
                str,
                "a name under which the run takes effect once, however often it is started",
            )
        elif name == "every":
            add(
                name,
                str,
                "keep following the feed at this interval, such as '1 minute'",
            )
        elif name == "params":
            for option, (parse, help_text) in _RUN_OPTIONS.items():
                add(option, parse, help_text, getattr(parameter.default, option))
        elif name != "output" and types[name] is not RepriceParams:
            default = None if required else parameter.default
            add(
                name,
                _PARSERS.get(types[name], str),
                "see above",
                default,
                required=required,
            )


def _build_job_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    options = dict(vars(args))
    job_params = inspect.signature(args.job).parameters
    if "root" in job_params:
        options["root"] = args.store
    elif options.get("store"):
        store = TableStore(spark, args.store, args.source)
        if not store.latest().version:
            raise ValueError(f"nothing has been published in {args.store}")
        version = (
            store.latest()
            if args.as_of_version is None
            else store.version(args.as_of_version)
        )
        options["source"] = store.book(version)
    if "params" in job_params:
        options["params"] = RepriceParams(
            **{f.name: options[f.name] for f in fields(RepriceParams)}
        )
    return {name: options[name] for name in job_params if name in options}
