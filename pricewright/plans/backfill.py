"""Resumable backfill that commits month by month, so a restart skips the completed months."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.money import total
from pricewright.functions.times import month_label
from pricewright.operators.joins import never_broadcast, salted_lookup
from pricewright.operators.targets import find_targets
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.plans.reprice import (
    REPRICED_HEADERS,
    REPRICED_LINES,
    materialize_targets,
    load_scoped_book,
    stage_tables,
)
from pricewright.schema import BOOK_TABLES, HEADERS, ORDER_KEY, ORDER_TABLES
from pricewright.session import run_concurrently
from pricewright.sources.book import Book
from pricewright.sources.scratch import new_scratch_path, temporary_scratch
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.sources.versions import Commit

_TARGETS = "targets"


def backfill(
    store: TableStore, params: RepriceParams, run_id: str | None = None
) -> list[Commit]:
    """Reprice and publish each issue month in order, returning the commits for months with targets.

    Each month is published atomically under ``<run_id>/<yyyy-MM>``, which also marks it complete.
    After an interruption or failure, the same call resumes from the first incomplete month. Each
    order belongs to one month, so the final tables match those of a single full run.
    """
    if not run_id:
        with store.resumable(f"backfill/{params.fingerprint()}") as run_id:
            return backfill(store, params, run_id)

    headers = store.book()[HEADERS].where(params.order_filter() & params.date_filter())
    # Safe to collect: one row per calendar month, regardless of the number of orders.
    months = sorted(
        month
        for (month,) in headers.select(month_label("issue_date")).distinct().collect()
    )
    with temporary_scratch():
        staging = _MonthlyStaging(
            new_scratch_path(store.spark, "backlog"), params, months
        )
        commits = [
            store.publish(partial(staging.stage, month), f"{run_id}/{month}")
            for month in months
        ]
    return [commit for commit in commits if commit.written]


def reprice_backfill_by_month(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
    run_id: str | None = None,
) -> DataFrame:
    """Reprice and publish by month; report each month's target count, affected orders and their new total.

    After an interruption, the same call resumes from the first incomplete month.
    """
    store = open_store(spark, source, root)
    headers = store.written(REPRICED_HEADERS, *backfill(store, params, run_id))
    return headers.groupBy(F.trunc("issue_date", "month").alias("issue_month")).agg(
        F.sum("targets").alias("targets"),
        F.count("*").alias("affected_orders"),
        total("total_excl_tax").alias("new_total"),
    )


class _MonthlyStaging:
    """A staging copy of the targets and all rows of their orders, partitioned by issue month.

    This avoids rescanning the order book for every month. The copy is rebuilt only if the order
    book is modified outside the backfill.
    """

    def __init__(self, staging_dir: str, params: RepriceParams, months: Sequence[str]):
        self._folder = staging_dir
        self._params = params
        self._months = months
        self._copies: dict[str, DataFrame] = {}
        self._with_targets: set[str] = set()
        self._valid_for = None

    def stage(self, month: str, draft: Draft) -> dict:
        """Stage one month's updates to the six order tables."""
        draft.depend_on(*BOOK_TABLES)
        if self._state(draft) != self._valid_for:
            self._copy(
                load_scoped_book(draft, self._params),
                self._months[self._months.index(month) :],
            )
        metadata = {"issue_month": month}
        if month in self._with_targets:
            month_dfs = {
                name: df.where(F.col("issue_month") == month)
                for name, df in self._copies.items()
            }
            book = Book.from_frames(draft.store.spark, month_dfs)
            # Each month may look small, but broadcasting them all would collect the whole backlog to the driver.
            metadata |= stage_tables(
                draft, book, month_dfs[_TARGETS], REPRICED_LINES, hinted=never_broadcast
            )
        self._valid_for = self._state(draft)
        return metadata

    @staticmethod
    def _state(draft: Draft) -> list:
        return [
            (draft.location(table), draft.extract.fingerprint(table.name))
            for table in BOOK_TABLES
        ]

    def _copy(self, book: Book, months: Sequence[str]) -> None:
        spark = book.spark
        staging_dir = f"{self._folder}/{uuid4().hex}"
        month_col = month_label("issue_date")
        targets = find_targets(
            book.where(month_col.isin(*months), [HEADERS]), self._params
        )
        targets, _, book = materialize_targets(
            targets.withColumn("issue_month", month_col), book
        )
        orders = never_broadcast(targets.select(*ORDER_KEY, "issue_month").distinct())

        def materialize_by_month(name: str, df: DataFrame) -> tuple[str, DataFrame]:
            df.write.parquet(f"{staging_dir}/{name}", partitionBy="issue_month")
            return name, spark.read.schema(df.schema).parquet(f"{staging_dir}/{name}")

        tables = {
            table.name: salted_lookup(book[table], orders, ORDER_KEY)
            for table in ORDER_TABLES
        }
        jobs = [
            partial(materialize_by_month, name, df)
            for name, df in {**tables, _TARGETS: targets}.items()
        ]
        self._copies = dict(run_concurrently(spark, *jobs))
        self._with_targets = {
            month for (month,) in targets.select("issue_month").distinct().collect()
        }
