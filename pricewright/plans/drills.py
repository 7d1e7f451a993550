"""Recovery drills: inject faults to verify that runs recover correctly on your own data and storage.

Publishing relies on file system guarantees, so run these once in each environment that hosts a store.
Each drill uses a new scratch store under ``spark.checkpoint.dir`` and cannot modify a production store.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.money import zero_if_null, total
from pricewright.operators.cascade import with_line_totals
from pricewright.operators.joins import lookup, union_all
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.plans.reprice import REPRICED_HEADERS, reprice
from pricewright.schema import (
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_TAXES,
    LINES,
    ORDER_KEY,
    ORDER_TABLES,
    ORDER_TAXES,
)
from pricewright.sources.scratch import new_scratch_path
from pricewright.sources.store import TableStore
from pricewright.sources.versions import Commit

ON_DEMAND_RUN = replace(STANDARD_RUN, price_lists="7,4", product_type="SPARE")

# The column summed as each table's control total after a failure.
_CONTROL_AMOUNTS = {
    LINES: "net_subtotal_excl_tax",
    HEADERS: "total_excl_tax",
    LINE_DISCOUNTS: "discount_amount_excl_tax",
    HEADER_DISCOUNTS: "discount_amount_excl_tax",
    LINE_TAXES: "tax_amount",
    ORDER_TAXES: "tax_amount",
}


class DrillFailedError(RuntimeError):
    """Raised when the store violates an atomicity or idempotency guarantee."""


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` cleanup handlers."""


class FaultInjectingStore(TableStore):
    """A store that calls ``inject_fault`` just before the n-th table write returns."""

    def __init__(
        self, base_store: TableStore, nth_write: int, inject_fault: Callable[[], object]
    ):
        super().__init__(base_store.spark, base_store.root, base_store.source)
        self._writes = count(1)
        self._nth_write = nth_write
        self._disturb = inject_fault

    def write(self, *args) -> None:
        super().write(*args)
        if next(self._writes) == self._nth_write:
            self._disturb()


def create_failing_store(
    base_store: TableStore, nth_write: int, error: BaseException
) -> TableStore:
    """Return a new handle to ``base_store`` that raises ``error`` after its n-th table write."""

    def raise_error() -> None:
        raise error

    return FaultInjectingStore(base_store, nth_write, raise_error)


def reprice_failed_run_rollback(
    spark: SparkSession, source: str, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Fail the last of a run's six writes, then return control totals for the published tables."""
    store = _create_scratch_store(spark, source)
    injected_error, error_raised = (
        OSError("drill: the last table could not be written"),
        False,
    )
    try:
        reprice(create_failing_store(store, len(ORDER_TABLES), injected_error), params)
    except OSError as error:
        if error is not injected_error:
            raise
        error_raised = True

    book = store.book().require(*ORDER_TABLES)
    return union_all(
        book[table].select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(amount_column).alias("amount_sum"),
            F.lit(error_raised).alias("error_raised"),
        )
        for table, amount_column in _CONTROL_AMOUNTS.items()
    )


def reprice_restart_after_stop(
    spark: SparkSession, source: str, params: RepriceParams = STANDARD_RUN
) -> DataFrame:
    """Crash a run after it writes its lines, restart it, then rerun it after it completes.

    The run must be applied exactly once, since a second run would flip prices between lists.
    Return the affected orders with their published totals.
    """
    store = _create_scratch_store(spark, source)
    run_id = "restart-drill"
    with suppress(SimulatedCrash):
        reprice(create_failing_store(store, 1, SimulatedCrash()), params, run_id)
    if store.latest().version:
        raise DrillFailedError("a stopped run became visible")

    restart_commit = reprice(TableStore(spark, store.root, source), params, run_id)
    reprice(TableStore(spark, store.root, source), params, run_id)
    if store.latest().version != restart_commit.version:
        raise DrillFailedError("a finished run was applied again")

    totals = (
        store.book()[HEADERS]
        .where(params.order_filter())
        .select(*ORDER_KEY, "total_excl_tax")
    )
    return lookup(
        _read_target_counts(store, restart_commit, "targets"), totals, ORDER_KEY
    )


def reprice_overlapping_runs(
    spark: SparkSession,
    source: str,
    params: RepriceParams = STANDARD_RUN,
    on_demand: RepriceParams = ON_DEMAND_RUN,
) -> DataFrame:
    """Start and publish an on-demand run between two writes of a scheduled run.

    The scheduled run must detect the conflict and retry, so the result matches serial execution.
    Return one row per order affected by either run, with each run's target count, the published
    total, and whether that total still equals the sum of the published lines.
    """
    store = _create_scratch_store(spark, source)
    concurrent_commits = []
    contended_store = FaultInjectingStore(
        store, 1, lambda: concurrent_commits.append(reprice(store, on_demand))
    )
    scheduled_commit = reprice(contended_store, params)
    # A scheduled run without targets writes nothing, so it never triggers the concurrent run.
    on_demand_commit = (
        concurrent_commits[0] if concurrent_commits else reprice(store, on_demand)
    )

    affected_orders = _read_target_counts(
        store, on_demand_commit, "on_demand_targets"
    ).join(
        _read_target_counts(store, scheduled_commit, "scheduled_targets"),
        ORDER_KEY,
        "full",
    )
    book = store.book().where(params.order_filter() | on_demand.order_filter())
    return with_line_totals(
        lookup(book[HEADERS], affected_orders, ORDER_KEY), book[LINES]
    ).select(
        *ORDER_KEY,
        zero_if_null("on_demand_targets").alias("on_demand_targets"),
        zero_if_null("scheduled_targets").alias("scheduled_targets"),
        "total_excl_tax",
        (F.col("total_excl_tax") == F.col("lines_excl_tax")).alias("matches_lines"),
    )


def _create_scratch_store(spark: SparkSession, source: str) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, "drill"), source)


def _read_target_counts(store: TableStore, commit: Commit, alias: str) -> DataFrame:
    return store.written(REPRICED_HEADERS, commit).select(
        *ORDER_KEY, F.col("targets").alias(alias)
    )
