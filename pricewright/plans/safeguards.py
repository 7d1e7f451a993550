"""Safeguards against bad list prices: hold suspect changes for review, or revert a published run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.conditions import first_matching_label, holds, is_pending
from pricewright.operators.amounts import NET, PRICE, old_and_new_price
from pricewright.operators.joins import lookup, build_prefilter, union_all
from pricewright.operators.targets import find_targets
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.plans.reprice import (
    RECALCULATED_LINES,
    REPRICED_LINES,
    get_comparison_rows,
    read_recalculated_lines,
    load_scoped_book,
    stage_run,
    summary_of,
)
from pricewright.schema import (
    CODE,
    LINE_FIELDS,
    LINE_KEY,
    LINES,
    MEASURE,
    TEXT,
    Table,
    struct,
)
from pricewright.session import run_concurrently
from pricewright.sources.scratch import materialize
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.sources.versions import Commit

HELD_LINES = Table(
    "held_lines",
    struct(
        **LINE_FIELDS,
        product_id=CODE,
        old_price=MEASURE,
        new_price=MEASURE,
        outcome=TEXT,
    ),
)
"""Target lines held for review by the last guarded run, with their proposed prices."""


def reprice_within_limits(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
    run_id: str | None = None,
    max_move_pct: int = 50,
) -> DataFrame:
    """Reprice, holding lines whose new price is null, non-positive or beyond ``max_move_pct``.

    A standard run applies every list price, including missing prices and decimal-point errors, so
    use this for unattended runs. Held lines are published for review together with the six order
    tables. Each target line is returned with its ``outcome``: 'repriced', or the hold reason
    ('no_price', 'large_rise' or 'large_cut').
    """

    def stage_guarded_run(draft: Draft) -> dict:
        book = load_scoped_book(draft, params)
        targets = find_targets(book, params).withColumn(
            "outcome", _hold_reason(max_move_pct)
        )
        targets, is_held = materialize(targets, "targets"), F.col("outcome").isNotNull()
        held, run_facts = run_concurrently(
            spark,
            lambda: draft.replace(
                HELD_LINES, targets.where(is_held).withColumnRenamed(PRICE, "old_price")
            ),
            lambda: stage_run(
                draft,
                book,
                targets.where(~is_held),
                REPRICED_LINES,
                get_comparison_rows(book, params),
            ),
        )
        return {"held_lines": held.count, **run_facts}

    store = open_store(spark, source, root)
    commit = store.publish(stage_guarded_run, run_id)
    repriced = store.written(REPRICED_LINES, commit).select(
        *LINE_KEY,
        "product_id",
        *old_and_new_price(),
        F.lit("repriced").alias("outcome"),
    )
    return union_all([repriced, store.written(HELD_LINES, commit)])


def undo_run(store: TableStore, run: Commit) -> Commit:
    """Idempotently revert the lines repriced by ``run`` to their previous prices.

    Unlike restoring a version, this preserves later commits. Lines that have closed, or no longer
    have the price set by the run, are skipped; a line whose price has since returned to that value
    is also reverted. Amounts are recalculated from the previous price in all six tables.
    """
    repriced = read_recalculated_lines(store, run).select(
        *LINE_KEY,
        "issue_date",
        F.col(PRICE).alias("set_price"),
        F.col(f"old_{PRICE}").alias("new_price"),
    )

    def stage_undo(draft: Draft) -> dict:
        prefilter = build_prefilter(repriced, summary_of(run).lines, LINE_KEY)
        lines = lookup(
            prefilter(draft.book[LINES].where(is_pending())), repriced, LINE_KEY
        )
        revertible = lines.where(F.col(PRICE).eqNullSafe(F.col("set_price")))
        return {
            "undone_run": run.run_id,
            **stage_run(draft, draft.book, revertible, RECALCULATED_LINES),
        }

    return store.publish(stage_undo, f"{run.run_id}/undo")


def read_reverted_lines(store: TableStore, commit: Commit) -> DataFrame:
    """Return the lines reverted by an ``undo_run`` commit; ``new_price`` is the restored price."""
    return read_recalculated_lines(store, commit).select(
        *LINE_KEY, "product_id", *old_and_new_price(), NET
    )


def undo_repricing(
    spark: SparkSession, source: str, root: str, version: int
) -> DataFrame:
    """Revert the prices set in ``version`` on lines that are still open and still have those prices."""
    store = open_store(spark, source, root)
    return read_reverted_lines(store, undo_run(store, store.version(version)))


def _hold_reason(max_move_pct: int) -> Column:
    """Return the reason to hold a line, or null if the price change is acceptable.

    Any positive new price is accepted when the stored price is null or non-positive.
    """
    old, new = F.col(PRICE), F.col("new_price")
    exceeds_limit = (old > 0) & (F.abs(new - old) * 100 > old * max_move_pct)
    return first_matching_label(
        {
            "no_price": ~holds(new > 0),
            "large_rise": exceeds_limit & (new > old),
            "large_cut": exceeds_limit,
        }
    )
