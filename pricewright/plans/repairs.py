"""Repair stored amounts that are inconsistent with their inputs, leaving prices unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.conditions import is_pending
from pricewright.functions.money import checked_cast
from pricewright.operators.amounts import AMOUNTS, PRICE, TAX_SIDES, recalculate_amounts
from pricewright.operators.cascade import with_line_totals
from pricewright.schema import (
    COUNT,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_KEY,
    LINES,
    MONEY,
    ORDER_KEY,
    ORDER_TAXES,
)
from pricewright.sources.store import Draft, open_store

REBUILT_HEADERS = HEADERS.extended(
    line_count=COUNT, old_excl_tax=MONEY, old_incl_tax=MONEY
)


def recalculate_line_amounts(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish open lines recalculated from their stored price; report those that changed.

    Use after editing quantities, taxes or discounts. Idempotent: a rerun reports no changes.
    """
    store = open_store(spark, source, root)
    return store.written(LINES, store.publish(_stage_line_amounts)).select(
        *LINE_KEY, *AMOUNTS
    )


def rebuild_order_totals(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish header totals summed from their lines; report those that changed.

    Headers without lines are skipped. Idempotent: a rerun reports no changes.
    """
    store = open_store(spark, source, root)
    return store.written(REBUILT_HEADERS, store.publish(_stage_order_totals)).select(
        *ORDER_KEY,
        "line_count",
        *(f"old_{side}" for side in TAX_SIDES),
        *(F.col(f"total_{side}").alias(f"new_{side}") for side in TAX_SIDES),
    )


def _stage_line_amounts(draft: Draft) -> dict[str, int]:
    book = draft.book.require(LINES, ORDER_TAXES, LINE_DISCOUNTS)
    lines = recalculate_amounts(book[LINES].where(is_pending()), book, price=PRICE)
    amounts_differ = F.array(*AMOUNTS) != F.array(
        *(f"old_{amount}" for amount in AMOUNTS)
    )
    # Wrap the condition in a generator to block predicate pushdown. A plain filter would be pushed
    # through the projections, re-evaluating each expression for every later one that depends on it.
    changed_lines = lines.withColumn(
        "is_off", F.explode(F.array(amounts_differ))
    ).where("is_off")
    return {"repaired_lines": draft.patch(LINES, changed_lines).count}


def _stage_order_totals(draft: Draft) -> dict[str, int]:
    book = draft.book.require(HEADERS, LINES)
    totals_match = [
        F.col(f"total_{side}").eqNullSafe(F.col(f"lines_{side}")) for side in TAX_SIDES
    ]
    changed_headers = with_line_totals(book[HEADERS], book[LINES]).where(
        ~F.least(*totals_match)
    )
    for side in TAX_SIDES:
        column = f"total_{side}"
        new_total = checked_cast(F.col(f"lines_{side}"), column)
        changed_headers = changed_headers.withColumns(
            {f"old_{side}": F.col(column), column: new_total}
        )
    return {"repaired_headers": draft.patch(REBUILT_HEADERS, changed_headers).count}
