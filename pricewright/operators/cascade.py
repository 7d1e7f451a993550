"""Propagate recalculated lines to the six order tables.

Each ``update_*`` function takes a stored table and returns all rows of the affected lines or orders,
so the result can replace them by key. If ``whole`` is true, it returns the entire table. Every
affected row includes its order's ``issue_date``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.money import zero_if_null, percent_of, checked_cast
from pricewright.operators.amounts import NET, TAX_SIDES, is_discount_applicable
from pricewright.operators.joins import (
    salted_lookup,
    union_all,
    update_from,
    join_aggregates,
)
from pricewright.schema import LINE_KEY, ORDER_KEY


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count``, ``lines_excl_tax`` and ``lines_incl_tax``, dropping orders without lines."""
    net_totals = [
        F.sum(zero_if_null(f"net_subtotal_{side}")).alias(f"lines_{side}")
        for side in TAX_SIDES
    ]
    return join_aggregates(
        orders,
        lines,
        ORDER_KEY,
        F.count("*").alias("line_count"),
        *net_totals,
        how="inner",
    )


def net_change(side: str = "excl_tax") -> Column:
    """Return the change in a line's net subtotal after recalculation."""
    return F.col(f"net_subtotal_{side}") - zero_if_null(f"old_net_subtotal_{side}")


def repriced_orders(
    lines: DataFrame,
    repriced_lines: DataFrame,
    header_discounts: DataFrame | None = None,
    sides: Sequence[str] = TAX_SIDES,
) -> DataFrame:
    """Return one row per repriced order with its ``targets`` count, new totals ``order_excl_tax`` and
    ``order_incl_tax``, and combined ``header_discount_pct`` if ``header_discounts`` is provided.

    Each total is the sum of the order's stored net subtotals plus the deltas of its repriced lines,
    which takes a single shuffle and no joins. Header discounts are not subtracted.
    """
    old_subtotals = [F.col(f"net_subtotal_{side}").alias(side) for side in sides]
    deltas = [net_change(side).alias(side) for side in sides]
    input_dfs = [
        lines.select(*ORDER_KEY, *old_subtotals),
        repriced_lines.select(*ORDER_KEY, "line_number", "issue_date", *deltas),
    ]
    aggregates = [
        F.count("line_number").alias("targets"),
        F.max("issue_date").alias("issue_date"),
    ]
    if header_discounts is not None:
        input_dfs.append(
            header_discounts.where(is_discount_applicable()).select(
                *ORDER_KEY, "discount_pct"
            )
        )
        aggregates.append(F.sum("discount_pct").alias("header_discount_pct"))
    sums = [F.sum(side).alias(side) for side in sides]
    totals = {
        f"order_{side}": checked_cast(F.col(side), f"total_{side}") for side in sides
    }
    orders = union_all(input_dfs).groupBy(ORDER_KEY).agg(*aggregates, *sums)
    return orders.where("targets > 0").withColumns(totals).drop(*sides)


def update_headers(
    headers: DataFrame, orders: DataFrame, whole: bool = False
) -> DataFrame:
    """Update headers with the totals from ``repriced_orders``, keeping the previous total as ``old_total``."""
    totals = {f"total_{side}": F.col(f"order_{side}") for side in TAX_SIDES}
    headers = headers.withColumn("old_total", F.col("total_excl_tax"))
    return update_from(
        headers, orders.drop("issue_date"), ORDER_KEY, totals, whole, unique=True
    )


def update_line_discounts(
    discounts: DataFrame, repriced_lines: DataFrame, whole: bool = False
) -> DataFrame:
    """Set every discount row of a repriced line to that line's total discount amount."""
    amounts = {
        f"discount_amount_{side}": F.col(f"line_discount_{side}") for side in TAX_SIDES
    }
    return update_from(discounts, repriced_lines, LINE_KEY, amounts, whole)


def update_header_discounts(
    discounts: DataFrame, orders: DataFrame, whole: bool = False
) -> DataFrame:
    """Set every header discount row with a positive percentage to the order's total discount
    amount. Other rows are unchanged.
    """
    amounts = {}
    for side in TAX_SIDES:
        column = f"discount_amount_{side}"
        discount = checked_cast(
            percent_of(f"order_{side}", "header_discount_pct"), column
        )
        amounts[column] = F.when(is_discount_applicable(), discount).otherwise(
            F.col(column)
        )
    return update_from(discounts, orders, ORDER_KEY, amounts, whole)


def update_line_taxes(
    taxes: DataFrame, repriced_lines: DataFrame, orders: DataFrame, whole: bool = False
) -> DataFrame:
    """Recalculate the tax on all line tax rows of the affected ``orders``. The taxable amount
    changes only for repriced lines.
    """
    taxable_amount = F.coalesce(NET, "taxable_amount")
    affected_orders = orders.select(
        *ORDER_KEY, "issue_date", F.lit(True).alias("is_affected")
    )
    joined = salted_lookup(
        taxes, affected_orders, ORDER_KEY, "left" if whole else "inner"
    )
    joined = salted_lookup(
        joined, repriced_lines.select(*LINE_KEY, NET), LINE_KEY, "left", origin=taxes
    )
    tax_amount = F.when(F.col("is_affected"), _compute_tax(taxable_amount)).otherwise(
        F.col("tax_amount")
    )
    return joined.withColumns(
        {"taxable_amount": taxable_amount, "tax_amount": tax_amount}
    )


def update_order_taxes(
    taxes: DataFrame, orders: DataFrame, whole: bool = False
) -> DataFrame:
    """Recalculate each order tax row, using the order's full new total as the taxable amount."""
    taxable_amount = F.col("order_excl_tax")
    amounts = {
        "taxable_amount": taxable_amount,
        "tax_amount": _compute_tax(taxable_amount),
    }
    return update_from(taxes, orders, ORDER_KEY, amounts, whole)


def _compute_tax(taxable_amount: Column) -> Column:
    return checked_cast(percent_of(taxable_amount, "tax_rate"), "tax_amount")
