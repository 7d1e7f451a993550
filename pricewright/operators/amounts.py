"""Calculate the nine order line amounts derived from price, quantity, taxes and discounts."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.money import (
    extended_price,
    zero_if_null,
    percent_of,
    checked_cast,
)
from pricewright.operators.joins import join_aggregates
from pricewright.operators.lines import join_orders
from pricewright.operators.targets import TARGET_TABLES, find_targets
from pricewright.params import RepriceParams
from pricewright.schema import (
    LINE_DISCOUNTS,
    LINE_KEY,
    LINES,
    MONEY,
    ORDER_KEY,
    ORDER_TAXES,
)
from pricewright.sources.book import Book

PRICE = "unit_price_excl_tax"
NET = "net_subtotal_excl_tax"
AMOUNTS = [field.name for field in LINES.schema if field.dataType == MONEY]
TAX_SIDES = ("excl_tax", "incl_tax")


class Formula(NamedTuple):
    """Definition of a derived column: ``column`` is set to ``value`` where ``applies`` is true.

    Other rows get null, or retain their stored value if ``kept`` is set. ``rate`` names the input
    column, if any, that is joined from another table.
    """

    column: str
    value: Column
    applies: Column
    rate: str | None = None
    kept: bool = False


def line_formulas(with_tax: bool = True) -> list[Formula]:
    """Return the line formulas in dependency order. They require the rate columns to be present."""
    quantity = F.col("qty_ordered")
    net_price = F.round(
        zero_if_null(PRICE) - zero_if_null("line_discount_excl_tax") / quantity, 2
    )
    formulas = [
        *_subtotal_formulas("excl_tax"),
        Formula("net_unit_price_excl_tax", net_price, quantity != 0),
    ]
    if with_tax:
        has_tax_rate = F.col("tax_rate").isNotNull()
        price_incl_tax = F.round(
            zero_if_null(PRICE) + zero_if_null("unit_tax_amount"), 2
        )
        formulas += [
            Formula(
                "unit_tax_amount",
                percent_of(PRICE, "tax_rate"),
                has_tax_rate,
                "tax_rate",
                kept=True,
            ),
            Formula("unit_price_incl_tax", price_incl_tax, F.lit(True)),
            *_subtotal_formulas("incl_tax"),
        ]
    return formulas


def _subtotal_formulas(side: str) -> list[Formula]:
    gross = f"gross_subtotal_{side}"
    discount = f"line_discount_{side}"
    always = F.lit(True)
    return [
        Formula(gross, extended_price(f"unit_price_{side}", "qty_ordered"), always),
        Formula(
            discount,
            percent_of(gross, "line_discount_pct"),
            always,
            "line_discount_pct",
        ),
        Formula(
            f"net_subtotal_{side}", zero_if_null(gross) - zero_if_null(discount), always
        ),
    ]


def is_discount_applicable() -> Column:
    """Return whether a header discount row counts towards the order's discount."""
    return F.col("discount_pct") > 0


def with_tax_rate(lines: DataFrame, book: Book) -> DataFrame:
    """Add ``tax_rate``, the sum of the order's tax rates, or null if the order has no tax rows."""
    rates = (
        book[ORDER_TAXES]
        .groupBy(ORDER_KEY)
        .agg(zero_if_null(F.sum("tax_rate")).alias("tax_rate"))
    )
    return join_orders(lines, rates, book, "left")


def with_discount_pct(lines: DataFrame, book: Book) -> DataFrame:
    """Add the summed ``line_discount_pct``, including negative percentages; null without discount rows."""
    total_pct = F.sum("discount_pct").alias("line_discount_pct")
    return join_aggregates(lines, book[LINE_DISCOUNTS], LINE_KEY, total_pct)


def recalculate_amounts(
    lines: DataFrame,
    book: Book,
    price: str = "new_price",
    with_tax: bool = True,
    only: str | None = None,
) -> DataFrame:
    """Set each line's unit price from the ``price`` column and recalculate its amounts.

    The ten original values remain available as ``old_<column>``. If ``with_tax`` is false, only the
    four tax-exclusive amounts are calculated and the order taxes are not read. If ``only`` names a
    flag column, lines where it is false keep their values.
    """
    return (
        with_discount_pct(with_tax_rate(lines, book) if with_tax else lines, book)
        .withColumnsRenamed({column: f"old_{column}" for column in AMOUNTS})
        .withColumns(
            {
                f"old_{PRICE}": F.col(PRICE),
                PRICE: _update_if_flagged(only, F.col(price), PRICE),
            }
        )
        .select("*", *_build_amount_columns(with_tax, only))
    )


@cache
def _build_amount_columns(with_tax: bool, only: str | None) -> tuple[Column, ...]:
    """Build a single select list in which formulas reference earlier results as lateral column aliases."""

    def build_amount(formula: Formula) -> Column:
        old_column = f"old_{formula.column}"
        value = F.when(formula.applies, checked_cast(formula.value, formula.column))
        return _update_if_flagged(
            only,
            value.otherwise(F.col(old_column) if formula.kept else None),
            old_column,
        )

    return tuple(
        build_amount(formula).alias(formula.column)
        for formula in line_formulas(with_tax)
    )


def _update_if_flagged(flag: str | None, new_value: Column, old_column: str) -> Column:
    return (
        F.when(F.col(flag), new_value).otherwise(F.col(old_column))
        if flag
        else new_value
    )


def preview_repriced_lines(
    book: Book, params: RepriceParams, with_tax: bool = True
) -> DataFrame:
    """Return a run's target lines with recalculated amounts, without writing anything."""
    rate_tables = [LINE_DISCOUNTS, ORDER_TAXES] if with_tax else [LINE_DISCOUNTS]
    book = book.require(*TARGET_TABLES, *rate_tables).where(params.order_filter())
    return recalculate_amounts(find_targets(book, params), book, with_tax=with_tax)


def old_and_new_price() -> list[Column]:
    """Return the ``old_price`` and ``new_price`` columns for a recalculated line."""
    return [F.col(f"old_{PRICE}").alias("old_price"), F.col(PRICE).alias("new_price")]
