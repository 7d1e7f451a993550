"""Skew-resistant joins from order lines to orders and products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.operators.joins import salted_lookup
from pricewright.schema import LINE_KEY, LINES, ORDER_KEY
from pricewright.sources.book import Book


def join_orders(
    lines: DataFrame, orders: DataFrame, book: Book, how: str = "inner"
) -> DataFrame:
    """Join the book's ``lines`` to one row per order, salting orders with very many lines."""
    return salted_lookup(
        lines, orders, ORDER_KEY, how, book.far_lines, distinct_by=["line_number"]
    )


def join_products(
    lines: DataFrame,
    products: DataFrame,
    book: Book,
    how: str = "inner",
    key: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Join the book's ``lines`` to one or a few rows per product, salting hot product keys."""
    return salted_lookup(
        lines, products, key, how, book.unpatched[LINES], distinct_by=LINE_KEY
    )
