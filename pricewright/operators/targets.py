"""Find the *targets* of a run: open order lines whose stored price is out of date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.conditions import is_pending
from pricewright.functions.money import prices_differ
from pricewright.operators import prices
from pricewright.operators.joins import lookup
from pricewright.operators.lines import join_orders, join_products
from pricewright.params import PriceRule, RepriceParams
from pricewright.schema import (
    HEADERS,
    LINES,
    ORDER_KEY,
    PRICE_KEY,
    PRICE_LISTS,
    PRODUCTS,
)
from pricewright.sources.book import Book

TARGET_TABLES = (LINES, HEADERS, PRODUCTS, PRICE_LISTS)


def get_open_lines(
    book: Book,
    params: RepriceParams,
    header_columns: Sequence[str] = ("issue_date",),
    how: str = "inner",
) -> DataFrame:
    """Return the pending lines of in-scope orders, joined with ``header_columns``.

    A ``left`` join keeps all lines matching ``is_candidate_line``, with nulls where no in-scope
    header matches.
    """
    header_filter = params.order_filter() & params.date_filter()
    headers = book[HEADERS].where(header_filter).select(*ORDER_KEY, *header_columns)
    return join_orders(book[LINES].where(is_candidate_line(params)), headers, book, how)


def is_candidate_line(params: RepriceParams) -> Column:
    """Return whether a line could be a target, based only on its own columns."""
    return params.order_filter() & params.product_filter() & is_pending()


def get_products_in_scope(book: Book, params: RepriceParams) -> DataFrame:
    """Return the products in scope for a run. Lines for any other product are never repriced."""
    return book[PRODUCTS].where(params.product_filter() & params.product_type_filter())


def list_rows(book: Book, params: RepriceParams) -> DataFrame:
    """Return the rows of the run's price lists with their ``list_rank``."""
    return prices.select_ranked_list_items(
        book[PRICE_LISTS].where(params.product_filter()), params.list_ids
    )


def find_mispriced_lines(book: Book, params: RepriceParams) -> DataFrame:
    """Return one row per target. Cheaper than ``find_targets`` when the new price is not needed."""
    if params.rule is not PriceRule.ANY_DIFFERING:
        return find_targets(book, params)
    book.require(*TARGET_TABLES)
    ranges = prices.aggregate_price_ranges(list_rows(book, params)).join(
        get_products_in_scope(book, params), "product_id"
    )
    return join_products(get_open_lines(book, params), ranges, book).where(
        prices.has_price_drift()
    )


def find_targets(book: Book, params: RepriceParams) -> DataFrame:
    """Return one row per target: the stored line plus ``issue_date``, ``product_type``,
    ``new_price`` and the ``price_list_id`` of that price.

    Under ``PriceRule.ANY_DIFFERING``, rows also include the product's candidate prices.
    """
    return flag_target_lines(book, params, "inner").where("is_target").drop("is_target")


def flag_target_lines(
    book: Book, params: RepriceParams, how: str = "left"
) -> DataFrame:
    """Return candidate lines with an ``is_target`` flag and, for targets, the ``find_targets`` columns."""
    book.require(*TARGET_TABLES)
    if params.rule is PriceRule.FIRST_LIST:
        return _compare_with_prices(
            book,
            params,
            prices.get_top_ranked_prices(list_rows(book, params)),
            prices.PRODUCT_KEY,
            how,
        )
    if params.rule is PriceRule.ASSIGNED_LIST:
        return _compare_with_prices(
            book, params, prices.get_lowest_prices(book[PRICE_LISTS]), PRICE_KEY, how
        )

    prices_df = prices.offers(list_rows(book, params)).join(
        get_products_in_scope(book, params), "product_id"
    )
    stored_price = F.col("unit_price_excl_tax")
    candidates = prices.PriceCandidates.joined()
    rank = F.when(candidates.best_wins(stored_price), F.col("best_rank")).otherwise(
        F.col("second_rank")
    )
    price_columns = {
        "new_price": candidates.new_price(stored_price),
        "price_list_id": prices.get_list_id_by_rank(rank, params.list_ids),
    }
    lines = _join_and_flag_targets(
        book,
        params,
        prices_df,
        prices.PRODUCT_KEY,
        how,
        candidates.misprice(stored_price),
    )
    return lines.withColumns(price_columns)


def find_targets_at_prices(
    book: Book,
    params: RepriceParams,
    effective_prices: DataFrame,
    key: Sequence[str] = prices.PRODUCT_KEY,
) -> DataFrame:
    """Find targets using ``effective_prices``, which must have one ``unit_price`` per key.

    The join key is the product, optionally combined with header columns. Other columns of
    ``effective_prices`` are passed through.
    """
    return (
        _compare_with_prices(book, params, effective_prices, key, "inner")
        .where("is_target")
        .drop("is_target")
    )


def _compare_with_prices(
    book: Book,
    params: RepriceParams,
    effective_prices: DataFrame,
    key: Sequence[str],
    how: str,
) -> DataFrame:
    scoped_prices = lookup(
        effective_prices, get_products_in_scope(book, params), prices.PRODUCT_KEY
    )
    is_mispriced = prices_differ("unit_price_excl_tax", "new_price")
    return _join_and_flag_targets(
        book,
        params,
        scoped_prices.withColumnRenamed("unit_price", "new_price"),
        key,
        how,
        is_mispriced,
    )


def _join_and_flag_targets(
    book: Book,
    params: RepriceParams,
    prices_df: DataFrame,
    key: Sequence[str],
    how: str,
    is_mispriced: Column,
) -> DataFrame:
    header_columns = [column for column in key if column != "product_id"]
    lines = get_open_lines(book, params, ["issue_date", *header_columns], how)
    priced_lines = join_products(
        lines, prices_df.withColumn("is_listed", F.lit(True)), book, how, key
    )
    is_target = F.isnotnull("issue_date") & F.isnotnull("is_listed") & is_mispriced
    return priced_lines.withColumn("is_target", is_target).drop("is_listed")
