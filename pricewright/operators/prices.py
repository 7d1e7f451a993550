"""Select each line's price from its product's price list rows.

Lines are never joined directly to list rows, because a popular product can be a hot key on both
sides. For any stored price, the top-ranked row that differs from it has either the product's best or
second-best distinct price. Each product is therefore first reduced to those two *candidate prices*.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.money import fill_missing_price, zero_if_null, prices_differ
from pricewright.operators.joins import salted_lookup, union_all
from pricewright.operators.lines import join_products
from pricewright.schema import LINE_KEY, LINES, PRICE_KEY
from pricewright.sources.book import Book

PRODUCT_KEY = ("product_id",)


def select_ranked_list_items(items: DataFrame, list_ids: Sequence[str]) -> DataFrame:
    """Filter to the given price lists and add ``list_rank``, the 1-based position in ``list_ids``."""
    list_id = F.col("price_list_id")
    rank = F.array_position(_list_priority_array(list_ids), list_id).cast("int")
    return items.where(list_id.isin(*list_ids)).withColumn("list_rank", rank)


def get_list_id_by_rank(rank: Column, list_ids: Sequence[str]) -> Column:
    """Return the ID of the price list to which ``select_ranked_list_items`` assigns ``rank``."""
    return F.element_at(_list_priority_array(list_ids), rank)


def get_lowest_prices(items: DataFrame) -> DataFrame:
    """Return the lowest ``unit_price`` per list and product, which is null only if all its prices are."""
    return items.groupBy(PRICE_KEY).agg(F.min("unit_price").alias("unit_price"))


def get_top_ranked_prices(ranked_items: DataFrame) -> DataFrame:
    """Return the ``unit_price`` and ``price_list_id`` of each product's top-ranked row."""
    sort_key = F.struct(
        "list_rank", F.isnull("unit_price"), "unit_price", "price_list_id"
    )
    top_ranked = ranked_items.groupBy("product_id").agg(F.min(sort_key).alias("best"))
    return top_ranked.select("product_id", "best.unit_price", "best.price_list_id")


def aggregate_price_ranges(
    items: DataFrame, key: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Compute the row count (``list_rows``), ``low_price`` and ``high_price`` per key.

    These are enough to determine whether any row differs from a stored price.
    """
    price = fill_missing_price("unit_price")
    return items.groupBy(*key).agg(
        F.count("*").alias("list_rows"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
    )


def has_price_drift(price_column: str = "unit_price_excl_tax") -> Column:
    """Check whether any list price in the joined range differs from ``price_column``; null if unlisted."""
    price = fill_missing_price(price_column)
    return (F.col("low_price") != price) | (F.col("high_price") != price)


def offers(ranked_items: DataFrame, key: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Return one row per key with its two candidate prices, which are equal if it has only one price.

    The candidates are ``best_price`` and ``second_price``. The ranks of their price lists are
    ``best_rank`` and ``second_rank``.
    """
    # A null price compares equal to -1, but sorts after it within a list.
    is_priced = F.expr(
        "min(list_rank) FILTER (WHERE unit_price IS NOT NULL) = min(list_rank)"
    )
    priority_window = Window.partitionBy(*key).orderBy(
        "list_rank", F.asc_nulls_last("unit_price")
    )
    # Spark also applies the row_number limit before the shuffle, so hot keys stay small.
    return (
        ranked_items.groupBy(*key, fill_missing_price("unit_price").alias("level"))
        .agg(F.min("list_rank").alias("list_rank"), is_priced.alias("is_priced"))
        .withColumn("unit_price", F.expr("if(is_priced, level, NULL)"))
        .withColumn("place", F.row_number().over(priority_window))
        .where("place <= 2")
        .groupBy(*key)
        .agg(
            F.expr("min_by(unit_price, place) AS best_price"),
            F.expr("min(list_rank) AS best_rank"),
            F.expr("max_by(unit_price, place) AS second_price"),
            F.expr("max(list_rank) AS second_rank"),
        )
    )


class PriceCandidates(NamedTuple):
    """A product's best and second-best prices, with the rules for repricing a line from them."""

    best: Column
    second: Column

    @classmethod
    def joined(cls) -> PriceCandidates:
        """Reference the candidate price columns of rows joined to the result of ``offers``."""
        return cls(F.col("best_price"), F.col("second_price"))

    def misprice(self, stored_price: Column) -> Column:
        """Check whether any of the product's list prices differs from ``stored_price``."""
        return prices_differ(stored_price, self.best) | prices_differ(
            stored_price, self.second
        )

    def best_wins(self, stored_price: Column) -> Column:
        """Check whether a mispriced line gets the best price: ``stored_price`` is null or differs from it."""
        return stored_price.isNull() | prices_differ(stored_price, self.best)

    def new_price(self, stored_price: Column) -> Column:
        """Return the new price for a mispriced line."""
        return F.when(self.best_wins(stored_price), self.best).otherwise(self.second)


def with_matching_price_count(
    lines: DataFrame, items: DataFrame, book: Book, key: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Add ``equal_rows``, the number of a line's price list rows that match its stored price."""
    price_counts = items.groupBy(
        *key, fill_missing_price("unit_price").alias("level")
    ).count()
    stored_price = fill_missing_price("unit_price_excl_tax").alias("level")
    source_keys = book.unpatched[LINES].select("product_id", stored_price)
    joined = salted_lookup(
        lines.select("*", stored_price),
        price_counts,
        [*key, "level"],
        "left",
        source_keys,
        LINE_KEY,
    )
    return joined.withColumn("equal_rows", zero_if_null("count")).drop("level", "count")


def with_candidate_counts(lines: DataFrame, items: DataFrame, book: Book) -> DataFrame:
    """Return lines of listed products with counts of their eligible list rows (``candidates``) and
    of the distinct prices among those rows (``candidate_prices``).

    All rows are eligible if the stored price is null; otherwise only those with a different price.
    Both counts are derived from the product's totals by subtracting matches of the stored price.
    """
    product_counts = items.groupBy("product_id").agg(
        F.count("*").alias("list_rows"),
        F.count_distinct(fill_missing_price("unit_price")).alias("levels"),
    )
    excluded_count = F.when(F.col("unit_price_excl_tax").isNull(), 0).otherwise(
        F.col("equal_rows")
    )
    count_columns = {
        "candidates": F.col("list_rows") - excluded_count,
        "candidate_prices": F.col("levels") - F.least(excluded_count, F.lit(1)),
    }
    return with_matching_price_count(
        join_products(lines, product_counts, book), items, book
    ).withColumns(count_columns)


def count_differing_pairs(lines: DataFrame, price_column: str, items: DataFrame) -> int:
    """Count the (line, list row) pairs with the same product but different prices.

    Avoids a many-to-many join: the count per product is lines times list rows, minus equal-price pairs.
    """
    tagged_inputs = [
        lines.select(
            "product_id",
            fill_missing_price(price_column).alias("level"),
            F.lit(1).alias("lines"),
        ),
        items.select(
            "product_id",
            fill_missing_price("unit_price").alias("level"),
            F.lit(1).alias("items"),
        ),
    ]
    (pair_count,) = (
        union_all(tagged_inputs)
        .groupBy("product_id", "level")
        .agg(F.expr("count(lines) AS lines"), F.expr("count(items) AS items"))
        .groupBy("product_id")
        .agg(F.expr("sum(lines) * sum(items) - sum(lines * items) AS pairs"))
        .agg(F.sum("pairs"))
        .first()
    )
    return pair_count or 0


def _list_priority_array(list_ids: Sequence[str]) -> Column:
    return F.lit(list(list_ids)).cast("array<string>")
