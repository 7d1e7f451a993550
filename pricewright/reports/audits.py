"""Consistency audits of the stored order book. Each audit returns only the discrepancies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.conditions import first_matching_label
from pricewright.functions.money import CENT, zero_if_null, percent_of, total
from pricewright.operators.amounts import (
    NET,
    Formula,
    is_discount_applicable,
    line_formulas,
    with_discount_pct,
    with_tax_rate,
)
from pricewright.operators.cascade import with_line_totals
from pricewright.operators.joins import salted_lookup, union_all, join_aggregates
from pricewright.schema import (
    BOOK_TABLES,
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_KEY,
    LINE_TAXES,
    LINES,
    ORDER_KEY,
    ORDER_TAXES,
    PRICE_LISTS,
    PRODUCTS,
    TEXT,
    TOTAL,
)
from pricewright.sources.book import Source, open_book
from pricewright.sources.scratch import materialize

# Maps each parent table to the child tables that reference it by foreign key.
CHILD_TABLES = {
    HEADERS: (LINES, ORDER_TAXES, HEADER_DISCOUNTS),
    LINES: (LINE_DISCOUNTS, LINE_TAXES),
    PRODUCTS: (LINES, PRICE_LISTS),
}

# Per table: the parent key, the code column that should be unique within it, and the value column.
EXPECTED_KEYS = {
    PRICE_LISTS: (["product_id"], "price_list_id", "unit_price"),
    ORDER_TAXES: (ORDER_KEY, "tax_code", "tax_rate"),
    LINE_TAXES: (LINE_KEY, "tax_code", "tax_rate"),
    HEADER_DISCOUNTS: (ORDER_KEY, "discount_seq", "discount_pct"),
    LINE_DISCOUNTS: (LINE_KEY, "discount_seq", "discount_pct"),
}


def line_amount_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return line amounts that differ from the value recomputed from their stored direct inputs.

    Using stored inputs reports an incorrect amount once, without flagging every downstream amount.
    """
    book = open_book(spark, source).require(LINES, ORDER_TAXES, LINE_DISCOUNTS)
    lines = book[LINES]
    # Most amounts need no join. Check the rest separately so each join carries only the columns it needs.
    lines_by_rate = {
        None: lines,
        "tax_rate": with_tax_rate(lines, book),
        "line_discount_pct": with_discount_pct(lines, book),
    }
    formulas = line_formulas()
    return union_all(
        _find_amount_mismatches(
            df, [formula for formula in formulas if formula.rate == rate]
        )
        for rate, df in lines_by_rate.items()
    )


def line_discount_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines whose discount rows do not sum to the line discount, with the likely cause."""
    book = open_book(spark, source).require(LINES, LINE_DISCOUNTS)
    lines = book[LINES].select(
        *LINE_KEY, zero_if_null("line_discount_excl_tax").alias("expected")
    )
    totals = join_aggregates(
        lines, book[LINE_DISCOUNTS], LINE_KEY, *_discount_aggregates(), how="inner"
    )
    return _find_discount_mismatches(totals, LINE_KEY)


def header_discount_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose header discount rows do not sum to the discount due on their lines."""
    book = open_book(spark, source).require(LINES, HEADER_DISCOUNTS)
    discounts = book[HEADER_DISCOUNTS].where(is_discount_applicable())
    totals = discounts.groupBy(ORDER_KEY).agg(
        F.sum("discount_pct").alias("pct"), *_discount_aggregates()
    )
    expected = percent_of("lines_excl_tax", "pct").cast(TOTAL)
    orders = with_line_totals(totals, book[LINES]).withColumn("expected", expected)
    return _find_discount_mismatches(orders, ORDER_KEY)


def line_tax_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return line tax rows whose tax base or tax amount is inconsistent with the line's net subtotal.

    Orphan rows are checked against their own tax base.
    """
    book = open_book(spark, source).require(LINE_TAXES, LINES)
    lines = book[LINES].select(*LINE_KEY, NET, F.lit(True).alias("found"))
    line_exists = F.col("found").isNotNull()
    base = F.when(line_exists, F.col(NET)).otherwise(F.col("taxable_amount"))
    return _find_tax_mismatches(
        salted_lookup(book[LINE_TAXES], lines, LINE_KEY, "left"), base
    ).select(
        *LINE_TAXES.columns,
        "expected_base",
        "expected_tax",
        line_exists.alias("line_exists"),
    )


def order_tax_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return order tax rows whose tax base or tax amount is inconsistent with the header total."""
    book = open_book(spark, source).require(ORDER_TAXES, HEADERS)
    joined_df = salted_lookup(book[ORDER_TAXES], book[HEADERS], ORDER_KEY)
    mismatches = _find_tax_mismatches(joined_df, F.col("total_excl_tax"))
    return mismatches.select(*ORDER_TAXES.columns, "expected_base", "expected_tax")


def order_tax_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose tax differs between header totals, order tax rows and line tax rows.

    The three are rounded at different points, so differences of a few cents are expected.
    """
    book = open_book(spark, source).require(HEADERS, ORDER_TAXES, LINE_TAXES)
    taxes = {
        "header_tax": (HEADERS, F.col("total_incl_tax") - F.col("total_excl_tax")),
        "order_tax": (ORDER_TAXES, F.col("tax_amount")),
        "line_tax": (LINE_TAXES, F.col("tax_amount")),
    }
    entries = union_all(
        book[table].select(
            *ORDER_KEY, tax.alias(name), F.lit(table is HEADERS).alias("has_header")
        )
        for name, (table, tax) in taxes.items()
    )
    sums = [F.sum(name).cast(TOTAL).alias(name) for name in taxes]
    orders = entries.groupBy(ORDER_KEY).agg(
        *sums, F.bool_or("has_header").alias("has_header")
    )
    orders = orders.where("has_header").drop("has_header")
    return orders.withColumn("gap", F.greatest(*taxes) - F.least(*taxes)).where(
        "gap > 0"
    )


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referenced but missing order, line or product, with its orphan row count."""
    book = open_book(spark, source).require(*BOOK_TABLES)
    results = []
    for parent, children in CHILD_TABLES.items():
        tables = (parent, *children)
        keys = union_all(
            book[table].select(*parent.key, F.lit(i).alias("origin"))
            for i, table in enumerate(tables)
        )
        counts = [
            F.count_if(F.col("origin") == i).alias(table.name)
            for i, table in enumerate(tables)
        ]
        missing = (
            keys.dropna()
            .groupBy(*parent.key)
            .agg(*counts)
            .where(F.col(parent.name) == 0)
        )
        orphans = missing.unpivot(
            parent.key, [child.name for child in children], "child_table", "child_rows"
        )
        results.append(
            orphans.where("child_rows > 0").withColumn(
                "parent_table", F.lit(parent.name)
            )
        )
    return union_all(results).select(
        "child_table", "parent_table", *LINE_KEY, "product_id", "child_rows"
    )


def repeated_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate price, tax and discount keys, which a run would compare or sum more than once."""
    book = open_book(spark, source).require(*EXPECTED_KEYS)
    entries = union_all(
        book[table].select(
            F.lit(table.name).alias("table_name"),
            *parent_key,
            F.col(code_col).cast(TEXT).alias("row_code"),
            F.col(value_col).alias("value"),
        )
        for table, (parent_key, code_col, value_col) in EXPECTED_KEYS.items()
    )
    key = ["table_name", *LINE_KEY, "product_id", "row_code"]
    # Duplicates are rare, so count by hash first and group by the full key only for repeated hashes.
    hashed = entries.withColumn("digest", F.xxhash64(*key))
    candidates = materialize(
        hashed.groupBy("digest").count().where("count > 1").drop("count"), "suspects"
    )
    return (
        salted_lookup(hashed, candidates, ["digest"], "left_semi")
        .groupBy(*key, "value")
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_values"))
        .where("row_count > 1")
    )


def _find_amount_mismatches(lines: DataFrame, formulas: Sequence[Formula]) -> DataFrame:
    findings = []
    for formula in formulas:
        finding = F.struct(
            F.lit(formula.column).alias("column_name"),
            F.col(formula.column).alias("stored_value"),
            formula.value.cast(TOTAL).alias("expected_value"),
        )
        findings.append(
            F.when(
                formula.applies & (zero_if_null(formula.column) != formula.value),
                finding,
            )
        )
    mismatches = lines.where(F.coalesce(*findings).isNotNull())
    return mismatches.select(*LINE_KEY, F.inline(F.array(*findings))).dropna(
        subset="column_name"
    )


def _discount_aggregates() -> list[Column]:
    amount = zero_if_null("discount_amount_excl_tax")
    return [
        F.count("*").alias("row_count"),
        total(amount).alias("row_sum"),
        F.when(F.min(amount) == F.max(amount), F.min(amount)).alias("common_amount"),
    ]


def _find_discount_mismatches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    expected = F.col("expected")
    row_count = F.col("row_count")
    row_sum = F.col("row_sum")
    causes = {
        "whole_on_each": (row_count > 1) & (F.col("common_amount") == expected),
        "rounding": F.abs(row_sum - expected) <= row_count * F.lit(CENT),
    }
    finding = first_matching_label(causes, "mismatch").alias("finding")
    return df.where(row_sum != expected).select(
        *key, expected, row_count, row_sum, finding
    )


def _find_tax_mismatches(df: DataFrame, base: Column) -> DataFrame:
    tax = percent_of(base, "tax_rate").cast(TOTAL)
    is_consistent = F.col("taxable_amount").eqNullSafe(base) & F.col(
        "tax_amount"
    ).eqNullSafe(tax)
    return df.where(~is_consistent).withColumns(
        {"expected_base": base, "expected_tax": tax}
    )
