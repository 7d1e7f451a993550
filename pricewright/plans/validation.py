"""Data quality checks for the input tables before a run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.conditions import holds
from pricewright.schema import (
    COUNT,
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_TAXES,
    LINES,
    ORDER_TAXES,
    PRICE_LISTS,
    TEXT,
    Table,
)
from pricewright.session import run_concurrently
from pricewright.sources.store import Draft, open_store


def get_validation_rules() -> dict[Table, dict[str, Column]]:
    """Return the predicates that flag invalid rows, keyed by table and rule name."""
    ordered, invoiced, delivered = map(
        F.col, ("qty_ordered", "qty_invoiced", "qty_delivered")
    )
    invalid_discount = ~holds(F.col("discount_pct").between(0, 100))
    invalid_rate = ~holds(F.col("tax_rate").between(0, 100))
    return {
        HEADERS: {"header_date": F.col("issue_date").isNull()},
        LINES: {
            "line_product": F.col("product_id").isNull(),
            "line_quantity": ordered.isNull() | invoiced.isNull() | delivered.isNull(),
            "line_price": ~holds(F.col("unit_price_excl_tax") >= 0),
            "line_overfilled": (ordered > 0)
            & ((invoiced > ordered) | (delivered > ordered)),
        },
        PRICE_LISTS: {"list_price": ~holds(F.col("unit_price") >= 0)},
        LINE_DISCOUNTS: {"line_discount": invalid_discount},
        HEADER_DISCOUNTS: {"header_discount": invalid_discount},
        LINE_TAXES: {"line_tax": invalid_rate},
        ORDER_TAXES: {"order_tax": invalid_rate},
    }


def get_review_table(table: Table) -> Table:
    """Return the review table that stores each invalid row of ``table`` once per violated rule."""
    return table.extended(f"review_{table.name}", rule_name=TEXT)


def validate_order_tables(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Count the rows that violate each rule and publish them for review.

    A missing column or an incorrect data type raises an error.
    """
    metrics_by_rule = open_store(spark, source, root).publish(_stage_review).facts
    rows = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            *(F.lit(count).cast(COUNT).alias(name) for name, count in metrics.items()),
        )
        for rule, metrics in metrics_by_rule.items()
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _stage_review(draft: Draft) -> dict[str, dict[str, int]]:
    rules_by_table = get_validation_rules()
    draft.book.require(*rules_by_table)
    tasks = [
        partial(_validate_table, draft, table, checks)
        for table, checks in rules_by_table.items()
    ]
    results = run_concurrently(draft.book.spark, *tasks)
    return {rule: metrics for result in results for rule, metrics in result.items()}


def _validate_table(
    draft: Draft, table: Table, checks: dict[str, Column]
) -> dict[str, dict[str, int]]:
    df, rule = draft.book[table], F.col("rule_name")
    violations = [F.when(is_invalid, name) for name, is_invalid in checks.items()]
    invalid_df = (
        df.where(F.coalesce(*violations).isNotNull())
        .withColumn("rule_name", F.explode(F.array(*violations)))
        .where(rule.isNotNull())
    )
    count_exprs = {name: F.count_if(rule == name) for name in checks}
    failed = draft.replace(get_review_table(table), invalid_df, **count_exprs).measures
    checked = df.count()
    return {
        name: {"rows_checked": checked, "rows_failed": failed[name]} for name in checks
    }
