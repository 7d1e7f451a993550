"""Update open order lines to their list prices and keep the six order tables consistent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import cascade
from pricewright.operators.amounts import (
    NET,
    PRICE,
    is_discount_applicable,
    old_and_new_price,
    recalculate_amounts,
)
from pricewright.operators.joins import (
    build_prefilter,
    materialize_filtered,
    split_by_keys,
    union_all,
    join_aggregates,
)
from pricewright.operators.prices import count_differing_pairs
from pricewright.operators.targets import find_targets, list_rows
from pricewright.params import PriceRule, RepriceParams
from pricewright.schema import (
    BOOK_TABLES,
    CODE,
    COUNT,
    DATE,
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_KEY,
    LINE_TAXES,
    LINES,
    MEASURE,
    MONEY,
    ORDER_KEY,
    ORDER_TABLES,
    ORDER_TAXES,
    PERCENT_SUM,
    TEXT,
    Table,
)
from pricewright.session import run_concurrently
from pricewright.sources.book import Book
from pricewright.sources.scratch import materialize
from pricewright.sources.store import Draft, StagedOutput, TableStore
from pricewright.sources.versions import Commit

NOTHING_PENDING_MESSAGE = "No pending lines to recalculate."

RECALCULATED_LINES = LINES.extended(
    issue_date=DATE,
    old_unit_price_excl_tax=MEASURE,
    old_net_subtotal_excl_tax=MONEY,
    old_net_subtotal_incl_tax=MONEY,
)
"""The columns that every type of repricing run records for its updated lines."""

REPRICED_LINES = RECALCULATED_LINES.extended(price_list_id=CODE)
"""The lines that a run priced from the lists; read them with ``store.written``."""

REPRICED_HEADERS = HEADERS.extended(
    targets=COUNT,
    old_total=MONEY,
    order_excl_tax=MONEY,
    order_incl_tax=MONEY,
    header_discount_pct=PERCENT_SUM,
)
"""The headers that a run updated; read them with ``store.written``."""


@dataclass(frozen=True)
class RunSummary:
    """Counts of the rows updated by a run, including rows whose values did not change.

    ``differing_pairs`` counts a target once per price list row it differed from, ``taxed_lines`` counts
    targets whose order has tax rows, and ``line_tax_bases`` counts the targets' own line tax rows.
    """

    differing_pairs: int = 0
    lines: int = 0
    taxed_lines: int = 0
    orders: int = 0
    line_discounts: int = 0
    header_discounts: int = 0
    line_tax_bases: int = 0
    line_taxes: int = 0
    order_taxes: int = 0

    @property
    def message(self) -> str | None:
        return None if self.lines else NOTHING_PENDING_MESSAGE

    def steps(self) -> dict[str, int]:
        """Return the count for each calculation step, keyed by its run report column name."""
        return {
            "target_lines": self.differing_pairs,
            "affected_orders": self.orders,
            "step1_unit_price_updated": self.lines,
            "step2_unit_tax_recalc": self.taxed_lines,
            "step3_unit_price_incl_tax": self.lines,
            "step4_gross_subtotal_excl": self.lines,
            "step5_gross_subtotal_incl": self.lines,
            "step6_7_line_discounts": self.lines,
            "step8_net_subtotal_excl": self.lines,
            "step9_net_subtotal_incl": self.lines,
            "step10_net_unit_price_excl": self.lines,
            "step11_header_totals": self.orders,
            "step12_discount_sync": self.line_discounts,
            "step13_header_discounts": self.header_discounts,
            "step14_line_tax_base": self.line_tax_bases,
            "step15_line_tax_amount": self.line_taxes,
            "step16_header_tax_base": self.order_taxes,
            "step17_header_tax_amount": self.order_taxes,
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the run report as a single-row DataFrame."""
        counts = [
            F.lit(count).cast(COUNT).alias(name) for name, count in self.steps().items()
        ]
        message = F.lit(self.message).cast(TEXT).alias("message")
        return spark.range(1, numPartitions=1).select(*counts, message)


def reprice(
    store: TableStore, params: RepriceParams, run_id: str | None = None
) -> Commit:
    """Reprice the store's latest snapshot and publish the six order tables atomically.

    Nothing is published if there are no targets or if any step fails, and a ``run_id`` that has been
    published is not applied again. Use ``summary_of`` to read the counts from the returned commit.
    """

    def stage_repricing(draft: Draft) -> dict:
        book = load_scoped_book(draft, params)
        return stage_run(
            draft,
            book,
            find_targets(book, params),
            REPRICED_LINES,
            get_comparison_rows(book, params),
        )

    return store.publish(stage_repricing, run_id)


def summary_of(commit: Commit) -> RunSummary:
    """Return the run summary recorded in ``commit``."""
    return RunSummary(**commit.facts.get("summary", {}))


def read_recalculated_lines(store: TableStore, commit: Commit) -> DataFrame:
    """Read the ``RECALCULATED_LINES`` written by any type of repricing run."""
    if commit.written and "summary" not in commit.facts:
        raise ValueError(
            f"version {commit.version} was not published by a repricing run"
        )
    return store.written(RECALCULATED_LINES, commit)


def compare_run_lines(
    store: TableStore, first_run: Commit, second_run: Commit
) -> DataFrame:
    """Return the targets of two successive runs with their price after each and final invoiced quantity."""
    price_dfs = [
        read_recalculated_lines(store, first_run).select(
            *LINE_KEY, F.lit(False).alias("is_second"), F.col(PRICE).alias("price")
        ),
        read_recalculated_lines(store, second_run).selectExpr(
            *LINE_KEY, "true AS is_second", f"old_{PRICE} AS price"
        ),
    ]
    aggregations = [
        F.min_by("price", "is_second").alias("first_price"),
        F.max("is_second").alias("in_second_run"),
    ]
    targets = union_all(price_dfs)
    target_count = summary_of(first_run).lines + summary_of(second_run).lines
    unpatched_book = store.book(second_run).unpatched
    filtered_book = store.narrowed(
        second_run,
        unpatched_book,
        lambda df: split_by_keys(df, targets, LINE_KEY, target_count)[0],
    )
    lines = join_aggregates(
        filtered_book[LINES], targets, LINE_KEY, *aggregations, how="inner"
    )
    return lines.selectExpr(
        *LINE_KEY,
        "first_price",
        f"{PRICE} AS final_price",
        "qty_invoiced",
        "in_second_run",
    )


def load_scoped_book(draft: Draft, params: RepriceParams) -> Book:
    """Validate the schemas of the draft's eight tables and return the book filtered to the run's orders."""
    # Validate the unpatched tables, since opening a patched table triggers a scan for hot keys.
    draft.book.unpatched.require(*BOOK_TABLES)
    draft.depend_on(*BOOK_TABLES)
    return draft.book.where(params.order_filter())


def get_comparison_rows(book: Book, params: RepriceParams) -> DataFrame | None:
    """Return the price list rows to compare lines with, or ``None`` if the rule uses one price per line."""
    return list_rows(book, params) if params.rule is PriceRule.ANY_DIFFERING else None


def stage_run(
    draft: Draft,
    book: Book,
    targets: DataFrame,
    lines_table: Table,
    comparison_rows: DataFrame | None = None,
) -> dict:
    """Stage ``targets`` at their ``new_price`` with all cascading updates; return the commit facts.

    ``book`` is the draft's book, or a subset containing every row of the targets' orders. ``comparison_rows``
    comes from ``get_comparison_rows`` and is only used to count the differing pairs.
    """
    draft.depend_on(*ORDER_TABLES)
    targets, target_count, filtered_book = materialize_targets(
        targets, book.unpatched, patches_of=draft
    )
    if not target_count:
        return {"summary": asdict(RunSummary())}

    def open_table(table: Table) -> DataFrame:
        # Materialize taxes and discounts: they are aggregated, sampled for hot keys and updated. The rest are read once.
        return (
            filtered_book[table]
            if table in (LINES, HEADERS)
            else materialize_filtered(filtered_book[table])
        )

    order_book = Book(book.spark, open_table, book.unpatched).require(*ORDER_TABLES)
    return stage_tables(draft, order_book, targets, lines_table, comparison_rows)


def materialize_targets(
    targets: DataFrame, book: Book, patches_of: Draft | None = None
) -> tuple[DataFrame, int, Book]:
    """Return the materialized targets, their count, and the book prefiltered to roughly their orders.

    Prefiltering lets a run that affects few orders aggregate and shuffle only those orders' rows. For an
    unpatched ``book``, pass its draft as ``patches_of`` to apply the patches after filtering.
    """
    book.require(*ORDER_TABLES)
    observation = Observation()
    targets = materialize(
        targets.observe(observation, F.count("*").alias("count")), "targets"
    )
    target_count = observation.get["count"]
    prefilter = build_prefilter(targets, target_count, ORDER_KEY)
    if patches_of:
        return targets, target_count, patches_of.narrowed(book, prefilter)
    return (
        targets,
        target_count,
        Book(book.spark, lambda table: prefilter(book[table]), book.unpatched),
    )


def stage_tables(
    draft: Draft,
    book: Book,
    targets: DataFrame,
    lines_table: Table,
    comparison_rows: DataFrame | None = None,
    hinted: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict:
    """Stage the six order tables; this is the part of ``stage_run`` after ``materialize_targets``.

    The lines are written first, and the other five tables are derived from that output and the
    original snapshot. Rows are counted during the write. One side of every join is passed through
    ``hinted``, which can add a hint to select the join strategy.
    """
    hinted_book = Book(book.spark, lambda table: hinted(book[table]), book.unpatched)
    staged_lines = draft.patch(
        lines_table,
        recalculate_amounts(targets, hinted_book),
        taxed=F.count("tax_rate"),
    )
    repriced_lines = hinted(staged_lines.rows)

    def count_pairs() -> int:
        if comparison_rows is None:
            return staged_lines.count
        return count_differing_pairs(staged_lines.rows, f"old_{PRICE}", comparison_rows)

    order_counts, staged_discounts, pair_count = run_concurrently(
        book.spark,
        lambda: _stage_orders(draft, book, staged_lines, hinted),
        lambda: draft.patch(
            LINE_DISCOUNTS,
            cascade.update_line_discounts(book[LINE_DISCOUNTS], repriced_lines),
        ),
        count_pairs,
    )
    summary = RunSummary(
        differing_pairs=pair_count,
        lines=staged_lines.count,
        taxed_lines=staged_lines.measures["taxed"],
        line_discounts=staged_discounts.count,
        **order_counts,
    )
    return {"summary": asdict(summary)}


def log_prices(draft: Draft, lines_table: Table, log_table: Table) -> None:
    """Append the draft's repriced lines to ``log_table`` with old and new prices and an increasing ``batch``.

    Jobs that span many commits report from this log to avoid reading every commit.
    """
    if folder := draft.written.get(lines_table.name):
        batch = F.lit(draft.location(log_table).revision).cast(COUNT).alias("batch")
        draft.patch(
            log_table,
            draft.store.scan(lines_table, [folder]).select(
                "*", batch, *old_and_new_price()
            ),
        )


def _stage_orders(
    draft: Draft,
    book: Book,
    staged_lines: StagedOutput,
    hinted: Callable[[DataFrame], DataFrame],
) -> dict[str, int]:
    """Stage the affected order headers, then derive line taxes, header discounts and order taxes from them."""
    totals = cascade.repriced_orders(
        book[LINES], staged_lines.rows, book[HEADER_DISCOUNTS]
    )
    staged_headers = draft.patch(
        REPRICED_HEADERS, cascade.update_headers(book[HEADERS], hinted(totals))
    )
    orders = hinted(staged_headers.rows)
    line_taxes, header_discounts, order_taxes = run_concurrently(
        book.spark,
        lambda: draft.patch(
            LINE_TAXES,
            cascade.update_line_taxes(
                book[LINE_TAXES], hinted(staged_lines.rows), orders
            ),
            rebased=F.count(NET),
        ),
        lambda: draft.patch(
            HEADER_DISCOUNTS,
            cascade.update_header_discounts(book[HEADER_DISCOUNTS], orders),
            granted=F.count_if(is_discount_applicable()),
        ),
        lambda: draft.patch(
            ORDER_TAXES, cascade.update_order_taxes(book[ORDER_TAXES], orders)
        ),
    )
    return {
        "orders": staged_headers.count,
        "header_discounts": header_discounts.measures["granted"],
        "line_tax_bases": line_taxes.measures["rebased"],
        "line_taxes": line_taxes.count,
        "order_taxes": order_taxes.count,
    }
