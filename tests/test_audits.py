"""Test audits and order-level reports against hand-calculated results."""

from decimal import Decimal

import pytest

from pricewright.operators.amounts import AMOUNTS
from pricewright.reports import audits
from pricewright.reports.impact import order_amounts_due, order_total_bridge
from pricewright.reports.schedules import schedule_backtest
from pricewright.schema import (
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_TAXES,
    LINES,
    ORDER_TAXES,
)
from tests.orders import OrderBook, decimals

# Fault to inject into each order: (table, column, values for the order's rows).
FAULTS = {
    "sound": (HEADERS, "total_excl_tax", "27"),
    "gross": (LINES, "gross_subtotal_excl_tax", "30.04"),
    "twice": (LINE_DISCOUNTS, "discount_amount_excl_tax", "3 3"),
    "cent": (LINE_DISCOUNTS, "discount_amount_excl_tax", "1.21 1.81"),
    "rebate": (HEADER_DISCOUNTS, "discount_amount_excl_tax", "0.54 0.84 99"),
    "line_base": (LINE_TAXES, "taxable_amount", "30"),
    "order_tax": (ORDER_TAXES, "tax_amount", "5.60"),
}


def add_consistent_order(book, order_number):
    """Add an order of 3 x 10.00 less 4% and 6% (net 27.00), with 21% tax (5.67) and 2% and 3% header discounts."""
    order = book.add_order(order_number, discounts="4 6", header_discounts="2 3 -1")
    book.add_line_tax(order, 1, "21", "27")
    values_by_table = {
        LINES: dict(zip(AMOUNTS, "2.10 12.10 30 36.30 3 3.63 27 32.67 9".split())),
        HEADERS: {"total_excl_tax": "27", "total_incl_tax": "32.67"},
        LINE_DISCOUNTS: {"discount_amount_excl_tax": "1.20 1.80"},
        HEADER_DISCOUNTS: {"discount_amount_excl_tax": "0.54 0.81 99"},
        LINE_TAXES: {"tax_amount": "5.67"},
        ORDER_TAXES: {"taxable_amount": "27", "tax_amount": "5.67"},
    }
    for table, values_by_column in values_by_table.items():
        for column, values_text in values_by_column.items():
            set_column_values(book, order_number, table, column, values_text)


def set_column_values(book, order_number, table, column, values_text):
    rows = [row for row in book.rows[table] if row["order_number"] == order_number]
    for row, value in zip(rows, decimals(values_text), strict=True):
        row[column] = value


def format_rows(df):
    rows = df.drop(
        "division_id", "order_type", "line_number", "tax_code", "tax_rate"
    ).collect()
    return sorted(" ".join(map(str, row)) for row in rows)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    book = OrderBook()
    for order_number, fault in FAULTS.items():
        add_consistent_order(book, order_number)
        set_column_values(book, order_number, *fault)
    return book.write(tmp_path_factory.mktemp("faults"))


@pytest.mark.parametrize(
    "audit, findings",
    [
        (
            audits.line_amount_audit,
            [
                "gross gross_subtotal_excl_tax 30.04 30.00",
                "gross net_subtotal_excl_tax 27.00 27.04",
            ],
        ),
        (
            audits.line_discount_audit,
            ["cent 3.00 2 3.02 rounding", "twice 3.00 2 6.00 whole_on_each"],
        ),
        (audits.header_discount_audit, ["rebate 1.35 2 1.38 mismatch"]),
        (audits.line_tax_audit, ["line_base 30.00 5.67 27.00 5.67 True"]),
        (audits.order_tax_audit, ["order_tax 27.00 5.60 27.00 5.67"]),
        (audits.order_tax_reconciliation, ["order_tax 5.67 5.60 5.67 0.07"]),
        (audits.orphan_rows, []),
        (audits.repeated_keys, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_audit_reports_only_expected_findings(spark, folder, audit, findings):
    assert format_rows(audit(spark, folder)) == findings


def test_audits_detect_orphan_rows_and_duplicate_keys(spark, tmp_path):
    book = OrderBook()
    order = book.add_order("A", list_4="12.5 13", known=False)
    book.add_line_tax(order, 9, "21", "1")
    folder = book.write(tmp_path)
    assert format_rows(audits.orphan_rows(spark, folder)) == [
        "order_line_taxes order_lines A None 1",
        "order_lines products None A 1",
        "price_list_items products None A 2",
    ]
    assert [
        row.table_name for row in audits.repeated_keys(spark, folder).collect()
    ] == ["price_list_items"]


@pytest.fixture
def stale_order(tmp_path):
    """Write an order with a line net 1.00 too low, a closed line of 5.00, and a header 0.50 above the line sum."""
    book = OrderBook()
    order = book.add_order(
        "A", discounts="10", nets="26 0", taxes="21 1.5", header_discounts="2 3 -1"
    )
    book.add_line(order, 2, "B", quantities="1 1 0", nets="5 0")
    book.rows[HEADERS][0]["total_excl_tax"] = Decimal("31.50")
    return book.write(tmp_path)


def test_total_bridge_separates_price_effect_from_corrections(spark, stale_order):
    # At the new price of 12.50, the line's net is 33.75: 6.75 above the correct net of 27.00 at the old price.
    assert format_rows(order_total_bridge(spark, stale_order)) == [
        "A 1 31.50 -0.50 1.00 6.75 38.75"
    ]


def test_amount_due_applies_header_discount_once_before_tax(spark, stale_order):
    # 5% of 38.75 is 1.9375, and 22.5% of the remaining 36.81 is 8.28225.
    assert format_rows(order_amounts_due(spark, stale_order)) == [
        "A 38.75 1.94 8.28 45.09"
    ]


def test_backtest_uses_only_changes_received_by_run_time(spark, tmp_path):
    book = OrderBook()
    order = book.add_order("A", list_4="10")
    book.add_change("A", "11", "02-09 00:00")
    book.add_change("A", "5", "02-03", received="02-10")
    book.add_change("A", "11.125", "02-10 12:00", received="02-11 00:01")
    book.add_invoice(order, "1 0", "02-11 09:00")
    book.add_invoice(order, "2 0", "02-12 09:00")
    # Both invoices should use 11.125. The runs on 1, 9 (a Monday), 11 and 12 February see 10, 11, 11 and 11.125.
    expected = ["daily 2 1 0.13", "monthly 2 2 3.38", "weekly 2 2 0.38"]
    assert format_rows(schedule_backtest(spark, book.write(tmp_path))) == expected
