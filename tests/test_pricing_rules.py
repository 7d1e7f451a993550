"""Test the pricing rules on small synthetic orders with hand-calculated expected amounts."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from pricewright import (
    ANY,
    STANDARD_RUN,
    PriceRule,
    TableStore,
    open_book,
    reprice,
    summary_of,
)
from pricewright.operators.amounts import AMOUNTS, PRICE, preview_repriced_lines
from pricewright.operators.targets import find_targets
from pricewright.plans.reprice import NOTHING_PENDING_MESSAGE
from pricewright.schema import (
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_TAXES,
    LINES,
    ORDER_TAXES,
)
from tests.orders import OrderBook, decimals


def values(df, *columns):
    return [list(row) for row in df.orderBy(df.columns).select(*columns).collect()]


def test_repricing_an_order_updates_all_six_tables(spark, tmp_path):
    book = OrderBook()
    order = book.add_order("1001", discounts="10 5", header_discounts="2 3 0")
    book.add_line(
        order,
        2,
        "current",
        price="20",
        quantities="1 0 0",
        nets="20 24.20",
        list_4="20",
    )
    book.add_line_tax(order, 1, rate="21", base="30")
    book.add_line_tax(order, 2, rate="21", base="20")
    book.add_line_tax(order, 9, rate="10", base="100")
    store = TableStore(spark, tmp_path / "store", book.write(tmp_path / "input"))

    step_counts = summary_of(reprice(store, STANDARD_RUN)).steps()

    after = store.book()
    discount_columns = ("discount_amount_excl_tax", "discount_amount_incl_tax")
    assert values(after[LINES], PRICE, *AMOUNTS) == [
        decimals("12.50 2.63 15.13 37.50 45.39 5.63 6.81 31.87 38.58 10.62"),
        decimals("20 0.11 null null null null null 20 24.20 null"),
    ]
    assert values(after[HEADERS], "total_excl_tax", "total_incl_tax") == [
        decimals("51.87 62.78")
    ]
    assert (
        values(after[LINE_DISCOUNTS], *discount_columns) == [decimals("5.63 6.81")] * 2
    )
    assert values(after[HEADER_DISCOUNTS], *discount_columns) == [
        decimals("2.59 3.14")
    ] * 2 + [[None, None]]
    assert values(after[LINE_TAXES], "taxable_amount", "tax_amount") == [
        decimals("31.87 6.69"),
        decimals("20 4.20"),
        decimals("100 10"),
    ]
    assert values(after[ORDER_TAXES], "taxable_amount", "tax_amount") == [
        decimals("51.87 10.89")
    ]
    assert {name: count for name, count in step_counts.items() if count != 1} == {
        "step12_discount_sync": 2,
        "step13_header_discounts": 2,
        "step15_line_tax_amount": 3,
    }


# Each case overrides a default order: quantity 3, unit price 10, list price 12.50 and 21% tax.
# Expected values are the new price and a prefix of the nine amounts; None means not repriced.
CASES = {
    "the first list wins": ({"price": "9", "list_4": "11", "list_7": "10"}, "11"),
    "a current first price gives way to the second": (
        {"list_4": "10", "list_7": "11"},
        "11",
    ),
    "the lowest of a list wins": ({"list_4": "null 14 13 13"}, "13"),
    "a current price stays": ({"list_4": "10 10", "list_7": "10"}, None),
    "no stored price equals minus one": ({"price": "null", "list_4": "-1"}, None),
    "no list price equals minus one": ({"price": "-1", "list_4": "null"}, None),
    "a missing price is filled in": ({"price": "null", "list_4": "5"}, "5"),
    "all rows compete for a missing price": (
        {"price": "null", "list_4": "null", "list_7": "5"},
        "null",
    ),
    "minus one comes before no price": ({"list_4": "null -1"}, "-1"),
    "a missing list price wipes the line": (
        {"list_4": "null"},
        "null 0 0 0 0 0 0 0 0 0",
    ),
    "fully invoiced": ({"quantities": "3 3 0"}, None),
    "fully delivered": ({"quantities": "3 0 3"}, None),
    "unknown invoiced quantity": ({"quantities": "3 null 0"}, None),
    "issued on the start date": ({"issued": date(2025, 1, 1)}, None),
    "issued the day after": ({"issued": date(2025, 1, 2)}, "12.5"),
    "undated": ({"issued": None}, None),
    "another division": ({"division": "1"}, None),
    "another order type": ({"order_type": "np"}, None),
    "retired product": ({"known": False}, None),
    "no tax rows keep the stored tax": ({"taxes": ""}, "12.5 0.11 12.61"),
    "tax rows without a rate": ({"taxes": "null null"}, "12.5 0 12.50"),
    "rates add up": ({"taxes": "21 5.2"}, "12.5 3.28"),
    "half a cent rounds up": ({"list_4": "0.05", "taxes": "10"}, "0.05 0.01"),
    "minus half a cent rounds down": (
        {"list_4": "-0.05", "taxes": "10"},
        "-0.05 -0.01",
    ),
    "no discount rows": ({}, "12.5 2.63 15.13 37.50 45.39 0 0 37.50 45.39 12.50"),
    "a negative percent counts": (
        {"discounts": "10 -2.5 null"},
        "12.5 2.63 15.13 37.50 45.39 2.81 3.40",
    ),
    "no quantity has no net unit price": (
        {"quantities": "0 -1 -1"},
        "12.5 2.63 15.13 0 0 0 0 0 0 null",
    ),
}


@pytest.fixture(scope="module")
def cases_folder(tmp_path_factory):
    book = OrderBook()
    for name, (overrides, _) in CASES.items():
        book.add_order(name, **overrides)
    return book.write(tmp_path_factory.mktemp("cases"))


@pytest.fixture(scope="module")
def planned(spark, cases_folder):
    lines_df = preview_repriced_lines(open_book(spark, cases_folder), STANDARD_RUN)
    return {
        number: amounts
        for number, *amounts in lines_df.select(
            "order_number", PRICE, *AMOUNTS
        ).collect()
    }


@pytest.fixture
def new_prices(spark, cases_folder):
    def get_new_prices(**overrides):
        targets_df = find_targets(
            open_book(spark, cases_folder), replace(STANDARD_RUN, **overrides)
        )
        rows = targets_df.select("order_number", "new_price").collect()
        assert len(rows) == len(dict(rows))
        return dict(rows)

    return get_new_prices


@pytest.mark.parametrize("name", CASES)
def test_line_repricing_matches_expected_amounts(planned, name):
    _, expected = CASES[name]
    if expected is None:
        assert name not in planned
    else:
        assert planned[name][: len(expected.split())] == decimals(expected)


def test_list_parameters_ignore_spaces_and_duplicates(new_prices):
    assert new_prices(divisions=" 01 ,,01", price_lists="4, 4 ,x,7") == new_prices()


def test_price_list_priority_follows_parameter_order(new_prices):
    assert new_prices(price_lists="7,4")["the first list wins"] == Decimal(10)


def test_first_list_rule_does_not_fall_back_when_price_is_current(new_prices):
    assert "a current first price gives way to the second" not in new_prices(
        rule=PriceRule.FIRST_LIST
    )


def test_wildcards_disable_required_filters(new_prices):
    added = (
        new_prices(start_date=ANY, divisions=ANY, order_types=ANY).keys()
        - new_prices().keys()
    )
    assert added == {
        "issued on the start date",
        "another division",
        "another order type",
    }


@pytest.mark.parametrize(
    "changes",
    [
        {"start_date": None},
        {"divisions": None},
        {"order_types": None},
        {"price_lists": None},
        {"divisions": "\t01"},
        {"product_type": ""},
    ],
    ids=str,
)
def test_run_without_matching_lines_publishes_no_version(
    spark, cases_folder, tmp_path, changes
):
    store = TableStore(spark, tmp_path, cases_folder)
    summary = summary_of(reprice(store, replace(STANDARD_RUN, **changes)))
    assert summary.message == NOTHING_PENDING_MESSAGE
    assert set(summary.steps().values()) == {0}
    assert store.latest().version == 0
