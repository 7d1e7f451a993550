"""Test price change limits and rollback of a repricing run."""

from dataclasses import replace
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from pricewright import STANDARD_RUN, TableStore, reprice
from pricewright.plans.posting_feed import postings_merge
from pricewright.plans.safeguards import (
    HELD_LINES,
    reprice_within_limits,
    undo_repricing,
)
from pricewright.schema import HEADERS, LINES, POSTINGS
from tests.orders import OrderBook


def collect_by_order(df, column):
    return dict(df.select("order_number", column).collect())


def test_guarded_run_reprices_only_lines_within_limits(spark, tmp_path):
    book = OrderBook()
    for name, list_price in {
        "at the limit": "15",
        "beyond": "15.0001",
        "cut": "0.1",
        "gone": "null",
    }.items():
        book.add_order(name, list_4=list_price)
    book.add_order("unpriced", price="0", list_4="900")
    store = TableStore(spark, tmp_path / "store", book.write(tmp_path / "input"))

    reprice_within_limits(spark, store.source, store.root)

    after = store.book()
    hold_reasons = {"beyond": "large_rise", "cut": "large_cut", "gone": "no_price"}
    assert store.latest().version == 1
    assert collect_by_order(after[HELD_LINES], "outcome") == hold_reasons
    assert collect_by_order(after[LINES], "unit_price_excl_tax") == {
        "at the limit": 15,
        "unpriced": 900,
        **dict.fromkeys(hold_reasons, 10),
    }
    assert collect_by_order(after[HEADERS], "total_excl_tax") == {
        "at the limit": 45,
        "unpriced": 2700,
        **dict.fromkeys(hold_reasons),
    }


def test_undo_repricing_preserves_later_changes(spark, tmp_path):
    book = OrderBook()
    now = datetime(2026, 1, 1, tzinfo=timezone.utc)
    book.add_order("untouched")
    book.add_order("unpriced", price="null")
    book.add_order("repriced since", list_7="14")
    invoice = {
        "posting_id": 1,
        "posting_type": "invoice",
        "qty": Decimal(3),
        "posted_at": now,
    }
    book.rows[POSTINGS].append(
        {**invoice, **book.add_order("closed since"), "line_number": 1}
    )
    store = TableStore(spark, tmp_path / "store", book.write(tmp_path / "input"))
    reprice(store, STANDARD_RUN)
    postings_merge(spark, store.source, store.root)
    reprice(store, replace(STANDARD_RUN, price_lists="7"))

    for _ in range(2):
        reverted_df = undo_repricing(spark, store.source, store.root, version=1)

    after = store.book()
    assert store.latest().version == 4
    assert collect_by_order(reverted_df, "new_price") == {
        "untouched": 10,
        "unpriced": None,
    }
    assert collect_by_order(after[LINES], "qty_invoiced")["closed since"] == 3
    assert collect_by_order(after[HEADERS], "total_excl_tax") == {
        "untouched": 30,
        "unpriced": 0,
        "repriced since": 42,
        "closed since": Decimal("37.50"),
    }
    with pytest.raises(ValueError, match="not published by a repricing run"):
        undo_repricing(spark, store.source, store.root, version=2)
