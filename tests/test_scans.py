"""Test, on synthetic data, that a run minimizes input scans without changing the published tables."""

from dataclasses import replace

import pytest

from pricewright import STANDARD_RUN, TableStore, reprice, summary_of
from pricewright.operators.joins import salted_lookup, materialize_filtered
from pricewright.operators.skew import get_hot_key_hashes
from pricewright.operators.targets import find_targets
from pricewright.plans.reprice import (
    REPRICED_LINES,
    get_comparison_rows,
    materialize_targets,
    load_scoped_book,
    stage_tables,
)
from pricewright.schema import (
    HEADER_DISCOUNTS,
    HEADERS,
    LINE_DISCOUNTS,
    LINE_TAXES,
    ORDER_TAXES,
)
from tests.orders import OrderBook
from tests.support import (
    assert_same_tables,
    recorded_plans,
    count_scans,
    create_session,
)

TAXES_AND_DISCOUNTS = (LINE_DISCOUNTS, HEADER_DISCOUNTS, LINE_TAXES, ORDER_TAXES)


@pytest.fixture(scope="module")
def odd_orders(tmp_path_factory):
    """Write edge cases: oscillating and converging prices, a closed order, nulls, duplicates and partly null keys."""
    book = OrderBook()
    line_options_by_order = {
        "flips": {"list_7": "14"},
        "flips to null": {"list_7": "null"},
        "settles": {"price": "null"},
        "closed": {"quantities": "3 3 3"},
    }
    for order_number, line_options in line_options_by_order.items():
        order_key = book.add_order(
            order_number,
            taxes="21 null",
            header_discounts="5 -1",
            discounts="10 null",
            **line_options,
        )
        book.add_line(order_key, 2, None, known=False, list_4="")
        for line_number in (1, 2, None):
            book.add_line_tax(order_key, line_number, "21", "30")
    for table in TAXES_AND_DISCOUNTS:
        book.rows[table] += [
            *book.rows[table],
            {**book.rows[table][0], "order_number": None},
        ]
    return book.write(tmp_path_factory.mktemp("odd-orders"))


def test_run_scans_taxes_and_discounts_once_with_or_without_patches(
    cluster_like, odd_orders, tmp_path
):
    store = TableStore(cluster_like, tmp_path / "store", odd_orders)
    for expected_targets, expected_header_scans in ((3, 2), (2, 3)):
        with recorded_plans() as plans:
            assert summary_of(reprice(store, STANDARD_RUN)).lines == expected_targets
        assert [
            count_scans(f"{table.name}.parquet", plans) for table in TAXES_AND_DISCOUNTS
        ] == [1, 1, 1, 1]
        assert count_scans(f"{HEADERS.name}.parquet", plans) == expected_header_scans


def test_filtering_before_or_after_patching_produces_same_tables(
    spark, cluster_like, odd_orders, tmp_path
):
    def filter_after_patching(draft):
        book = load_scoped_book(draft, STANDARD_RUN)
        targets_df, _, filtered_book = materialize_targets(
            find_targets(book, STANDARD_RUN), book
        )
        return stage_tables(
            draft,
            filtered_book,
            targets_df,
            REPRICED_LINES,
            get_comparison_rows(book, STANDARD_RUN),
        )

    store = TableStore(spark, tmp_path / "store", odd_orders)
    reprice(store, STANDARD_RUN)
    branch_store = store.branch(
        reprice(store, replace(STANDARD_RUN, order_number="flips")), "other"
    )

    commit = reprice(TableStore(cluster_like, store.root, odd_orders), STANDARD_RUN)

    assert summary_of(commit) == summary_of(branch_store.publish(filter_after_patching))
    assert_same_tables(store.book(), branch_store.book())


@pytest.mark.parametrize("copies", [200_000, 1_200_000])
def test_size_of_highly_compressible_data_is_not_underestimated(spark, copies):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"})
    duplicates_df = materialize_filtered(
        session.range(copies).selectExpr("id % 2 AS id")
    )
    with recorded_plans() as plans:
        assert (
            salted_lookup(duplicates_df, session.range(copies), ["id"])
            .groupBy()
            .count()
            .first()[0]
            == copies
        )
    assert "Broadcast" not in "".join(plans)
    assert copies < 1_000_000 or len(get_hot_key_hashes(duplicates_df, ["id"])) == 2
