"""Test the price model against a dense least-squares fit and the invoice model on held-out data."""

from datetime import datetime, timezone
from decimal import Decimal
from math import exp, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright import Book, open_book
from pricewright.models.invoice_soon import invoice_soon_model
from pricewright.models.invoice_soon_sql import LABELLED_LINES
from pricewright.models.missing_prices import missing_price_model, solve_block_cg
from pricewright.schema import INPUT_TABLES, LINE_KEY, LINES, POSTINGS, PRICE_LISTS
from tests.messy import HOT_ORDER
from tests.orders import decimals
from tests.support import assert_same_rows, to_row_multiset, run_sql, write_tables


def fit_dense_reference(folder):
    """Compute the expected prices using a design matrix with a column for each price list and product."""
    items = list(to_row_multiset(run_sql("FROM price_list_items", folder)).elements())
    observed = [
        (name, product, price) for name, product, price in items if price and price > 0
    ]
    effects = sorted(
        {("list", name) for name, *_ in items}
        | {("product", item[1]) for item in items}
    )
    effect_index = {effect: index for index, effect in enumerate(effects)}

    def build_design_row(name, product):
        row = np.zeros(len(effects))
        row[[effect_index["list", name], effect_index["product", product]]] = 1
        return row

    design = np.array([build_design_row(*item[:2]) for item in observed]).reshape(
        len(observed), len(effects)
    )
    pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
    log_prices = [log(item[2]) for item in observed]
    expected = {}
    for name, product in {item[:2] for item in items} - {item[:2] for item in observed}:
        weights = build_design_row(name, product) @ pseudoinverse
        is_estimable = np.allclose(weights @ design, build_design_row(name, product))
        price = (
            pytest.approx(exp(weights @ log_prices), rel=1e-6) if is_estimable else None
        )
        expected[name, product] = (price, sum(item[1] == product for item in observed))
    return expected


def assert_matches_dense_fit(result_df, folder):
    rows = result_df.collect()
    expected = fit_dense_reference(folder)
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


def test_imputed_prices_match_least_squares_fit(setup):
    spark, folder = setup
    assert_matches_dense_fit(missing_price_model(spark, folder), folder)


def test_prices_are_imputed_only_across_connected_lists(spark, tmp_path):
    connected = "A p 10, B p 20, B p 22, B q 3, C q 9, C r 100, D r 50, A s 7, C s 45"
    disconnected = "X x 5, Y x 6, Y y 1, Z z 2"
    missing = "A r null, D p 0, X y -1, X p null, A z 0, A new null, Empty p null"
    entries = [
        entry.split() for entry in f"{connected}, {disconnected}, {missing}".split(", ")
    ]
    rows = [
        dict(zip(PRICE_LISTS.columns, [name, item, *decimals(price)]))
        for name, item, price in entries
    ]
    folder = write_tables(tmp_path, {PRICE_LISTS: rows})
    assert_matches_dense_fit(missing_price_model(spark, folder), folder)


@pytest.mark.parametrize("lists", [2, 64, 65, 500])
def test_block_cg_converges_in_few_passes_on_chained_lists(lists):
    rng, passes = np.random.default_rng(lists), []
    incidence = np.diff(np.eye(lists), axis=0)
    laplacian = incidence.T * rng.integers(1, 1000, lists - 1) @ incidence
    effects = rng.normal(size=lists)

    def apply_laplacian(block):
        passes.append(block)
        return laplacian @ block

    solution = solve_block_cg(
        apply_laplacian, laplacian @ effects, 2 * laplacian.diagonal()
    )

    assert solution - solution[0] == pytest.approx(effects - effects[0], abs=1e-5)
    assert len(passes) <= lists // 24 + 2


def test_every_open_line_gets_its_label_and_a_probability(setup):
    spark, folder = setup
    scored = invoice_soon_model(spark, folder).toArrow()
    label_columns = [*LINE_KEY, "invoiced"]
    assert_same_rows(
        scored.select(label_columns),
        run_sql(LABELLED_LINES, folder).select(label_columns),
    )
    assert all(
        0 <= probability <= 1 for probability in scored["probability"].to_pylist()
    )


def test_invoice_model_is_calibrated_and_beats_recency_baseline(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lines = (
        invoice_soon_model(spark, folder)
        .toPandas()
        .merge(run_sql(LABELLED_LINES, folder).to_pandas())
    )

    def compute_auc(score):
        positives = lines.invoiced.sum()
        negatives = (~lines.invoiced).sum()
        return (score.rank()[lines.invoiced].mean() - (positives + 1) / 2) / negatives

    assert compute_auc(lines.probability) >= compute_auc(lines.recency) + 0.02
    assert lines.probability.mean() == pytest.approx(lines.invoiced.mean(), abs=0.01)


def test_invoice_model_has_no_label_leakage_within_an_order(spark, messy_folder):
    book = open_book(spark, messy_folder)
    is_hot_order = F.col("order_number") == HOT_ORDER["order_number"]
    posted_at = datetime(2026, 1, 9, tzinfo=timezone.utc)
    invoice = {
        "posting_type": F.lit("invoice"),
        "qty": F.lit(Decimal(1)),
        "posted_at": F.lit(posted_at),
    }
    invoices_df = book[LINES].where(is_hot_order).withColumns(invoice)
    frames = {name: book[table] for name, table in INPUT_TABLES.items()}
    frames[POSTINGS.name] = book[POSTINGS].unionByName(
        invoices_df, allowMissingColumns=True
    )

    before, after = (
        invoice_soon_model(spark, source).orderBy(LINE_KEY).toPandas()
        for source in (book, Book.from_frames(spark, frames))
    )

    order_mask = before.order_number == HOT_ORDER["order_number"]
    assert after.invoiced[order_mask].all() and not before.invoiced[order_mask].all()
    assert np.allclose(before.probability[order_mask], after.probability[order_mask])
    assert not np.allclose(
        before.probability[~order_mask], after.probability[~order_mask]
    )
