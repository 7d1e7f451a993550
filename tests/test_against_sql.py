"""Every job and report whose result SQL can state returns exactly what DuckDB computes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pricewright.plans import (
    audit_trail,
    backfill,
    drills,
    export,
    extracts,
    feeds_sql,
    posting_feed,
    price_feed,
    repairs,
    repairs_sql,
    replay,
    runs,
    runs_sql,
    safeguards,
    sync,
    validation,
)
from pricewright.reports import (
    audits,
    audits_sql,
    backlog,
    backlog_sql,
    feed_errors,
    feed_errors_sql,
    impact,
    impact_sql,
    previews,
    previews_sql,
    price_lists,
    price_lists_sql,
    requests,
    requests_sql,
    schedules,
    schedules_sql,
)
from pricewright.streaming import orders, postings, prices, results_sql
from tests.support import assert_declared_types, assert_matches_sql

CASES = [
    (runs.reprice_pending_orders, runs_sql.RUN_SUMMARY),
    (extracts.reprice_order_lines, runs_sql.LINES_AFTER),
    (extracts.reprice_order_headers, runs_sql.HEADERS_AFTER),
    (extracts.reprice_line_discounts, runs_sql.LINE_DISCOUNTS_AFTER),
    (extracts.reprice_header_discounts, runs_sql.HEADER_DISCOUNTS_AFTER),
    (extracts.reprice_line_taxes, runs_sql.LINE_TAXES_AFTER),
    (extracts.reprice_order_taxes, runs_sql.ORDER_TAXES_AFTER),
    (runs.reprice_nothing_pending, runs_sql.NOTHING_PENDING),
    (drills.reprice_failed_run_rollback, runs_sql.UNCHANGED_CONTROL_TOTALS),
    (drills.reprice_restart_after_stop, runs_sql.ONE_RUN_TOTALS),
    (runs.reprice_whole_book, runs_sql.FULL_REPRICE_TOTALS),
    (runs.reprice_single_order, runs_sql.SINGLE_ORDER_LINES),
    (runs.reprice_single_product, runs_sql.SINGLE_PRODUCT_TOTALS),
    (runs.reprice_product_type, runs_sql.PRODUCT_TYPE_LINES),
    (runs.reprice_second_run, runs_sql.SECOND_RUN_LINES),
    (runs.reprice_list_precedence, runs_sql.FIRST_LIST_LINES),
    (runs.reprice_assigned_list, runs_sql.ASSIGNED_LIST_LINES),
    (backfill.reprice_backfill_by_month, runs_sql.MONTHLY_TOTALS),
    (drills.reprice_overlapping_runs, runs_sql.SERIAL_RUN_TOTALS),
    (safeguards.reprice_within_limits, runs_sql.GUARDED_OUTCOMES),
    (validation.validate_order_tables, repairs_sql.RULE_VIOLATIONS),
    (backlog.pending_lines, backlog_sql.PENDING_LINES),
    (previews.target_lines, previews_sql.DIFFERING_LIST_ROWS),
    (previews.target_lines_ignoring_case, previews_sql.TARGETS_IGNORING_CASE),
    (previews.affected_orders, previews_sql.AFFECTED_ORDERS),
    (previews.price_pick, previews_sql.SELECTED_PRICES),
    (backlog.pending_line_rates, backlog_sql.PENDING_LINE_RATES),
    (repairs.recalculate_line_amounts, repairs_sql.REPAIRED_LINE_AMOUNTS),
    (repairs.rebuild_order_totals, repairs_sql.REBUILT_ORDER_TOTALS),
    (requests.request_token_check, requests_sql.TOKEN_MATCHES),
    (requests.request_batch_targets, requests_sql.REQUEST_SIZES),
    (previews.target_funnel, previews_sql.TARGET_FUNNEL),
    (previews.unrepriceable_lines, previews_sql.UNREPRICEABLE_LINES),
    (price_lists.price_list_conflicts, price_lists_sql.PRICE_CONFLICTS),
    (price_lists.price_list_coverage, price_lists_sql.LIST_COVERAGE),
    (price_lists.price_list_what_if, price_lists_sql.VALUE_UNDER_EACH_LIST),
    (previews.risky_targets, previews_sql.RISKY_TARGETS),
    (previews.invoiced_quantity_exposure, previews_sql.INVOICED_EXPOSURE),
    (backlog.open_order_aging, backlog_sql.OPEN_ORDER_AGING),
    (audit_trail.reprice_change_log, runs_sql.CHANGED_LINE_VALUES),
    (impact.reprice_impact_rollup, impact_sql.IMPACT_BY_MONTH),
    (impact.top_repriced_orders, impact_sql.TOP_ORDERS),
    (impact.product_impact_ranking, impact_sql.PRODUCT_RANKING),
    (impact.tax_impact_by_rate, impact_sql.TAX_IMPACT),
    (impact.order_total_bridge, impact_sql.TOTAL_BRIDGE),
    (impact.order_amounts_due, impact_sql.AMOUNTS_DUE),
    (export.invoicing_export, runs_sql.INVOICING_DOCUMENTS),
    (impact.line_discount_shares, impact_sql.DISCOUNT_SHARES),
    (audits.line_amount_audit, audits_sql.LINE_AMOUNT_MISMATCHES),
    (audits.line_discount_audit, audits_sql.LINE_DISCOUNT_MISMATCHES),
    (audits.header_discount_audit, audits_sql.HEADER_DISCOUNT_MISMATCHES),
    (audits.line_tax_audit, audits_sql.LINE_TAX_MISMATCHES),
    (audits.order_tax_audit, audits_sql.ORDER_TAX_MISMATCHES),
    (audits.order_tax_reconciliation, audits_sql.TAX_DISCREPANCIES),
    (audits.orphan_rows, audits_sql.MISSING_PARENTS),
    (audits.repeated_keys, audits_sql.DUPLICATE_KEYS),
    (price_feed.price_feed_validation, feeds_sql.CHANGE_STATUSES),
    (price_feed.price_list_merge, feeds_sql.MERGED_PRICE_LISTS),
    (price_feed.price_history, feeds_sql.PRICE_PERIODS),
    (feed_errors.price_change_outliers, feed_errors_sql.OUTLIER_CHANGES),
    (price_feed.reprice_changed_products, feeds_sql.CHANGED_PRODUCT_LINES),
    (posting_feed.postings_merge, feeds_sql.POSTED_QUANTITIES),
    (feed_errors.billing_errors, feed_errors_sql.MISBILLED_INVOICES),
    (sync.price_sync_cycle, feeds_sql.SYNCHRONIZED_PRICES),
    (prices.stream_price_list_sync, results_sql.CURRENT_PRICES),
    (orders.stream_reprice_on_change, results_sql.STREAM_REPRICED_LINES),
    (prices.stream_price_change_counts, results_sql.DAILY_COUNTS),
    (prices.stream_price_edit_bursts, results_sql.EDIT_BURSTS),
    (postings.stream_line_closure, results_sql.LINE_CLOSURES),
    (postings.stream_stale_invoice_alerts, results_sql.STALE_INVOICES),
    (orders.stream_request_previews, results_sql.REQUEST_PREVIEWS),
    (previews.reprice_until_stable, previews_sql.PRICE_CYCLES),
    (replay.request_replay, runs_sql.REPLAYED_PRICES),
    (requests.request_conflict_groups, requests_sql.CONFLICT_GROUPS),
    (schedules.schedule_backtest, schedules_sql.OUTDATED_INVOICES),
]


@pytest.fixture(scope="module")
def checks(request, setups):
    """The selected comparisons, started several at a time because each keeps only one core busy."""

    def check(data, query, sql):
        session, folder = setups[data]
        if not Path(folder).is_dir() and data == "odd":
            pytest.skip("the samples have no copy with nulls and repeated rows")
        result = query(session, folder)
        assert_matches_sql(result, sql, folder, not_empty=data != "empty")
        assert_declared_types(result, query.__name__)

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["data"], case["query"]): pool.submit(check, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "messy", "empty"])
@pytest.mark.parametrize(
    "query, sql", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_result_equals_sql(checks, data, query, sql):
    checks[data, query].result()
