"""Expected output schema of each job and report, as DDL strings."""

ORDER = "division_id string, order_type string, order_number string"
LINE_KEY_DDL = f"{ORDER}, line_number bigint"

RESULT_TYPES = {
    "reprice_pending_orders": """
        target_lines bigint, affected_orders bigint, step1_unit_price_updated bigint,
        step2_unit_tax_recalc bigint, step3_unit_price_incl_tax bigint,
        step4_gross_subtotal_excl bigint, step5_gross_subtotal_incl bigint,
        step6_7_line_discounts bigint, step8_net_subtotal_excl bigint, step9_net_subtotal_incl bigint,
        step10_net_unit_price_excl bigint, step11_header_totals bigint, step12_discount_sync bigint,
        step13_header_discounts bigint, step14_line_tax_base bigint, step15_line_tax_amount bigint,
        step16_header_tax_base bigint, step17_header_tax_amount bigint, message string""",
    "reprice_order_lines": f"""
        {LINE_KEY_DDL}, product_id string, qty_ordered decimal(18,4), qty_invoiced decimal(18,4),
        qty_delivered decimal(18,4), unit_price_excl_tax decimal(18,4), unit_tax_amount decimal(18,2),
        unit_price_incl_tax decimal(18,2), gross_subtotal_excl_tax decimal(18,2),
        gross_subtotal_incl_tax decimal(18,2), line_discount_excl_tax decimal(18,2),
        line_discount_incl_tax decimal(18,2), net_subtotal_excl_tax decimal(18,2),
        net_subtotal_incl_tax decimal(18,2), net_unit_price_excl_tax decimal(18,2)""",
    "reprice_order_headers": f"""
        {ORDER}, issue_date date, price_list_id string, total_excl_tax decimal(18,2),
        total_incl_tax decimal(18,2)""",
    "reprice_line_discounts": f"""
        {LINE_KEY_DDL}, discount_seq int, discount_pct decimal(9,4), discount_amount_excl_tax decimal(18,2),
        discount_amount_incl_tax decimal(18,2)""",
    "reprice_header_discounts": f"""
        {ORDER}, discount_seq int, discount_pct decimal(9,4), discount_amount_excl_tax decimal(18,2),
        discount_amount_incl_tax decimal(18,2)""",
    "reprice_line_taxes": f"""
        {LINE_KEY_DDL}, tax_code string, tax_rate decimal(9,4), taxable_amount decimal(18,2),
        tax_amount decimal(18,2)""",
    "reprice_order_taxes": f"""
        {ORDER}, tax_code string, tax_rate decimal(9,4), taxable_amount decimal(18,2),
        tax_amount decimal(18,2)""",
    "reprice_nothing_pending": "start_date date, message string",
    "reprice_failed_run_rollback": """
        table_name string, row_count bigint, amount_sum decimal(38,2), error_raised boolean""",
    "reprice_restart_after_stop": f"{ORDER}, targets bigint, total_excl_tax decimal(18,2)",
    "reprice_whole_book": f"""
        {ORDER}, targets bigint, total_excl_tax decimal(18,2), total_incl_tax decimal(18,2)""",
    "reprice_single_order": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4),
        net_subtotal_excl_tax decimal(18,2), net_subtotal_incl_tax decimal(18,2)""",
    "reprice_single_product": f"{ORDER}, targets bigint, old_total decimal(18,2), new_total decimal(18,2)",
    "reprice_product_type": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4),
        net_subtotal_excl_tax decimal(18,2), net_unit_price_excl_tax decimal(18,2)""",
    "reprice_second_run": f"""
        {LINE_KEY_DDL}, old_price decimal(18,4), first_price decimal(18,4), second_price decimal(18,4),
        net_subtotal_excl_tax decimal(18,2)""",
    "reprice_list_precedence": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4),
        price_list_id string, net_subtotal_excl_tax decimal(18,2)""",
    "reprice_assigned_list": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4),
        price_list_id string, net_subtotal_excl_tax decimal(18,2)""",
    "reprice_backfill_by_month": """
        issue_month date, targets bigint, affected_orders bigint, new_total decimal(38,2)""",
    "validate_order_tables": "rule_name string, rows_checked bigint, rows_failed bigint",
    "pending_lines": f"""
        {LINE_KEY_DDL}, product_id string, issue_date date, qty_to_invoice decimal(19,4),
        qty_to_deliver decimal(19,4), open_value decimal(38,2)""",
    "target_lines": f"""
        {LINE_KEY_DDL}, product_id string, stored_price decimal(18,4), price_list_id string,
        list_price decimal(18,4)""",
    "target_lines_ignoring_case": f"{LINE_KEY_DDL}, product_id string, found_exactly boolean",
    "affected_orders": f"""
        {ORDER}, issue_date date, total_excl_tax decimal(18,2), targets bigint, line_count bigint""",
    "price_pick": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4),
        price_list_id string, candidates bigint""",
    "pending_line_rates": f"""
        {LINE_KEY_DDL}, tax_rate decimal(19,4), line_discount_pct decimal(19,4),
        header_discount_pct decimal(19,4)""",
    "recalculate_line_amounts": f"""
        {LINE_KEY_DDL}, unit_tax_amount decimal(18,2), unit_price_incl_tax decimal(18,2),
        gross_subtotal_excl_tax decimal(18,2), gross_subtotal_incl_tax decimal(18,2),
        line_discount_excl_tax decimal(18,2), line_discount_incl_tax decimal(18,2),
        net_subtotal_excl_tax decimal(18,2), net_subtotal_incl_tax decimal(18,2),
        net_unit_price_excl_tax decimal(18,2)""",
    "rebuild_order_totals": f"""
        {ORDER}, line_count bigint, old_excl_tax decimal(18,2), old_incl_tax decimal(18,2),
        new_excl_tax decimal(18,2), new_incl_tax decimal(18,2)""",
    "request_token_check": """
        request_id bigint, list_name string, token_position int, token string, matching_rows bigint""",
    "request_batch_targets": "request_id bigint, target_lines bigint, targets bigint, affected_orders bigint",
    "target_funnel": """
        division_id string, outcome string, line_count bigint, order_count bigint, net_sum decimal(38,2)""",
    "unrepriceable_lines": f"{LINE_KEY_DDL}, product_id string, reason string, net_subtotal_excl_tax decimal(18,2)",
    "price_list_conflicts": """
        product_id string, list_rows bigint, distinct_prices bigint, low_price decimal(18,4),
        high_price decimal(18,4), within_list boolean, pending_lines bigint""",
    "price_list_coverage": """
        price_list_id string, product_type string, product_count bigint, listed bigint, priced bigint,
        unpriced_lines bigint""",
    "price_list_what_if": """
        price_list_id string, division_id string, covered_lines bigint, changed_lines bigint,
        gross_now decimal(38,2), gross_then decimal(38,2)""",
    "risky_targets": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4), no_price boolean,
        stale_tax boolean, ambiguous boolean, over_discounted boolean""",
    "invoiced_quantity_exposure": f"""
        {ORDER}, line_count bigint, restated_amount decimal(38,2), open_amount decimal(38,2)""",
    "open_order_aging": """
        division_id string, age_band string, line_count bigint, order_count bigint,
        drifted_lines bigint, net_sum decimal(38,2)""",
    "reprice_change_log": f"{LINE_KEY_DDL}, column_name string, old_value decimal(20,4), new_value decimal(20,4)",
    "reprice_impact_rollup": """
        division_id string, issue_month string, targets bigint, affected_orders bigint,
        old_net decimal(38,2), new_net decimal(38,2), net_change decimal(38,2)""",
    "top_repriced_orders": f"{ORDER}, place int, targets bigint, net_change decimal(38,2)",
    "product_impact_ranking": "product_id string, moved decimal(38,2), place bigint, cumulative_share double",
    "tax_impact_by_rate": """
        tax_code string, tax_rate decimal(9,4), row_count bigint, old_base decimal(38,2),
        new_base decimal(38,2), old_tax decimal(38,2), new_tax decimal(38,2)""",
    "invoicing_export": f"""
        {ORDER}, issue_date date, total_excl_tax decimal(18,2),
        line_items array<struct<line_number:bigint,unit_price:decimal(18,4),
            net:decimal(18,2),repriced:boolean>>""",
    "line_discount_shares": f"""
        {LINE_KEY_DDL}, discount_seq int, discount_pct decimal(19,4), share_excl_tax decimal(18,2)""",
    "line_amount_audit": f"""
        {LINE_KEY_DDL}, column_name string, stored_value decimal(18,2), expected_value decimal(38,2)""",
    "line_discount_audit": f"""
        {LINE_KEY_DDL}, expected decimal(18,2), row_count bigint, row_sum decimal(38,2), finding string""",
    "header_discount_audit": f"""
        {ORDER}, expected decimal(38,2), row_count bigint, row_sum decimal(38,2), finding string""",
    "line_tax_audit": f"""
        {LINE_KEY_DDL}, tax_code string, tax_rate decimal(9,4), taxable_amount decimal(18,2),
        tax_amount decimal(18,2), expected_base decimal(18,2), expected_tax decimal(38,2),
        line_exists boolean""",
    "order_tax_audit": f"""
        {ORDER}, tax_code string, tax_rate decimal(9,4), taxable_amount decimal(18,2),
        tax_amount decimal(18,2), expected_base decimal(18,2), expected_tax decimal(38,2)""",
    "order_tax_reconciliation": f"""
        {ORDER}, header_tax decimal(38,2), order_tax decimal(38,2), line_tax decimal(38,2),
        gap decimal(38,2)""",
    "orphan_rows": f"child_table string, parent_table string, {LINE_KEY_DDL}, product_id string, child_rows bigint",
    "repeated_keys": f"""
        table_name string, {LINE_KEY_DDL}, product_id string, row_code string, row_count bigint,
        distinct_values bigint""",
    "price_feed_validation": "change_id bigint, status string, deliveries bigint, is_late boolean",
    "price_list_merge": "price_list_id string, product_id string, unit_price decimal(18,4), change_id bigint",
    "price_history": """
        price_list_id string, product_id string, period_number int, unit_price decimal(18,4),
        valid_from timestamp, valid_to timestamp""",
    "price_change_outliers": """
        change_id bigint, price_list_id string, product_id string, unit_price decimal(18,4),
        usual_price decimal(18,4), superseded_at timestamp""",
    "reprice_changed_products": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4), change_id bigint,
        net_subtotal_excl_tax decimal(18,2)""",
    "postings_merge": f"""
        {LINE_KEY_DDL}, postings bigint, qty_invoiced decimal(18,4), qty_delivered decimal(18,4),
        is_pending boolean""",
    "billing_errors": f"""
        posting_id bigint, {LINE_KEY_DDL}, billed_price decimal(18,4), list_price decimal(18,4),
        billing_gap decimal(38,2)""",
    "price_sync_cycle": f"{LINE_KEY_DDL}, old_price decimal(18,4), new_price decimal(18,4)",
    "stream_price_list_sync": """
        price_list_id string, product_id string, change_id bigint, changed_at timestamp,
        is_deleted boolean, unit_price decimal(18,4), change_count bigint""",
    "stream_reprice_on_change": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4), change_id bigint,
        net_subtotal_excl_tax decimal(18,2)""",
    "stream_price_change_counts": """
        price_list_id string, change_day date, change_count bigint, deletions bigint,
        product_count bigint, late_changes bigint""",
    "stream_price_edit_bursts": """
        price_list_id string, product_id string, started_at timestamp, ended_at timestamp, edits bigint,
        last_change_id bigint, settled_price decimal(18,4)""",
    "stream_line_closure": f"{LINE_KEY_DDL}, closed_at timestamp, reopenings bigint, is_pending boolean",
    "stream_stale_invoice_alerts": """
        posting_id bigint, product_id string, posted_at timestamp, billed_price decimal(18,4),
        change_id bigint, list_price decimal(18,4)""",
    "stream_request_previews": f"request_id bigint, {ORDER}, targets bigint",
    "reprice_until_stable": f"{LINE_KEY_DDL}, runs int, cycle_length int, last_price decimal(18,4), settled boolean",
    "request_replay": f"""
        {LINE_KEY_DDL}, old_price decimal(18,4), final_price decimal(18,4), times_repriced bigint,
        last_request_id bigint""",
    "request_conflict_groups": "request_id bigint, group_id bigint, group_size bigint",
    "drift_quantiles": "division_id string, percentile int, line_count bigint, drift double",
    "approx_drift_reach": """
        price_list_id string, issue_month string, line_count bigint, approx_orders bigint,
        approx_products bigint""",
    "frequent_mispriced_products": "product_id string, approx_targets bigint, total_targets bigint",
    "review_sample": f"""
        {LINE_KEY_DDL}, product_type string, stratum_size bigint, old_price decimal(18,4),
        new_price decimal(18,4)""",
    "missing_price_model": """
        price_list_id string, product_id string, estimated_price double, known_prices bigint""",
    "invoice_soon_model": f"{LINE_KEY_DDL}, invoiced boolean, probability double",
    "load_text_extract": """
        table_name string, rows_read bigint, rows_loaded bigint, rows_held bigint,
        rows_unreadable bigint, null_values bigint, text_bytes bigint, decimal_sum decimal(38,4)""",
    "schedule_backtest": """
        schedule string, division_id string, invoices bigint, outdated bigint, misbilled decimal(38,2)""",
    "reprice_overlapping_runs": f"""
        {ORDER}, on_demand_targets bigint, scheduled_targets bigint, total_excl_tax decimal(18,2),
        matches_lines boolean""",
    "reprice_within_limits": f"""
        {LINE_KEY_DDL}, product_id string, old_price decimal(18,4), new_price decimal(18,4), outcome string""",
    "order_total_bridge": f"""
        {ORDER}, targets bigint, old_total decimal(38,2), header_correction decimal(38,2),
        line_correction decimal(38,2), price_effect decimal(38,2), new_total decimal(38,2)""",
    "order_amounts_due": f"""
        {ORDER}, total_excl_tax decimal(18,2), header_discount decimal(18,2), tax decimal(38,2),
        amount_due decimal(38,2)""",
}
