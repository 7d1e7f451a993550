"""Test that resumed, repeated and incremental jobs match a single uninterrupted run."""

import json
from dataclasses import fields, replace
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from pricewright import STANDARD_RUN, RepriceParams, TableStore, reprice, summary_of
from pricewright.plans import feeds_sql, repairs, runs_sql
from pricewright.plans.backfill import backfill
from pricewright.plans.drills import (
    FaultInjectingStore,
    SimulatedCrash,
    create_failing_store,
)
from pricewright.plans.export import invoicing_export
from pricewright.plans.posting_feed import (
    APPLIED_POSTINGS,
    QUARANTINED_POSTINGS,
    stage_postings,
)
from pricewright.plans.price_feed import (
    CHANGED_LINES,
    QUARANTINED_CHANGES,
    reprice_from_feed,
    stage_price_merge,
)
from pricewright.plans.replay import APPLIED_REQUESTS, replay_requests, replayed_lines
from pricewright.plans.sync import price_sync_cycle, synchronize
from pricewright.plans.validation import (
    get_review_table,
    get_validation_rules,
    validate_order_tables,
)
from pricewright.schema import (
    HEADERS,
    LINES,
    ORDER_TABLES,
    POSTINGS,
    PRICE_CHANGES,
    PRICE_LISTS,
    REQUESTS,
)
from tests.orders import OrderBook
from tests.support import (
    assert_after_one_standard_run,
    assert_diff_is_exact,
    assert_invalid_changes_quarantined_once,
    assert_matches_sql,
    assert_same_rows,
    assert_same_tables,
    to_row_multiset,
    prices_by_order,
    run_sql,
)


def test_interrupted_backfill_resumes_from_first_incomplete_month(store):
    with pytest.raises(SimulatedCrash):
        backfill(
            create_failing_store(store, 2 * len(ORDER_TABLES) + 2, SimulatedCrash()),
            STANDARD_RUN,
        )
    commits_before_crash = list(store.history())

    commits = backfill(store, STANDARD_RUN)

    months = [commit.facts["issue_month"] for commit in commits]
    assert months == ["2025-01", "2025-03", "2025-06", "2025-10", "2025-12", "2026-01"]
    assert len(commits_before_crash) == 2 and commits[:2] == commits_before_crash
    assert (
        backfill(store, STANDARD_RUN, commits[0].run_id.removesuffix("/2025-01"))
        == commits
    )
    assert_after_one_standard_run(store)
    assert_diff_is_exact(store, commits[-2], commits[-1])


def test_backfill_writes_do_not_use_broadcast_joins(
    spark, tmp_path, monkeypatch, capsys
):
    book = OrderBook()
    book.add_order("february")
    store = TableStore(spark, tmp_path / "store", book.write(tmp_path / "input"))

    def explain_and_write(table, rows, folder):
        rows.explain()
        TableStore.write(store, table, rows, folder)

    monkeypatch.setattr(store, "write", explain_and_write)
    backfill(store, STANDARD_RUN)

    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert prices_by_order(store) == {"february": 12.5}


def test_backfill_overflow_keeps_earlier_months_published(spark, tmp_path):
    book = OrderBook()
    book.add_order("february")
    book.add_order(
        "december",
        issued=date(2025, 12, 1),
        list_4="99999999999999",
        quantities="1000 0 0",
    )
    store = TableStore(spark, tmp_path / "store", book.write(tmp_path / "input"))
    with pytest.raises(Exception, match="overflow"):
        backfill(store, STANDARD_RUN)
    assert prices_by_order(store) == {"february": 12.5, "december": 10}


def test_backfill_detects_concurrent_commit(spark, tmp_path):
    book = OrderBook()
    book.add_order("february")
    book.add_order("march", issued=date(2025, 3, 1), list_7="14")
    store = TableStore(spark, tmp_path / "store", book.write(tmp_path / "input"))
    reprice_on_demand = partial(
        reprice, store, replace(STANDARD_RUN, order_number="march")
    )
    backfill(
        FaultInjectingStore(store, len(ORDER_TABLES) + 1, reprice_on_demand),
        STANDARD_RUN,
    )
    assert prices_by_order(store) == {"february": 12.5, "march": 14}


def test_interrupted_sync_resumes_and_publishes_one_version(store):
    feeds = store.book()
    with pytest.raises(SimulatedCrash):
        # Staging the feeds takes six writes, so the crash occurs during repricing.
        failing_store = create_failing_store(store, 7, SimulatedCrash())
        synchronize(failing_store, feeds[PRICE_CHANGES], feeds[POSTINGS], STANDARD_RUN)
    assert store.latest().version == 0

    repriced_df = price_sync_cycle(store.spark, store.source, store.root)

    assert_matches_sql(
        repriced_df, feeds_sql.SYNCHRONIZED_PRICES, store.source, not_empty=True
    )
    assert len(list(Path(store.root).rglob(f"{APPLIED_POSTINGS.name}-*"))) == 1
    commit = store.latest()
    assert commit.version == 1 and summary_of(commit).lines == repriced_df.count()
    assert (
        commit.facts["quarantined_changes"]
        == store.book()[QUARANTINED_CHANGES].count()
        > 0
    )
    assert (
        commit.facts["quarantined_postings"]
        == store.book()[QUARANTINED_POSTINGS].count()
        > 0
    )
    assert_merged_prices(store)
    assert_matches_sql(store.book()[LINES], feeds_sql.SYNCHRONIZED_LINES, store.source)


def test_price_merge_is_order_independent_and_idempotent(store):
    feed_df = store.book()[PRICE_CHANGES]
    for batch_df in (
        feed_df.where("change_id >= 200"),
        feed_df.where("change_id < 250"),
        feed_df,
    ):
        store.publish(partial(stage_price_merge, feed=batch_df))
    assert store.latest().version == 2
    assert_merged_prices(store)
    assert_invalid_changes_quarantined_once(store)


def test_postings_are_applied_exactly_once_across_overlapping_batches(store):
    feed_df = store.book()[POSTINGS]
    for batch_df in (feed_df.where("posting_id >= 200"), feed_df, feed_df):
        store.publish(partial(stage_postings, feed=batch_df))
    expected = run_sql(feeds_sql.LINES_WITH_POSTINGS, store.source).select(
        LINES.columns
    )
    assert_same_rows(store.book()[LINES], expected)
    id_dfs = [
        store.book()[table].select("posting_id")
        for table in (APPLIED_POSTINGS, QUARANTINED_POSTINGS)
    ]
    assert_same_rows(
        id_dfs[0].union(id_dfs[1]), feed_df.select("posting_id").distinct()
    )


def test_posting_is_quarantined_until_its_line_arrives(spark, tmp_path):
    book = OrderBook()
    now = datetime(2026, 1, 1, tzinfo=timezone.utc)
    posting = {
        "posting_id": 1,
        "posting_type": "invoice",
        "qty": Decimal(2),
        "posted_at": now,
    }
    book.rows[POSTINGS].append({**posting, **book.add_order("1"), "line_number": 2})
    store = TableStore(spark, tmp_path / "store", book.write(tmp_path / "input"))
    feed_df = store.book()[POSTINGS]
    late_line_df = store.book()[LINES].replace(1, 2, "line_number")

    store.publish(partial(stage_postings, feed=feed_df))
    assert to_row_multiset(store.book()[QUARANTINED_POSTINGS].select("status")) == {
        ("no_line",): 1
    }
    store.publish(lambda draft: {"added": draft.patch(LINES, late_line_df).count})
    store.publish(partial(stage_postings, feed=feed_df.limit(0)))

    assert store.book()[QUARANTINED_POSTINGS].isEmpty()
    assert dict(
        store.book()[LINES].select("line_number", "qty_invoiced").collect()
    ) == {1: 0, 2: 2}


def test_incremental_run_processes_each_change_once(store):
    feed_df = store.book()[PRICE_CHANGES]
    batches = (feed_df.where("product_id < 'P2'"), feed_df, feed_df)
    commits = [reprice_from_feed(store, batch_df, STANDARD_RUN) for batch_df in batches]
    assert [commit.version for commit in commits] == [1, 2, 2]
    assert commits[-1].facts == {"handled_changes": 0}
    columns = ["order_number", "line_number", "change_id", "net_subtotal_excl_tax"]
    expected = run_sql(feeds_sql.CHANGED_PRODUCT_LINES, store.source).select(columns)
    assert_same_rows(store.written(CHANGED_LINES, *commits).select(columns), expected)


def test_replay_matches_sequential_runs(store, tmp_path):
    broad_request_filter = """start_date IS NOT NULL AND order_types = 'NP'
        AND divisions LIKE '%02%' AND price_lists LIKE '%7%'"""
    requests_df = (
        store.book()[REQUESTS]
        .where(broad_request_filter)
        .distinct()
        .orderBy("requested_at", "request_id")
        .limit(4)
    )
    sequential_store = TableStore(store.spark, tmp_path / "one-by-one", store.source)
    for request in requests_df.collect():
        kwargs = {
            field.name: request[field.name]
            for field in fields(RepriceParams)
            if field.name in request
        }
        reprice(sequential_store, RepriceParams(**kwargs))

    replay_requests(store, requests_df)

    assert not replayed_lines(store.book()).where("times_repriced > 1").isEmpty()
    assert_same_tables(store.book(), sequential_store.book())


def test_interrupted_replay_applies_each_request_exactly_once(store):
    requests_df = store.book()[REQUESTS]
    with pytest.raises(SimulatedCrash):
        # Each batch takes 14 writes, including those of its dry run.
        replay_requests(
            create_failing_store(store, 16, SimulatedCrash()),
            requests_df,
            requests_per_commit=40,
        )
    assert store.book()[APPLIED_REQUESTS].count() == 40

    commits = replay_requests(store, requests_df, requests_per_commit=40)

    assert [commit.version for commit in commits] == [2] and not replay_requests(
        store, requests_df
    )
    assert_same_rows(store.book()[APPLIED_REQUESTS], requests_df.distinct())
    assert_matches_sql(
        replayed_lines(store.book()), runs_sql.REPLAYED_PRICES, store.source
    )


@pytest.mark.parametrize("requests_per_commit", [1, 256])
def test_replay_stops_at_overflowing_request(spark, tmp_path, requests_per_commit):
    book = OrderBook()
    book.add_order("A", list_7="99999999999999", quantities="1000 0 0")
    for price_list in "474":
        book.add_request(price_lists=price_list)
    store = TableStore(spark, tmp_path / "store", book.write(tmp_path / "input"))
    with pytest.raises(Exception, match="overflow"):
        replay_requests(store, store.book()[REQUESTS], requests_per_commit)
    assert to_row_multiset(store.book()[APPLIED_REQUESTS].select("request_id")) == {
        (1,): 1
    }
    assert prices_by_order(store) == {"A": 12.5}


@pytest.mark.parametrize(
    "repair, table",
    [
        (repairs.recalculate_line_amounts, LINES),
        (repairs.rebuild_order_totals, HEADERS),
    ],
)
def test_repair_updates_only_reported_rows_and_is_idempotent(store, repair, table):
    before = to_row_multiset(store.book()[table])
    repaired_count = repair(store.spark, store.source, store.root).count()
    after = to_row_multiset(store.book()[table])
    assert (after - before).total() == (before - after).total() == repaired_count > 0
    assert repair(store.spark, store.source, store.root).isEmpty()


def test_export_overwrites_previous_export_without_duplicates(store, tmp_path):
    output = tmp_path / "invoicing"

    def export(**overrides):
        params = replace(STANDARD_RUN, **overrides)
        invoicing_export(
            store.spark, store.source, store.root, params, output=str(output)
        )
        files = {path: path.read_text().splitlines() for path in output.rglob("*.json")}
        documents = [
            (path.parent.name, json.loads(line))
            for path, lines in files.items()
            for line in lines
        ]
        return sorted(
            (partition, document["division_id"], document["order_number"])
            for partition, document in documents
        )

    orders = to_row_multiset(
        run_sql(runs_sql.INVOICING_DOCUMENTS, store.source).select(
            ["division_id", "order_number"]
        )
    )
    expected = sorted(
        (f"division={division}", division, number) for division, number in orders
    )
    assert export() == export() == expected
    assert (
        export(divisions="02")
        == [entry for entry in expected if entry[1] == "02"]
        != []
    )
    assert export(divisions="none") == []


def test_export_does_not_overwrite_unrelated_data(store):
    with pytest.raises(FileExistsError, match="holds other data"):
        invoicing_export(store.spark, store.source, output=store.source)


def test_validation_publishes_every_failing_row_with_its_rule(store):
    for _ in range(2):
        counts_df = validate_order_tables(store.spark, store.source, store.root)
    failures_by_rule = {
        rule: row_count
        for table in get_validation_rules()
        for (rule,), row_count in to_row_multiset(
            store.book()[get_review_table(table)].select("rule_name")
        ).items()
    }
    assert failures_by_rule == dict(
        counts_df.select("rule_name", "rows_failed").collect()
    )


def assert_merged_prices(store):
    expected = run_sql(feeds_sql.MERGED_PRICE_LISTS, store.source).select(
        PRICE_LISTS.columns
    )
    assert_same_rows(store.book()[PRICE_LISTS], expected)
