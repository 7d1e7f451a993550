"""Streams end with the batch result, whatever the order of arrival and wherever they are stopped."""

from collections import defaultdict
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pricewright import STANDARD_RUN, TableStore, reprice
from pricewright.plans.drills import FaultInjectingStore
from pricewright.plans.price_feed import reprice_from_feed
from pricewright.plans.repairs import rebuild_order_totals
from pricewright.schema import (
    COUNT,
    LINES,
    ORDER_TABLES,
    POSTINGS,
    PRICE_CHANGES,
    REQUESTS,
    Table,
    struct,
)
from pricewright.session import run_concurrently
from pricewright.streaming import orders, postings, prices, results_sql
from pricewright.streaming.feeds import read_feed
from tests.messy import generate_messy_tables
from tests.orders import OrderBook
from tests.support import (
    assert_invalid_changes_quarantined_once,
    assert_matches_sql,
    assert_same_tables,
    to_row_multiset,
    write_rows,
    write_tables,
)

FEEDS = (PRICE_CHANGES, POSTINGS, REQUESTS)
NUM_PARTS = 3

STREAMS = [
    (prices.stream_price_list_sync, results_sql.CURRENT_PRICES),
    (prices.stream_price_change_counts, results_sql.DAILY_COUNTS),
    (prices.stream_price_edit_bursts, results_sql.EDIT_BURSTS),
    (postings.stream_line_closure, results_sql.LINE_CLOSURES),
    (postings.stream_stale_invoice_alerts, results_sql.STALE_INVOICES),
    (orders.stream_reprice_on_change, results_sql.STREAM_REPRICED_LINES),
    (orders.stream_request_previews, results_sql.REQUEST_PREVIEWS),
]


class MessyFeedSimulator:
    """A store over messy tables whose feeds, shuffled and with redeliveries, arrive in parts."""

    def __init__(self, spark, folder):
        self._tables = generate_messy_tables(seed=2)
        book = {
            table: rows for table, rows in self._tables.items() if table not in FEEDS
        }
        self.store = TableStore(
            spark, folder / "store", write_tables(folder / "input", book)
        )

    def deliver(self, part):
        for feed in FEEDS:
            write_rows(
                self.store.source,
                feed,
                self._tables[feed][part::NUM_PARTS],
                f"delivery-{part}",
            )

    def drain(self, stream):
        return stream(self.store.spark, self.store.source, self.store.root)


@pytest.fixture
def arrivals(spark, tmp_path):
    return MessyFeedSimulator(spark, tmp_path)


@pytest.mark.parametrize(
    "stream, sql", STREAMS, ids=[stream.__name__ for stream, _ in STREAMS]
)
def test_a_stream_survives_crashes_before_and_after_publishing(
    arrivals, monkeypatch, stream, sql
):
    commit = TableStore.commit

    def crash_before(*_):
        raise OSError("crash")

    def crash_after(*arguments):
        commit(*arguments)
        raise OSError("crash")

    for part, crash in enumerate([crash_after, crash_before]):
        arrivals.deliver(part)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(TableStore, "commit", crash)
            arrivals.drain(stream)
        assert arrivals.store.latest().version == 1
    arrivals.deliver(2)

    assert_matches_sql(
        arrivals.drain(stream), sql, arrivals.store.source, not_empty=True
    )
    assert arrivals.store.latest().version == NUM_PARTS
    touched = arrivals.store.latest().tables.keys() & {
        table.name for table in ORDER_TABLES
    }
    assert len(touched) == (6 if stream is orders.stream_reprice_on_change else 0)


def test_all_streams_can_share_one_store(arrivals):
    store = arrivals.store
    arrivals.deliver(0)
    results = run_concurrently(
        store.spark, *(partial(arrivals.drain, stream) for stream, _ in STREAMS)
    )
    assert store.latest().version == len(STREAMS)
    for result, (_, sql) in zip(results, STREAMS):
        assert_matches_sql(result, sql, store.source)


def test_an_overtaken_micro_batch_is_worked_out_again(arrivals):
    store = arrivals.store
    arrivals.deliver(0)
    repair = partial(rebuild_order_totals, store.spark, store.source, store.root)
    overtaken = FaultInjectingStore(store, 2, repair)
    orders.start_repricing_stream(
        overtaken, read_feed(store, PRICE_CHANGES), STANDARD_RUN
    ).awaitTermination()
    assert ["stream" in commit.facts for commit in store.history()] == [False, True]
    assert_matches_sql(
        orders.get_net_price_changes(store),
        results_sql.STREAM_REPRICED_LINES,
        store.source,
        True,
    )


def test_a_running_stream_publishes_each_delivery_and_quarantines_once(arrivals):
    store = arrivals.store
    settings = store.spark.conf.getAll
    query = prices.start_price_stream(
        store, read_feed(store, PRICE_CHANGES), every="100 milliseconds"
    )
    try:
        for part in range(NUM_PARTS):
            arrivals.deliver(part)
            query.processAllAvailable()
            assert_matches_sql(
                store.book()[prices.CURRENT_PRICES].select("change_id", "change_count"),
                f"SELECT change_id, change_count FROM ({results_sql.CURRENT_PRICES})",
                store.source,
            )
    finally:
        query.stop()
    assert_invalid_changes_quarantined_once(store)
    assert store.spark.conf.getAll == settings


def test_continuous_repricing_publishes_the_tables_of_the_batch_job(arrivals, tmp_path):
    store = arrivals.store
    arrivals.deliver(0)
    arrivals.drain(orders.stream_reprice_on_change)

    batch = TableStore(store.spark, tmp_path / "batch", store.source)
    set_prices = batch.book()[PRICE_CHANGES].where(
        "change_type = 'set' AND unit_price IS NOT NULL"
    )
    reprice_from_feed(batch, set_prices, STANDARD_RUN)
    assert_same_tables(store.book(), batch.book())
    assert list(Path(store.root).rglob("*.changelog")), "the state is kept in RocksDB"


def get_file_scans(rows):
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]


def get_scanned_partitions(rows):
    """The parts that are left after pruning; ``inputFiles`` names the pruned ones too."""
    files = [
        file
        for scan in get_file_scans(rows)
        for file in scan.selectedPartitions().toPartitionArray()
    ]
    return {Path(file.urlEncodedPath()).parent.name for file in files}


def test_spark_prunes_the_parts_of_a_base_and_its_patches(spark, store):
    table = Table(
        "stock",
        struct(item=COUNT, qty=COUNT),
        ["item"],
        unique=True,
        part="item % 4 - 1",
    )

    def work(draft):
        draft.replace(table, spark.range(8).selectExpr("id AS item", "0L AS qty"))
        draft.patch(table, spark.range(4).selectExpr("id AS item", "1L AS qty"))
        draft.patch(table, spark.range(2).selectExpr("id AS item", "2L AS qty"))

    location = store.publish(work).location(table.name)
    rows = store.parts(table, location, [-1, 1, 7])

    assert sorted(rows.collect()) == [(0, 2), (2, 1), (4, 0), (6, 0)]
    assert get_scanned_partitions(rows) == {"part=-1", "part=1"}
    assert all(scan.partitionFilters().nonEmpty() for scan in get_file_scans(rows))
    assert store.parts(table, location, []).isEmpty()
    assert (
        store.book()[table].columns == table.columns
        and store.book()[table].count() == 8
    )


class BatchScanRecorder:
    """A store over a hand-made book, which notes the parts of its tables that each batch opens."""

    def __init__(self, spark, folder, book, monkeypatch):
        self.store = TableStore(spark, folder / "store", book.write(folder / "input"))
        self.opened = defaultdict(set)
        self._numbers = count()
        parts = TableStore.parts

        def noted(store, table, *arguments):
            rows = parts(store, table, *arguments)
            self.opened[table] |= get_scanned_partitions(rows)
            return rows

        monkeypatch.setattr(TableStore, "parts", noted)

    def batch(self, stream, *rows):
        self.opened.clear()
        for feed in FEEDS:
            if own := [row for row in rows if feed.columns[0] in row]:
                write_rows(
                    self.store.source, feed, own, f"delivery-{next(self._numbers)}"
                )
        return stream(self.store.spark, self.store.source, self.store.root)

    def parts_of(self, table):
        return {
            Path(file).parent.name for file in self.store.book()[table].inputFiles()
        }


@pytest.fixture
def deliveries(spark, tmp_path, monkeypatch):
    return lambda book: BatchScanRecorder(spark, tmp_path, book, monkeypatch)


@pytest.mark.parametrize(
    "stream, sql", STREAMS[:5], ids=[stream.__name__ for stream, _ in STREAMS[:5]]
)
def test_a_small_late_batch_counts_and_opens_only_the_parts_it_touches(
    deliveries, stream, sql
):
    book, events = OrderBook(), OrderBook()
    keys = [book.add_order(f"P{month}") for month in range(1, 13)]
    history = [
        events.add_change(f"P{month}", "11", f"{month:02}-10 23:40")
        for month in range(1, 13)
    ]
    history += [
        events.add_invoice(key, "2 10", f"{month:02}-17 08:00")
        for month, key in enumerate(keys, 1)
    ]
    history.append(events.add_change("P3", "12", "03-11 00:30"))
    late = [
        events.add_change("P3", "13", "03-11 00:05", received="04-20"),
        events.add_change("P3", "10", "03-11 23:00", received="04-20"),
        events.add_invoice(keys[2], "1 9", "03-12"),
    ]
    feeds = deliveries(book)
    before = to_row_multiset(feeds.batch(stream, *history))

    result = feeds.batch(stream, *late, *late, history[2], history[14])

    assert_matches_sql(result, sql, feeds.store.source, not_empty=True)
    assert to_row_multiset(result) != before and any(feeds.opened.values())
    assert all(
        3 * len(parts) <= len(feeds.parts_of(table))
        for table, parts in feeds.opened.items()
    )


def test_a_price_that_is_taken_back_is_not_reported_but_leaves_recalculated_amounts(
    deliveries,
):
    book, events = OrderBook(), OrderBook()
    book.add_order("A", nets="29 35.09")
    feeds = deliveries(book)
    assert (
        feeds.batch(
            orders.stream_reprice_on_change, events.add_change("A", "12", "01-05")
        ).count()
        == 1
    )
    assert feeds.batch(
        orders.stream_reprice_on_change, events.add_change("A", "10", "01-06")
    ).isEmpty()
    line = feeds.store.book()[LINES].first()
    assert (line.unit_price_excl_tax, line.net_subtotal_excl_tax) == (10, 30)


def test_previews_do_not_change_with_what_else_is_published(deliveries):
    book, events = OrderBook(), OrderBook()
    book.add_order("A")
    for _ in range(2):
        events.add_request()
    feeds, (first, second) = deliveries(book), events.rows[REQUESTS]
    feeds.batch(orders.stream_request_previews, first)
    reprice(feeds.store, STANDARD_RUN)
    previews = feeds.batch(orders.stream_request_previews, first, second)
    assert to_row_multiset(
        previews.select("request_id", "order_number", "targets")
    ) == {(1, "A", 1): 1, (2, "A", 1): 1}
