"""Streaming jobs on the order book: continuous repricing and previews of run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.money import prices_differ
from pricewright.operators.amounts import NET
from pricewright.operators.changes import CHANGE_FIELDS, latest_changes, valid_changes
from pricewright.operators.lines import join_products
from pricewright.operators.requests import get_affected_orders_by_request
from pricewright.operators.targets import TARGET_TABLES
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.plans.price_feed import CHANGED_LINES, stage_changed_prices
from pricewright.plans.reprice import log_prices
from pricewright.schema import (
    CODE,
    COUNT,
    ID,
    LINE_FIELDS,
    LINE_KEY,
    MEASURE,
    MONEY,
    ORDER_FIELDS,
    PRICE_CHANGES,
    PRICE_KEY,
    REQUESTS,
    Table,
    struct,
)
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.streaming.feeds import publish_batches, read_feed

EFFECTIVE_PRICES = Table(
    "governing_prices", struct(**CHANGE_FIELDS), PRICE_KEY, unique=True
)
STREAM_PRICE_LOG = Table(
    "stream_price_log",
    struct(
        **LINE_FIELDS,
        product_id=CODE,
        batch=COUNT,
        old_price=MEASURE,
        new_price=MEASURE,
        **{NET: MONEY},
    ),
)
ANSWERED_REQUESTS = REQUESTS.extended("answered_requests").by_week("requested_at")
REQUEST_PREVIEWS = Table(
    "request_previews", struct(request_id=ID, **ORDER_FIELDS, targets=COUNT)
)


def start_repricing_stream(
    store: TableStore, feed: DataFrame, params: RepriceParams, every: str | None = None
) -> StreamingQuery:
    """Reprice open lines whenever a price is set in the run's first price list.

    Deletions and null prices are ignored, so an unattended run never clears a price. State holds only
    the latest change per product; older or duplicate changes have no effect. Each micro-batch commits
    the six order tables atomically. A store has one repricing stream: if restarted with different
    ``params``, it applies them to subsequent changes only.

    Final prices are independent of batch boundaries. A price that is published and later reverted
    does have a side effect: the line's amounts are recalculated, which corrects any stale values.
    """
    changes = valid_changes(feed.where(params.first_list_filter()))
    latest_prices = latest_changes(changes.where(F.col("unit_price").isNotNull()))

    def reprice_batch(draft: Draft, changed_prices: DataFrame) -> dict:
        metadata = stage_changed_prices(draft, params, changed_prices)
        log_prices(draft, CHANGED_LINES, STREAM_PRICE_LOG)
        return metadata

    return publish_batches(latest_prices, store, EFFECTIVE_PRICES, reprice_batch, every)


def get_net_price_changes(store: TableStore) -> DataFrame:
    """Return the lines whose final price differs from their price before ``start_repricing_stream``."""
    book = store.book()
    changed_lines = (
        book[STREAM_PRICE_LOG]
        .groupBy(*LINE_KEY, "product_id")
        .agg(
            F.min_by("old_price", "batch").alias("old_price"),
            F.max_by("new_price", "batch").alias("new_price"),
            F.max_by(NET, "batch").alias(NET),
        )
        .where(prices_differ("old_price", "new_price"))
    )
    # A later change that sets the same price updates no lines, but still becomes the effective change.
    return join_products(changed_lines, book[EFFECTIVE_PRICES], book).select(
        *LINE_KEY, "product_id", "old_price", "new_price", "change_id", NET
    )


def start_request_preview_stream(
    store: TableStore, feed: DataFrame, every: str | None = None, version: int = 0
) -> StreamingQuery:
    """Write each run request's preview to ``REQUEST_PREVIEWS`` once, without modifying order tables.

    All requests read the snapshot at ``version``, regardless of concurrent commits.
    """

    def stage_previews(draft: Draft, requests: DataFrame) -> dict[str, int]:
        book = store.book(store.version(version), draft.extract).require(*TARGET_TABLES)
        previews = draft.patch(
            REQUEST_PREVIEWS, get_affected_orders_by_request(requests, book)
        )
        return {"previewed_orders": previews.count, "answered_from": version}

    return publish_batches(
        feed, store, ANSWERED_REQUESTS, stage_previews, every, ["request_id"]
    )


def stream_reprice_on_change(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
    every: str | None = None,
) -> DataFrame:
    """Reprice lines as price changes arrive, and return those with a net price change."""
    store = open_store(spark, source, root)
    start_repricing_stream(
        store, read_feed(store, PRICE_CHANGES), params, every
    ).awaitTermination()
    return get_net_price_changes(store)


def stream_request_previews(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    every: str | None = None,
    version: int = 0,
) -> DataFrame:
    """Return the orders that each incoming request would affect, with their target counts.

    Previews are computed against the store's ``version``, which defaults to the input.
    """
    store = open_store(spark, source, root)
    start_request_preview_stream(
        store, read_feed(store, REQUESTS), every, version
    ).awaitTermination()
    return store.book()[REQUEST_PREVIEWS]
