"""Batch jobs for the price change feed: validation, merge, price history and incremental repricing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.codes import is_in_codes
from pricewright.operators import changes
from pricewright.operators.amounts import NET, old_and_new_price
from pricewright.operators.joins import (
    MAX_PUSHED_CODES,
    replace_rows,
    salted_lookup,
    union_all,
)
from pricewright.operators.targets import find_targets_at_prices
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.plans.reprice import RECALCULATED_LINES, stage_run
from pricewright.schema import (
    COUNT,
    FLAG,
    ID,
    TIMESTAMP,
    LINE_KEY,
    LINES,
    MEASURE,
    ORDER_TABLES,
    POSITION,
    PRICE_CHANGES,
    PRICE_FIELDS,
    PRICE_KEY,
    PRICE_LISTS,
    PRODUCTS,
    TEXT,
    Table,
    struct,
)
from pricewright.session import run_concurrently
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.sources.versions import Commit

_STATUS_FIELDS = {"status": TEXT, "deliveries": COUNT, "is_late": FLAG}

ACCEPTED_CHANGES = PRICE_CHANGES.extended("accepted_price_changes", **_STATUS_FIELDS)
REJECTED_CHANGES = PRICE_CHANGES.extended("rejected_price_changes", **_STATUS_FIELDS)
"""The accepted and rejected changes from the latest feed validation."""

QUARANTINED_CHANGES = PRICE_CHANGES.extended(
    "quarantined_price_changes", status=TEXT
).by_week("received_at")
"""Deduplicated changes that a merge or a stream could not apply."""

MERGED_CHANGES = Table(
    "merged_price_changes", struct(**changes.CHANGE_FIELDS), PRICE_KEY, unique=True
)
"""The latest merged change per price list and product, including deletions."""

PRICE_HISTORY = Table(
    "price_history",
    struct(
        **PRICE_FIELDS,
        period_number=POSITION,
        unit_price=MEASURE,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)

CHANGED_LINES = RECALCULATED_LINES.extended(change_id=ID)
"""The lines that a run priced from the feed; read them with ``store.written``."""


def price_feed_validation(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the feed, split it into accepted and rejected changes, and report their statuses."""

    def stage_validation(draft: Draft) -> dict[str, int]:
        feed = draft.book[PRICE_CHANGES]
        deduplicated_changes = feed.groupBy(feed.columns).agg(
            F.count("*").alias("deliveries")
        )
        changes_with_status = deduplicated_changes.withColumns(
            {"status": changes.change_status(), "is_late": changes.is_late()}
        )
        is_valid = F.col("status") == changes.VALID
        accepted, rejected = run_concurrently(
            spark,
            lambda: draft.replace(
                ACCEPTED_CHANGES, changes_with_status.where(is_valid)
            ),
            lambda: draft.replace(
                REJECTED_CHANGES, changes_with_status.where(~is_valid)
            ),
        )
        return {"accepted_changes": accepted.count, "rejected_changes": rejected.count}

    store = open_store(spark, source, root)
    book = store.book(store.publish(stage_validation))
    return union_all([book[ACCEPTED_CHANGES], book[REJECTED_CHANGES]]).select(
        "change_id", *_STATUS_FIELDS
    )


def stage_quarantine(draft: Draft, feed: DataFrame) -> dict[str, int]:
    """Quarantine the invalid changes in ``feed``, skipping those already quarantined."""
    changes_with_status = feed.withColumn("status", changes.change_status())
    invalid_changes = changes_with_status.where(
        F.col("status") != changes.VALID
    ).distinct()
    new_invalid_changes = invalid_changes.join(
        draft.near(QUARANTINED_CHANGES, invalid_changes), "change_id", "left_anti"
    )
    return {
        "quarantined_changes": draft.patch(
            QUARANTINED_CHANGES, new_invalid_changes
        ).count
    }


def stage_price_merge(draft: Draft, feed: DataFrame) -> dict[str, int]:
    """Merge the latest valid change per list and product from ``feed`` into the price lists.

    ``feed`` may be the full feed or any subset. A change that is not newer than the last one merged
    for its key is ignored, so it cannot overwrite a newer price or restore a deleted one.
    """

    def merge_changes() -> dict[str, int]:
        newer_changes = changes.filter_newer_changes(
            changes.valid_changes(feed), draft.book[MERGED_CHANGES]
        )
        staged_changes = draft.patch(
            MERGED_CHANGES, newer_changes, deleted_prices=F.count_if("is_deleted")
        )
        if staged_changes.count:
            upserts = staged_changes.rows.where(~F.col("is_deleted"))
            updated_prices = replace_rows(
                draft.book[PRICE_LISTS], staged_changes.rows.select(PRICE_KEY), upserts
            )
            draft.replace(PRICE_LISTS, updated_prices)
        return {"merged_changes": staged_changes.count, **staged_changes.measures}

    merge_counts, quarantine_counts = run_concurrently(
        draft.book.spark, merge_changes, partial(stage_quarantine, draft, feed)
    )
    return {**merge_counts, **quarantine_counts}


def price_list_merge(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish the price lists with the feed merged in; report each row with the change that wrote it."""
    store = open_store(spark, source, root)
    book = store.book(
        store.publish(partial(stage_price_merge, feed=store.book()[PRICE_CHANGES]))
    )
    change_ids = book[MERGED_CHANGES].select(*PRICE_KEY, "change_id")
    return salted_lookup(book[PRICE_LISTS], change_ids, PRICE_KEY, "left")


def price_history(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish list price validity periods (SCD Type 2) from the source's price lists and change feed.

    The initial price has no ``valid_from``. ``valid_to`` is exclusive, and null for the current price.
    """
    store = open_store(spark, source, root)
    book = store.book(Commit()).require(PRICE_LISTS, PRICE_CHANGES)

    def stage_history(draft: Draft) -> dict[str, int]:
        periods = changes.price_periods(
            changes.valid_changes(book[PRICE_CHANGES]), book[PRICE_LISTS]
        )
        return {"price_periods": draft.replace(PRICE_HISTORY, periods).count}

    return store.book(store.publish(stage_history))[PRICE_HISTORY]


def stage_changed_prices(
    draft: Draft, params: RepriceParams, latest_changes: DataFrame
) -> dict:
    """Reprice the open lines of the products in ``latest_changes``, which has one change per product."""
    book = draft.book.require(*ORDER_TABLES, PRODUCTS).where(params.order_filter())
    prices = latest_changes.where(~F.col("is_deleted")).select(
        "product_id", "unit_price", "change_id"
    )
    product_ids = [
        product_id
        for (product_id,) in prices.select("product_id").take(MAX_PUSHED_CODES + 1)
    ]
    product_filter = (
        is_in_codes("product_id", product_ids)
        if len(product_ids) <= MAX_PUSHED_CODES
        else F.lit(True)
    )
    targets = find_targets_at_prices(
        book.where(product_filter, [LINES, PRODUCTS]), params, prices
    )
    return stage_run(draft, book, targets, CHANGED_LINES)


def reprice_from_feed(
    store: TableStore, feed: DataFrame, params: RepriceParams
) -> Commit:
    """Reprice only the products whose price in the run's first list has changed since the last run.

    Processed changes are published with the order tables, so reruns are idempotent. Runs with
    different parameters target different lines, so each parameter set is tracked separately.
    """
    processed_table = MERGED_CHANGES.extended(
        f"handled_price_changes_{params.fingerprint()}"
    )
    first_list_changes = changes.valid_changes(feed.where(params.first_list_filter()))

    def stage_incremental_run(draft: Draft) -> dict:
        staged_changes = draft.patch(
            processed_table,
            changes.filter_newer_changes(
                first_list_changes, draft.book[processed_table]
            ),
        )
        run_facts = (
            stage_changed_prices(draft, params, staged_changes.rows)
            if staged_changes.count
            else {}
        )
        return {"handled_changes": staged_changes.count, **run_facts}

    return store.publish(stage_incremental_run)


def reprice_changed_products(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
) -> DataFrame:
    """Reprice incrementally from the source's feed; report each repriced line with its change id."""
    store = open_store(spark, source, root)
    commit = reprice_from_feed(store, store.book()[PRICE_CHANGES], params)
    lines = store.written(CHANGED_LINES, commit)
    return lines.select(*LINE_KEY, "product_id", *old_and_new_price(), "change_id", NET)
