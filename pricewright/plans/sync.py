"""Periodic price synchronization: ingest the price and posting feeds, then reprice open lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.amounts import old_and_new_price
from pricewright.params import STANDARD_RUN, RepriceParams
from pricewright.plans.posting_feed import stage_postings
from pricewright.plans.price_feed import stage_price_merge
from pricewright.plans.reprice import REPRICED_LINES, reprice
from pricewright.schema import BOOK_TABLES, LINE_KEY, POSTINGS, PRICE_CHANGES
from pricewright.session import run_concurrently
from pricewright.sources.store import Draft, TableStore, open_store
from pricewright.sources.versions import Commit


def synchronize(
    store: TableStore,
    price_changes: DataFrame,
    postings: DataFrame,
    params: RepriceParams,
    run_id: str | None = None,
) -> Commit:
    """Merge price changes, apply postings and reprice, publishing the result as a single version.

    Each stage is committed to a private branch for the run, created from the latest version and
    not visible to readers. After an interruption, repeating the call skips the completed stages
    and resumes from the next one. The commit's facts hold the counts from all stages, and its
    written rows come from the repricing stage.
    """
    if not run_id:
        with store.resumable(f"sync/{params.fingerprint()}") as run_id:
            return synchronize(store, price_changes, postings, params, run_id)

    def ingest_feeds(draft: Draft) -> dict[str, int]:
        price_counts, posting_counts = run_concurrently(
            store.spark,
            lambda: stage_price_merge(draft, price_changes),
            lambda: stage_postings(draft, postings),
        )
        return {**price_counts, **posting_counts}

    def attempt_sync(parent: Commit) -> Commit:
        branch = store.branch(parent, run_id)
        feed_commit = branch.publish(ingest_feeds, f"{run_id}/feeds")
        run_commit = reprice(branch, params, f"{run_id}/reprice")
        sync_commit = replace(
            run_commit, run_id=run_id, facts={**feed_commit.facts, **run_commit.facts}
        )
        return store.commit(parent, sync_commit, [table.name for table in BOOK_TABLES])

    return store.once(attempt_sync, run_id)


def price_sync_cycle(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    params: RepriceParams = STANDARD_RUN,
    run_id: str | None = None,
) -> DataFrame:
    """Synchronize with the source's price and posting feeds and return the repriced lines."""
    store = open_store(spark, source, root)
    feeds = store.book().require(PRICE_CHANGES, POSTINGS)
    commit = synchronize(store, feeds[PRICE_CHANGES], feeds[POSTINGS], params, run_id)
    return store.written(REPRICED_LINES, commit).select(*LINE_KEY, *old_and_new_price())
