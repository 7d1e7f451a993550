"""Streaming feed readers and exactly-once micro-batch publishing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.schema import Table
from pricewright.sources.book import read_table, table_path
from pricewright.sources.files import Files
from pricewright.sources.store import Draft, TableStore

BYTES_PER_BATCH = 8 << 30

BatchCallback = Callable[[Draft, DataFrame], Mapping[str, Any] | None]


def read_feed(
    store: TableStore, table: Table, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a feed from the store's source directory as a stream, using its declared schema.

    New files in the feed's directory are picked up automatically. A backlog is processed in batches
    of about ``bytes_per_batch``.
    """
    spark = store.spark
    path = table_path(store.source, table)
    fs = Files(spark, path)
    if fs.has_data(path):
        read_table(spark, path, table)
    if fs.is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)


def deduplicate_batch(
    draft: Draft, table: Table, batch_df: DataFrame, dedup_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of a batch that are not already in ``table``.

    Rows with the same ``dedup_keys`` must be exact duplicates. They are reduced map-side before the
    shuffle, and an earlier duplicate can only be in the same table partition.
    """
    key = F.struct(*dedup_keys)
    existing_keys = draft.near(table, batch_df).select(key.alias("seen"))
    return (
        batch_df.select(table.columns)
        .distinct()
        .join(existing_keys, key == F.col("seen"), "left_anti")
    )


def publish_batches(
    stream_df: DataFrame,
    store: TableStore,
    table: Table,
    on_batch: BatchCallback | None = None,
    every: str | None = None,
    dedup_keys: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that patches ``table`` with each micro-batch; ``on_batch`` writes to the same commit.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such
    as '1 minute'. The checkpoint is kept in the store and the commit's run ID is derived from the
    batch ID, so a batch replayed after a restart is not published twice. If ``dedup_keys`` is given,
    each batch first goes through ``deduplicate_batch``.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        consumed = False

        def stage_batch(draft: Draft) -> dict:
            nonlocal consumed
            rows = (
                deduplicate_batch(draft, table, batch_df, dedup_keys)
                if dedup_keys
                else batch_df
            )
            staged, consumed = draft.patch(table, rows), True
            metadata = (
                on_batch(draft, staged.rows) if on_batch and staged.count else None
            )
            return {
                "stream": table.name,
                "batch_rows": staged.count,
                **(metadata or {}),
            }

        store.publish(stage_batch, f"stream/{table.name}/{batch_id}")
        if not consumed:
            # Force evaluation, because streaming state only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{table.name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(publish_batch)
        .start()
    )
