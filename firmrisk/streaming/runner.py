"""Shared streaming helpers for processing all available input and deduplicating records."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmrisk.session import discarding_intermediates
from firmrisk.sources.store import Store

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def process_available_batches(
    df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available input with `write_batch`, checkpointing the stream in the store.

    An interrupted batch is replayed with the same batch ID, so `write_batch` must be idempotent.
    For streaming aggregations, each batch contains only the updated groups.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(store.spark):
            write_batch(batch_df, batch_id)

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/_progress/{name}")
        .trigger(availableNow=True)
        .foreachBatch(write_batch_with_cleanup)
    )
    # Deduplication state outgrows the heap, so keep it on disk with RocksDB unless a provider is already configured.
    conf = df.sparkSession.conf
    if conf.get(STATE_PROVIDER, None):
        query = writer.start()
    else:
        conf.set(STATE_PROVIDER, ROCKSDB)
        try:
            query = writer.start()
        finally:
            conf.unset(STATE_PROVIDER)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by `id_column`. Duplicates can arrive arbitrarily late, so no watermark expires the state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    # Streaming deduplication has no map-side step, so every copy of a hot key would be shuffled to
    # one task. Deduplicate within each Arrow batch first to limit skew.
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])
