"""Write a stream to a store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepline.sources.files import Folder
from keepline.sources.scratch import materialize, scratch_scope
from keepline.sources.store import Store

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Deduplication state holds every event id, so it must be stored on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """The output store, checkpoint directory and trigger interval (in seconds) of a streaming query.

    Without an interval, the query processes all available data and then stops.
    """

    store: Store
    progress_dir: str
    interval: float | None = None

    def start(
        self,
        stream: DataFrame,
        stage_batch: Callable[[Store, DataFrame], None],
        cluster_by: str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `stage_batch` to stage each micro-batch's writes, and then commits them.

        The batch id is committed atomically with the tables. When Spark replays a batch after a restart,
        the batch is therefore either fully committed, in which case the write is skipped, or not committed at all.
        State is kept in RocksDB, unless the session already configures a state store provider.
        """
        spark = self.store.spark
        if stream.sparkSession.conf.get(_STATE_STORE, None) is None:
            for name, value in _ROCKSDB_STATE_CONFIG.items():
                stream.sparkSession.conf.set(name, value)

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            store = self.store.reopen()
            last_batch_ids = store.notes.setdefault("batches", {})
            stream_id = Folder(spark, self.progress_dir).read_json("metadata")["id"]
            with scratch_scope():
                # Materialize replayed batches too, because evaluating a batch is what updates the streaming state.
                materialized_batch = materialize(batch, cluster_by, session=spark)
                if batch_id > last_batch_ids.get(stream_id, -1):
                    stage_batch(store, materialized_batch)
                    last_batch_ids[stream_id] = batch_id
                    store.commit()

        writer = stream.writeStream.foreachBatch(commit_batch).outputMode("update")
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval} seconds")
        return writer.start(checkpointLocation=self.progress_dir)
