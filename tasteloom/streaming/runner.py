"""Run streaming queries that write to stored tables.

On restart, Spark replays at most the last micro-batch from the checkpoint, with the same rows.
Every sink here is idempotent under that replay, so no row is lost or counted twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tasteloom.session import default_settings
from tasteloom.sources.storage import scratch_scope, create_small_df
from tasteloom.sources.stored import StoredTable

# Keep state that grows with the number of users or ratings in RocksDB instead of on the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class UpsertStream:
    """A streaming DataFrame and the target table it is upserted into.

    Each micro-batch's updated rows are transformed by `finish` before the upsert. Any scratch
    tables they use are removed once the batch is committed. Set `large_state` to use the RocksDB
    state store when the stream's state grows with the data.
    """

    rows: DataFrame
    table: StoredTable
    finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    large_state: bool = False

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.finish(batch_df))

    def start(self, interval: str | None) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.versions.folder}/_stream")
            .trigger(**trigger)
            .foreachBatch(scratch_scope()(self.write))
        )
        settings = LARGE_STATE_SETTINGS if self.large_state else {}
        with default_settings(self.rows.sparkSession, settings):
            return writer.start()


class AccumulatingStream(UpsertStream):
    """A stream whose `finish` adds each micro-batch to the existing rows of a small table.

    Accumulation is not idempotent, so each table version records its batch ID and replays are skipped.
    """

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.versions.note().get("batch_id") != batch_id:
            self.table.replace(self.finish(batch_df), note={"batch_id": batch_id})


def run_streams(*streams: UpsertStream, interval: str | None = None) -> DataFrame:
    """Process all available input and return the first stream's target table.

    With a trigger `interval` such as "1 minute", keep processing new input until stopped.
    """
    queries = []
    try:
        for stream in streams:
            queries.append(stream.start(interval))
        # Poll every query without short-circuiting, so that a failure in any of them ends the run.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    first_stream = streams[0]
    if not first_stream.table.exists():
        return first_stream.finish(
            create_small_df(
                first_stream.rows.sparkSession, [], first_stream.rows.schema
            )
        )
    return first_stream.table.read()
