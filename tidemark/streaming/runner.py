"""Helpers for running streaming queries and updating aggregates idempotently across replays and restarts."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.sql import exprs, literals
from tidemark.session import changed_settings, materialize
from tidemark.sources.folders import Folder
from tidemark.sources.tables import Table

FILES_PER_BATCH = 1000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost an extra lookup for every new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state store would otherwise preallocate megabytes of local disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Takes a micro-batch and its name, which is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], None]


def start_stream(
    source: DataFrame,
    handler: BatchHandler,
    folder: Folder,
    name: str,
    interval: str | None,
    reads_once: bool = False,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``.

    The query triggers every ``interval`` indefinitely or, if none is given, processes the available input and stops.

    Spark replays the unfinished batch after a restart, so handlers must be idempotent. Stream state is only committed
    when a batch is consumed, so each batch is materialized first. Set ``reads_once`` to skip materialization if the
    handler fully consumes every batch exactly once, including replayed batches.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so a stream with a new checkpoint never reuses a batch name.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(
            batch if reads_once else materialize(batch), f"{name}-{query_id}-{batch_id}"
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = source.writeStream.option(
        "checkpointLocation", (folder / "stream_checkpoints" / name).path
    )
    with changed_settings(source.sparkSession, _STATE_SETTINGS):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def run_stream(
    source: DataFrame,
    handler: BatchHandler,
    folder: Folder,
    name: str,
    interval: str | None,
    reads_once: bool = False,
) -> None:
    """Start a query with ``start_stream`` and wait for it to terminate."""
    await_streams(start_stream(source, handler, folder, name, interval, reads_once))


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def deduplicate_requests(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["request_id"])


def expand_dates(
    days: Collection[date], start_offset: int, end_offset: int
) -> set[date]:
    """Expand each date over an inclusive range of day offsets, dropping results outside the supported date range."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(start_offset, end_offset + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


class DailyTotals:
    """Maintains totals by day and ``key``. Each batch appends partial aggregates, which are summed on read.

    ``summarize`` must aggregate a batch into a day column, the key columns and additive measures.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self._key = ["day", *key]
        self._summarize = summarize
        self._parts = Table(folder, ["day"])

    def add(self, batch: DataFrame, batch_name: str) -> set[date]:
        """Append a batch's partial aggregates idempotently and return the affected days."""
        partial_aggs = materialize(self._summarize(batch))
        self._parts.append(partial_aggs, batch_name)
        return {day for (day,) in partial_aggs.select("day").distinct().collect()}

    def read(self, days: Collection[date]) -> DataFrame:
        partial_aggs = self._parts.read().where(
            f"day IN ({literals(sorted(days) or [None])})"
        )
        sum_exprs = [
            f"sum({name}) AS {name}"
            for name in partial_aggs.columns
            if name not in self._key
        ]
        return partial_aggs.groupBy(*self._key).agg(*exprs(*sum_exprs))
