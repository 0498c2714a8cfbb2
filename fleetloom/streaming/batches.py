"""Start streaming queries that apply micro-batches to published tables."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetloom.sinks.published import PublishedTable

COMPACT_EVERY_BATCHES = 256


def apply_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_fn: Callable[[DataFrame, str], None],
    every: timedelta | None = None,
    tables: Sequence[PublishedTable] = (),
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch's new or updated rows and a batch name.

    After a restart, the last batch may be replayed under the same name. ``batch_fn`` must either be
    idempotent, or commit the batch name with its write and skip batches that are already committed.
    The output ``tables`` are compacted periodically to keep read performance from degrading.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(batch_df, f"{checkpoint_dir}#{batch_id}")
        if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
            for table in tables:
                table.compact()

    trigger = (
        {"processingTime": f"{every.total_seconds():.0f} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
