"""Start streaming queries that write each micro-batch to tables exactly once."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and batch size settings for a streaming query.

    Without a trigger ``interval`` such as "1 minute", the query processes all available files and then stops.
    Restarting with the same ``checkpoint_path``, which must be on shared storage, resumes the query.
    """

    checkpoint_path: str
    interval: str | None = None
    files_per_batch: int | None = None


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, tag)`` with each micro-batch's new or changed rows.

    Spark replays an interrupted batch with the same tag. ``write_batch`` should first write the batch to storage
    and continue from the rows it reads back. This evaluates the batch exactly once, as streaming state requires,
    and moves further work out of the stream's own session, where adaptive query execution is disabled.
    """
    # The query ID is stable for the lifetime of the checkpoint, but is only available once the query has started.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{query_id.result()}:{batch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", options.checkpoint_path)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    return query
