"""Runner for streaming queries that write to tables through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wearcast.sources.storage import Location


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Location,
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    Progress is checkpointed under ``folder``, so a restart resumes from there and replays at most
    the unfinished batch. The query stops once all available data is processed, unless a trigger
    ``interval`` such as ``"1 minute"`` keeps it polling for new files.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", (folder / "_progress").path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
