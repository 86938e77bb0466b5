"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventlearn.sources.store import Commit, Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default the job processes all available data in one micro-batch and stops. If ``every`` is set
    to a processing-time interval such as "1 minute", it polls for new files until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


def run_stream(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Commit], object],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Run a streaming query, writing micro-batch n as commit n of the store.

    If the job stops after a commit but before Spark checkpoints the batch, Spark replays that batch
    on restart. The replay is detected by its batch id and skipped, so writes are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.version:
            with store.commit() as commit:
                apply_batch(batch_df, commit)
        elif batch_id == store.version - 1:
            # Stateful operators commit their state only when the batch's rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"Batch {batch_id} does not follow the {store.version} commits in {store.root}"
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_config.every)
        if trigger_config.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{store.root}/_stream").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
