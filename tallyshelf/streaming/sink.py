"""Exactly-once streaming sink for a table store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.sources.store import TableStore, Table, Transaction


def start_stream(
    name: str,
    stream: DataFrame,
    store: TableStore,
    tables: Sequence[Table],
    process_micro_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_micro_batch`` on each micro-batch within a single ``store`` transaction.

    The transaction also records the epoch id, which makes writes idempotent. After a crash, Spark replays the last
    micro-batch from the checkpoint (kept in the store), and the epoch id shows whether it was already committed.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes available data and stops.
    A store supports a single writer, so concurrent queries need separate stores.
    """
    last_epoch_key = f"stream_{name}"
    with store.update() as setup:
        for table in tables:
            setup.create(table)

    def write_idempotently(micro_batch: DataFrame, epoch_id: int) -> None:
        with store.update() as update:
            if epoch_id > update.notes.get(last_epoch_key, -1):
                process_micro_batch(update, micro_batch)
                for table in tables:
                    update.compact(table)
                update.notes[last_epoch_key] = epoch_id
            else:
                # A stateful query commits its state only when its rows are consumed.
                micro_batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_idempotently)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
