"""Buffering of incoming sales until their reference data is available."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyshelf.operators.deliveries import is_in_ids
from tallyshelf.sources.scratch import materialized
from tallyshelf.sources.store import Table, Transaction

# A DataFrame's file listing is fixed at creation, so a running stream reloads its tables for each micro-batch.
StreamFactory = Callable[[], DataFrame]


@contextmanager
def ready_rows(
    update: Transaction, waiting: Table, arrived: DataFrame, known: DataFrame
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Yield the new and buffered rows whose ``batch_id`` is in ``known``, along with their batch ids.

    The remaining rows are buffered in ``waiting``. That table is partitioned by batch, so rows that stay buffered
    are not scanned. The micro-batch is read once.
    """
    with materialized(arrived.select(*waiting.schema.names), "arrived") as arrived:
        incoming_ids = waiting.partitions_of(arrived)
        buffered_ids = update.partitions(waiting).keys()
        ready_ids = waiting.partitions_of(
            known.filter(is_in_ids("batch_id", incoming_ids | buffered_ids))
        )
        released_rows = update.read(waiting, ready_ids)
        update.clear_partitions(waiting, ready_ids)
        if incoming_ids - ready_ids:
            update.append(
                waiting, arrived.filter(is_in_ids("batch_id", incoming_ids - ready_ids))
            )
        yield arrived.filter(is_in_ids("batch_id", ready_ids)).union(
            released_rows
        ), sorted(map(int, ready_ids))
