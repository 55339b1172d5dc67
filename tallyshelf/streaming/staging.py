"""Streaming ingestion of sales file lines into the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.functions.encoding import FEED_ENCODING
from tallyshelf.operators.lines import parse_lines, rejected_lines
from tallyshelf.schemas import LONG, SALES, TEXT, schema
from tallyshelf.sources.scratch import materialized
from tallyshelf.sources.store import TableStore, Table, Transaction
from tallyshelf.sources.warehouse import REJECTED_LINES
from tallyshelf.streaming.sink import start_stream

STAGED_LINES = Table(
    "staged_lines",
    schema(schema(drop_id=LONG, file_name=TEXT, line_no=LONG), SALES.schema),
)


def stage_arrivals(
    lines: DataFrame,
    store: TableStore,
    encoding: str = FEED_ENCODING,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid lines to ``STAGED_LINES`` and invalid lines, with their raw bytes, to ``REJECTED_LINES``.

    A stream cannot tell when a file drop is complete, so an invalid line does not reject the whole drop here.
    """

    def stage_micro_batch(update: Transaction, micro_batch: DataFrame) -> None:
        parsed = parse_lines(micro_batch, SALES, encoding)
        parsed = parsed.withColumn(
            "line_bytes", when(isnotnull("reason"), col("line_bytes"))
        )
        with materialized(parsed, "parsed-lines") as parsed:
            update.append_merging(STAGED_LINES, parsed.filter("reason IS NULL"))
            update.append(REJECTED_LINES, rejected_lines(parsed, SALES))

    return start_stream(
        "staging",
        lines,
        store,
        [STAGED_LINES, REJECTED_LINES],
        stage_micro_batch,
        every,
    )
