"""Shared streaming helpers: query startup, exactly-once sinks and deduplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.session import materialize
from farelane.storage.load_table import IncrementalTable, UpsertTable


def start(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` every `interval`, or with the `availableNow` trigger if no interval is given.

    The checkpoint is stored in `output/progress`. On restart, Spark replays the unfinished batch with
    the same batch ID, which lets the tables skip a load they have already committed.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output}/progress").start()


def start_upserts(
    aggregated_df: DataFrame, table: UpsertTable, output: str, interval: str | None
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregation by upserting the groups updated in each batch."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The rows are already committed, but Spark only updates its state store if the batch is computed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.apply(batch_id, updates_df)

    return start(aggregated_df, output, upsert_batch, interval, mode="update")


def start_deduplicated_stream(
    requests: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: IncrementalTable,
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate `requests` by `request_id`, apply `transform` and write the result to `table`.

    Duplicates can arrive later than any watermark, so processed IDs are kept in a table instead of the
    state store. A duplicate has the same `received_at` as its original, so a batch looks up only its own dates.
    """
    processed_ids = handled_requests(requests.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_on = F.col("received_at").cast("date").cast("string")
        # Safe to collect: one value per calendar day, regardless of request volume.
        batch_dates = [
            day for (day,) in batch_df.select(received_on).distinct().collect()
        ]
        seen_df = processed_ids.read().filter(F.col("received_on").isin(batch_dates))
        new_df = materialize(
            batch_df.dropDuplicates(["request_id"]).join(
                seen_df, "request_id", "left_anti"
            )
        )
        # Record the IDs last: if the job stops between the writes, the replayed batch selects the same requests.
        table.apply(batch_id, transform(new_df))
        processed_ids.apply(
            batch_id,
            new_df.select("request_id", received_on.alias("received_on")).hint(
                "rebalance"
            ),
        )

    return start(requests, output, process_batch, interval)


def handled_requests(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output}/handled",
        "request_id bigint, received_on string",
        sort_by=["received_on"],
    )
