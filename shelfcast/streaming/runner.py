"""Helpers for reading order lines as a stream and writing streams with ``foreachBatch``."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.files import HadoopFolder
from shelfcast.sources.store import Table
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.workspace import checkpoint


def read_line_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream order lines from a Parquet directory or a single Parquet file, using the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["invoice_lines"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if HadoopFolder(spark, path).is_file():
        # The file source accepts only directories and globs, so build a glob that matches just this file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[str, DataFrame], None],
    out_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` with a batch ID that is stable across replays.

    With a ``trigger_interval``, such as '1 minute', the query keeps running. Otherwise, it stops after
    processing all available data.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, epoch_id: write_batch(f"batch-{epoch_id}", batch_df)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/stream_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    aggregated_df: DataFrame,
    table: Table,
    out_dir: str,
    trigger_interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``prepare`` to the updated rows of a streaming aggregation and upsert them into a keyed table."""

    def upsert_batch(batch_id: str, updates_df: DataFrame) -> None:
        # Spark commits a batch's state only as its rows are consumed, and a replayed batch or a join
        # with an empty side would skip them. Checkpointing consumes every row exactly once.
        table.apply(batch_id, prepare(checkpoint(updates_df)))

    return start_foreach_batch(
        aggregated_df, upsert_batch, out_dir, trigger_interval, output_mode="update"
    )
