"""Stream sinks with exactly-once results on files.

- ``start_file_stream``: Parquet file sink; Spark's sink log makes every
  micro-batch visible once, also after a restart from the checkpoint.
- ``start_complete_table``: for small aggregates in complete mode; every
  micro-batch replaces the whole result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Micro-batch interval of the long-running jobs.
ONE_SECOND = {"processingTime": "1 second"}
# Process what has landed, in as many micro-batches as the source limits ask, then stop.
AVAILABLE_NOW = {"availableNow": True}


def start_file_stream(df: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                      partition_by: Sequence[str] = (), query_name: str | None = None) -> StreamingQuery:
    """Append ``df`` to Parquet files at ``output``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output)
              .trigger(**(trigger or ONE_SECOND)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_complete_table(df: DataFrame, target: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Replace the table at ``target`` with the full result after every micro-batch.

    For aggregates whose size is bounded by their groups (labels, terms,
    windows), not by the input.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (df.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_SECOND)).start())


def run_until_done(query: StreamingQuery) -> None:
    """Block until a query started with ``availableNow`` finishes; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
