"""Parquet streaming sources (feeds), and helpers to replay a stored table through them."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lingomart.operators.listings import collect_stamps
from lingomart.sources.folders import Folder


def read_feed(feed: Folder, schema: StructType) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    feed.create()
    return feed.spark.readStream.schema(schema).parquet(feed.path)


def drain(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_batches(stamps: list[date], n_deliveries: int = 3) -> list[list[date]]:
    """Split file stamps into at most ``n_deliveries`` contiguous batches."""
    batch_size = max(1, -(-len(stamps) // n_deliveries))
    return [
        stamps[start : start + batch_size]
        for start in range(0, len(stamps), batch_size)
    ]


def replay_history(
    rows: DataFrame,
    feed: Folder,
    build_job: Callable[[DataFrame], DataStreamWriter],
    n_deliveries: int = 3,
) -> None:
    """Backfill a job by replaying history in batches of complete file stamps, oldest first.

    The job runs to completion after each batch is written, so it never sees a partial stamp.
    """
    writer = build_job(read_feed(feed, rows.schema))
    for batch_stamps in split_into_batches(collect_stamps(rows), n_deliveries):
        batch = rows.filter(
            F.col("file_stamp").between(batch_stamps[0], batch_stamps[-1])
        )
        batch.write.parquet(feed.path, mode="append")
        drain(writer)
