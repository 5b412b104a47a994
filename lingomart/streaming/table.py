"""A streaming sink table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lingomart.sources.folders import Folder
from lingomart.sources.tables import read_partitions

_COMMITTED = "_COMMITTED"


@dataclass(frozen=True)
class StreamTable:
    """A table in which each micro-batch overwrites its own partition, making replays idempotent.

    Rows are either *settled* (final, written once) or *live* (mutable, carried forward to the next
    batch). The table consists of all settled rows plus the live rows of the latest batch, so the
    cost of a batch scales with the live rows rather than the full history.
    """

    folder: Folder
    schema: StructType

    def read(self) -> DataFrame:
        batch_ids = self._batches(before=None)
        is_latest = F.col("batch") == max(batch_ids, default=None)
        return (
            self._read(batch_ids)
            .filter(F.col("settled") | is_latest)
            .select(*self.schema.names)
        )

    def live(self, before: int) -> DataFrame:
        """Return the mutable rows of the last batch preceding batch id ``before``."""
        previous_batch = self._read(self._batches(before)[-1:])
        return previous_batch.filter(~F.col("settled")).select(*self.schema.names)

    def maintain(
        self, stream: DataFrame, transform: Callable[[DataFrame, int], DataFrame]
    ) -> DataStreamWriter:
        """Build a job that writes ``transform(batch, batch_id)`` for every micro-batch.

        ``transform`` must return the table's columns plus ``settled``.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            output = self._rows.partition("batch", batch_id)
            rows = transform(batch, batch_id).select(*self.schema.names, "settled")
            rows.write.parquet(output.path, mode="overwrite", partitionBy="settled")
            output.write_note(_COMMITTED)

        checkpoint = (self.folder / "checkpoint").path
        return stream.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", checkpoint
        )

    @property
    def _rows(self) -> Folder:
        return self.folder / "rows"

    def _batches(self, before: int | None) -> list[int]:
        batch_ids = sorted(map(int, self._rows.partition_values("batch")))
        if before is not None:
            return [batch_id for batch_id in batch_ids if batch_id < before]
        if (
            batch_ids
            and not (self._rows.partition("batch", batch_ids[-1]) / _COMMITTED).exists()
        ):
            batch_ids.pop()
        return batch_ids

    def _read(self, batch_ids: list[int]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add("batch", "long").add("settled", "boolean")
        )
        return read_partitions(self._rows, schema, "batch", batch_ids)
