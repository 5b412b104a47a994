"""A persistent state table keyed by member, to which each micro-batch appends only its changes."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lingomart.sources.buckets import Bucketing
from lingomart.sources.folders import Folder
from lingomart.sources.manifest import Manifest
from lingomart.sources.tables import empty_table

KEY_COLUMN = "user_id"


@dataclass(frozen=True)
class KeyedStateTable:
    """Stores each batch's changes as a table bucketed by member, so lookups shuffle no stored rows.

    ``collapse`` reduces a member's changes to their current state. Once the state spans more than
    ``max_parts`` tables, they are compacted into one. A manifest tracks the change and state
    tables, and replayed batches are skipped.
    """

    folder: Folder
    schema: StructType
    collapse: Callable[[DataFrame], DataFrame]
    max_parts: int = 32

    def changes(self) -> DataFrame:
        """Return the full change log across all batches."""
        return self._read(self._contents()["changes"])

    def state(self) -> DataFrame:
        return self.collapse(self._read(self._contents()["state"]))

    def look_up(self, members: DataFrame) -> DataFrame:
        """Return the current state of the given members."""
        bucketing = self.bucketing()
        state_paths = self._contents()["state"]
        tables = [
            bucketing.read_table(self.folder / path, self.schema.toDDL())
            for path in state_paths
        ]
        lookup_keys = members.select(KEY_COLUMN).hint("shuffle_hash")
        matches = (table.join(lookup_keys, KEY_COLUMN, "left_semi") for table in tables)
        return self.collapse(reduce(DataFrame.unionByName, matches, self._read([])))

    def bucketing(self) -> Bucketing:
        return Bucketing((KEY_COLUMN,), self._contents()["n_buckets"])

    def maintain(
        self, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Build a job that appends ``transform(batch)`` for every micro-batch."""
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: self.add(transform(batch), batch_id)
        )
        return writer.option("checkpointLocation", (self.folder / "checkpoint").path)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        manifest = self._contents()
        if batch_id <= manifest["batch_id"]:
            return
        path = self._write(changes)
        state_paths = [*manifest["state"], path]
        if len(state_paths) > self.max_parts:
            state_paths = [self._write(self.collapse(self._read(state_paths)))]
        updates = {
            "batch_id": batch_id,
            "changes": [*manifest["changes"], path],
            "state": state_paths,
        }
        self._manifest.publish(manifest | updates)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.folder / "manifest")

    def _contents(self) -> dict:
        n_buckets = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        empty_manifest = {
            "n_buckets": n_buckets,
            "batch_id": -1,
            "changes": [],
            "state": [],
        }
        return self._manifest.read() or empty_manifest

    def _write(self, rows: DataFrame) -> str:
        path = f"rows/{uuid.uuid4().hex}"
        self.bucketing().create_table(
            rows.select(*self.schema.names), self.folder / path
        )
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(*((self.folder / path).path for path in paths))
