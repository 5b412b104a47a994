"""Parquet tables bucketed and sorted by a key, so that they can be joined without a shuffle."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lingomart.sources.folders import Folder

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Bucketing:
    """Bucketing spec for reading and writing a Parquet table.

    Spark keeps bucket metadata only in its catalog, so each read or write briefly registers a
    table there. The tables are external, so dropping one does not delete its files.
    """

    key: tuple[str, ...]
    n_buckets: int

    def create_table(self, df: DataFrame, folder: Folder) -> None:
        """Write one sorted file per bucket into a folder that must not exist yet."""
        if folder.exists():
            raise FileExistsError(folder.path)
        table_name = _unique_table_name()
        writer = df.repartition(self.n_buckets, *self.key).write.format("parquet")
        writer = writer.bucketBy(self.n_buckets, *self.key).sortBy(*self.key)
        writer.saveAsTable(table_name, path=folder.absolute_path())
        folder.spark.sql(f"DROP TABLE {table_name}")

    def read_table(self, folder: Folder, schema: str) -> DataFrame:
        table_name = _unique_table_name()
        key_cols = ", ".join(self.key)
        location = folder.absolute_path().replace("\\", "\\\\").replace("'", "\\'")
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key_cols}) "
            f"SORTED BY ({key_cols}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        df = folder.spark.table(table_name)
        folder.spark.sql(f"DROP TABLE {table_name}")
        return df


def _unique_table_name() -> str:
    return f"buckets_{uuid.uuid4().hex}"
