"""Readers and writers for unpartitioned, date-partitioned and versioned Parquet tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lingomart.sources.folders import Folder

_PUBLISHED = "_PUBLISHED"
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(folder: Folder, schema: StructType) -> DataFrame:
    """Read with an explicit schema, which skips schema inference and works on an empty table."""
    return folder.spark.read.schema(schema).parquet(folder.path).select(*schema.names)


def read_partitions(
    folder: Folder, schema: StructType, partition_col: str, values: Iterable[object]
) -> DataFrame:
    """Read only the given partitions, treating missing ones as empty."""
    existing = set(folder.partition_values(partition_col))
    paths = [
        folder.partition(partition_col, value).path
        for value in values
        if str(value) in existing
    ]
    if not paths:
        return empty_table(folder.spark, schema)
    reader = folder.spark.read.schema(schema).option("basePath", folder.path)
    return reader.parquet(*paths).select(*schema.names)


def repartition_to_cores(rows: DataFrame, folder: Folder, by: str) -> DataFrame:
    """Increase the parallelism of the table in ``folder`` before a compute-heavy step.

    The table is repartitioned only if its size implies fewer row groups than there are cores.
    """
    n_cores = folder.spark.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, by)
        if folder.size() < n_cores * _ROW_GROUP_BYTES
        else rows
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def create_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write a table to a folder that must not exist yet, and read it back."""
    rows.write.parquet(folder.path)
    return read_table(folder, rows.schema)


def replace_table(
    rows: DataFrame, parent: Folder, name: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the table ``name`` under ``parent``, and read it back."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet((parent / name).path, mode="overwrite", partitionBy=partition_by)
    return read_table(parent / name, rows.schema)


def replace_partitions(
    rows: DataFrame,
    folder: Folder,
    partition_col: str,
    expected_dates: Iterable[date] = (),
    make_writer: Callable[
        [DataFrame], DataFrameWriter
    ] = lambda rows: rows.write.format("parquet"),
) -> list[date]:
    """Overwrite the partitions present in ``rows`` using dynamic partition overwrite.

    Spark keeps an existing partition that receives no rows, so any such partition in
    ``expected_dates`` is overwritten with an empty one. Return the dates of those partitions.
    """

    def get_first_file(value: date) -> str | None:
        # File names include the id of the job that wrote them, so an overwrite changes the name.
        return folder.partition(partition_col, value).first_name("part-*")

    old_files = {value: get_first_file(value) for value in expected_dates}
    make_writer(rows).partitionBy(partition_col).save(
        folder.path, mode="overwrite", partitionOverwriteMode="dynamic"
    )
    empty_dates = [
        value
        for value, old_file in old_files.items()
        if get_first_file(value) == old_file
    ]
    empty_writer = make_writer(rows.drop(partition_col).limit(0)).mode("overwrite")
    for value in empty_dates:
        empty_writer.save(folder.partition(partition_col, value).path)
    return empty_dates


@dataclass(frozen=True)
class RevisedTable:
    """A versioned table in which every write creates a new revision.

    Readers see the latest published revision, so a failed job leaves the table unchanged and a
    job can safely read the table it is rewriting.
    """

    folder: Folder
    schema: StructType

    def current(self) -> Folder | None:
        """Return the folder of the latest published revision, if any."""
        for revision_number in sorted(self._numbers(), reverse=True):
            revision = self.folder.partition("revision", revision_number)
            if (revision / _PUBLISHED).exists():
                return revision
        return None

    def location(self) -> Folder:
        """Like ``current``, but raise ``FileNotFoundError`` if no revision is published."""
        revision = self.current()
        if revision is None:
            raise FileNotFoundError(f"No revision is published in {self.folder.path}.")
        return revision

    def read(self) -> DataFrame:
        return read_table(self.location(), self.schema)

    def draft(self) -> Folder:
        """Return an unused folder for the next revision."""
        return self.folder.partition("revision", max(self._numbers(), default=0) + 1)

    def publish(self, draft: Folder) -> None:
        draft.write_note(_PUBLISHED)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write and publish a new revision, and read it back."""
        draft = self.draft()
        rows.select(*self.schema.names).write.parquet(draft.path)
        self.publish(draft)
        return read_table(draft, self.schema)

    def _numbers(self) -> list[int]:
        return [int(value) for value in self.folder.partition_values("revision")]
