"""Landing zone for CSV files, with one ``file_stamp=<date>`` folder or one named file per run."""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from gzip import compress
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lingomart.functions.casts import format_login_date
from lingomart.schemas import LISTING_FIELDS, SCRAPED_SCHEMA
from lingomart.sources import csv_chunks
from lingomart.sources.csv_records import parse_chunks
from lingomart.sources.folders import Folder
from lingomart.sources.raw_files import concatenate_files, list_files
from lingomart.sources.scratch import scratch_folder
from lingomart.sources.tables import replace_partitions

RUN_FOLDER = "file_stamp={}"

_COMPLETION_MARKER = "_complete"
_STAMP_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_RUN_FILE_SCHEMA = "file_stamp date, file string"
_TASK_BYTES = 16 * 2**20
# Keep typical files small enough to read whole, which is cheaper than splitting them.
_RECORDS_PER_FILE = 200_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If this is unset, the reader treats a NUL inside quotes as an escape character.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Landing:
    """A landing folder of uncompressed or gzip CSV files with the given ``fields``.

    ``run_name`` is the name template for a run's folder or file, with ``{}`` for the stamp. With a
    non-default template, such as ``members_{}.csv``, each run is written as a single file.

    Files of up to ``whole_file_bytes`` are parsed by one task each. Larger files are split into
    chunks and parsed in parallel, with the same result.
    """

    folder: Folder
    gzip: bool = False
    run_name: str = RUN_FOLDER
    whole_file_bytes: int = 64 * 2**20
    fields: tuple[str, ...] = LISTING_FIELDS

    @classmethod
    def of_template(
        cls, spark: SparkSession, template: str, fields: Iterable[str] = LISTING_FIELDS
    ) -> "Landing":
        """Build from a path with ``{stamp}`` in its last segment. Fields are sorted by name."""
        folder, _, name = template.rpartition("/")
        if name.count("{stamp}") != 1:
            raise ValueError(f"The file name in {template} must hold {{stamp}} once.")
        run_name = name.replace("{stamp}", "{}")
        sorted_fields = tuple(sorted(fields))
        return cls(
            Folder(spark, folder or "."),
            name.endswith(".gz"),
            run_name,
            fields=sorted_fields,
        )

    def stamps(self) -> list[date]:
        """Return the stamps that have a folder or file, oldest first."""
        prefix, suffix = self.run_name.split("{}")
        names = self.folder.names(self.run_name.format(_STAMP_GLOB))
        return [
            date.fromisoformat(name.removeprefix(prefix).removesuffix(suffix))
            for name in names
        ]

    def location(self, stamp: date) -> Folder:
        return self.folder / self.run_name.format(stamp)

    def run_uri(self, stamp: Column) -> Column:
        """Return the URI of a run's ``location`` as a column expression, for use on executors."""
        prefix, suffix = (quote(part, safe="=") for part in self.run_name.split("{}"))
        return F.concat(
            F.lit(f"{self.folder.uri()}/{prefix}"), stamp.cast("string"), F.lit(suffix)
        )

    def write(self, records: DataFrame, stamps: Iterable[date] = ()) -> None:
        """Write text records under their ``file_stamp``, overwriting earlier attempts.

        Each of ``stamps`` is overwritten even if it has no records. Other stamps are unaffected.
        """
        df = records.select("file_stamp", *self.fields)
        if self.run_name == RUN_FOLDER:
            replace_partitions(df, self.folder, "file_stamp", stamps, self._writer)
        else:
            self._write_single_files(df, stamps)

    def write_typed(self, staging: DataFrame) -> None:
        """Write typed staging rows, with login dates in the source site's format."""
        self.write(staging.withColumn("last_login", format_login_date("last_login")))

    def mark_complete(self, stamps: Iterable[date]) -> None:
        """Write a completion marker so that ``stream_records`` reads, or rereads, these runs."""
        (self.folder / _COMPLETION_MARKER).publish_note(
            uuid.uuid4().hex, "\n".join(map(str, stamps))
        )

    def read_text(self) -> DataFrame:
        """Read listings as strings, with null for empty fields, from folders created by ``write``.

        Spark's built-in CSV reader is faster than ``records`` but does not flag malformed records.
        """
        self.folder.create()
        reader = self.folder.spark.read.options(multiLine=True, **_CSV_OPTIONS)
        return reader.csv(self.folder.path, SCRAPED_SCHEMA).select(
            *SCRAPED_SCHEMA.names
        )

    def records(self, stamps: Sequence[date] | None = None) -> DataFrame:
        """Read every record of ``stamps`` (default: all), with its ``file_stamp`` and ``file``.

        See ``csv_records`` for the other columns. Headers and malformed records are included.
        """
        selected_stamps = self.stamps() if stamps is None else stamps
        folders = [
            folder for folder in map(self.location, selected_stamps) if folder.exists()
        ]
        total_bytes = sum(folder.size() for folder in folders)
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        files = reader.load(
            [folder.path for folder in folders], "binaryFile", _FILE_SCHEMA
        )
        id_cols = self._identity(F.col("_metadata.file_path"))
        is_large = F.col("_metadata.file_size") > self.whole_file_bytes

        small_files = files.filter(~is_large).select(
            *id_cols, F.col("content").alias("body")
        )
        small_files = _combine_small_files(small_files, total_bytes)
        if self.gzip:
            chunks = csv_chunks.chunk_gzip_files(
                small_files.union(self._empty_files(files))
            )
        else:
            chunks = csv_chunks.chunk_whole_files(small_files)
        large_files = files.filter(is_large).select(*id_cols, "length")
        if total_bytes > self.whole_file_bytes and not large_files.isEmpty():
            chunks = chunks.unionByName(self._large_chunks(large_files, total_bytes))
        return parse_chunks(chunks, self.fields)

    def stream_records(self) -> DataFrame:
        """Read ``records`` as a stream. Each run arrives in one micro-batch once marked complete.

        A run with no files yields a single row with no record data.
        """
        spark = self.folder.spark
        marker_folder = self.folder / _COMPLETION_MARKER
        marker_folder.create()
        markers = spark.readStream.text(marker_folder.path).select(
            F.to_date("value").alias("file_stamp")
        )
        runs = markers.withColumn("uri", self.run_uri(F.col("file_stamp")))
        n_tasks = spark.sparkContext.defaultParallelism
        files = runs.repartition(n_tasks, "uri").mapInArrow(
            _list_runs, _RUN_FILE_SCHEMA
        )
        chunks = csv_chunks.stream_file_chunks(
            files.repartition(n_tasks, "file"), self.gzip
        )
        return parse_chunks(
            chunks.repartition(n_tasks, "file", "first_record"), self.fields
        )

    def _identity(self, file_path: Column) -> tuple[Column, Column]:
        """Derive the ``file_stamp`` and ``file`` columns from the file path.

        Filters on them prune whole files, and unlike a partition column they exist even when the
        folder is empty.
        """
        run_pattern = f"({_STAMP_GLOB})".join(map(re.escape, self.run_name.split("{}")))
        stamp = F.regexp_extract(
            decode_path(file_path), rf".*/{run_pattern}(?:/|\z)", 1
        ).cast("date")
        return stamp.alias("file_stamp"), file_path.alias("file")

    def _empty_files(self, files: DataFrame) -> DataFrame:
        """Return the zero-byte files, which appear in the file listing but are not scanned."""
        listed = pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
        scanned = files.select(F.col("_metadata.file_path").alias("uri"))
        uri = F.regexp_replace("uri", r"\A(\w+):///", "$1:/").alias("uri")
        empty_files = (
            self.folder.spark.createDataFrame(listed)
            .select(uri)
            .subtract(scanned.select(uri))
        )
        return empty_files.select(
            *self._identity(F.col("uri")), F.lit(b"").alias("body")
        )

    def _large_chunks(self, files: DataFrame, total_bytes: int) -> DataFrame:
        chunk_bytes = max(1, min(self.whole_file_bytes, csv_chunks.CHUNK_BYTES))
        if not self.gzip:
            return csv_chunks.read_chunks_in_parallel(files, total_bytes, chunk_bytes)
        # Gzip is not splittable: decompress in one task, then parallelize the much slower parsing.
        n_tasks = max(
            self.folder.spark.sparkContext.defaultParallelism,
            total_bytes // _TASK_BYTES,
        )
        chunks = csv_chunks.stream_file_chunks(files.drop("length"), True, chunk_bytes)
        return chunks.repartition(n_tasks, "file", "first_record")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(
            **_CSV_OPTIONS,
            emptyValue="",
            compression="gzip" if self.gzip else "none",
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )

    def _write_single_files(self, df: DataFrame, stamps: Iterable[date]) -> None:
        """Format and compress part files in parallel, then concatenate each run in one task."""
        spark = self.folder.spark
        parts_folder = scratch_folder(self.folder.spark, "csv-parts")
        self._writer(df).option("header", False).save(
            parts_folder.path, partitionBy="file_stamp"
        )
        header = f"{','.join(self.fields)}\n".encode()
        file_prefix = compress(header) if self.gzip else header
        runs = [
            (
                parts_folder.partition("file_stamp", stamp).uri(),
                self.location(stamp).uri(),
            )
            for stamp in {*stamps, *parts_folder.partition_dates("file_stamp")}
        ]
        runs_df = spark.createDataFrame(runs, "parts string, target string")
        runs_df.foreach(
            lambda run: concatenate_files(file_prefix, run.parts, run.target)
        )


def decode_path(uri: Column | str) -> Column:
    """Percent-decode a ``file`` URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _list_runs(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """List the files of each run, deduplicating runs that were marked complete more than once."""
    for stamp, uri in {
        tuple(run.values()) for batch in batches for run in batch.to_pylist()
    }:
        files = pa.array(list_files(uri) or [None], pa.string())
        yield pa.record_batch({"file_stamp": [stamp] * len(files), "file": files})


def _combine_small_files(files: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition small files to avoid one task and one output file for every few dozen inputs.

    The scan is sorted by file size, so ``coalesce`` would put all the largest in one partition.
    """
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    is_overpartitioned = files.rdd.getNumPartitions() > 2 * n_tasks
    return files.repartition(n_tasks, "file") if is_overpartitioned else files
