"""Split CSV files of any size into record-aligned chunks for the shared parser in ``csv_records``.

Each chunk reader returns the columns that identify the file, the index of the chunk's
``first_record``, and its ``text``. A file that cannot be fully read as UTF-8 yields a single chunk
with null text. A line feed ends a record if an even number of quotes precedes it in the file.
"""

import codecs
import io
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from gzip import BadGzipFile, GzipFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lingomart.sources.raw_files import open_file

CHUNK_BYTES = 8 * 2**20
# Longer records are assumed to come from a stray quote: skip them and report an unclosed quote.
MAX_RECORD_BYTES = 256 * 2**20

_OPEN_QUOTE = b'"'
_CHUNK_SCHEMA = "first_record long, text string"
_RECORD_ENDS_SCHEMA = "struct<n: long, first: long, last: long>"
_CORRUPT_FILE_ERRORS = (BadGzipFile, EOFError, UnicodeDecodeError, zlib.error)

Chunk = tuple[int, bytes | None]


def chunk_whole_files(files: DataFrame) -> DataFrame:
    """Return one chunk for each uncompressed file in ``body``."""
    text = F.try_validate_utf8(F.col("body").cast("string"))
    return files.withColumns(
        {"first_record": F.lit(0).cast("long"), "text": text}
    ).drop("body")


def chunk_gzip_files(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES, n_records: int | None = None
) -> DataFrame:
    """Chunk the gzip files in ``body``, optionally keeping only the first ``n_records`` of each."""

    def read_chunks(body: bytes) -> Iterable[Chunk]:
        return _read_validated_chunks(
            lambda: _read_blocks(io.BytesIO(body), True, chunk_bytes), n_records
        )

    return flat_map_rows(files, read_chunks, ["body"], _CHUNK_SCHEMA)


def stream_file_chunks(
    files: DataFrame, gzip: bool, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Chunk each ``file`` by streaming it from its URI in a single task with bounded memory."""

    def read_chunks(uri: str | None) -> Iterable[Chunk]:
        if uri is None:
            return [(0, b"")]
        return _read_validated_chunks(
            lambda: _read_blocks(open_file(uri), gzip, chunk_bytes)
        )

    return flat_map_rows(
        files.withColumn("uri", F.col("file")), read_chunks, ["uri"], _CHUNK_SCHEMA
    )


def read_chunks_in_parallel(
    files: DataFrame, total_bytes: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Chunk each uncompressed ``file`` of known ``length`` by reading byte ranges in parallel.

    A first pass finds each block's record boundaries for both cases: starting inside or outside
    quotes. A running quote count then selects the right case, giving each chunk's byte range.
    """
    id_cols = files.drop("length").columns
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // (8 * CHUNK_BYTES),
    )
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(chunk_bytes)))
    blocks = files.withColumns({"uri": F.col("file"), "at": offsets})
    block_stats = flat_map_rows(
        blocks.repartition(n_tasks, "uri", "at"),
        lambda uri, offset: [_inspect_block(uri, offset, chunk_bytes)],
        ["uri", "at"],
        f"block long, is_text boolean, n_quotes long, ends array<{_RECORD_ENDS_SCHEMA}>",
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def over_preceding(aggregate: Column) -> Column:
        return F.zeroifnull(aggregate.over(preceding_window))

    ranges = (
        block_stats.withColumn("is_text", F.bool_and("is_text").over(file_window))
        .withColumn(
            "ends", F.get("ends", (over_preceding(F.sum("n_quotes")) % 2).cast("int"))
        )
        .withColumns(
            {
                "number": over_preceding(F.sum("ends.n")),
                "start": over_preceding(F.max("ends.last")),
            }
        )
        .where(
            F.when(F.col("is_text"), F.col("ends.n") > 0).otherwise(F.col("block") == 0)
        )
        .withColumn("uri", F.when(F.col("is_text"), F.col("file")))
        .select(*id_cols, "uri", "number", "start", "ends")
        .repartition(n_tasks, "file", "start")
    )
    return flat_map_rows(
        ranges, _read_range, ["uri", "number", "start", "ends"], _CHUNK_SCHEMA
    )


def flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols``, replacing them with one row per result tuple."""
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                for values in func(
                    *(batch[name][row_index].as_py() for name in input_cols)
                ):
                    result = batch.drop_columns(input_cols).slice(row_index, 1)
                    for field, value in zip(arrow_schema, values):
                        result = result.append_column(
                            field, pa.array([value], field.type)
                        )
                    yield result

    return rows.mapInArrow(
        flat_map_batches, StructType([*rows.drop(*input_cols).schema, *output_schema])
    )


def _find_record_ends(block: bytes) -> tuple[int, list[np.ndarray]]:
    """Return the quote count and the record end offsets for a start outside and inside quotes."""
    byte_values = np.frombuffer(block, np.uint8)
    quotes = np.flatnonzero(byte_values == ord('"'))
    line_ends = np.flatnonzero(byte_values == ord("\n"))
    parities = np.searchsorted(quotes, line_ends) % 2
    return len(quotes), [line_ends[parities == in_quotes] + 1 for in_quotes in (0, 1)]


def _inspect_block(uri: str, offset: int, size: int) -> tuple:
    with open_file(uri) as file:
        data = file.read_at(size + 3, offset)
        file_size = file.size()

    def next_char_boundary(position: int) -> int:
        lookahead = data[position : position + 3]
        return (
            position + len(lookahead) - len(lookahead.lstrip(bytes(range(0x80, 0xC0))))
        )

    aligned_bytes = data[
        next_char_boundary(0) if offset else 0 : next_char_boundary(size)
    ]
    is_valid_utf8 = aligned_bytes.decode(errors="ignore").encode() == aligned_bytes
    n_quotes, ends_by_parity = _find_record_ends(data[:size])
    file_end = np.array([file_size] if offset + size >= file_size else [], np.int64)
    ends_by_parity = [
        np.union1d(ends + offset, file_end).tolist() for ends in ends_by_parity
    ]
    summaries = [
        (len(ends), min(ends, default=None), max(ends, default=None))
        for ends in ends_by_parity
    ]
    return offset, is_valid_utf8, n_quotes, summaries


def _read_range(
    uri: str | None, number: int, start: int, ends: dict[str, int]
) -> Iterator[Chunk]:
    if uri is None:
        yield 0, None
        return
    if ends["first"] - start > MAX_RECORD_BYTES:
        yield number, _OPEN_QUOTE
        number, start = number + 1, ends["first"]
    if start < ends["last"]:
        with open_file(uri) as file:
            yield number, file.read_at(ends["last"] - start, start)


def _read_blocks(file: BinaryIO, gzip: bool, size: int) -> Iterator[bytes]:
    """Yield a file's uncompressed blocks. Corrupt data raises one of ``_CORRUPT_FILE_ERRORS``."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    with file:
        stream = GzipFile(fileobj=file, mode="rb") if gzip else file
        while block := stream.read(size):
            decoder.decode(block)
            yield block
        decoder.decode(b"", final=True)
        if gzip and not file.tell():
            raise EOFError("An empty file is no archive.")


def _read_validated_chunks(
    read_blocks: Callable[[], Iterator[bytes]], n_records: int | None = None
) -> Iterable[Chunk]:
    """Validate the whole file before returning chunks, so a corrupt file emits no partial data."""
    blocks = read_blocks()
    try:
        head_chunks = (
            list(_split_at_record_boundaries(blocks, n_records)) if n_records else None
        )
        for _ in blocks:
            pass
    except _CORRUPT_FILE_ERRORS:
        return [(0, None)]
    return head_chunks or _split_at_record_boundaries(read_blocks())


def _split_at_record_boundaries(
    blocks: Iterator[bytes], n_records: int | None = None
) -> Iterator[Chunk]:
    record_no = 0
    in_quotes = 0
    pending = []
    pending_bytes = 0
    for block in blocks:
        n_quotes, ends_by_parity = _find_record_ends(block)
        ends = ends_by_parity[in_quotes][: n_records and n_records - record_no]
        in_quotes = (in_quotes + n_quotes) % 2
        if len(ends):
            if pending_bytes + ends[0] <= MAX_RECORD_BYTES:
                yield record_no, b"".join([*pending, block[: ends[-1]]])
            else:
                yield record_no, _OPEN_QUOTE
                yield from (
                    [(record_no + 1, block[ends[0] : ends[-1]])]
                    if len(ends) > 1
                    else ()
                )
            record_no = record_no + len(ends)
            block = block[ends[-1] :]
            pending = []
            pending_bytes = 0
            if record_no == n_records:
                return
        pending_bytes += len(block)
        if pending_bytes <= MAX_RECORD_BYTES:
            pending.append(block)
    if pending_bytes or not record_no:
        yield record_no, (
            b"".join(pending) if pending_bytes <= MAX_RECORD_BYTES else _OPEN_QUOTE
        )
