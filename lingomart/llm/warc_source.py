"""Python data source providing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Files are opened through PyArrow, so paths must be accessible to PyArrow on every node.
"""

import base64
import hashlib
import io
import operator
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lingomart.llm.warc_records import format_record, gzip_member, read_records

# Header fields with a dedicated column. All others go in the ``headers`` map.
FIELD_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_COLUMNS = dict.fromkeys(["file", *FIELD_NAMES], "string") | {
    "content_length": "long"
}
BLOCK_COLUMNS = {"http_headers": "string", "payload": "binary"}
COLUMNS = HEADER_COLUMNS | {"headers": "map<string, string>"} | BLOCK_COLUMNS

PARTITION_BYTES = 128 * 2**20

_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_BATCH_BYTES = 8 * 2**20
_BUFFER_BYTES = 2**18
_HTTP_HEAD = re.compile(rb".*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
}


class WarcSource(ds.DataSource):
    """WARC data source with one row per record. A custom schema can select a subset of ``COLUMNS``.

    An HTTP block is split into ``http_headers`` (Latin-1, including the trailing blank line) and
    ``payload``; any other block goes entirely into ``payload``. The ``partitionBytes`` option sets
    the target size of read partitions and output files; ``compression`` is ``gzip`` or ``none``.

    Spark 4.1 caches a loaded DataFrame's reader, including the last pushed-down predicates, and
    reuses it for all later queries. The ``pushDown`` option is therefore safe only if all queries
    use the same predicates. It is off by default; ``read_warc`` enables it and guarantees this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema(COLUMNS)

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        pushdown_enabled = self.options.get("pushDown", "false").lower() == "true"
        reader_cls = FilteringWarcReader if pushdown_enabled else WarcReader
        return reader_cls(self.options["path"], schema, self._partition_bytes())

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "Archives are written in append mode, with compression gzip or none."
            )
        return WarcWriter(
            self.options["path"], compression == "gzip", self._partition_bytes()
        )

    def _partition_bytes(self) -> int:
        return int(self.options.get("partitionBytes", PARTITION_BYTES))


class WarcReader(ds.DataSourceReader):
    """Parses each record's header first, and reads its block only if the row needs it."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int) -> None:
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._filters: list[ds.Filter] = []

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack whole files into partitions, largest first.

        Files are not splittable because a payload can look like the start of a record.
        """
        groups, group_bytes = [[]], 0
        for file in sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        ):
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [ds.InputPartition(paths) for paths in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            n_bytes += len(row.get("payload", b"")) + 1024
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = not BLOCK_COLUMNS.keys().isdisjoint(self._schema.names)
        file_system, _ = _resolve_filesystem(self._path)
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for fields, read_block in read_records(file):
                    row = {
                        key: fields.pop(name.lower(), None)
                        for key, name in FIELD_NAMES.items()
                    }
                    length = int(fields.pop("content-length"))
                    row |= {"file": path, "content_length": length, "headers": fields}
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield (
                            row | _split_block(read_block(), row)
                            if needs_block
                            else row
                        )
            except ValueError as error:
                raise ValueError(f"{path} is damaged: {error}") from error


class FilteringWarcReader(WarcReader):
    """Supports predicate pushdown on header columns, skipping blocks of filtered-out records."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files, then renames those from successful task attempts on commit."""

    path: str
    gzip: bool
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, folder = _resolve_filesystem(self.path)
        file_system.create_dir(folder)
        records = (_format_row(row) for batch in iterator for row in batch.to_pylist())
        encoded_records = map(gzip_member, records) if self.gzip else records
        file_names = []
        for first_record in encoded_records:
            file_names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.gzip else ''}")
            staging_path = f"{folder}/_{file_names[-1]}"
            with file_system.open_output_stream(
                staging_path, None, _BUFFER_BYTES
            ) as file:
                n_bytes = file.write(first_record)
                while n_bytes < self.file_bytes and (
                    record := next(encoded_records, None)
                ):
                    n_bytes += file.write(record)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, folder = _resolve_filesystem(self.path)
        file_system.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{folder}/_{name}", f"{folder}/{name}")


def build_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMNS[name]}" for name in columns)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = (
        re.sub("^s3a:", "s3:", path)
        if re.match(r"\w+:/", path)
        else os.path.abspath(path)
    )
    return fs.FileSystem.from_uri(uri)


def _list_archives(path: str) -> list[fs.FileInfo]:
    file_system, root = _resolve_filesystem(path)
    if (info := file_system.get_file_info(root)).is_file:
        return [info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz", ".wet.gz", ".wat.gz"))
        and not re.search(r"(?:^|/)[_.]", file.path.removeprefix(root))
    ]


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    filter_types = (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    return (
        isinstance(condition, filter_types)
        and ".".join(condition.attribute) in HEADER_COLUMNS
    )


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _split_block(block: bytes, row: dict) -> dict:
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    header_end = _HTTP_HEAD.match(block).end()
    return {
        "http_headers": block[:header_end].decode("latin-1"),
        "payload": block[header_end:],
    }


def _format_row(row: dict) -> bytes:
    if any(row.get(column) is None for column in _REQUIRED_COLUMNS):
        raise ValueError(f"Every record needs {', '.join(_REQUIRED_COLUMNS)}.")
    payload = row.get("payload")
    if payload is not None and row.get("payload_digest") is None:
        row["payload_digest"] = (
            "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    fields = {name: row.get(column) for column, name in FIELD_NAMES.items()}
    fields |= dict(row.get("headers") or ())
    block = (row.get("http_headers") or "").encode("latin-1") + (payload or b"")
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return format_record(non_null_fields, block)
