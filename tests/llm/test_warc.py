import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from lingomart.llm import queries
from lingomart.llm.warc import archive_pages, list_pages, read_warc, write_warc
from lingomart.llm.warc_records import format_record, gzip_member, read_records
from lingomart.llm.warc_source import FilteringWarcReader, WarcReader
from tests.llm.support import table, with_conflicting_columns
from tests.support.tables import assert_same_rows, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
BLOCKS = [
    b"",
    bytes(range(256)) * 900,
    format_record({"WARC-Type": "inner"}, b"x"),
    b"\r\n\r\n",
]
RECORDS = [
    format_record({"WARC-Type": str(n)}, block) for n, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "skip lengths": b"".join(map(gzip_member, RECORDS)),
    "a member each": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}
PAYLOAD_ONLY_SCHEMA = StructType().add("payload", "binary")


def read_records_from_bytes(data):
    return read_records(io.BufferedReader(io.BytesIO(data)))


def expected_listing(pages, min_bytes=0):
    for page_id, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            i for i, other in pages if (other or "") == (html or "") and i is not None
        ]
        is_revisit = (
            page_id is not None
            and page_id > min(matching_ids)
            and len(payload) >= min_bytes
        )
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": min(matching_ids) if is_revisit else None,
        }


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", ["0123", "02", "13", ""])
def test_blocks_can_be_read_or_skipped(layout, wanted):
    records = read_records_from_bytes(LAYOUTS[layout])
    actual = [
        read_block() if fields["warc-type"] in wanted else None
        for fields, read_block in records
    ]
    assert actual == [
        block if str(n) in wanted else None for n, block in enumerate(BLOCKS)
    ]


def test_members_are_standard_gzip():
    assert gzip.decompress(LAYOUTS["skip lengths"]) == LAYOUTS["plain"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_detects_truncation_when_skipping_blocks(layout):
    with pytest.raises(ValueError):
        list(read_records_from_bytes(LAYOUTS[layout][: len(LAYOUTS[layout]) // 2]))


def test_parses_folded_and_repeated_header_fields():
    record = b"WARC/1.0\r\nA: one\r\n two\r\nB: x\r\nb: y\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    assert next(read_records_from_bytes(record))[0] == {
        "a": "one two",
        "b": "x, y",
        "content-length": "0",
    }


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    # The end of the first member is deliberately corrupted for this test.
    corrupt_member = gzip_member(RECORDS[1])[:-60] + b"\xff" * 60
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + gzip_member(RECORDS[3]))
    reader = FilteringWarcReader(str(tmp_path), PAYLOAD_ONLY_SCHEMA, 1)
    (partition,) = reader.partitions()
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        list(reader.read(partition))
    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters([ds.EqualTo(("record_type",), "3"), payload_filter]) == [
        payload_filter
    ]
    assert [batch["payload"].to_pylist() for batch in reader.read(partition)] == [
        [BLOCKS[3]]
    ]


def test_partitions_pack_visible_files_by_size(tmp_path):
    for name, size in {
        "a.warc": 150,
        "b.warc": 60,
        "c.warc": 30,
        "_d.warc": 9,
        "e.txt": 9,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
    partitions = WarcReader(str(tmp_path), PAYLOAD_ONLY_SCHEMA, 100).partitions()
    names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert names == [["a.warc"], ["b.warc", "c.warc"]]


def test_pushed_predicates_match_spark_and_do_not_leak_across_queries(spark, folder):
    schema = "record_type string, record_id string, date string, target_uri string, payload binary"
    rows = [
        ("response", "1", "2024-01-01", "http://a.example/é", b"\x00\xff"),
        ("request", "2", "2024-02-01", "http://b.example/", b""),
        ("warcinfo", "3", "2024-03-01", None, b"three"),
    ]
    source_df = table(spark, schema, rows)
    write_warc(source_df, folder, gzip=False)
    unfiltered_df = read_warc(folder, source_df.columns)
    assert unfiltered_df.filter("record_type = 'request'").count() == 1
    assert_same_rows(unfiltered_df, source_df)
    for condition in (
        "NOT startswith(target_uri, 'http://a') AND date >= '2024-02-01'",
        "record_type IN ('response', 'warcinfo') AND NOT target_uri <=> '' AND length(payload) > 2",
    ):
        assert_same_rows(
            read_warc(folder, source_df.columns, condition), source_df.filter(condition)
        )
    pushdown_df = read_warc(folder, source_df.columns, "record_type = 'request'")
    assert (
        "= request" not in pushdown_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_query_lists_every_page(spark, sample):
    pages = [(row["page_id"], row["html"]) for row in sample.rows("pages")]
    assert_same_rows(
        queries.archived_pages(spark, sample.path), expected_listing(pages)
    )


@pytest.mark.parametrize("min_bytes", [0, 2])
def test_edge_case_pages_round_trip(spark, folder, min_bytes):
    nested_record = "WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    pages = [
        (5, "ü"),
        (5, "ü"),
        (-2, "ü"),
        (-2, "ü"),
        (None, "ü"),
        (3, None),
        (4, ""),
        (6, nested_record),
    ]
    pages += [(7, "語" * 1_000_000), (8, "語" * 1_000_000)]
    urls = [None, "http://a.example/\r\nWARC-Type: other"] * 5
    pages_df = table(
        spark, PAGES_SCHEMA, [(i, url, html) for (i, html), url in zip(pages, urls)]
    )
    archive_pages(
        with_conflicting_columns(pages_df, "content", "original"),
        folder / "my archive",
        NOON,
        min_bytes,
    )
    assert_same_rows(
        list_pages(folder / "my archive"), expected_listing(pages, min_bytes)
    )
    revisits_df = read_warc(folder / "my archive", where="record_type = 'revisit'")
    assert set(to_sorted_tuples(revisits_df, "payload", "date")) == {
        (b"", "2024-05-01T12:00:00Z")
    }


def test_empty_table(spark, folder):
    archive_pages(table(spark, PAGES_SCHEMA, []), folder / "none", NOON)
    assert list_pages(folder / "none").isEmpty()
