"""Tests for reading and writing landing files. The corrupted files are synthetic."""

import gzip
import random
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lingomart.plans.staging import ingest_landing, refresh_staging, stage_scraped
from lingomart.schemas import (
    GZIP_ARCHIVE_SCHEMA,
    LISTING_FIELDS,
    SCRAPED_SCHEMA,
    STAGING_SCHEMA,
)
from lingomart.sources import csv_chunks
from lingomart.sources.csv_records import parse_gzip_files, parse_text_files
from lingomart.sources.landing import Landing
from tests.support import plain_loads as plain
from tests.support.markup import CSV_HEADER, landing_file
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    make_df,
    june,
    make_listing,
    make_staging_df,
    to_sorted_tuples,
)


def make_random_files(n_files):
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        ",",
        ",",
        ",,,,",
        '"',
        '""',
        '"x\r\ny"',
        "\n",
        "\r\n",
        "\\",
        " ",
    ]
    return [
        "".join(rng.choices(tokens, k=rng.randrange(1, 150))) for _ in range(n_files)
    ]


def expected_records(texts):
    for file_id, text in enumerate(texts):
        for record_no, (fields, quotes_closed) in enumerate(plain.read_csv(text)):
            error = "field_count" if len(fields) != 9 else None
            values = (fields + [None] * 9)[:9] if quotes_closed else None
            yield file_id, record_no, (
                error if quotes_closed else "unclosed_quote"
            ), values


def collect_actual_records(records_df):
    for row in to_dicts(records_df.orderBy("file_id", "record_no")):
        values = (
            None
            if row["fault"] == "unclosed_quote"
            else [row[field] for field in LISTING_FIELDS]
        )
        yield row["file_id"], row["record_no"], row["fault"], values


def make_file_bodies_df(spark, contents):
    rows = [{"file_id": file_id, "body": body} for file_id, body in enumerate(contents)]
    return make_df(spark, rows, GZIP_ARCHIVE_SCHEMA).select("file_id", "body")


def read_strict(landing):
    return landing.records().filter("record_no > 0").select(*SCRAPED_SCHEMA.names)


def write_landing_file(root, stamp, name, content):
    partition_dir = root / f"file_stamp={stamp}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )


def test_parse_text_files_matches_reference_parser(spark):
    texts = make_random_files(300)
    records_df = parse_text_files(
        make_file_bodies_df(spark, [text.encode() for text in texts])
    )
    assert list(collect_actual_records(records_df)) == list(expected_records(texts))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 10_000])
def test_gzip_parsing_is_independent_of_chunk_boundaries(spark, chunk_bytes):
    texts = make_random_files(60)
    records_df = parse_gzip_files(
        make_file_bodies_df(spark, [gzip.compress(text.encode()) for text in texts]),
        chunk_bytes,
    )
    assert list(collect_actual_records(records_df)) == list(expected_records(texts))


@pytest.mark.parametrize("compress", [False, True])
def test_large_file_parsing_handles_arbitrary_splits(
    folder, tmp_path, configure, compress
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 40, "spark.sql.files.openCostInBytes": 0}
    )
    texts = make_random_files(30)
    for file_id, text in enumerate(texts):
        write_landing_file(
            tmp_path,
            june(1),
            f"{file_id}.csv",
            gzip.compress(text.encode()) if compress else text,
        )
    records_df = Landing(folder, compress, whole_file_bytes=60).records()
    with_file_id_df = records_df.withColumn(
        "file_id", F.regexp_extract("file", r"(\d+).csv", 1).cast("int")
    )
    assert list(collect_actual_records(with_file_id_df)) == list(
        expected_records(texts)
    )


def test_unevenly_sized_small_files_are_packed_into_balanced_partitions(
    spark, folder, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    for file_id in range(100 * cores):
        write_landing_file(
            tmp_path, june(1), f"{file_id}.csv", "x\n" * (100 if file_id < 100 else 1)
        )
    partition_counts = (
        Landing(folder).records().groupBy(F.spark_partition_id()).count().collect()
    )
    sizes = [row["count"] for row in partition_counts]
    assert len(sizes) <= cores
    assert max(sizes) < sum(sizes) * (1 / cores + 0.25)


def test_long_fields_are_not_truncated(spark):
    description = 'a "b",\r\n' * 200_000
    body = landing_file([make_listing(1, june(1), description=description)]).encode()
    (row,) = (
        parse_text_files(make_file_bodies_df(spark, [body]))
        .filter("record_no = 1")
        .collect()
    )
    assert (row.fault, row.description) == (None, description)


@pytest.mark.parametrize("compress", [False, True])
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.none() | st.text() | st.text('",\\\r\n \t#'), min_size=40, max_size=60)
)
def test_arbitrary_text_round_trips(spark, folder, compress, values):
    def make_records(values):
        return [
            {"file_stamp": june(1), **dict.fromkeys(LISTING_FIELDS, value)}
            for value in values
        ]

    landing = Landing(folder, compress)
    landing.write(make_df(spark, make_records(values), SCRAPED_SCHEMA))
    for actual_df in (landing.read_text(), read_strict(landing)):
        assert_same_rows(actual_df, make_records(value or None for value in values))


def test_special_character_combinations_round_trip(spark, folder):
    values = (
        "".join(chars)
        for size in range(1, 6)
        for chars in product('",\\\r\n a\0', repeat=size)
    )
    rows = [
        {"file_stamp": june(1), **dict.fromkeys(LISTING_FIELDS, value)}
        for value in values
    ]
    landing = Landing(folder)
    landing.write(make_df(spark, rows, SCRAPED_SCHEMA))
    assert_same_rows(landing.read_text(), rows)
    assert_same_rows(read_strict(landing), rows)


def test_retry_overwrites_only_target_partitions(spark, folder):
    def make_scraped_df(*pairs):
        rows = [{"file_stamp": june(day), "name": name} for day, name in pairs]
        return make_df(spark, rows, SCRAPED_SCHEMA)

    landing = Landing(folder)
    landing.write(make_scraped_df((1, "old"), (2, "old"), (3, "old")))
    landing.write(make_scraped_df((2, "new")), stamps=[june(2), june(3), june(4)])
    actual = to_sorted_tuples(read_strict(landing), "file_stamp", "name")
    assert actual == [(june(1), "old"), (june(2), "new")]
    assert landing.stamps() == [june(1), june(2), june(3), june(4)]


def test_any_error_rejects_its_partition_and_is_reported(folder, tmp_path):
    valid_csv = landing_file([make_listing(1, june(1))])
    for day in (1, 2, 3):
        write_landing_file(tmp_path / "landing", june(day), "good.csv", valid_csv)
    write_landing_file(
        tmp_path / "landing",
        june(2),
        "bad.csv",
        f"{CSV_HEADER}\n,,,,,,,,1\n,,,,,,,,x\n,\n",
    )
    write_landing_file(
        tmp_path / "landing",
        june(3),
        "latin1.csv",
        valid_csv.encode() + b",,\xe9,,,,,,2",
    )

    for _ in range(2):
        staged_df, rejections = ingest_landing(
            Landing(folder / "landing"), folder / "staging"
        )
        assert to_sorted_tuples(staged_df, "file_stamp", "user_id") == [(june(1), 1)]
    actual = sorted(
        (
            error.file_stamp,
            error.n_faults,
            error.file.split("/")[-1],
            error.record_no,
            error.reason,
        )
        for error in rejections.values()
    )
    assert actual == [
        (june(2), 2, "bad.csv", 2, "bad_id"),
        (june(3), 1, "latin1.csv", None, "damaged_file"),
    ]


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("whole_file_bytes", [5, 1000])
def test_validation_is_independent_of_file_size_and_compression(
    folder, tmp_path, compress, whole_file_bytes
):
    expected_reasons = {
        b"h\n,,,,,,,,2\r": "bad_id",
        b"h\xff\n,,,,,,,,2\n": "damaged_file",
        b"h\n,,,,,,,,2\n\xf0\x9f\x98": "damaged_file",
        b"h\n,,," + b"\x80" * 2 + b",,,,,2": "damaged_file",
        b'h"\n,,,,,,,,2\n': "unclosed_quote",
        'h\n😀😀😀,"é\r\n",,,,,,,2'.encode(): None,
    }
    for day, body in enumerate(expected_reasons, start=1):
        write_landing_file(
            tmp_path / "a b",
            june(day),
            "run.csv",
            gzip.compress(body) if compress else body,
        )
    write_landing_file(tmp_path / "a b", june(7), "broken off.csv", b"")
    landing = Landing(folder / "a b", compress, whole_file_bytes=whole_file_bytes)
    staged_df, rejections = ingest_landing(landing, folder / "staging")
    reasons = [
        getattr(rejections.get(june(day)), "reason", None) for day in range(1, 8)
    ]
    assert reasons == [*expected_reasons.values(), "damaged_file" if compress else None]
    assert to_sorted_tuples(staged_df, "city", "country", "user_id") == [
        ("😀😀😀", "é\r\n", 2)
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_oversized_quoted_record_is_reported_as_unclosed_quote(
    folder, tmp_path, monkeypatch, compress
):
    monkeypatch.setattr(csv_chunks, "MAX_RECORD_BYTES", 50)
    body = b'h\n"' + b"a,b\n" * 30 + b'"\n,,,,,,,,1\n'
    write_landing_file(
        tmp_path, june(1), "run.csv", gzip.compress(body) if compress else body
    )
    records_df = (
        Landing(folder, compress, whole_file_bytes=20).records().filter("record_no > 0")
    )
    assert to_sorted_tuples(records_df, "record_no", "fault") == [
        (1, "unclosed_quote"),
        (2, None),
    ]


def test_preview_limits_records_but_validates_entire_archive(spark):
    archive = gzip.compress("".join(f"{number}\n" for number in range(5000)).encode())
    records_df = parse_gzip_files(
        make_file_bodies_df(spark, [archive, archive[:-3]]), chunk_bytes=5, n_records=3
    )
    actual = to_sorted_tuples(records_df, "file_id", "record_no", "city")
    assert actual == [(0, 0, "0"), (0, 1, "1"), (0, 2, "2"), (1, None, None)]


@pytest.mark.parametrize("suffix", ["csv", "csv.gz"])
def test_path_template_writes_one_file_per_run_and_overwrites_on_retry(
    spark, tmp_path, suffix
):
    def make_scraped_df(*pairs):
        rows = [
            {"file_stamp": june(day), "name": name, "city": "c"} for day, name in pairs
        ]
        return make_df(spark, rows, SCRAPED_SCHEMA).repartition(3)

    landing = Landing.of_template(
        spark, f"{tmp_path}/my run_{{stamp}}.{suffix}", ["name", "city"]
    )
    landing.write(make_scraped_df((1, ' "a",\r\n'), (1, "b\\"), (2, "old"), (3, "old")))
    landing.write(make_scraped_df((2, "new")), stamps=[june(3)])
    files = sorted(tmp_path.iterdir())
    assert [file.name for file in files] == [
        f"my run_{june(day)}.{suffix}" for day in (1, 2, 3)
    ]
    decompress = gzip.decompress if landing.gzip else bytes
    assert [decompress(file.read_bytes()) for file in files[1:]] == [
        b"city,name\nc,new\n",
        b"city,name\n",
    ]
    actual = to_sorted_tuples(
        landing.records().filter("record_no > 0"), "file_stamp", "name"
    )
    assert actual == [(june(1), ' "a",\r\n'), (june(1), "b\\"), (june(2), "new")]


def test_ingests_single_file_runs_with_stamp_in_filename(folder, tmp_path):
    for name in ("members_2022-06-02.csv", "members_2022-06-03.csv.tmp", "notes.txt"):
        (tmp_path / name).write_bytes(landing_file([make_listing(1, june(1))]).encode())
    staged_df, _ = ingest_landing(
        Landing(folder, run_name="members_{}.csv"), folder / "staging"
    )
    assert to_sorted_tuples(staged_df, "file_stamp", "user_id") == [(june(2), 1)]


def test_refresh_staging_with_empty_run_writes_empty_tables(spark, folder):
    runs_df = make_staging_df(spark, make_listing(1, june(1)))
    assert refresh_staging(runs_df, june(2), folder).logins.count() == 1
    refresh_staging(runs_df, june(3), folder)
    listings_df, logins_df = (
        spark.read.parquet((folder / name).path) for name in ("listings", "logins")
    )
    assert (listings_df.schema, listings_df.count()) == (STAGING_SCHEMA, 0)
    assert (logins_df.columns, logins_df.count()) == (["user_id", "last_login"], 0)


def test_invalid_scraped_records_are_quarantined_unchanged(spark, folder):
    rows = [
        {
            "file_stamp": june(2),
            "name": "sound",
            "user_id": " 7",
            "last_login": "Jun 1, 2022",
        },
        {
            "file_stamp": june(2),
            "name": "faulty",
            "user_id": " 8",
            "last_login": "Today",
        },
    ]
    stage_scraped(
        make_df(spark, rows, SCRAPED_SCHEMA), folder / "staging", folder / "quarantine"
    )
    columns = ("name", "user_id", "last_login")
    staged_df = spark.read.parquet((folder / "staging").path)
    assert to_sorted_tuples(staged_df, *columns) == [("sound", 7, june(1))]
    quarantined_df = spark.read.parquet((folder / "quarantine").path)
    assert to_sorted_tuples(quarantined_df, *columns, "reason") == [
        ("faulty", " 8", "Today", "bad_date")
    ]
