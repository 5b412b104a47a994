"""Tests for page and record batch size limits in Python workers, using synthetic pages."""

from datetime import UTC, date, datetime

import pytest

from lingomart.crawl.extract import (
    LINK_SCHEMA,
    extract_pages,
    list_links,
    explode_page_records,
)
from lingomart.plans.crawl import crawl_to_warehouse
from lingomart.queries import crawl, dataset
from lingomart.sources.landing import Landing
from lingomart.sources.warehouse import Warehouse
from tests.support.markup import SEARCH_URL, result_page, result_row
from tests.support.tables import to_sorted_tuples, write_tables

FETCH_METADATA = {
    "file_stamp": date(2022, 8, 1),
    "url": SEARCH_URL,
    "fetched_at": datetime(2022, 8, 2, 1, tzinfo=UTC),
}
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def allow_pages(spark, monkeypatch):
    """Return a function that makes workers fail if an output batch exceeds a given page count."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def set_page_limit(max_pages):
        def patched_map_in_arrow(df, func, schema):
            def check_output_batches(batches):
                for batch in func(batches):
                    if "records" in batch.schema.names and batch.num_rows > max_pages:
                        raise MemoryError(f"{batch.num_rows} pages are held at once.")
                    yield batch

            return map_in_arrow(df, check_output_batches, schema)

        monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)

    return set_page_limit


@pytest.fixture
def page_ids(spark):
    return range(400 * spark.sparkContext.defaultParallelism)


@pytest.fixture
def large_crawl(tmp_path, page_ids, allow_pages):
    """Write a crawl with one member per page and twice the output batch page limit per core."""
    allow_pages(200)
    pages = [
        {
            **FETCH_METADATA,
            "page_id": n,
            "search_id": n,
            "html": result_page([result_row(str(n))]),
        }
        for n in page_ids
    ]
    return write_tables(tmp_path, {"result_pages": pages}).path


@pytest.fixture
def untuned(spark):
    """Yield the session with the Arrow batch size unset, like a caller's default session."""
    original_value = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield spark
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    if original_value is not None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, original_value)


@pytest.fixture
def heavy_crawl(spark, tmp_path, page_ids, monkeypatch):
    """Write a crawl with one member per page and twice the input batch byte limit per core."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_input_batch(batch):
        if batch.nbytes > 5_000_000:
            raise MemoryError(f"{batch.nbytes} bytes of pages arrived at once.")
        return batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_input_batch, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    html_pages = (result_page([result_row(str(n))]).ljust(25_000) for n in page_ids)
    pages = [
        {**FETCH_METADATA, "page_id": n, "search_id": n, "html": html}
        for n, html in enumerate(html_pages)
    ]
    return write_tables(tmp_path, {"result_pages": pages}).path


def test_large_pages_are_extracted_in_small_batches(spark, allow_pages):
    allow_pages(4)
    html_expr = "concat('<a href=', id, '>', repeat('x', 1000000)) AS html"
    pages = spark.range(12, numPartitions=1).selectExpr("id", html_expr)
    links = explode_page_records(extract_pages(pages, list_links, LINK_SCHEMA))
    assert to_sorted_tuples(links, "id", "href") == [(n, str(n)) for n in range(12)]


def test_daily_job_limits_pages_per_output_batch(spark, large_crawl, page_ids, folder):
    landing = Landing(folder / "landing")
    warehouse = dataset.copy_warehouse(spark, large_crawl)
    crawl_to_warehouse(
        dataset.documents(spark, large_crawl, "result_pages"), landing, warehouse
    )
    assert to_sorted_tuples(landing.read_text(), "user_id") == sorted(
        (str(n),) for n in page_ids
    )


def test_crawl_reachability_limits_pages_per_output_batch(spark, large_crawl, page_ids):
    reachability = crawl.crawl_reachability(spark, large_crawl)
    assert to_sorted_tuples(reachability, "page_id", "hops", "dead_link") == [
        (n, 0, False) for n in page_ids
    ]


def test_id_extraction_limits_pages_per_output_batch(spark, large_crawl, page_ids):
    ids = crawl.id_from_link(spark, large_crawl)
    assert to_sorted_tuples(ids, "page_id", "user_id") == [
        (n, str(n)) for n in page_ids
    ]


def test_profile_extraction_limits_pages_per_output_batch(spark, large_crawl, page_ids):
    actual = to_sorted_tuples(
        crawl.extract_profiles(spark, large_crawl), "page_id", "user_id", "name"
    )
    assert actual == [(n, str(n), "Ann") for n in page_ids]


def test_user_configured_batch_size_is_preserved(untuned):
    untuned.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    extract_pages(untuned.sql("SELECT '<a href=x>' AS html"), list_links, LINK_SCHEMA)
    assert untuned.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_crawl_reachability_limits_bytes_per_input_batch(
    untuned, heavy_crawl, page_ids
):
    reachability = crawl.crawl_reachability(untuned, heavy_crawl)
    assert to_sorted_tuples(reachability, "page_id", "hops", "dead_link") == [
        (n, 0, False) for n in page_ids
    ]


def test_id_extraction_limits_bytes_per_input_batch(untuned, heavy_crawl, page_ids):
    ids = crawl.id_from_link(untuned, heavy_crawl)
    assert to_sorted_tuples(ids, "page_id", "user_id") == [
        (n, str(n)) for n in page_ids
    ]


def test_profile_extraction_limits_bytes_per_input_batch(
    untuned, heavy_crawl, page_ids
):
    actual = to_sorted_tuples(
        crawl.extract_profiles(untuned, heavy_crawl), "page_id", "user_id", "name"
    )
    assert actual == [(n, str(n), "Ann") for n in page_ids]
