"""Queries for HTML extraction, crawl planning and crawl auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lingomart.crawl import forms, paging, results
from lingomart.crawl.extract import LINK_SCHEMA, list_links
from lingomart.crawl.runs import build_run_calendar
from lingomart.functions import languages, text
from lingomart.plans.crawl import (
    land_pages,
    land_records,
    plan_recrawl,
    plan_searches,
    run_extractor,
)
from lingomart.queries import dataset
from lingomart.sources.landing import Landing, decode_path
from lingomart.sources.scratch import materialize, scratch_folder


def crawl_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records from pages within each search's cutoff to landing and read them back.

    Refetched pages are deduplicated, and pages after the first stale page are excluded.
    """
    output_dir = scratch_folder(spark, "crawl")
    landing = Landing(output_dir / "landing")
    land_pages(
        dataset.documents(spark, data_dir, "result_pages"),
        landing,
        output_dir / "quarantine",
    )
    return landing.read_text()


def land_extracted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write extracted links to one named CSV file per run and read them back.

    Demonstrates a site-agnostic export with a custom extractor, record schema and path template.
    """
    output_dir = scratch_folder(spark, "export")
    fields = ("href", "page_id", "pos")
    landing = Landing.of_template(
        spark, (output_dir / "links_{stamp}.csv").path, fields
    )
    pages = dataset.documents(spark, data_dir, "result_pages")
    land_records(
        pages,
        landing,
        output_dir / "failed",
        extractor=list_links,
        record_schema=LINK_SCHEMA,
    )
    records = landing.records().filter(F.col("record_no") > 0)
    return records.select(
        "file_stamp",
        F.substring_index(decode_path("file"), "/", -1).alias("file_name"),
        F.col("page_id").cast("bigint"),
        F.col("pos").cast("int"),
        "href",
    )


def recrawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URLs the fetcher needs to complete each run and read them back.

    Fetching only these is much cheaper than a full recrawl. New searches send all form parameters.
    """
    pages = dataset.documents(spark, data_dir, "result_pages")
    search_forms = dataset.documents(spark, data_dir, "search_forms")
    return plan_recrawl(
        pages, search_forms, scratch_folder(spark, "plan"), forms.FULL_FORM_PARAMETERS
    ).urls


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one member record per result row, flagging rows that cannot be parsed.

    Results include ads and closed accounts, which must not fail the rest of the page.
    """
    records = results.extract_member_records(_load_parsed_pages(spark, data_dir))
    return records.withColumn("is_bad", F.col("reason").isNotNull()).drop(
        "file_stamp", "reason"
    )


def id_from_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first profile link and its member ID from each result row."""
    link = F.get("row.links", 0)
    return results.explode_raw_rows(_load_parsed_pages(spark, data_dir)).select(
        "page_id",
        "row_pos",
        link.alias("link"),
        text.id_from_link(link).alias("user_id"),
    )


def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country and city from each result row, including invalid rows."""
    country, city = text.split_location("row.location")
    return results.explode_raw_rows(_load_parsed_pages(spark, data_dir)).select(
        "page_id", "row_pos", country.alias("country"), city.alias("city")
    )


def join_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the native and practised languages of each result row, including invalid rows."""
    return results.explode_raw_rows(_load_parsed_pages(spark, data_dir)).select(
        "page_id",
        "row_pos",
        languages.join_languages("row.native").alias("native_language"),
        languages.join_languages("row.practised").alias("practicing_language"),
    )


def page_tail_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's row count and the login date of its last row."""
    return _load_parsed_pages(spark, data_dir).select("page_id", "n_rows", "tail_login")


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's next-page link and whether the crawl should continue.

    Results are sorted by login date, so pagination stops once a page ends before the cutoff.
    """
    return paging.get_next_page_links(_load_parsed_pages(spark, data_dir))


def pages_within_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the pages of each search that an incremental crawl needs.

    The first stale page is included because its top rows may still be recent.
    """
    page_summaries = materialize(
        _load_parsed_pages(spark, data_dir).drop("rows"), "pages"
    )
    return paging.flag_pages_within_cutoff(page_summaries)


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing pages and rows for each search.

    An interrupted search raises no error and can only be detected from gaps in its results.
    """
    return paging.compute_crawl_completeness(_load_parsed_pages(spark, data_dir))


def crawl_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next-page links leading to each page and flag dead links.

    Unreachable pages and dead links show where the fetcher's pagination broke.
    """
    page_summaries = materialize(
        _load_parsed_pages(spark, data_dir).drop("rows"), "pages"
    )
    return paging.compute_crawl_reachability(page_summaries)


def form_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country and sort options from each search form.

    The form is the only source of the country codes that a search needs.
    """
    return forms.extract_form_options(
        dataset.documents(spark, data_dir, "search_forms")
    )


def drop_placeholder_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country options used to seed searches and to label result pages.

    The "any country" placeholder is filtered out by label for searches and by value for pages.
    """
    options = materialize(form_options(spark, data_dir), "options")
    search_options = forms.get_searchable_countries(options).withColumn(
        "used_for", F.lit("search")
    )
    return search_options.union(
        forms.get_countries_with_codes(options).withColumn("used_for", F.lit("label"))
    )


def option_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each form's label-to-value and country-code-to-label lookups.

    Forms contain duplicate labels and codes; the last occurrence takes precedence.
    """
    return forms.build_option_lookup(form_options(spark, data_dir))


def search_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's seed URLs for the fetcher and read them back.

    Using one search per country lets the fetcher run searches in parallel.
    """
    search_forms = dataset.documents(spark, data_dir, "search_forms")
    return plan_searches(search_forms, scratch_folder(spark, "frontier")).urls


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the country code, page number and page size from each result page's URL."""
    return forms.extract_url_parameters(dataset.table(spark, data_dir, "result_pages"))


def page_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the country name to each result page.

    Country codes can change, so they are looked up in the form from the same run.
    """
    search_forms = dataset.documents(spark, data_dir, "search_forms")
    return forms.add_country_names(
        dataset.table(spark, data_dir, "result_pages"), search_forms
    )


def custom_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from arbitrary web pages with an example extractor.

    Demonstrates running a custom page-to-records function with the built-in error handling.
    """
    pages = dataset.documents(spark, data_dir, "pages").select("page_id", "html")
    return run_extractor(
        pages, list_links, LINK_SCHEMA, scratch_folder(spark, "quarantine")
    )


def business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's dates, storage location and on-time flag.

    Starting a day late shifts the cutoff, so searches stop before the logins the run should load.
    """
    return build_run_calendar(dataset.table(spark, data_dir, "crawl_runs"))


def _load_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.parse_result_pages(
        dataset.documents(spark, data_dir, "result_pages")
    )
