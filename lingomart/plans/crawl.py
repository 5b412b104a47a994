"""Crawl jobs: plan the fetcher's searches, then land and load the fetched pages."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lingomart.crawl.extract import (
    Extractor,
    extract_pages,
    get_failed_pages,
    explode_page_records,
)
from lingomart.crawl.forms import Parameters, build_search_frontier
from lingomart.crawl.paging import filter_pages_within_cutoff, find_missing_fetches
from lingomart.crawl.results import parse_result_pages, extract_records_and_failures
from lingomart.operators.listings import collect_stamps
from lingomart.plans.daily_load import DailyLoad
from lingomart.schemas import LISTING_FIELDS
from lingomart.sources.folders import Folder
from lingomart.sources.landing import Landing
from lingomart.sources.load_log import Outcome
from lingomart.sources.scratch import materialize
from lingomart.sources.tables import (
    RevisedTable,
    read_partitions,
    read_table,
    replace_partitions,
)
from lingomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Frontier(NamedTuple):
    urls: DataFrame
    unusable_stamps: list[date]


def plan_searches(
    forms: DataFrame, output: Folder, fixed: Parameters | None = None
) -> Frontier:
    """Write each run's seed URLs for the fetcher, and report the stamps whose form yielded none."""
    stamps = collect_stamps(forms)
    urls = build_search_frontier(forms, fixed=fixed).drop("option_value")
    # A stamp's URLs come from a single form, so one task can write them.
    repartitioned = urls.repartition(
        forms.sparkSession.sparkContext.defaultParallelism, "file_stamp"
    )
    unusable_stamps = replace_partitions(repartitioned, output, "file_stamp", stamps)
    for stamp in unusable_stamps:
        logger.warning(
            "The search form of %s is unusable; nothing will be crawled.", stamp
        )
    return Frontier(read_table(output, urls.schema), unusable_stamps)


def plan_recrawl(
    pages: DataFrame, forms: DataFrame, output: Folder, fixed: Parameters | None = None
) -> Frontier:
    """Write the URLs still missing from each run in ``pages``, overwriting its previous list.

    Also reports runs whose form is absent or unusable, as their missing countries are unknown.
    """
    stamps = collect_stamps(pages)
    run_forms = forms.filter(F.col("file_stamp").isin(stamps))
    frontier = materialize(build_search_frontier(run_forms, fixed=fixed), "frontier")
    unusable_stamps = sorted(set(stamps).difference(collect_stamps(frontier)))
    for stamp in unusable_stamps:
        logger.warning("The search form of %s is missing or unusable.", stamp)
    urls = find_missing_fetches(
        materialize(parse_result_pages(pages).drop("rows"), "pages"), frontier
    )
    replace_partitions(urls, output, "file_stamp", stamps)
    return Frontier(
        read_partitions(output, urls.schema, "file_stamp", stamps), unusable_stamps
    )


def land_pages(
    pages: DataFrame,
    landing: Landing,
    quarantine: Folder,
    stamps: Sequence[date] | None = None,
) -> dict[date, str]:
    """Extract and land records from pages within the crawl cutoff; return each stamp's location.

    Unparseable rows go to ``quarantine`` with their page, position and reason. Both outputs
    overwrite earlier attempts for the same stamps. By default all stamps of ``pages`` are landed.
    """
    if stamps is None:
        stamps = collect_stamps(pages)
    else:
        pages = pages.filter(F.col("file_stamp").isin(list(stamps)))
    records = extract_records_and_failures(
        filter_pages_within_cutoff(materialize(parse_result_pages(pages), "pages"))
    )
    is_valid = F.col("reason").isNull()
    invalid_rows = records.filter(~is_valid).select(
        "file_stamp", "page_id", "row_pos", "reason"
    )
    replace_partitions(invalid_rows, quarantine, "file_stamp", stamps)
    landing.write(records.filter(is_valid), stamps)
    return {stamp: landing.location(stamp).path for stamp in sorted(stamps)}


def land_records(
    pages: DataFrame,
    landing: Landing,
    quarantine: Folder,
    stamps: Sequence[date] | None = None,
    *,
    extractor: Extractor,
    record_schema: StructType | str,
) -> dict[date, str]:
    """Like ``land_pages``, but apply a custom extractor to every page, ignoring the crawl cutoff.

    The landing fields are taken from ``record_schema``, the columns of ``pages`` and ``pos``, a
    record's position in its page. See ``Landing.of_template`` for one named file per run.
    """
    stamps = collect_stamps(pages) if stamps is None else stamps
    selected_pages = pages.filter(F.col("file_stamp").isin(list(stamps)))
    landing.write(
        run_extractor(selected_pages, extractor, record_schema, quarantine), stamps
    )
    return {stamp: landing.location(stamp).path for stamp in sorted(stamps)}


def crawl_to_warehouse(
    pages: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    stamps: Sequence[date] | None = None,
    extractor: Extractor | None = None,
) -> list[Outcome]:
    """Run the daily pipeline: land the fetched pages, then load the landed files, oldest run first.

    For another site, pass an ``extractor`` that returns the nine fields of a listing as strings.
    """
    land_fn = land_pages
    quarantine = warehouse.quarantine / "result_rows"
    if extractor:
        schema = ", ".join(f"{name} string" for name in LISTING_FIELDS)
        land_fn = partial(land_records, extractor=extractor, record_schema=schema)
        quarantine = warehouse.quarantine / "pages"
    landed_stamps = list(land_fn(pages, landing, quarantine, stamps))
    return DailyLoad(warehouse).load_stamps(
        landing.records(landed_stamps), landed_stamps
    )


def run_extractor(
    pages: DataFrame,
    extractor: Extractor,
    record_schema: StructType | str,
    quarantine: Folder,
) -> DataFrame:
    """Apply a custom extractor to every page, and write the failed pages to ``quarantine``."""
    extracted = materialize(extract_pages(pages, extractor, record_schema), "extracted")
    failed_pages = get_failed_pages(extracted)
    RevisedTable(quarantine, failed_pages.schema).replace(failed_pages)
    return explode_page_records(extracted)
