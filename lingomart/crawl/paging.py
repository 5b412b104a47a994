"""Pagination cutoffs and crawl completeness checks.

Results are sorted by login date descending, so a search ends at the first page whose last login is
before the crawl cutoff. All functions take the output of ``parse_result_pages``; those that scan it
more than once expect it to be materialized.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.crawl.forms import COUNTRY_PARAMETER, PAGE_PARAMETER
from lingomart.functions.casts import parse_code
from lingomart.functions.dates import crawl_cutoff
from lingomart.functions.urls import get_query_parameter
from lingomart.operators.graphs import compute_hop_distances
from lingomart.operators.skew import join_aggregate, keep_max_by
from lingomart.sources.scratch import materialize

SEARCH_KEY = ("file_stamp", "search_id")
RECRAWL_REASONS = ("unreadable", "unfollowed", "unsearched")
_FETCH_ORDER_COLUMNS = ("fetched_at", "page_id")


def get_next_page_links(parsed: DataFrame) -> DataFrame:
    """Return the next URL to fetch for each page, or null if the search ends there."""
    cutoff = crawl_cutoff("fetched_at").alias("cutoff")
    return parsed.select("page_id", "tail_login", cutoff, _next_url().alias("next_url"))


def flag_pages_within_cutoff(parsed: DataFrame) -> DataFrame:
    """Flag each page's latest fetch as ``kept``, up to and including its search's first stale page."""
    pages = _get_latest_fetches(parsed, "tail_login")
    first_stale = (
        pages.filter("is_stale")
        .groupBy(*SEARCH_KEY)
        .agg(F.min("page_no").alias("last_kept"))
    )
    is_within_cutoff = F.col("last_kept").isNull() | (
        F.col("page_no") <= F.col("last_kept")
    )
    return join_aggregate(pages, first_stale, SEARCH_KEY, "left").select(
        "page_id",
        *SEARCH_KEY,
        "page_no",
        "tail_login",
        "is_stale",
        is_within_cutoff.alias("kept"),
    )


def filter_pages_within_cutoff(parsed: DataFrame) -> DataFrame:
    """Filter ``parsed`` to the pages that ``flag_pages_within_cutoff`` flags as ``kept``."""
    retained = flag_pages_within_cutoff(parsed).filter("kept")
    # Usually few pages are dropped. Materializing their ids gives the planner size statistics, so
    # it can broadcast them when they are few and avoid shuffling the extracted text.
    dropped_ids = materialize(
        parsed.select("page_id").join(retained, "page_id", "left_anti"), "dropped"
    )
    return parsed.join(dropped_ids, "page_id", "left_anti")


def compute_crawl_completeness(parsed: DataFrame) -> DataFrame:
    """Report each search's missing and empty pages, invalid rows, and whether it reached the cutoff."""
    last_page = F.max("page_no")
    searches = _get_latest_fetches(parsed, "n_rows", "n_bad").groupBy(*SEARCH_KEY)
    return searches.agg(
        F.sum("n_fetches").alias("n_fetches"),
        F.count("*").alias("n_pages"),
        last_page.alias("last_page"),
        (last_page - F.count_if(F.col("page_no") >= 1)).alias("n_missing"),
        F.sum(F.col("n_rows") - F.col("n_bad")).alias("n_records"),
        F.sum("n_bad").alias("n_bad"),
        F.count_if(F.col("n_rows") == 0).alias("n_empty"),
        F.max("is_stale").alias("reached_cutoff"),
    )


def compute_crawl_reachability(parsed: DataFrame) -> DataFrame:
    """Compute each page's hop distance from a start page via next-page links, and flag dead links."""
    fetches = parsed.select(
        *SEARCH_KEY, "url", *_FETCH_ORDER_COLUMNS, _next_url().alias("next_url")
    )
    pages = keep_max_by(fetches, [*SEARCH_KEY, "url"], by=_FETCH_ORDER_COLUMNS)
    targets = pages.select(
        *SEARCH_KEY, F.col("url").alias("next_url"), F.col("page_id").alias("successor")
    )
    link_graph = join_aggregate(
        pages, targets, [*SEARCH_KEY, "next_url"], "left"
    ).select(
        F.col("page_id").alias("node"),
        *SEARCH_KEY,
        "successor",
        get_query_parameter("url", PAGE_PARAMETER).isNull().alias("is_start"),
        (F.col("next_url").isNotNull() & F.col("successor").isNull()).alias(
            "dead_link"
        ),
    )
    nodes = materialize(link_graph, "pages")
    return nodes.join(compute_hop_distances(nodes), "node", "left").select(
        F.col("node").alias("page_id"), *SEARCH_KEY, "hops", "dead_link"
    )


def find_missing_fetches(parsed: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the URLs needed to complete each run, with the first of ``RECRAWL_REASONS`` that applies.

    These are pages within the cutoff whose last login cannot be parsed, next-page links that were
    never fetched, and searches from ``build_search_frontier`` whose country is in no fetched URL.
    """
    retained_ids = flag_pages_within_cutoff(parsed).filter("kept").select("page_id")
    retained = parsed.join(retained_ids, "page_id", "left_semi")
    unreadable = retained.filter(F.col("tail_login").isNull())

    links = retained.select("file_stamp", _next_url().alias("url")).filter(
        F.col("url").isNotNull()
    )
    fetched_urls = parsed.select("file_stamp", "url").distinct()
    unfollowed = links.distinct().join(fetched_urls, ["file_stamp", "url"], "left_anti")

    country = get_query_parameter("url", COUNTRY_PARAMETER).alias("option_value")
    searched = parsed.select("file_stamp", country).distinct()
    planned = frontier.join(
        searched.select("file_stamp").distinct(), "file_stamp", "left_semi"
    )
    unsearched = planned.join(searched, ["file_stamp", "option_value"], "left_anti")

    groups = enumerate((unreadable, unfollowed, unsearched))
    ranked = (
        urls.select("file_stamp", "url", F.lit(rank).alias("rank"))
        for rank, urls in groups
    )
    reason = F.get(F.lit(list(RECRAWL_REASONS)), F.min("rank")).alias("reason")
    return reduce(DataFrame.union, ranked).groupBy("file_stamp", "url").agg(reason)


def _next_url() -> Column:
    return F.when(F.col("tail_login") >= crawl_cutoff("fetched_at"), F.col("last_link"))


def _get_latest_fetches(parsed: DataFrame, *columns: str) -> DataFrame:
    page_no = F.coalesce(
        parse_code(get_query_parameter("url", PAGE_PARAMETER)), F.lit(1)
    )
    is_stale = (F.col("tail_login") < crawl_cutoff("fetched_at")).eqNullSafe(True)
    latest_fetch = F.max(
        F.struct(*_FETCH_ORDER_COLUMNS, is_stale.alias("is_stale"), *columns)
    )
    return (
        parsed.groupBy(*SEARCH_KEY, page_no.alias("page_no"))
        .agg(latest_fetch.alias("fetch"), F.count("*").alias("n_fetches"))
        .select(*SEARCH_KEY, "page_no", "n_fetches", "fetch.*")
    )
