"""Parse search form options and use them to build seed URLs and label result pages."""

from collections.abc import Mapping
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lingomart.crawl.dom import (
    find_children,
    find_by_attribute,
    parse_html,
    find_text_nodes,
)
from lingomart.crawl.extract import extract_pages, explode_page_records
from lingomart.functions.casts import parse_code
from lingomart.functions.text import collapse_spaces, empty_if_null
from lingomart.functions.urls import get_query_parameter, strip_query
from lingomart.operators.listings import ROWS_PER_PAGE
from lingomart.operators.skew import join_lookup, keep_max_by

# The site's query parameters. The first two are also the names of form controls.
COUNTRY_PARAMETER = "selCountry"
SORT_PARAMETER = "selOrder"
PAGE_PARAMETER = "Cnt"
PAGE_SIZE_PARAMETER = "nRows"

# The site's option for "any country", and the label of the sort order that the crawl needs.
PLACEHOLDER_LABEL = "- All -"
PLACEHOLDER_VALUE = "null"
LOGIN_SORT_LABEL = "Login Date"

# Every control of the site's search form, in order, with its default value.
FULL_FORM_PARAMETERS = {
    "selX3": "null",
    "selX6": "null",
    COUNTRY_PARAMETER: None,
    "txtCity": "",
    "txtAgeMin": "",
    "txtAgeMax": "",
    "selGender": "null",
    "selIsClass": "null",
    "selX4": "null",
    "selTxtChat": "null",
    "selX13": "null",
    "selFace": "null",
    "txtFName": "",
    "txtDesc": "",
    SORT_PARAMETER: None,
    "txtSrchName": "",
    PAGE_SIZE_PARAMETER: None,
    "BtnSubSrch": "Search",
}

# Fallback for a country or page size that cannot be determined from the URL.
UNDEFINED = "undefined"

COUNTRY, SORT = "country", "sort"
_SELECT_LOCATORS = {COUNTRY: ("id", COUNTRY_PARAMETER), SORT: ("name", SORT_PARAMETER)}
_OPTION_SCHEMA = "control string, pos int, option_label string, option_value string"

Parameters = Mapping[str, str | None]


def extract_form_options(forms: DataFrame) -> DataFrame:
    """Extract the country and sort options of every form, in document order."""
    extracted = extract_pages(
        forms.select("form_id", "html"), _parse_options, _OPTION_SCHEMA
    )
    options = explode_page_records(extracted, position="_record_no").drop("_record_no")
    cleaned_label = F.when(
        F.col("control") == SORT, collapse_spaces(empty_if_null("option_label"))
    )
    return options.withColumn(
        "option_label", cleaned_label.otherwise(F.col("option_label"))
    )


def get_searchable_countries(options: DataFrame) -> DataFrame:
    """Return the country options to search, excluding any with the placeholder label."""
    is_placeholder = F.col("option_label").eqNullSafe(PLACEHOLDER_LABEL)
    return options.filter((F.col("control") == COUNTRY) & ~is_placeholder)


def get_countries_with_codes(options: DataFrame) -> DataFrame:
    """Return the country options a URL can reference, excluding any with the placeholder value."""
    is_placeholder = F.col("option_value").eqNullSafe(PLACEHOLDER_VALUE)
    return options.filter((F.col("control") == COUNTRY) & ~is_placeholder)


def build_option_lookup(options: DataFrame) -> DataFrame:
    """Deduplicate each form control's options by label, keeping the value of the last occurrence.

    If labels share a country ``code``, ``owns_code`` flags the one whose first occurrence is last.
    """
    entries = (
        options.filter(F.col("option_label").isNotNull())
        .repartition("form_id")
        .groupBy("form_id", "control", "option_label")
        .agg(
            F.max_by("option_value", "pos").alias("option_value"),
            F.min("pos").alias("pos"),
        )
        .withColumn(
            "code",
            F.when(F.col("control") == COUNTRY, parse_code(F.col("option_value"))),
        )
    )
    is_last_for_code = F.col("pos") == F.max("pos").over(
        Window.partitionBy("form_id", "code")
    )
    return entries.withColumns(
        {
            "owns_code": F.col("code").isNotNull() & is_last_for_code,
            "n_entries": F.count("*").over(Window.partitionBy("form_id", "control")),
        }
    ).drop("pos")


def get_latest_forms(forms: DataFrame) -> DataFrame:
    """Return the most recently fetched form for each run."""
    return keep_max_by(forms, ["file_stamp"], by=["fetched_at", "form_id"])


def build_run_option_lookups(forms: DataFrame) -> DataFrame:
    """Build the option lookup for each run's latest form, with its ``file_stamp`` and ``url``."""
    latest_forms = get_latest_forms(forms.drop("html")).select(
        "form_id", "file_stamp", "url"
    )
    options = extract_form_options(forms.join(latest_forms, "form_id", "left_semi"))
    return build_option_lookup(options).join(latest_forms, "form_id")


def build_search_frontier(
    forms: DataFrame,
    rows_per_page: int = ROWS_PER_PAGE,
    fixed: Parameters | None = None,
) -> DataFrame:
    """Build the seed URLs for each run's crawl: one search per country, newest logins first.

    ``fixed`` holds additional query parameters, in order. Country, sort order and page size are
    appended unless ``fixed`` sets their position. ``option_value`` is the country's form value.
    """
    control = F.col("control")
    label = F.col("option_label")
    value = F.col("option_value")
    login_sort = F.when((control == SORT) & (label == LOGIN_SORT_LABEL), value)
    parameters = {
        name: F.lit(quote_plus(text or "")) for name, text in (fixed or {}).items()
    } | {
        COUNTRY_PARAMETER: value,
        SORT_PARAMETER: F.max(login_sort).over(Window.partitionBy("form_id")),
        PAGE_SIZE_PARAMETER: F.lit(str(rows_per_page)),
    }
    query = (
        F.concat(F.lit(f"{'&' if position else '?'}{quote_plus(name)}="), text)
        for position, (name, text) in enumerate(parameters.items())
    )
    searches = build_run_option_lookups(forms).withColumn(
        "url", F.concat(strip_query("url"), *query)
    )
    valid_searches = get_searchable_countries(searches).filter(F.col("url").isNotNull())
    return valid_searches.select(
        "file_stamp", label.alias("country"), "url", "option_value"
    )


def extract_url_parameters(pages: DataFrame) -> DataFrame:
    """Extract the country ``code``, page number and page size from each page's URL."""

    def get_parameter(name: str, default: str) -> Column:
        return F.coalesce(get_query_parameter("url", name), F.lit(default))

    return pages.select(
        "page_id",
        "file_stamp",
        parse_code(get_query_parameter("url", COUNTRY_PARAMETER)).alias("code"),
        get_parameter(PAGE_PARAMETER, default="1").alias("page_text"),
        get_parameter(PAGE_SIZE_PARAMETER, default=UNDEFINED).alias("rows_text"),
    )


def add_country_names(pages: DataFrame, forms: DataFrame) -> DataFrame:
    """Enrich ``extract_url_parameters`` output with the country name from the same run's form."""
    countries = get_countries_with_codes(build_run_option_lookups(forms)).filter(
        "owns_code"
    )
    enriched = join_lookup(
        extract_url_parameters(pages),
        countries.select("file_stamp", "code", "option_label"),
        ["file_stamp", "code"],
        spread_by="page_id",
        how="left",
    )
    country = F.coalesce("option_label", F.lit(UNDEFINED)).alias("country")
    return enriched.select("page_id", "code", country, "page_text", "rows_text")


def _parse_options(html: str):
    form = parse_html(html)
    for control, (attribute, name) in _SELECT_LOCATORS.items():
        options = find_children(
            form, find_by_attribute(form, "select", attribute, name), "option"
        )
        for pos, option in enumerate(options, start=1):
            label = next(iter(find_text_nodes(option, [option])), None)
            yield control, pos, label, option.get("value")
