"""Extract member records from search result pages.

Python only locates the text nodes of each result row. Column expressions map those nodes to fields
and clean the values.
"""

from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lingomart.crawl.dom import (
    get_attribute_values,
    find_children,
    find_by_attribute,
    parse_html,
    find_text_nodes,
)
from lingomart.crawl.extract import extract_pages
from lingomart.crawl.links import resolve_url
from lingomart.functions.casts import parse_login_date
from lingomart.functions.languages import join_languages
from lingomart.functions.text import (
    collapse_spaces,
    id_from_link,
    split_location,
    strip,
)
from lingomart.schemas import LISTING_FIELDS

# The class names, link target and cell headings that the site's markup uses.
RESULT_TABLE_CLASS = "TblSrchResults"
MEMBER_CELL_CLASS = "userdata"
PAGING_LINK_CLASS = "PageArrow"
MEMBER_LINK_TARGET = "MemberInfo"
DESCRIPTION_HEADING = "Description"
LIST_HEADINGS = {
    "location": "Country(City)",
    "native": "Native Language",
    "practised": "Practicing Language",
}

_ROW_PARTS = ("links", "link_texts", "logins", "images", *LIST_HEADINGS, "descriptions")
_ROW_SCHEMA = StructType(
    [StructField(part, ArrayType(StringType())) for part in _ROW_PARTS]
)
_PAGE_SCHEMA = StructType(
    [
        StructField("rows", ArrayType(_ROW_SCHEMA)),
        StructField("last_link", StringType()),
    ]
)


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Parse every page once for all downstream jobs.

    ``html`` is replaced by ``rows`` (the raw text nodes of each result row), ``n_rows``, ``n_bad``,
    ``tail_login`` (the last row's login date), ``last_link`` (the absolute URL of the last
    pagination link) and ``error``.
    """
    extracted = extract_pages(pages, _parse_page, _PAGE_SCHEMA, arguments=["url"])
    parsed = extracted.select("*", F.inline_outer("records")).drop("records")
    rows = F.coalesce("rows", F.array())
    last_row = F.try_element_at(rows, F.lit(-1))
    return parsed.withColumns(
        {
            "n_rows": F.array_size(rows),
            "n_bad": F.array_size(
                F.filter(rows, lambda row: _rejection_reason(row).isNotNull())
            ),
            "tail_login": F.when(
                _rejection_reason(last_row).isNull(),
                parse_login_date(F.get(last_row["logins"], 0)),
            ),
        }
    )


def explode_raw_rows(parsed: DataFrame) -> DataFrame:
    """Return ``page_id``, ``row_pos``, ``file_stamp`` and the text nodes (``row``) per result row."""
    rows = parsed.select(
        "page_id", "file_stamp", F.posexplode("rows").alias("index", "row")
    )
    return rows.select(
        "page_id", (F.col("index") + 1).alias("row_pos"), "file_stamp", "row"
    )


def extract_member_records(parsed: DataFrame) -> DataFrame:
    """Extract the nine text fields of each result row. Invalid rows get nulls and a ``reason``."""
    return _extract_member_fields(
        explode_raw_rows(parsed).withColumn("reason", _rejection_reason(F.col("row")))
    )


def extract_records_and_failures(parsed: DataFrame) -> DataFrame:
    """Extract member records, plus a row with a null ``row_pos`` per page that failed to parse."""
    rows = parsed.select("*", F.posexplode_outer("rows").alias("index", "row"))
    return _extract_member_fields(
        rows.filter(
            F.col("index").isNotNull() | F.col("error").isNotNull()
        ).withColumns(
            {
                "row_pos": F.col("index") + 1,
                "reason": F.coalesce("error", _rejection_reason(F.col("row"))),
            }
        )
    )


def _extract_member_fields(rows: DataFrame) -> DataFrame:
    country, city = split_location("row.location")
    fields = {
        "city": city,
        "country": country,
        "description": F.coalesce(
            collapse_spaces(F.get("row.descriptions", 0)), F.lit("")
        ),
        "image_url": F.get("row.images", 0),
        "last_login": F.get("row.logins", 0),
        "name": strip(_get_name_node(F.col("row"))),
        "native_language": join_languages("row.native"),
        "practicing_language": join_languages("row.practised"),
        "user_id": id_from_link(F.get("row.links", 0)),
    }
    is_valid = F.col("reason").isNull()
    values = (F.when(is_valid, fields[name]).alias(name) for name in LISTING_FIELDS)
    return rows.select("page_id", "row_pos", "file_stamp", *values, "reason")


def _get_name_node(row: Column) -> Column:
    # Skip the first text node, which is the whitespace next to the photo.
    return F.get(row["link_texts"], 1)


def _rejection_reason(row: Column) -> Column:
    is_missing_country = F.array_size(row["location"]) == 0
    return F.when(_get_name_node(row).isNull(), "no_name").when(
        is_missing_country, "no_country"
    )


def _parse_page(html: str, url: str) -> list[dict]:
    page = parse_html(html)
    rows = find_children(
        page, find_by_attribute(page, "table", "class", RESULT_TABLE_CLASS), "tr"
    )
    paging_links = get_attribute_values(
        find_by_attribute(page, "a", "class", PAGING_LINK_CLASS), "href"
    )
    last_link = resolve_url(url or "", paging_links[-1]) if paging_links else None
    return [{"rows": [_extract_row_parts(row) for row in rows], "last_link": last_link}]


def _extract_row_parts(row: Element) -> dict[str, list[str]]:
    parts = {part: [] for part in _ROW_PARTS}
    for cell in row.iter("td"):
        if MEMBER_CELL_CLASS in cell.get("class", ""):
            links = find_by_attribute(cell, "a", "href", MEMBER_LINK_TARGET)
            parts["links"] += get_attribute_values(links, "href")
            parts["link_texts"] += find_text_nodes(cell, links)
            parts["logins"] += find_text_nodes(
                cell, find_children(cell, cell.iter("small"), "font")
            )
            parts["images"] += get_attribute_values(cell.iter("img"), "src")
        heading = cell.get("data-th")
        if not heading:
            continue
        if DESCRIPTION_HEADING in heading:
            parts["descriptions"] += find_text_nodes(cell, cell.iter("span"))
        for part, list_heading in LIST_HEADINGS.items():
            if list_heading in heading:
                inner_cells = list(cell.iter("td"))[1:]
                parts[part] += find_text_nodes(
                    cell, find_children(cell, inner_cells, "div")
                )
    return parts
