"""Test the crawl queries against their pure-Python reference implementations."""

import pytest

from lingomart.crawl.extract import list_links
from lingomart.queries import crawl, streams
from lingomart.schemas import LISTING_FIELDS
from tests.support import plain_crawl as plain
from tests.support.tables import assert_same_rows, to_dicts, to_sorted_tuples

QUERIES = [
    crawl.extract_profiles,
    streams.stream_page_extraction,
    crawl.id_from_link,
    crawl.split_location,
    crawl.join_languages,
    crawl.page_tail_login,
    crawl.next_page_links,
    crawl.pages_within_cutoff,
    crawl.crawl_reachability,
    crawl.crawl_to_landing,
    crawl.crawl_completeness,
    crawl.form_options,
    crawl.drop_placeholder_options,
    crawl.option_dictionary,
    crawl.search_frontier,
    crawl.page_country_lookup,
    crawl.custom_extractor,
    crawl.land_extracted_records,
    crawl.recrawl_plan,
]


def assert_columns_match(result, expected):
    columns = result.column_names
    assert_same_rows(
        result, [{name: row[name] for name in columns} for row in expected]
    )


def extracted(tables):
    return [
        {
            **page,
            **(row or dict.fromkeys(LISTING_FIELDS)),
            "row_pos": position,
            "is_bad": not row,
        }
        for page in tables.rows("result_pages")
        for position, row in enumerate(plain.records(page["html"]), start=1)
    ]


def get_latest_forms(tables):
    return plain.latest(tables.rows("search_forms"), "file_stamp", tie_break="form_id")


def test_extract_profiles(results, tables):
    assert_columns_match(results[crawl.extract_profiles], extracted(tables))


def test_stream_page_extraction(results, tables):
    valid_rows = [row for row in extracted(tables) if not row["is_bad"]]
    assert_columns_match(results[streams.stream_page_extraction], valid_rows)


@pytest.mark.parametrize(
    "query", [crawl.id_from_link, crawl.split_location, crawl.join_languages]
)
def test_field_extraction_matches_full_record_extraction(results, tables, query):
    rows_by_key = {
        (row["page_id"], row["row_pos"]): row for row in to_dicts(results[query])
    }
    records = extracted(tables)
    assert len(rows_by_key) == len(records)
    for record in (record for record in records if not record["is_bad"]):
        row = rows_by_key[record["page_id"], record["row_pos"]]
        assert all(row[name] == record[name] for name in row.keys() & LISTING_FIELDS)


def test_extracts_location_and_languages_from_valid_and_malformed_rows(results, tables):
    expected = [
        {
            "page_id": page["page_id"],
            "row_pos": position,
            "country": [*plain.extract_cell_lines(row, "Country(City)"), None][0],
            "city": [
                *plain.extract_cell_lines(row, "Country(City)")[1:],
                "not provided",
            ][0],
            "native_language": ",".join(
                plain.extract_cell_lines(row, "Native Language")
            ),
            "practicing_language": ",".join(
                plain.extract_cell_lines(row, "Practicing Language")
            ),
        }
        for page in tables.rows("result_pages")
        for position, row in enumerate(plain.result_rows(page["html"]), start=1)
    ]
    assert_columns_match(results[crawl.split_location], expected)
    assert_columns_match(results[crawl.join_languages], expected)


def test_page_tail_login(results, tables):
    pages = plain.summaries(tables.rows("result_pages"))
    expected = [{**page, "n_rows": len(page["rows"])} for page in pages]
    assert_columns_match(results[crawl.page_tail_login], expected)


@pytest.mark.parametrize(
    "query, plain_version",
    [
        (crawl.next_page_links, plain.summaries),
        (crawl.pages_within_cutoff, plain.within_cutoff),
        (crawl.crawl_reachability, plain.reachability),
        (crawl.crawl_to_landing, plain.landed),
    ],
)
def test_pagination_queries_match_reference(results, tables, query, plain_version):
    assert_columns_match(results[query], plain_version(tables.rows("result_pages")))


def test_crawl_completeness(results, tables):
    expected = []
    for fetches in plain.group_pages_by_search(tables.rows("result_pages")):
        pages = plain.latest(fetches, "page_no")
        page_numbers = {page["page_no"] for page in pages}
        rows = [row for page in pages for row in page["rows"]]
        expected.append(
            {
                **pages[0],
                "n_fetches": len(fetches),
                "n_pages": len(pages),
                "last_page": max(page_numbers),
                "n_missing": len(set(range(1, max(page_numbers))) - page_numbers),
                "n_records": len(rows) - rows.count(None),
                "n_bad": rows.count(None),
                "n_empty": sum(not page["rows"] for page in pages),
                "reached_cutoff": any(page["is_stale"] for page in pages),
            }
        )
    assert_columns_match(results[crawl.crawl_completeness], expected)


def test_form_options(results, tables):
    options = [
        {
            **form,
            "control": control,
            "pos": pos,
            "option_label": label,
            "option_value": value,
        }
        for form in tables.rows("search_forms")
        for control, pairs in plain.options(form["html"]).items()
        for pos, (label, value) in enumerate(pairs, start=1)
    ]
    assert_columns_match(results[crawl.form_options], options)
    country_options = [row for row in options if row["control"] == "country"]
    search_options = [
        {**row, "used_for": "search"}
        for row in country_options
        if row["option_label"] != "- All -"
    ]
    label_options = [
        {**row, "used_for": "label"}
        for row in country_options
        if row["option_value"] != "null"
    ]
    assert_columns_match(
        results[crawl.drop_placeholder_options], search_options + label_options
    )


def test_option_dictionary(results, tables):
    expected = []
    for form in tables.rows("search_forms"):
        values_by_label, labels_by_code = plain.parse_form_lookups(form["html"])
        for control, entries in values_by_label.items():
            for label, value in entries.items():
                code = plain.code(value) if control == "country" else None
                expected.append(
                    {
                        "form_id": form["form_id"],
                        "control": control,
                        "option_label": label,
                        "option_value": value,
                        "code": code,
                        "owns_code": labels_by_code.get(code) == label,
                        "n_entries": len(entries),
                    }
                )
    assert_same_rows(results[crawl.option_dictionary], expected)


def test_search_frontier(results, tables):
    expected = []
    for form in get_latest_forms(tables):
        values_by_label, _ = plain.parse_form_lookups(form["html"])
        sort_order = values_by_label["sort"].get("Login Date")
        for label, value in values_by_label["country"].items():
            if label != "- All -" and None not in (value, sort_order):
                url = f"{form['url'].split('?')[0]}?selCountry={value}&selOrder={sort_order}&nRows=250"
                expected.append(
                    {"file_stamp": form["file_stamp"], "country": label, "url": url}
                )
    assert_same_rows(results[crawl.search_frontier], expected)


def test_page_country_lookup(results, tables):
    labels_by_stamp = {
        form["file_stamp"]: plain.parse_form_lookups(form["html"])[1]
        for form in get_latest_forms(tables)
    }
    expected = [
        {
            "page_id": page["page_id"],
            "code": (
                code := plain.code(plain.get_query_param(page["url"], "selCountry"))
            ),
            "country": labels_by_stamp.get(page["file_stamp"], {}).get(
                code, "undefined"
            ),
            "page_text": plain.get_query_param(page["url"], "Cnt", "1"),
            "rows_text": plain.get_query_param(page["url"], "nRows", "undefined"),
        }
        for page in tables.rows("result_pages")
    ]
    assert_same_rows(results[crawl.page_country_lookup], expected)


def test_custom_extractor(results, tables):
    expected = [
        {"page_id": page["page_id"], "pos": pos, "href": href}
        for page in tables.rows("pages")
        for pos, href in enumerate(plain.links(page["html"]), start=1)
    ]
    assert_same_rows(results[crawl.custom_extractor], expected)


def test_land_extracted_records(results, tables):
    expected = [
        {
            **page,
            "file_name": f"links_{page['file_stamp']}.csv",
            "pos": pos,
            "href": href or None,
        }
        for page in tables.rows("result_pages")
        for pos, (href,) in enumerate(list_links(page["html"] or ""), start=1)
    ]
    assert_columns_match(results[crawl.land_extracted_records], expected)


def test_recrawl_plan(results, tables):
    query_string_template = (
        "?selX3=null&selX6=null&selCountry={}&txtCity=&txtAgeMin=&txtAgeMax=&selGender=null"
        "&selIsClass=null&selX4=null&selTxtChat=null&selX13=null&selFace=null&txtFName=&txtDesc="
        "&selOrder={}&txtSrchName=&nRows=250&BtnSubSrch=Search"
    )
    pages = tables.rows("result_pages")
    fetched_keys = {(page["file_stamp"], page["url"]) for page in pages}
    reasons = {}
    for form in get_latest_forms(tables):
        file_stamp, (values_by_label, _) = form["file_stamp"], plain.parse_form_lookups(
            form["html"]
        )
        searched_countries = {
            plain.get_query_param(url, "selCountry")
            for page_stamp, url in fetched_keys
            if page_stamp == file_stamp
        }
        sort_order = (
            values_by_label["sort"].get("Login Date") if searched_countries else None
        )
        for label, value in values_by_label["country"].items():
            if (
                label != "- All -"
                and None not in (value, sort_order)
                and value not in searched_countries
            ):
                url = form["url"].split("?")[0] + query_string_template.format(
                    value, sort_order
                )
                reasons[file_stamp, url] = "unsearched"
    for page in (page for page in plain.within_cutoff(pages) if page["kept"]):
        if (
            page["next_url"]
            and (page["file_stamp"], page["next_url"]) not in fetched_keys
        ):
            reasons[page["file_stamp"], page["next_url"]] = "unfollowed"
        if page["tail_login"] is None:
            reasons[page["file_stamp"], page["url"]] = "unreadable"
    actual = to_sorted_tuples(
        results[crawl.recrawl_plan], "file_stamp", "url", "reason"
    )
    assert actual == sorted((*key, reason) for key, reason in reasons.items())
