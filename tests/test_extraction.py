"""Tests for field extraction rules and malformed HTML. All pages are synthetic."""

import random
import time
from datetime import date, datetime, timezone
from html.parser import HTMLParser

import pytest

from lingomart.crawl.extract import list_links
from lingomart.crawl.forms import extract_form_options
from lingomart.crawl.results import extract_member_records, parse_result_pages
from lingomart.plans.crawl import (
    crawl_to_warehouse,
    land_pages,
    plan_searches,
    run_extractor,
)
from lingomart.schemas import FORM_SCHEMA, LISTING_FIELDS, PAGE_SCHEMA
from lingomart.sources.landing import Landing
from lingomart.sources.warehouse import Warehouse
from tests.support.markup import SEARCH_URL, result_page, result_row, search_form
from tests.support.tables import make_df, to_sorted_tuples

STAMP = date(2022, 8, 1)
FETCH_METADATA = {
    "file_stamp": STAMP,
    "url": SEARCH_URL,
    "fetched_at": datetime(2022, 8, 2, 1, tzinfo=timezone.utc),
}


def pages(spark, *htmls):
    rows = [
        {**FETCH_METADATA, "page_id": n, "search_id": n, "html": html}
        for n, html in enumerate(htmls)
    ]
    return make_df(spark, rows, PAGE_SCHEMA)


def extract(spark, *htmls):
    return extract_member_records(parse_result_pages(pages(spark, *htmls)))


def test_extracts_all_listing_fields(spark):
    html = """<TABLE CLASS=TblSrchResults><tr>
    <td class="userdata gold"><a href="MemberInfo.asp?id=123"> <img src="/123.jpg"></a
    ><a href="MemberInfo.asp?id=9">&nbsp;Ren&eacute; </a>
    <small><font> May 1, 2022</font></small></td>
    <td data-th="Country(City)"><div>not nested</div><table><tr><td><div> Oz <br> Emerald </div>
    </td></tr></table></td>
    <td data-th="Practicing Language"><table><tr><td><div>A<br> <b>bold</b>B<!-- c -->C</div>
    </td></tr></table></td>
    <td data-th="Description"><span> 1 <  2,\n "so" <br>dropped</span></td></tr></table>"""
    assert to_sorted_tuples(extract(spark, html), *LISTING_FIELDS) == [
        (
            "Emerald",
            "Oz",
            '1 < 2, "so"',
            "/123.jpg",
            " May 1, 2022",
            "René",
            "",
            "A,,B,C",
            "123",
        )
    ]


def test_invalid_row_keeps_position_and_does_not_affect_valid_rows(spark):
    advert = "<tr><td>advert</td></tr>"
    rows = [result_row("1"), advert, result_row("3", location=()), result_row("4")]
    assert to_sorted_tuples(
        extract(spark, result_page(rows)), "row_pos", "user_id", "reason"
    ) == [
        (1, "1", None),
        (2, None, "no_name"),
        (3, None, "no_country"),
        (4, "4", None),
    ]


def test_ignores_nested_and_hidden_rows(spark):
    row = result_row()
    ignored_rows = [f"<tbody>{row}</tbody>", f"<!--{row}-->", f"<script>{row}</script>"]
    unclosed_comment_html = f'<table class="TblSrchResults"><!-- {row}{row}'
    assert (
        extract(
            spark, result_page(ignored_rows), unclosed_comment_html, None, ""
        ).count()
        == 0
    )


def test_missing_and_unmatched_end_tags(spark):
    unclosed_row = result_row("1").replace("</td>", "").replace("</tr>", "")
    extra_tags_row = result_row("2").replace("</div>", "</div></div></td></p>")
    html = result_page(
        [unclosed_row, extra_tags_row, result_row("3", description="half way")]
    )
    truncated_html = html[: html.index(" way")]
    assert to_sorted_tuples(
        extract(spark, truncated_html), "user_id", "native_language", "description"
    ) == [
        ("1", "Elvish", "Hi"),
        ("2", "Elvish", "Hi"),
        ("3", "Elvish", "half"),
    ]


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<A HREF=' a&amp;b '><a href><a name=x><a href=c href=d>", [" a&b ", "", "c"]),
        ("<style><a href=1></style><!-- <a href=2> --><script><a href=3>", []),
        ('<![nonsense]><a href="1"><a href="cut', ["1"]),
    ],
)
def test_list_links(html, expected):
    assert [href for (href,) in list_links(html)] == expected


def test_list_links_matches_stdlib_parser_on_malformed_html():
    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            hrefs = [value or "" for name, value in attrs if name == "href"]
            if tag == "a" and hrefs:
                expected.append((hrefs[0],))

    links = [
        "<a href=x/>",
        "<A\nHref = 'p>q'>",
        '<a id="href=no" href="&lt;&#65;"/>',
        "<a href>",
    ]
    non_links = [
        "<abbr href=1>",
        "<a data-href=2>",
        "<p title='<a href=3>'>",
        "</a>",
        "<!DOCTYPE x>",
    ]
    hidden_links = [
        "<!-- <a href=4> -->",
        "<SCRIPT>'<a href=5>'</script >",
        "<style><a href=6></style>",
    ]
    texts = ["1 < 2", "<3", " > ", "it's", '"', "&", "<?php ?>"]
    rng = random.Random(2)
    for _ in range(500):
        html, expected = (
            "".join(rng.choices(links + non_links + hidden_links + texts, k=20)),
            [],
        )
        LinkParser().feed(html)
        assert list_links(html) == expected


def test_unclosed_and_grouped_options(spark):
    html = """<SELECT ID=top_selCountry><option value=1> A<option><optgroup><option value=2>B
    </optgroup><option value="">C &amp; D</select><select name=selOrder><option> x \n y<option>"""
    options_df = extract_form_options(
        make_df(spark, [{"form_id": 1, "html": html}], FORM_SCHEMA)
    )
    assert to_sorted_tuples(
        options_df, "control", "pos", "option_label", "option_value"
    ) == [
        ("country", 1, " A", "1"),
        ("country", 2, None, None),
        ("country", 3, "C & D", ""),
        ("sort", 1, "x y", None),
        ("sort", 2, "", None),
    ]


def test_pages_that_fail_extraction_are_quarantined(spark, folder):
    def extract_numbers(html):
        for word in html.split():
            yield {"number": word if word == "misfit" else int(word)}

    pages_df = pages(spark, "1 2", "3 oops", "misfit", None).select("page_id", "html")
    records_df = run_extractor(
        pages_df, extract_numbers, "number int", folder / "failed"
    )
    assert to_sorted_tuples(records_df, "page_id", "pos", "number") == [
        (0, 1, 1),
        (0, 2, 2),
    ]
    failures = dict(
        to_sorted_tuples(
            spark.read.parquet((folder / "failed").path), "page_id", "error"
        )
    )
    assert failures.keys() == {1, 2}
    assert "oops" in failures[1]


def test_land_pages_returns_paths_and_quarantines_invalid_rows(spark, folder):
    landing = Landing(folder / "landing")
    quarantine = folder / "quarantine"
    first_attempt_df = pages(
        spark, result_page([result_row("1"), result_row("2", name="")])
    )
    assert land_pages(first_attempt_df, landing, quarantine) == {
        STAMP: landing.location(STAMP).path
    }
    quarantined_rows = to_sorted_tuples(
        spark.read.parquet(quarantine.path), "page_id", "row_pos", "reason"
    )
    assert quarantined_rows == [(0, 2, "no_name")]

    land_pages(pages(spark, result_page([result_row("3")])), landing, quarantine)
    assert to_sorted_tuples(landing.read_text(), "user_id") == [("3",)]
    assert spark.read.parquet(quarantine.path).count() == 0


def test_form_without_login_date_sort_option_is_reported(spark, folder):
    later_stamp = date(2022, 8, 2)
    forms = [
        {
            **FETCH_METADATA,
            "form_id": 1,
            "html": search_form([("Oz", "7")], [("Login Date", "4")]),
        },
        {
            **FETCH_METADATA,
            "form_id": 2,
            "html": search_form([("Oz", "7")], []),
            "file_stamp": later_stamp,
        },
    ]
    urls_df, unusable_stamps = plan_searches(make_df(spark, forms, FORM_SCHEMA), folder)
    assert to_sorted_tuples(urls_df, "url") == [
        (f"{SEARCH_URL}?selCountry=7&selOrder=4&nRows=250",)
    ]
    assert unusable_stamps == [later_stamp]


@pytest.mark.parametrize(
    "comment", ["<!-->", "<!--->", "<!---->", "<!-- <a href=no> --!>"]
)
def test_extracts_link_after_empty_or_malformed_comment(comment):
    assert list_links(f'{comment}<a href="a">x</a><!-- -->') == [("a",)]


@pytest.mark.parametrize("stray", ["<p>x</span>", "<div><option>", "<b><td></table>"])
def test_unmatched_tags_are_parsed_in_linear_time(stray):
    start_time = time.process_time()
    assert list_links(stray * (2**20 // len(stray)) + "<a href=end>") == [("end",)]
    assert time.process_time() - start_time < 10


def test_crawl_to_warehouse_supports_custom_extractor_and_path_template(
    spark, folder, tmp_path
):
    def extract_members(html):
        return [
            {"user_id": str(int(text)), "last_login": "2022-07-31"}
            for text in html.split()
        ]

    landing = Landing.of_template(spark, f"{tmp_path}/members_{{stamp}}.csv")
    warehouse = Warehouse(folder / "warehouse")
    pages_df = pages(spark, "1 2", "no number", "3")
    (outcome,) = crawl_to_warehouse(
        pages_df, landing, warehouse, extractor=extract_members
    )
    assert outcome.fact_rows == 3 and (tmp_path / "members_2022-08-01.csv").is_file()
    assert to_sorted_tuples(
        spark.read.parquet((warehouse.quarantine / "pages").path), "page_id"
    ) == [(1,)]
