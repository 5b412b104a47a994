"""Unit tests for column expressions. Malformed inputs are synthetic."""

from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lingomart.functions import casts, dates, languages, text, urls


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_cases(function, cases):
        inputs, expected = zip(*cases)
        df = spark.createDataFrame(pa.table({"value": inputs})).select(
            function(F.col("value"))
        )
        assert list(zip(inputs, (row[0] for row in df.collect()))) == list(
            zip(inputs, expected)
        )

    return assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip,
        [
            ("\u00a0\t a \u3000b\r\n\u0085", "a \u3000b"),
            ("\u200ba\u200b", "\u200ba\u200b"),
            (" \n", ""),
            (None, None),
            ("a" + " " * 200_000 + "b ", "a" + " " * 200_000 + "b"),
        ],
    )


def test_collapse_spaces_preserves_non_breaking_spaces(check):
    check(
        text.collapse_spaces,
        [(" a\t\r\n b\u00a0 ", "a b\u00a0"), ("\n", ""), (None, None)],
    )


def test_listing_field_rules(check):
    check(
        text.id_from_link,
        [("m.asp?a=1&id= 7 ", " 7 "), ("m.asp", "m.asp"), ("id=", "")],
    )
    check(
        lambda lines: F.array(*text.split_location(lines)),
        [([" Oz ", " ", "x"], ["Oz", ""]), (["Oz"], ["Oz", "not provided"])],
    )
    check(languages.join_languages, [([" b ", "\n", "a", "b"], "b,,a,b"), ([], "")])


def test_language_set_trims_spaces_and_preserves_case(check):
    check(
        languages.language_set, [(" b,a,,b ,A,\ta", ["\ta", "A", "a", "b"]), (None, [])]
    )


def test_parse_id(check):
    valid = [(" +007 ", 7), ("-9223372036854775808", -(2**63)), ("0" * 40 + "1", 1)]
    invalid = [
        "9223372036854775808",
        "1.0",
        "1e3",
        "",
        " ",
        "\t1",
        "1\n",
        "1 2",
        "+",
        "٣",
        None,
    ]
    check(casts.parse_id, valid + [(value, None) for value in invalid])


def test_parse_login_date(check):
    valid = ["June 5, 2022", "  JUNE  05,   2022 ", "jun 5, 2022", " 2022-06-05"]
    invalid = [
        "June 31, 2022",
        "Junely 5, 2022",
        "2022-6-5",
        "2022",
        "0000-01-01",
        "June 5, 22",
        "",
    ]
    cases = [(value, date(2022, 6, 5)) for value in valid] + [
        (value, None) for value in invalid
    ]
    check(casts.parse_login_date, cases)
    check(casts.format_login_date, [(date(2022, 6, 5), "June 05, 2022"), (None, None)])


def test_get_query_parameter(check):
    check(
        lambda url: urls.get_query_parameter(url, "Cnt"),
        [
            ("http://h/p?Cnt=&x=1&Cnt=2&Cnt=3", "2"),
            ("http://h/p?cnt=1&xCnt=2", None),
            ("http://h/a b?Cnt=a+b%26%C3%A9%zz%", "a b&é%zz%"),
            ("http://h/p?x=1#y&Cnt=2", None),
            ("http://h/p&Cnt=1", None),
            ("http://h/p?x=?Cnt=1", None),
        ],
    )


def test_parse_storage_uri(check):
    check(
        lambda uri: F.array(*urls.parse_storage_uri(uri)),
        [
            ("s3://b/o#1?v=2", ["b", "/o#1"]),
            ("s3://b", ["b", ""]),
            ("/local/a%20b", ["", "/local/a%20b"]),
            (None, [None, None]),
        ],
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Australia/Sydney"])
def test_local_date_ignores_session_time_zone(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    # This midnight in Shanghai coincides with the end of daylight saving time in Sydney.
    before, after = (
        datetime(2022, 4, 2, hour, 30, tzinfo=timezone.utc) for hour in (15, 16)
    )
    check(dates.local_date, [(before, date(2022, 4, 2)), (after, date(2022, 4, 3))])
