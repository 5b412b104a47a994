"""Query tests on small datasets with hand-computed expected results. June 6, 2022 is a Monday."""

from datetime import date, timedelta

import pytest

from lingomart.operators.history import build_timeline
from lingomart.queries import matching, reports, warehouse
from lingomart.schemas import OPEN_END
from tests.support.tables import (
    make_dimension_df,
    june,
    make_listing,
    get_executed_plan,
    to_sorted_tuples,
    version,
    write_tables,
)


def speaks(native, practicing):
    return {"native_language": native, "practicing_language": practicing}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a query against the sample tables.

    Member 1 is native in A and practices B. Members 2 to 5 are native in B and practice A,
    until member 3 switches to practicing C.
    """
    versions = [
        version(10, 1, june(6), **speaks("A", "B")),
        version(20, 2, june(6), **speaks("B", "A")),
        version(30, 3, june(7), june(13), **speaks("B", "A")),
        version(31, 3, june(14), **speaks("B", "C")),
        version(40, 4, june(8), **speaks(" B ,B", "C,A")),
        version(50, 5, june(14), **speaks("B", "A")),
    ]
    logins = [(10, 6), (20, 6), (30, 7), (40, 8), (20, 13), (31, 14), (10, 14)]
    contacts = [(1, 3, 7, True), (1, 3, 14, False), (1, 3, 14, True), (1, 3, 15, None)]
    contacts += [(1, 2, 15, False), (2, 4, 15, False), (4, 4, 15, True)]
    rows_by_table = {
        "dim_members": versions,
        "fct_logins": [
            {"id": version_id, "login_date": june(day)} for version_id, day in logins
        ],
        "staged_listings": [
            make_listing(2, june(8), **speaks("B", "A")),
            make_listing(2, june(10), **speaks("B", "C")),
            make_listing(3, june(14), **speaks("B", "D")),
        ],
        "member_contacts": [
            {
                "sender_id": sender_id,
                "receiver_id": receiver_id,
                "sent_date": june(day),
                "answered": answered,
            }
            for sender_id, receiver_id, day, answered in contacts
        ],
    }
    tables = write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)
    return lambda query: query(spark, tables.path)


def test_partners_rank_by_latest_login_with_nulls_last(run):
    matches = to_sorted_tuples(
        run(matching.partner_match), "user_id", "partner_rank", "partner_id"
    )
    assert matches == [(1, 1, 2), (1, 2, 4), (1, 3, 5), (2, 1, 1), (4, 1, 1), (5, 1, 1)]


def test_first_day_matches_ignore_future_data(run):
    matches = to_sorted_tuples(
        run(matching.first_day_matches), "user_id", "partner_id", "partner_login"
    )
    assert matches == [
        (1, 2, june(6)),
        *((n, 1, june(6)) for n in (2, 3, 4)),
        (5, 1, june(14)),
    ]


def test_backtest_classifies_contacts_as_of_previous_day(run):
    result_df = run(matching.match_backtest)
    assert to_sorted_tuples(result_df, *result_df.columns) == [
        (june(6), "no_profile", 1, 1, 1, 1.0),
        (june(13), "no_fit", 1, 1, 0, 0.0),
        (june(13), "offered", 2, 2, 1, 0.5),
        (june(13), "teacher", 1, 0, 0, None),
    ]


def test_login_keeps_member_active_for_seven_days(run):
    result_df = run(reports.active_members)
    counts_by_day = {
        day: counts for day, *counts in to_sorted_tuples(result_df, *result_df.columns)
    }
    assert [counts_by_day[june(day)] for day in (6, 8, 13, 14)] == [
        [2, 2, 2, 2],
        [1, 4, 4, 1],
        [1, 3, 4, 0],
        [2, 4, 4, 0],
    ]


def test_computes_weekly_cohort_retention(run):
    result_df = run(reports.cohort_retention)
    assert to_sorted_tuples(result_df, *result_df.columns) == [
        (june(6), 0, 4, 4, 1.0),
        (june(6), 1, 4, 3, 0.75),
    ]


def test_late_listing_adds_version_only_if_changed_on_new_effective_date(run):
    versions_df = run(warehouse.scd2_late_changes).filter("user_id IN (2, 3)")
    columns = (
        "user_id",
        "effective_date",
        "expiration_date",
        "stored_id",
        "practicing_language",
    )
    assert to_sorted_tuples(versions_df, *columns) == [
        (2, june(6), june(9), 20, "A"),
        (2, june(10), OPEN_END, None, "C"),
        (3, june(7), june(13), 30, "A"),
        (3, june(14), OPEN_END, 31, "C"),
    ]


def test_reports_language_switch_after_seven_days(run):
    result_df = run(reports.language_switch_flows)
    assert to_sorted_tuples(result_df, *result_df.columns) == [("A", "C", 1, 1, 7.0)]


def test_timeline_resolves_deeply_nested_versions_by_latest_effective_date(spark):
    def date_at(offset):
        return date(2000, 1, 1) + timedelta(offset)

    nested_versions = [
        version(n, 1, date_at(n), date_at(19_999 - n)) for n in range(10_000)
    ]
    timeline_df = build_timeline(
        make_dimension_df(spark, *nested_versions, version(-1, 1, date_at(30_000)))
    )
    assert to_sorted_tuples(timeline_df, "valid_from", "valid_to", "id") == [
        *((date_at(n), date_at(n), n) for n in range(9_999)),
        (date_at(9_999), date_at(10_000), 9_999),
        *((date_at(n), date_at(n), 19_999 - n) for n in range(10_001, 20_000)),
        (date_at(30_000), OPEN_END, -1),
    ]
    joins = [
        line for line in get_executed_plan(timeline_df).splitlines() if "Join" in line
    ]
    assert joins and all("block#" in join for join in joins)
