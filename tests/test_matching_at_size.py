"""Tests for the shuffle size and exactness of top-k matching with many candidates."""

from datetime import date, timedelta
from random import Random

import pytest

from lingomart.matching import weekdays
from lingomart.matching.pairs import rank_partners, shortlist
from lingomart.queries import matching, matching_sql
from lingomart.schemas import OPEN_END
from tests.support.metrics import get_shuffle_write_bytes
from tests.support.tables import (
    assert_same_rows,
    june,
    get_executed_plan,
    to_sorted_tuples,
    version,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def make_contact_rows(messages):
    columns = ("contact_id", "sender_id", "receiver_id", "sent_date", "answered")
    return [dict(zip(columns, (i, *message))) for i, message in enumerate(messages)]


def make_bipartite_members(n_members, language_lists):
    """Build dimension rows where every odd user ID is a candidate for every even user ID."""
    return [
        version(
            n,
            n,
            june(1),
            native_language=language_lists[n % 2],
            practicing_language=language_lists[1 - n % 2],
        )
        for n in range(n_members)
    ]


def make_dirty_members():
    """Generate tables with null keys and dates, overlapping versions and malformed language lists."""
    rng = Random(3)
    user_ids = [None, *range(-5, 150)]
    days = [None, *(date(2022, 5, 20) + timedelta(days=n) for n in range(35))]
    language_lists = [
        None,
        "",
        " , ",
        "A",
        "B",
        "a",
        "A,A",
        " B , A",
        "B,,C D",
        "C D",
        "A,B,C D",
        "E|F,A",
    ]
    dim = [
        version(
            n,
            rng.choice(user_ids),
            rng.choice(days),
            rng.choice([OPEN_END, OPEN_END, rng.choice(days)]),
            native_language=rng.choice(language_lists),
            practicing_language=rng.choice(language_lists),
        )
        for n in range(400)
    ]
    logins = [
        {"id": rng.randrange(410), "login_date": rng.choice(days)} for _ in range(700)
    ]
    messages = [
        (
            rng.choice(user_ids),
            rng.choice(user_ids),
            rng.choice(days),
            rng.choice([None, False, True]),
        )
        for _ in range(6000)
    ]
    return {
        "dim_members": dim,
        "fct_logins": logins,
        "member_contacts": make_contact_rows(messages),
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            matching.match_backtest, matching_sql.MATCH_BACKTEST, id="backtest"
        ),
        pytest.param(
            matching.first_day_matches, matching_sql.FIRST_DAY_MATCHES, id="first_day"
        ),
        pytest.param(
            matching.partner_match_by_weekday,
            matching_sql.PARTNER_MATCH_BY_WEEKDAY,
            id="weekday",
        ),
    ],
)
def test_matching_is_exact_with_dirty_and_duplicate_rows(
    spark, tmp_path_factory, query, statement
):
    rows = make_dirty_members()
    original = write_tables(tmp_path_factory.mktemp("once"), rows)
    duplicated = write_tables(
        tmp_path_factory.mktemp("twice"), {name: 2 * rows[name] for name in rows}
    )
    expected = original.sql(statement)
    assert len(expected) > 20
    assert_same_rows(query(spark, duplicated.path), expected)


def test_backtest_ranks_only_for_shortlisted_receivers(spark, tmp_path):
    # All contacts are between candidates who match on 36 language pairs.
    dim = make_bipartite_members(600, ("A,B,C,D,E,F", "G,H,I,J,K,L"))
    contacts = make_contact_rows(
        (n, n ^ 1, june(day)) for n in range(600) for day in range(6, 13)
    )
    tables = write_tables(tmp_path, {"dim_members": dim, "member_contacts": contacts})
    bytes_before = get_shuffle_write_bytes(spark)
    report = matching.match_backtest(spark, tables.path)
    assert_same_rows(report, tables.sql(matching_sql.MATCH_BACKTEST))
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 128 * len(contacts)


def test_large_language_pair_avoids_ranking_all_offers_per_weekday_set(
    spark, tmp_path, monkeypatch
):
    # Each of the 127 non-empty weekday sets occurs four times on each side of the language pair.
    dim = make_bipartite_members(2 * 4 * 127, ("A", "B"))
    logins = [
        {"id": n, "login_date": june(6 + day)}
        for n in range(len(dim))
        for day in range(7)
        if (n % 127 + 1) >> day & 1
    ]
    tables = write_tables(tmp_path, {"dim_members": dim, "fct_logins": logins})
    offer_counts = []

    def shortlist_spy(offers, *args):
        offer_counts.append(offers.count())
        return shortlist(offers, *args)

    monkeypatch.setattr(weekdays, "shortlist", shortlist_spy)
    result = matching.partner_match_by_weekday(spark, tables.path)
    assert_same_rows(result, tables.sql(matching_sql.PARTNER_MATCH_BY_WEEKDAY))
    assert max(offer_counts) < 20 * len(dim)


def test_self_match_does_not_count_toward_weekday_top_k(spark):
    members = spark.sql(
        "SELECT *, array('A') AS natives, array('A') AS practises "
        "FROM VALUES (1, 3), (2, 3), (3, 1) AS t(user_id, weekdays)"
    )
    actual = weekdays.rank_by_shared_weekdays(members, k=2).filter("user_id = 1")
    assert to_sorted_tuples(
        actual, "partner_rank", "partner_id", "shared_weekdays"
    ) == [(1, 2, 2), (2, 3, 1)]


def test_duplicate_partners_are_ranked_in_one_shuffle_after_window_group_limit(spark):
    matches = spark.range(60, numPartitions=3).selectExpr(
        "id % 2 AS user_id", "nullif(id % 5, 4) AS partner_id"
    )
    ranked = rank_partners(matches, ["partner_id"], k=2)
    _, *pre_shuffle_stages = get_executed_plan(ranked).split("Exchange")
    assert ["WindowGroupLimit" in stage for stage in pre_shuffle_stages] == [True]
    assert to_sorted_tuples(ranked, *ranked.columns) == [
        (0, 1, 1),
        (0, 2, 2),
        (1, 1, 0),
        (1, 2, 2),
    ]


def test_first_day_matches_shuffle_is_bounded_for_many_small_language_pairs(
    spark, tmp_path
):
    rng = Random(4)
    languages = [f"Language {number}" for number in range(30)]
    dim = [
        version(
            n,
            n,
            june(rng.randint(1, 28)),
            native_language=",".join(rng.sample(languages, 2)),
            practicing_language=",".join(rng.sample(languages, 3)),
        )
        for n in range(1500)
    ]
    logins = [
        {"id": row["id"], "login_date": june(day)}
        for row in dim
        for day in rng.sample(range(1, 29), 8)
    ]
    tables = write_tables(tmp_path, {"dim_members": dim, "fct_logins": logins})
    bytes_before = get_shuffle_write_bytes(spark)
    result = matching.first_day_matches(spark, tables.path)
    assert_same_rows(result, tables.sql(matching_sql.FIRST_DAY_MATCHES))
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 3000 * len(dim)
