"""Tests for matching jobs with no SQL equivalent, validated against all candidate pairs."""

from collections import Counter
from itertools import accumulate
from random import Random

from lingomart.matching import counts
from lingomart.matching.circles import pair_one_to_one
from lingomart.matching.interests import match_by_interests
from lingomart.queries import dataset, matching
from lingomart.queries.matching_sql import (
    CANDIDATE_PAIRS,
    INTEREST_SIMILARITIES,
    PARTNER_CANDIDATE_COUNTS,
)
from lingomart.queries.shared_sql import members
from tests.support.metrics import get_shuffle_write_bytes
from tests.support.plain_loads import group_rows
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    june,
    to_sorted_tuples,
    version,
    write_tables,
)

QUERIES = [
    matching.one_to_one_pairing,
    matching.match_communities,
    matching.approx_interest_partners,
]


def get_member_ids(tables):
    return [
        user_id
        for (user_id,) in to_sorted_tuples(tables.sql(f"FROM {members()}"), "user_id")
    ]


def get_candidate_pairs(tables):
    return set(to_sorted_tuples(tables.sql(CANDIDATE_PAIRS), "user_id", "partner_id"))


def assert_valid_pairing(result, tables):
    rows = to_sorted_tuples(result, "user_id", "partner_id")
    candidates = get_candidate_pairs(tables)
    assert [user_id for user_id, _ in rows] == get_member_ids(tables)
    partners = {user_id: partner for user_id, partner in rows if partner is not None}
    assert set(partners.items()) <= candidates
    assert all(partners[partner] == user_id for user_id, partner in partners.items())
    assert all(
        user_id in partners or partner in partners for user_id, partner in candidates
    )


def test_pairing_is_symmetric_and_maximal(results, tables):
    assert_valid_pairing(results[matching.one_to_one_pairing], tables)


def test_pairing_with_multiple_buckets_is_valid_and_deterministic(spark, awkward):
    dim = dataset.dimension(spark, awkward.path)
    pairing = pair_one_to_one(dim, table_size=4)
    assert_valid_pairing(pairing, awkward)
    assert_same_rows(pair_one_to_one(dim.repartition(3), table_size=4), pairing)


def test_communities_are_connected_components_of_candidate_graph(results, tables):
    component_ids = {user_id: user_id for user_id in get_member_ids(tables)}
    edges = get_candidate_pairs(tables)
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    sizes = Counter(component_ids.values())
    result = results[matching.match_communities]
    expected = [(user_id, root, sizes[root]) for user_id, root in component_ids.items()]
    assert to_sorted_tuples(result, *result.column_names) == expected


def assert_good_interest_partners(result, tables):
    exact = to_dicts(tables.sql(INTEREST_SIMILARITIES))
    similarity = {
        (row["user_id"], row["partner_id"]): row["similarity"] for row in exact
    }
    actual = to_dicts(result)
    for rows in group_rows(actual, "user_id").values():
        rows.sort(key=lambda row: (-row["similarity"], row["partner_id"]))
        assert [row["partner_rank"] for row in rows] == [1, 2, 3][: len(rows)]
        assert len({row["partner_id"] for row in rows}) == len(rows)
    assert all(
        row["similarity"] == similarity[row["user_id"], row["partner_id"]]
        for row in actual
    )
    optimal_total = sum(
        sum(sorted(row["similarity"] for row in rows)[-3:])
        for rows in group_rows(exact, "user_id").values()
    )
    assert sum(row["similarity"] for row in actual) >= 0.95 * optimal_total


def test_interest_partners_are_near_optimal(results, tables):
    assert_good_interest_partners(results[matching.approx_interest_partners], tables)


def test_interest_partners_are_near_optimal_on_large_sample(spark, large_sample):
    result = matching.approx_interest_partners(spark, large_sample.path)
    assert_good_interest_partners(result, large_sample)


def write_member_tables(folder, profiles):
    columns = ("native_language", "practicing_language", "description")
    rows = [
        version(n, n, june(1), **dict(zip(columns, profile)))
        for n, profile in enumerate(profiles)
    ]
    return write_tables(folder, {"dim_members": rows})


def test_undersized_candidate_lists_grow_for_long_descriptions(spark, tmp_path):
    rng = Random(1)
    words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(1000)]
    zipf_weights = list(accumulate(1 / rank for rank in range(1, len(words) + 1)))
    texts = (
        rng.choices(words, cum_weights=zipf_weights, k=rng.randint(20, 60))
        for _ in range(1500)
    )
    tables = write_member_tables(
        tmp_path, [("A", "A", " ".join(text)) for text in texts]
    )
    result = match_by_interests(
        dataset.dimension(spark, tables.path), list_size=1, min_share=0.97
    )
    assert_good_interest_partners(result, tables)


def test_candidate_counts_match_sql_for_long_language_lists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(counts, "PROFILES_PER_BLOCK", 16)
    rng = Random(2)
    languages = [f"L{number}" for number in range(60)]

    def sample_languages(*sizes):
        return ",".join(
            ["Shared"] * rng.randrange(2) + rng.sample(languages, rng.choice(sizes))
        )

    profiles = [
        (sample_languages(0, 1, 4, 5, 30, 60), sample_languages(0, 2, 3, 3, 60))
        for _ in range(80)
    ]
    tables = write_member_tables(tmp_path, profiles + profiles[:20])
    result = matching.partner_candidate_counts(spark, tables.path)
    assert_same_rows(result, tables.sql(PARTNER_CANDIDATE_COUNTS))


def test_backtest_shuffle_is_bounded_for_non_candidate_contacts(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Odd and even user IDs match on 36 language pairs, but all contacts are odd-odd or even-even.
    language_lists = ("A,B,C,D,E,F", "G,H,I,J,K,L")
    ids = range(600)
    dim = [
        version(
            n,
            n,
            june(1),
            native_language=language_lists[n % 2],
            practicing_language=language_lists[1 - n % 2],
        )
        for n in ids
    ]
    messages = [(n, (n + 2) % len(ids), june(day)) for n in ids for day in range(6, 13)]
    columns = ("contact_id", "sender_id", "receiver_id", "sent_date")
    contacts = [dict(zip(columns, (i, *message))) for i, message in enumerate(messages)]
    tables = write_tables(tmp_path, {"dim_members": dim, "member_contacts": contacts})
    bytes_before = get_shuffle_write_bytes(spark)
    report = matching.match_backtest(spark, tables.path)
    assert to_sorted_tuples(report, "week_start", "fit", "n_contacts") == [
        (june(6), "no_fit", 4200)
    ]
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 128 * len(contacts)
