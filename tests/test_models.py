"""Tests for model output completeness, holdout performance and leakage of future data."""

import heapq
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lingomart.matching.pairs import LANGUAGE_FIELDS
from lingomart.models import activity, languages, partners
from lingomart.models.logistic import LogisticModel, fit_logistic
from lingomart.models.store import store_with_report
from lingomart.operators import skew
from lingomart.operators.history import get_current_profiles
from lingomart.queries import dataset, models
from lingomart.queries.dataset import LAST_LOADED_DAY, AS_OF_DAY
from lingomart.queries.matching_sql import CANDIDATE_PAIRS, PARTNER_MATCH
from lingomart.queries.models import FORECAST_CUTOFF
from lingomart.queries.shared_sql import LOGINS, days, members, valid_on
from tests.support.plain_loads import group_rows
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    get_executed_plan,
    to_sorted_tuples,
)

QUERIES = [
    models.learned_partner_ranking,
    models.return_login_model,
    models.login_volume_forecast,
    models.member_segments,
    models.native_language_model,
    models.next_language_recommender,
]
FORECAST_CUTOFF_SQL = f"DATE '{FORECAST_CUTOFF}'"
WEEKDAY_COUNTS_SQL = f"""
SELECT user_id, [{", ".join(f"count(*) FILTER (isodow(login_date) = {n})" for n in range(1, 8))}]
    AS habit
FROM {LOGINS} GROUP BY user_id ORDER BY count(*), user_id
"""


def warehouse(spark, tables):
    return dataset.facts(spark, tables.path), dataset.dimension(spark, tables.path)


def distances_to_means(weekday_counts, segments):
    """Return each vector's squared distances to all segment centroids and to its own centroid."""
    labels, index = np.unique(segments, return_inverse=True)
    centroids = np.array(
        [weekday_counts[segments == label].mean(axis=0) for label in labels]
    ).reshape(-1, 7)
    distances = ((weekday_counts[:, None] - centroids) ** 2).sum(axis=2)
    return distances, distances[np.arange(len(weekday_counts)), index]


def get_habits_and_segments(result, tables):
    expected = to_dicts(tables.sql(WEEKDAY_COUNTS_SQL))
    rows_by_user = {row["user_id"]: row for row in to_dicts(result)}
    assert len(rows_by_user) == len(expected)
    weekday_counts = np.array([row["habit"] for row in expected]).reshape(-1, 7)
    return weekday_counts, [rows_by_user[row["user_id"]] for row in expected]


def test_return_model_scores_every_member_seen_by_cutoff(results, tables):
    result = results[models.return_login_model]
    expected = f"""SELECT user_id, bool_or(login_date - {FORECAST_CUTOFF_SQL} BETWEEN 1 AND 7) AS returned
        FROM {LOGINS} GROUP BY user_id HAVING min(login_date) <= {FORECAST_CUTOFF_SQL}"""
    assert_same_rows(result.drop("probability"), tables.sql(expected))
    assert all(0 <= row["probability"] <= 1 for row in to_dicts(result))


def test_return_model_beats_both_baselines(spark, large_sample):
    predictions = activity.predict_returns(
        *warehouse(spark, large_sample), FORECAST_CUTOFF
    )
    report = activity.return_report(predictions).first()
    assert report.auc > report.baseline_auc
    assert report.squared_error < report.baseline_squared_error


def test_forecast_covers_every_known_country_and_day(results, tables):
    result = results[models.login_volume_forecast]
    expected = f"""
        WITH grid AS (
            SELECT {days(f"({FORECAST_CUTOFF_SQL} + 1)", f"({FORECAST_CUTOFF_SQL} + 7)")} AS login_date, country
            FROM (SELECT DISTINCT country FROM {LOGINS} WHERE login_date <= {FORECAST_CUTOFF_SQL})
        )
        SELECT login_date, country, count(user_id) AS actual
        FROM grid LEFT JOIN {LOGINS} USING (login_date, country) GROUP BY ALL"""
    assert_same_rows(result.drop("forecast"), tables.sql(expected))
    assert all(0 <= row["forecast"] < float("inf") for row in to_dicts(result))


def test_forecast_beats_recent_mean_baseline_over_six_weeks(spark, large_sample):
    # Daily counts are mostly noise, so the baseline can be slightly better in any single week.
    cutoffs = [FORECAST_CUTOFF - weeks * activity.WEEK for weeks in range(6)]
    facts, dim = warehouse(spark, large_sample)
    forecasts = (activity.forecast_logins(facts, dim, cutoff) for cutoff in cutoffs)
    reports = [activity.forecast_report(forecast).first() for forecast in forecasts]
    assert sum(report.error for report in reports) < sum(
        report.baseline_error for report in reports
    )
    assert all(report.error <= 1.1 * report.baseline_error for report in reports)


@pytest.mark.parametrize(
    "model, outcome",
    [(activity.predict_returns, "returned"), (activity.forecast_logins, "actual")],
)
def test_logins_after_cutoff_do_not_leak_into_predictions(
    spark, sample, model, outcome
):
    facts, dim = warehouse(spark, sample)
    as_of_predictions = model(
        facts.filter(F.col("login_date") <= FORECAST_CUTOFF), dim, FORECAST_CUTOFF
    )
    assert_same_rows(
        as_of_predictions.drop(outcome),
        model(facts, dim, FORECAST_CUTOFF).drop(outcome),
    )


def test_segment_distances_match_recomputed_centroids(results, tables):
    weekday_counts, rows = get_habits_and_segments(
        results[models.member_segments], tables
    )
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) <= set(range(6))
    assert [row["n_logins"] for row in rows] == list(weekday_counts.sum(axis=1))
    assert np.allclose(
        [row["distance"] for row in rows],
        distances_to_means(weekday_counts, segments)[1],
    )


def test_segments_converge_and_have_lower_inertia_than_quantile_bins(
    spark, large_sample
):
    weekday_counts, rows = get_habits_and_segments(
        models.member_segments(spark, large_sample.path), large_sample
    )
    all_distances, assigned_distances = distances_to_means(
        weekday_counts, np.array([row["segment"] for row in rows])
    )
    assert np.mean(assigned_distances <= all_distances.min(axis=1)) >= 0.97
    quantile_bins = np.arange(len(weekday_counts)) * 6 // len(weekday_counts)
    assert (
        assigned_distances.sum()
        <= 0.9 * distances_to_means(weekday_counts, quantile_bins)[1].sum()
    )


def test_native_language_model_predicts_known_label_for_all_non_training_members(
    results, tables
):
    result = results[models.native_language_model]
    train_filter = "len(natives) > 0 AND user_id % 5 <> 0"
    expected = f"SELECT user_id, len(natives) > 0 AS held_out FROM {members()} WHERE NOT ({train_filter})"
    assert_same_rows(result.drop("predicted"), tables.sql(expected))
    train_labels = tables.sql(
        f"SELECT unnest(natives) AS predicted FROM {members()} WHERE {train_filter}"
    )
    assert set(to_sorted_tuples(result, "predicted")) <= set(
        to_sorted_tuples(train_labels, "predicted")
    )


def test_native_language_model_beats_country_baseline_without_label_leakage(
    spark, large_sample
):
    _, dim = warehouse(spark, large_sample)
    masked_label = F.when(
        F.col("user_id") % 5 == 0, F.regexp_replace("native_language", "[^, ]", "?")
    )
    masked_dim = dim.withColumn(
        "native_language", masked_label.otherwise(F.col("native_language"))
    )
    predictions = languages.infer_native_languages(masked_dim)
    assert_same_rows(predictions, languages.infer_native_languages(dim))
    report = languages.native_language_report(predictions, dim).first()
    assert report.accuracy > report.baseline_accuracy


def test_recommends_up_to_three_new_languages_per_profile(results, tables):
    profiles = to_dicts(tables.sql("FROM " + members(valid_on(f"DATE '{AS_OF_DAY}'"))))
    practised = {language for profile in profiles for language in profile["practises"]}
    rows_by_user = group_rows(
        to_dicts(results[models.next_language_recommender]), "user_id"
    )
    for profile in profiles:
        rows = rows_by_user.pop((profile["user_id"],), [])
        allowed = practised.difference(profile["natives"], profile["practises"])
        assert sorted(row["lang_rank"] for row in rows) == [1, 2, 3][: len(allowed)]
        assert len({row["lang"] for row in rows} & allowed) == len(rows)
    assert not rows_by_user


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    _, dim = warehouse(spark, large_sample)
    as_of_dim = dim.filter(F.col("effective_date") <= AS_OF_DAY)
    recommendations = languages.recommend_languages(as_of_dim, AS_OF_DAY)
    report = languages.recommendation_report(recommendations, dim, AS_OF_DAY).first()
    assert report.hits > 1.1 * report.baseline_hits


def test_learned_ranking_fills_every_rank_with_a_candidate(results, tables):
    result = results[models.learned_partner_ranking]
    rank_columns = ("user_id", "partner_rank")
    assert to_sorted_tuples(result, *rank_columns) == to_sorted_tuples(
        tables.sql(PARTNER_MATCH), *rank_columns
    )
    pair_columns = ("user_id", "partner_id")
    assert set(to_sorted_tuples(result, *pair_columns)) <= set(
        to_sorted_tuples(tables.sql(CANDIDATE_PAIRS), *pair_columns)
    )


def test_rank_by_model_matches_brute_force_scoring(spark, sample):
    member_weights = {
        "n_logins": 0.5,
        "days_absent": -0.3,
        "n_languages": 0.1,
        "n_words": -0.2,
    }
    pair_weights = {"first_language": 0.4, "same_country": 0.9, "shared_interest": 0.7}
    prefixed_weights = {
        f"{side}.{name}": member_weights[name]
        for side in ("me", "partner")
        for name in member_weights
    }
    facts, dim = warehouse(spark, sample)
    profiles = get_current_profiles(dim, *LANGUAGE_FIELDS, "country", "description")
    features_df = partners.build_member_features(profiles, dim, facts, LAST_LOADED_DAY)
    features_by_user = {row["user_id"]: row for row in to_dicts(features_df)}

    def score_pair(member, partner):
        pair_features = {
            "first_language": member["first_listed"] in partner["natives"],
            "same_country": bool(member["country"])
            and member["country"] == partner["country"],
            "shared_interest": not set(member["words"]).isdisjoint(partner["words"]),
        }
        member_features = (member["traits"], partner["traits"])
        terms = [
            member_weights[name] * math.log1p(features[name])
            for features in member_features
            for name in member_weights
        ]
        return 1 / (
            1
            + math.exp(
                1
                - sum(terms)
                - sum(pair_weights[name] * pair_features[name] for name in pair_weights)
            )
        )

    expected = []
    for (user_id,), pairs in group_rows(
        to_dicts(sample.sql(CANDIDATE_PAIRS)), "user_id"
    ).items():
        candidates = (features_by_user[pair["partner_id"]] for pair in pairs)
        scores = heapq.nlargest(
            3,
            (
                score_pair(features_by_user[user_id], candidate)
                for candidate in candidates
            ),
        )
        for rank, score in enumerate(scores, start=1):
            expected.append({"user_id": user_id, "partner_rank": rank, "score": score})
    ranked = partners.rank_by_model(
        features_df, LogisticModel(-1.0, {**prefixed_weights, **pair_weights}), k=3
    )
    assert_same_rows(ranked.drop("partner_id"), expected)


def test_learned_ranking_beats_latest_login_baseline(spark, large_sample):
    facts, dim = warehouse(spark, large_sample)
    report = partners.train_partner_ranking(dim, facts, LAST_LOADED_DAY).report.first()
    assert report.met_share > report.baseline_met_share


def test_sampled_training_partners_vary_by_member(spark, large_sample):
    facts, dim = warehouse(spark, large_sample)
    profiles = get_current_profiles(dim, *LANGUAGE_FIELDS, "country", "description")
    features_df = partners.build_member_features(profiles, dim, facts, LAST_LOADED_DAY)
    pairs = partners.sample_random_pairs(features_df, n_per_tie=2)
    partner_counts = [
        n for (n,) in to_sorted_tuples(pairs.groupBy("partner_id").count(), "count")
    ]
    assert sum(partner_counts[-50:]) < 0.1 * sum(partner_counts)


def test_non_negative_weight_is_constrained_during_fit_not_clipped(spark):
    df = spark.range(1000).selectExpr("id % 2 AS x", "id % 10 IN (0, 1, 2, 4, 6) AS y")
    model = fit_logistic(df, {"x": df.x}, df.y, not_negative=["x"])
    assert model.weights == {"x": 0.0} and abs(model.intercept) < 0.01


def test_report_is_stored_with_predictions(spark, folder):
    stored = store_with_report(spark.range(3), lambda df: df.groupBy().count(), folder)
    assert (
        stored.count()
        == spark.read.parquet((folder / "report").path).first()["count"]
        == 3
    )


def test_member_and_pair_features_are_never_broadcast(spark, awkward, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    dim = dataset.dimension(spark, awkward.path)
    facts = dataset.facts(spark, awkward.path)
    profiles = get_current_profiles(dim, *LANGUAGE_FIELDS, "country", "description")
    features_df = partners.build_member_features(profiles, dim, facts, LAST_LOADED_DAY)
    model = LogisticModel(0.0, dict.fromkeys(partners._pair_features(), 1.0))
    assert "Broadcast" not in get_executed_plan(
        partners.sample_random_pairs(features_df, n_per_tie=2)
    )
    assert "Broadcast" not in get_executed_plan(
        partners.rank_by_model(features_df, model, k=3)
    )
