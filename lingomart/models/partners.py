"""Partner ranking with a logistic regression model.

The warehouse has no message data, so the model trains on the closest available proxy label:
whether two candidates were online on the same day during the following week.

The score has three parts: a member term, a partner term, and a weight for each affinity feature
of the pair. Affinity weights are non-negative, so a member's best partners are on the shortlist
for their language pair and shared affinities, and the ranking is exact over all candidates.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.functions.text import empty_if_null
from lingomart.matching.interests import with_interests
from lingomart.matching.pairs import (
    LANGUAGE_FIELDS,
    LANGUAGE_PAIR_KEY,
    as_offers,
    as_seekers,
    rank_partners,
    shortlist,
    with_language_sets,
)
from lingomart.matching.recent import DEFAULT_PARTNERS
from lingomart.models.activity import BASELINE_DAYS, WEEK
from lingomart.models.logistic import Features, LogisticModel, fit_logistic
from lingomart.operators.facts import get_member_facts
from lingomart.operators.history import get_current_profiles, get_profiles_as_of
from lingomart.operators.skew import Lookup, join_aggregate, disable_broadcast
from lingomart.sources.scratch import materialize

# One in every N members is held out of training and used for evaluation.
HOLD_OUT_EVERY = 5

_PROFILE_FIELDS = (*LANGUAGE_FIELDS, "country", "description")
_MEMBER_FEATURES = ("n_logins", "days_absent", "n_languages", "n_words")
_AFFINITY_FEATURES = ("first_language", "same_country", "shared_interest")
_AFFINITY_KEY = (*LANGUAGE_PAIR_KEY, "country", "word")


class PartnerRanking(NamedTuple):
    partners: DataFrame
    model: LogisticModel
    report: DataFrame


def train_partner_ranking(
    dim: DataFrame,
    facts: DataFrame,
    today: date,
    k: int = DEFAULT_PARTNERS,
    examples_per_key: int = 2,
) -> PartnerRanking:
    """Train on a snapshot from a week before ``today``, then rank the current profiles.

    Each member is paired with about ``examples_per_key`` random candidates per language pair and
    affinity combination. This bounds the training set, which would otherwise contain all pairs.

    The report gives the top-1 hit rate for held-out members among their sampled candidates, both
    for the model and for a baseline that picks the most recently active candidate.
    """
    cutoff = today - WEEK
    past_members = build_member_features(
        get_profiles_as_of(dim, cutoff, *_PROFILE_FIELDS), dim, facts, cutoff
    )
    examples = materialize(
        sample_random_pairs(past_members, examples_per_key), "examples"
    )
    label = F.col("me.next_week").bitwiseAND(F.col("partner.next_week")) != 0
    is_holdout = F.pmod(F.hash("user_id"), F.lit(HOLD_OUT_EVERY)) == 0
    model = fit_logistic(
        examples.filter(~is_holdout),
        _pair_features(),
        label,
        not_negative=_AFFINITY_FEATURES,
    )

    def top_ranked_label(score: Column) -> Column:
        return F.max_by(label.cast("int"), F.struct(score, "partner_id"))

    report = (
        examples.filter(is_holdout)
        .groupBy("user_id")
        .agg(
            top_ranked_label(model.log_odds(_pair_features())).alias("model"),
            top_ranked_label(-F.col("partner.days_absent")).alias("baseline"),
        )
        .agg(
            F.count("*").alias("n_held_out"),
            F.avg("model").alias("met_share"),
            F.avg("baseline").alias("baseline_met_share"),
        )
    )
    current_members = build_member_features(
        get_current_profiles(dim, *_PROFILE_FIELDS), dim, facts, today
    )
    return PartnerRanking(rank_by_model(current_members, model, k), model, report)


def rank_by_model(members: DataFrame, model: LogisticModel, k: int) -> DataFrame:
    """Return the top ``k`` candidates by ``score`` per member from ``build_member_features``."""
    pairs = _generate_candidate_pairs(
        members, model.log_odds(_member_features("partner")), k
    )
    scored = pairs.withColumn("score", model.probability(_pair_features()))
    return rank_partners(scored, [F.desc("score"), "partner_id"], k, ["score"])


def build_member_features(
    profiles: DataFrame, dim: DataFrame, facts: DataFrame, cutoff: date
) -> DataFrame:
    """Return profiles with interests and a ``traits`` feature struct, as of the end of ``cutoff``.

    Only ``traits.next_week``, a bitmask of active days in the following week, uses later data.
    """
    days_ago = F.datediff(F.lit(cutoff), "login_date")
    day_bit = F.call_function("shiftleft", F.lit(1), F.abs(days_ago))
    in_date_range = F.col("login_date").between(
        F.date_sub(F.lit(cutoff), BASELINE_DAYS - 1), cutoff + WEEK
    )
    activity = (
        get_member_facts(facts.filter(in_date_range), dim)
        .groupBy("user_id")
        .agg(
            F.bit_count(F.bit_or(F.when(days_ago >= 0, day_bit))).alias("n_logins"),
            F.min(F.when(days_ago >= 0, days_ago)).alias("days_absent"),
            F.bit_or(F.when(days_ago < 0, day_bit)).alias("next_week"),
        )
    )
    first_listed = F.trim(F.substring_index("practicing_language", ",", 1))
    members = with_language_sets(profiles.withColumn("first_listed", first_listed))
    activity_defaults = {"n_logins": 0, "days_absent": BASELINE_DAYS, "next_week": 0}
    features = F.struct(
        *activity_defaults,
        F.size("practises").alias("n_languages"),
        F.size("words").alias("n_words"),
    )
    enriched = with_interests(
        members.join(activity, "user_id", "left").fillna(activity_defaults)
    )
    output_columns = (
        "user_id",
        "natives",
        "practises",
        "first_listed",
        "country",
        "words",
    )
    return enriched.select(*output_columns, features.alias("traits"))


def sample_random_pairs(members: DataFrame, n_per_tie: int) -> DataFrame:
    """Sample candidates roughly uniformly for each member from ``build_member_features``.

    For each language pair and affinity combination, offers are hashed into buckets of about
    ``n_per_tie`` rows, and each seeker is independently hashed to one of those buckets.
    """
    exploded = _explode_affinity_keys(members)
    key = F.xxhash64(*_AFFINITY_KEY).alias("key")
    offers = as_offers(exploded).select(key, "partner_id")
    bucket_counts = offers.groupBy("key").agg(
        F.ceil(F.count("*") / n_per_tie).alias("n_lots")
    )
    # Most keys have a single bucket and need no lookup entry.
    bucket_lookup = Lookup(bucket_counts.filter("n_lots > 1"))
    n_buckets = F.coalesce("n_lots", F.lit(1))

    def assign_buckets(df: DataFrame, id_column: str) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64(F.lit(id_column), "key", id_column), n_buckets
        ).alias("lot")
        return bucket_lookup.join(df, ["key"], spread_by=id_column, how="left").select(
            "key", bucket, id_column
        )

    seekers = assign_buckets(as_seekers(exploded).select(key, "user_id"), "user_id")
    matches = seekers.join(
        disable_broadcast(assign_buckets(offers, "partner_id")), ["key", "lot"]
    )
    pairs = (
        matches.filter("user_id != partner_id")
        .select("user_id", "partner_id")
        .distinct()
    )
    for id_column, side in (("partner_id", "them"), ("user_id", "us")):
        profiles = members.select(
            F.col("user_id").alias(id_column), F.struct("*").alias(side)
        )
        pairs = pairs.join(disable_broadcast(profiles), id_column)
    country = F.nullif("us.country", F.lit(""))
    affinities = (
        F.array_contains("them.natives", F.col("us.first_listed")),
        country == F.col("them.country"),
        F.arrays_overlap("us.words", "them.words"),
    )
    return pairs.select(
        "user_id",
        "partner_id",
        F.col("us.traits").alias("me"),
        F.col("them.traits").alias("partner"),
        *(
            affinity.eqNullSafe(True).alias(name)
            for name, affinity in zip(_AFFINITY_FEATURES, affinities)
        ),
    )


def _explode_affinity_keys(members: DataFrame) -> DataFrame:
    """Explode each member to one row per ``country`` and ``word``, adding ``''`` as a wildcard."""
    countries = F.array_distinct(F.array(F.lit(""), empty_if_null("country")))
    return (
        members.withColumn("country", F.explode(countries))
        .withColumn("word", F.explode(F.array_append("words", "")))
        .drop("words")
    )


def _generate_candidate_pairs(
    members: DataFrame, partner_score: Column, k: int
) -> DataFrame:
    """Pair each member with the top-scoring candidates for every affinity combination.

    A candidate shortlisted under a wildcard key is also shortlisted under the more specific keys
    they match, so the aggregation recovers all of a pair's affinities.
    """
    exploded = _explode_affinity_keys(members)
    join_keys = _AFFINITY_KEY
    offers = as_offers(exploded).select(
        *join_keys, "partner_id", F.col("traits").alias("partner")
    )
    shortlists = shortlist(offers, join_keys, [partner_score.desc(), "partner_id"], k)
    pairs = (
        join_aggregate(as_seekers(exploded), disable_broadcast(shortlists), join_keys)
        .filter(F.col("user_id") != F.col("partner_id"))
        # Repartition once so the aggregation and the downstream ranking share a shuffle.
        .repartition("user_id")
        .groupBy("user_id", "partner_id", F.col("traits").alias("me"), "partner")
    )
    return pairs.agg(
        F.max(F.col("practised") == F.col("first_listed")).alias("first_language"),
        F.max(F.col("country") != "").alias("same_country"),
        F.max(F.col("word") != "").alias("shared_interest"),
    )


def _member_features(side: str) -> Features:
    return {f"{side}.{name}": F.log1p(f"{side}.{name}") for name in _MEMBER_FEATURES}


def _pair_features() -> Features:
    return {
        **_member_features("me"),
        **_member_features("partner"),
        **{name: F.col(name) for name in _AFFINITY_FEATURES},
    }
