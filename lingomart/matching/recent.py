"""Rank candidates by login recency as of now, a past day, or each member's first day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lingomart.matching.pairs import (
    LANGUAGE_FIELDS,
    LANGUAGE_PAIR_KEY,
    as_offers,
    as_seekers,
    find_best_partners,
    get_current_members,
    rank_partners,
    shortlist,
    with_language_sets,
)
from lingomart.operators.facts import get_latest_logins, get_member_logins
from lingomart.operators.history import get_profiles_as_of, build_timeline
from lingomart.operators.intervals import (
    BLOCK_KEY,
    expand_days_to_blocks,
    split_spans_into_blocks,
)
from lingomart.operators.skew import join_aggregate, disable_broadcast
from lingomart.session import COPARTITIONED_JOIN_SETTINGS, lent_settings
from lingomart.sources.scratch import materialize

DEFAULT_PARTNERS = 3


def recency_order() -> list[Column]:
    return [F.desc_nulls_last("partner_login"), F.asc("partner_id")]


def build_recency_shortlists(
    members: DataFrame, logins: DataFrame, k: int
) -> DataFrame:
    """Shortlist the most recently active members per pair, given ``get_latest_logins`` output."""
    with_logins = members.join(logins, "user_id", "left")
    offers = as_offers(with_logins.withColumnRenamed("latest_login", "partner_login"))
    return shortlist(
        offers.select(*LANGUAGE_PAIR_KEY, "partner_id", "partner_login"),
        LANGUAGE_PAIR_KEY,
        recency_order(),
        k,
    )


def match_partners(
    dim: DataFrame, facts: DataFrame, k: int = DEFAULT_PARTNERS
) -> DataFrame:
    """Return each member's ``k`` most recently active candidates, using current profiles."""
    return _match(get_current_members(dim), get_latest_logins(facts, dim), k)


def match_partners_as_of(
    dim: DataFrame, facts: DataFrame, day: date, k: int = DEFAULT_PARTNERS
) -> DataFrame:
    """Return the point-in-time result of ``match_partners`` as of the end of ``day``."""
    members = with_language_sets(get_profiles_as_of(dim, day, *LANGUAGE_FIELDS))
    return _match(members, get_latest_logins(facts, dim, until=day), k)


def compute_match_churn(
    dim: DataFrame, facts: DataFrame, day: date, k: int = DEFAULT_PARTNERS
) -> DataFrame:
    """Label matches as kept, lost or gained since ``day``, and flag those still compatible."""

    def select_ranks(matches: DataFrame, rank_col: str) -> DataFrame:
        return matches.select(
            "user_id", "partner_id", F.col("partner_rank").alias(rank_col)
        )

    members = materialize(get_current_members(dim), "members")
    old_ranks = select_ranks(match_partners_as_of(dim, facts, day, k), "old_rank")
    new_ranks = select_ranks(
        _match(members, get_latest_logins(facts, dim), k), "new_rank"
    )
    partners = members.select(
        F.col("user_id").alias("partner_id"),
        F.struct("natives", "practises").alias("partner"),
    )
    pairs = old_ranks.join(new_ranks, ["user_id", "partner_id"], "full").join(
        members, "user_id", "left"
    )
    status = (
        F.when(F.col("old_rank").isNull(), "gained")
        .when(F.col("new_rank").isNull(), "lost")
        .otherwise("kept")
    )
    can_teach = F.arrays_overlap("natives", "partner.practises")
    can_learn = F.arrays_overlap("practises", "partner.natives")
    return join_aggregate(pairs, partners, ["partner_id"], "left").select(
        "user_id",
        "partner_id",
        "old_rank",
        "new_rank",
        status.alias("status"),
        (can_teach & can_learn).eqNullSafe(True).alias("still_fits"),
    )


def match_partners_on_first_day(
    dim: DataFrame, facts: DataFrame, k: int = DEFAULT_PARTNERS
) -> DataFrame:
    """Return each member's matches as of the day they first appeared."""
    periods = build_language_periods(dim)
    first_days = dim.groupBy("user_id").agg(F.min("effective_date").alias("day"))
    initial_profiles = periods.join(first_days, "user_id").filter(
        F.col("valid_from") == F.col("day")
    )
    initial_profiles = materialize(
        initial_profiles.select("user_id", "day", "natives", "practises"), "newcomers"
    )
    matches = match_partners_by_day(
        initial_profiles, periods, get_member_logins(facts, dim), k
    )
    return matches.withColumnRenamed("day", "first_day")


def build_language_periods(dim: DataFrame) -> DataFrame:
    """Materialize the ``build_timeline`` validity periods of every member's language sets."""
    return materialize(
        with_language_sets(build_timeline(dim, *LANGUAGE_FIELDS)), "periods"
    )


def match_partners_by_day(
    members: DataFrame,
    periods: DataFrame,
    logins: DataFrame,
    k: int,
    shortlists: DataFrame | None = None,
) -> DataFrame:
    """Match like ``match_partners_as_of``, using each member row's own ``day`` and languages.

    Pass ``shortlists`` to reuse ``build_daily_shortlists`` output for these members or a superset.
    """
    if shortlists is None:
        shortlists = build_daily_shortlists(members, periods, logins, k)
    # Shuffle each shortlist as a single row and explode it only in the task that ranks it.
    joined = join_aggregate(
        as_seekers(members), disable_broadcast(shortlists), [*LANGUAGE_PAIR_KEY, "day"]
    )
    repartitioned = joined.select("user_id", "day", "offers").repartition(
        "user_id", "day"
    )
    matches = repartitioned.select("user_id", "day", F.inline("offers"))
    return rank_partners(matches, recency_order(), k, ["partner_login"], ["day"])


def build_daily_shortlists(
    members: DataFrame, periods: DataFrame, logins: DataFrame, k: int
) -> DataFrame:
    """Materialize an ``offers`` shortlist for each language pair and ``day`` in ``members``.

    Exploding every member into daily rows would multiply the data by the length of the history.
    Instead, each interval in which a member's profile and latest login are unchanged is split into
    aligned blocks of days, and shortlists are computed per block. A day's shortlist takes the top
    offers from the blocks that contain it.
    """
    day_bounds = members.agg(
        F.min(F.unix_date("day")), F.max(F.unix_date("day"))
    ).first()
    first_day, last_day = (day or 0 for day in day_bounds)
    offer_cols = ("partner_id", "partner_login")
    pair_block_key = (*LANGUAGE_PAIR_KEY, *BLOCK_KEY)
    pair_day_key = (*LANGUAGE_PAIR_KEY, "day")

    blocks = as_offers(
        split_spans_into_blocks(
            _split_periods_at_logins(periods, logins, first_day, last_day)
        )
    )
    # Keep a pair's blocks adjacent so that the language columns compress well in the shuffle.
    key_hash = F.hash(*LANGUAGE_PAIR_KEY).cast("long") + F.col("block")
    block_shortlists = shortlist(
        blocks.select(*pair_block_key, *offer_cols),
        pair_block_key,
        recency_order(),
        k,
        key_hash,
    )
    required_days = as_seekers(members).select(*pair_day_key).distinct()

    # Rows per pair are now bounded by the date range, so even the largest pair fits in one task.
    block_shortlists = block_shortlists.repartition(*LANGUAGE_PAIR_KEY)
    required_days = required_days.repartition(*LANGUAGE_PAIR_KEY)
    required_blocks = expand_days_to_blocks(
        required_days, "day", F.lit(last_day - first_day + 1)
    )
    daily_offers = required_blocks.join(
        disable_broadcast(block_shortlists), list(pair_block_key)
    ).select(*pair_day_key, *offer_cols)
    daily_shortlists = shortlist(daily_offers, pair_day_key, recency_order(), k)
    offer_arrays = daily_shortlists.groupBy(*pair_day_key).agg(
        F.collect_list(F.struct(*offer_cols)).alias("offers")
    )
    with lent_settings(members.sparkSession, COPARTITIONED_JOIN_SETTINGS):
        return materialize(offer_arrays, "shortlists")


def _match(members: DataFrame, logins: DataFrame, k: int) -> DataFrame:
    shortlists = build_recency_shortlists(members, logins, k)
    return find_best_partners(
        as_seekers(members),
        shortlists,
        LANGUAGE_PAIR_KEY,
        recency_order(),
        k,
        ["partner_login"],
    )


def _split_periods_at_logins(
    periods: DataFrame, logins: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Split periods at each login. ``start`` and the exclusive ``stop`` are epoch days."""
    events = periods.select(
        "user_id",
        F.unix_date("valid_from").alias("start"),
        F.struct("natives", "practises", "valid_to").alias("period"),
    ).unionByName(
        logins.withColumn("start", F.unix_date("login_date")), allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    states = events.select(
        "user_id",
        "start",
        F.lead("start").over(user_window).alias("next_start"),
        F.last("period", ignorenulls=True).over(user_window).alias("period"),
        F.max("login_date").over(user_window).alias("partner_login"),
    )
    start = F.greatest("start", F.lit(first_day))
    stop = F.least(
        "next_start", F.unix_date("period.valid_to") + 1, F.lit(last_day + 1)
    )
    return (
        states.filter(F.col("period").isNotNull() & (start < stop))
        .withColumns({"start": start, "stop": stop})
        .select(
            "user_id",
            "period.natives",
            "period.practises",
            "partner_login",
            "start",
            "stop",
        )
    )
