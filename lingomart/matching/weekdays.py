"""Rank candidates by the days of the week on which both members are online."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.matching.pairs import (
    LANGUAGE_PAIR_KEY,
    as_offers,
    as_seekers,
    find_best_partners,
    get_current_members,
    shortlist,
)
from lingomart.matching.recent import DEFAULT_PARTNERS
from lingomart.operators.facts import get_member_facts
from lingomart.operators.skew import disable_broadcast
from lingomart.sources.scratch import materialize

_WEEKDAY_PATTERN_KEY = (*LANGUAGE_PAIR_KEY, "weekdays")


def weekday_bit(day: Column | str) -> Column:
    """Return the weekday's bit flag: 1 for Monday, 2 for Tuesday, up to 64 for Sunday."""
    return F.call_function("shiftleft", F.lit(1), F.weekday(day))


def match_by_weekday(
    dim: DataFrame,
    facts: DataFrame,
    start_date: date,
    end_date: date,
    k: int = DEFAULT_PARTNERS,
) -> DataFrame:
    """Return each member's top ``k`` candidates by shared login weekdays in the date range."""
    weekday_masks = (
        get_member_facts(
            facts.filter(F.col("login_date").between(start_date, end_date)), dim
        )
        .groupBy("user_id")
        .agg(F.bit_or(weekday_bit("login_date")).alias("weekdays"))
    )
    return rank_by_shared_weekdays(
        materialize(get_current_members(dim).join(weekday_masks, "user_id"), "habits"),
        k,
    )


def rank_by_shared_weekdays(members: DataFrame, k: int) -> DataFrame:
    """Match like ``match_by_weekday``, given a ``weekdays`` bitmask of ``weekday_bit`` flags.

    There are only 127 non-empty masks, and members with the same language pair and mask rank
    candidates identically. Masks are therefore compared directly, regardless of the member count.
    """
    offers = shortlist(
        as_offers(members).select(*_WEEKDAY_PATTERN_KEY, "partner_id"),
        _WEEKDAY_PATTERN_KEY,
        ["partner_id"],
        k,
    )
    seekers = as_seekers(members).select("user_id", *_WEEKDAY_PATTERN_KEY)
    candidates = _prune_candidates(
        seekers.select(*_WEEKDAY_PATTERN_KEY).distinct(), offers, k
    )
    order = [F.desc("shared_weekdays"), "partner_id"]
    shortlists = shortlist(candidates, _WEEKDAY_PATTERN_KEY, order, k)
    return find_best_partners(
        seekers, shortlists, _WEEKDAY_PATTERN_KEY, order, k, ["shared_weekdays"]
    )


def _prune_candidates(patterns: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """Return the offers eligible for each weekday pattern's shortlist, with ``shared_weekdays``.

    Offers that cover all of a pattern's days have the highest possible overlap. If they can fill
    the shortlist, as is typical for a large language pair, the rest need not be ranked.
    """
    offers = disable_broadcast(offers.withColumnRenamed("weekdays", "partner_weekdays"))
    n_shared = F.bit_count(F.col("weekdays").bitwiseAND(F.col("partner_weekdays")))
    covers_all_days = n_shared == F.bit_count("weekdays")
    same_pair = [
        F.col(f"habit.{name}") == F.col(f"offer.{name}") for name in LANGUAGE_PAIR_KEY
    ]
    coverage_counts = (
        patterns.alias("habit")
        .join(offers.alias("offer"), [*same_pair, covers_all_days], "left")
        .groupBy(*(f"habit.{name}" for name in _WEEKDAY_PATTERN_KEY))
        .agg(F.count("partner_id").alias("n_covering"))
    )
    return (
        coverage_counts.join(offers, list(LANGUAGE_PAIR_KEY))
        .filter((n_shared > 0) & (covers_all_days | (F.col("n_covering") <= k)))
        .select(*_WEEKDAY_PATTERN_KEY, "partner_id", n_shared.alias("shared_weekdays"))
    )
