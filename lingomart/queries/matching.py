"""Queries for language partner matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lingomart.matching import backtest, circles, counts, interests, recent, weekdays
from lingomart.queries.dataset import (
    LAST_LOADED_DAY,
    AS_OF_DAY,
    dimension,
    facts,
    table,
)

# Day-of-week activity is computed over the last four weeks of loaded data.
WEEKDAY_WINDOW_START = LAST_LOADED_DAY - timedelta(days=27)


def partner_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's three most recently active candidates.

    Candidates who logged in recently are more likely to respond.
    """
    return recent.match_partners(dimension(spark, data_dir), facts(spark, data_dir))


def partner_match_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time matches as of ``AS_OF_DAY``.

    Reproduces past recommendations using only the data available at the time.
    """
    return recent.match_partners_as_of(
        dimension(spark, data_dir), facts(spark, data_dir), AS_OF_DAY
    )


def first_day_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's matches as of their first day.

    New members with no matches on their first day are at risk of churning.
    """
    return recent.match_partners_on_first_day(
        dimension(spark, data_dir), facts(spark, data_dir)
    )


def match_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly contacts and responses by match quality on the day before contact.

    Measures whether members contact their recommended partners and whether those partners respond.
    """
    contacts = table(spark, data_dir, "member_contacts")
    return backtest.backtest_matches(
        contacts, dimension(spark, data_dir), facts(spark, data_dir)
    )


def match_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matches as of ``AS_OF_DAY`` with current matches.

    A lost match that is still compatible was outranked; otherwise a profile change removed it.
    """
    return recent.compute_match_churn(
        dimension(spark, data_dir), facts(spark, data_dir), AS_OF_DAY
    )


def partner_match_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's top three candidates by shared active days of the week.

    Both partners must be online to practise, and login activity follows a weekly pattern.
    """
    return weekdays.match_by_weekday(
        dimension(spark, data_dir),
        facts(spark, data_dir),
        WEEKDAY_WINDOW_START,
        LAST_LOADED_DAY,
    )


def approx_interest_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three candidates per member by profile description similarity.

    Shared interests give partners something to talk about.
    """
    return interests.match_by_interests(dimension(spark, data_dir))


def partner_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates and teachers available to each member.

    Members with no candidates need a teacher or a prompt to add another language.
    """
    return counts.count_candidates(dimension(spark, data_dir))


def language_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supply and demand for each language pair.

    A low supply-to-demand ratio means members are competing for few partners.
    """
    return counts.compute_supply_and_demand(dimension(spark, data_dir))


def one_to_one_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign at most one partner to each member.

    Rankings are skewed towards a few active members; pairing distributes matches more evenly.
    """
    return circles.pair_one_to_one(dimension(spark, data_dir))


def match_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the partner candidate graph.

    In a small, isolated component, losing one member can leave others without candidates.
    """
    return circles.find_communities(dimension(spark, data_dir))
