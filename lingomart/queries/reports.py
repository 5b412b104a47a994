"""Exact and approximate reports on logins and profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lingomart.queries.dataset import (
    FIRST_LOADED_DAY,
    LAST_LOADED_DAY,
    AS_OF_DAY,
    dimension,
    facts,
    listings,
)
from lingomart.reports import estimates, logins, profiles
from lingomart.sources.scratch import materialize

# The snapshot date that ``snapshot_diff`` compares with ``AS_OF_DAY``.
MONTH_LATER = date(2022, 6, 15)


def login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login with its point-in-time profile and the currently practised languages.

    The SCD2 history keeps each login linked to the profile version valid on its date.
    """
    return logins.build_login_history(
        facts(spark, data_dir), dimension(spark, data_dir)
    )


def daily_logins_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count learners and native speakers who logged in, per day and language.

    Shows on which days learners of a language have native speakers available.
    """
    return logins.count_logins_by_language(
        facts(spark, data_dir), dimension(spark, data_dir)
    )


def login_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins and members by week and country, with all subtotals.

    Distinct member counts are not additive, so each subtotal is computed separately.
    """
    return logins.build_login_cube(facts(spark, data_dir), dimension(spark, data_dir))


def active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active members over rolling 1-, 7- and 28-day windows, plus first-time members.

    The difference between the windows shows how many members log in only occasionally.
    """
    return logins.active_members(facts(spark, data_dir), dimension(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort.

    Distinguishes growth driven by acquisition from growth driven by retention.
    """
    return logins.compute_cohort_retention(
        facts(spark, data_dir), dimension(spark, data_dir)
    )


def login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's daily login streaks and longest inactivity gap.

    Long streaks and short gaps indicate a reliable language partner.
    """
    return logins.login_streaks(facts(spark, data_dir), dimension(spark, data_dir))


def approx_login_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the number of days between logins, per country.

    A member inactive for longer than the 99th percentile has probably churned.
    """
    return logins.compute_login_gap_percentiles(
        facts(spark, data_dir), dimension(spark, data_dir)
    )


def profile_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per change to a tracked field.

    Shows which field changed between versions and how long its previous value was in effect.
    """
    return profiles.build_change_log(dimension(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members added, changed or removed between two snapshots a month apart.

    A consumer can apply these rows to update the earlier snapshot incrementally.
    """
    return profiles.diff_snapshots(dimension(spark, data_dir), AS_OF_DAY, MONTH_LATER)


def language_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize switches from one practised language to another.

    Only adding, dropping or reordering languages does not count as a switch.
    """
    return profiles.summarize_language_switches(dimension(spark, data_dir))


def daily_learner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the learners of each language on every loaded day.

    Unlike the login reports, this includes members who did not log in that day.
    """
    return profiles.count_daily_learners(
        dimension(spark, data_dir), FIRST_LOADED_DAY, LAST_LOADED_DAY
    )


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 28-day active members per country from materialized daily sketches.

    The same sketches support any other window without rescanning the fact table.
    """
    sketches = estimates.build_daily_member_sketches(
        facts(spark, data_dir), dimension(spark, data_dir)
    )
    return estimates.estimate_rolling_active_members(materialize(sketches, "sketches"))


def approx_crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the member overlap of each pair of crawl runs from one sketch per run.

    The faster the overlap falls with the time between runs, the higher the member turnover.
    """
    sketches = estimates.build_run_member_sketches(listings(spark, data_dir))
    return estimates.estimate_run_overlaps(materialize(sketches, "sketches"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 1 in 500 staged rows.

    These are promoted accounts and placeholders, which distort counts and skew joins.
    """
    return estimates.find_frequent_values(listings(spark, data_dir))
