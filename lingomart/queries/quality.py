"""Data quality queries: volume checks and audits."""

from pyspark.sql import DataFrame, SparkSession

from lingomart.operators import audits, volume
from lingomart.operators.listings import get_daily_batch
from lingomart.queries.dataset import LAST_LOADED_DAY, dimension, facts, listings


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows staged for the last loaded day."""
    return volume.count_batch_rows(
        get_daily_batch(listings(spark, data_dir), LAST_LOADED_DAY)
    )


def baseline_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum allowed row counts for the last loaded day."""
    return volume.compute_baseline_bounds(facts(spark, data_dir), LAST_LOADED_DAY)


def volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the recrawl of the last loaded day has a row count within bounds.

    Too few rows indicate an interrupted crawl; too many indicate a crawl loop.
    """
    batch = get_daily_batch(listings(spark, data_dir), LAST_LOADED_DAY)
    return volume.check_volume(batch, facts(spark, data_dir), LAST_LOADED_DAY)


def volume_gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loaded days would fail the volume check at 3, 10 or 20 percent tolerance.

    Use this to choose a tolerance that rejects bad loads but allows normal weekend variation.
    """
    return volume.replay_volume_checks(facts(spark, data_dir))


def country_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row volume per country and run.

    A small country can be missing entirely without changing the total by ten percent.
    """
    return volume.check_country_volume(listings(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the dimension, fact and staging tables.

    Parquet does not enforce key constraints, so they must be validated explicitly.
    """
    return audits.find_warehouse_key_violations(
        dimension(spark, data_dir), facts(spark, data_dir), listings(spark, data_dir)
    )


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with an invalid SCD2 version history.

    In point-in-time joins, overlapping intervals duplicate rows and gaps drop them.
    """
    return audits.audit_intervals(dimension(spark, data_dir))


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned facts, facts outside their version's validity interval and duplicate logins.

    These facts are silently dropped from reports or inflate their counts.
    """
    return audits.audit_facts(facts(spark, data_dir), dimension(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the last loaded day's facts against its recrawl.

    Two crawls of the same day should match; this identifies members with discrepancies.
    """
    dim = dimension(spark, data_dir)
    logins = facts(spark, data_dir)
    return audits.reconcile_day(listings(spark, data_dir), dim, logins, LAST_LOADED_DAY)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column statistics for each staged run.

    A site layout change can make a column empty or constant long before anything fails.
    """
    return audits.profile_columns(listings(spark, data_dir))


def missed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logins per day missed by the daily load's date filter.

    If a member logs in again before the crawl, the new login masks the earlier one.
    """
    return audits.count_missed_logins(listings(spark, data_dir))
