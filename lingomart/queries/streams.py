"""Streaming jobs run by replaying the stored tables. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from lingomart.matching.pairs import LANGUAGE_FIELDS
from lingomart.plans.daily_load import DailyLoad
from lingomart.queries import dataset
from lingomart.session import use_stream_settings
from lingomart.sources.scratch import scratch_folder
from lingomart.streaming.feeds import split_into_batches, drain, replay_history
from lingomart.streaming.ingest import ExtractedRecords, watch_landing
from lingomart.streaming.logins import ActivitySpells, CountryVolume, DistinctLogins
from lingomart.streaming.profiles import LatestProfiles, NewcomerMatches, ProfileChanges


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crawl runs from a watched landing folder; return each fact with its dimension version.

    Produces the same tables as the batch loads, without a scheduler.
    """
    warehouse = dataset.copy_warehouse(spark, data_dir)
    landing = dataset.restore_landing(
        dataset.documents(spark, data_dir, "landing_files")
    )
    with use_stream_settings(spark):
        job = watch_landing(landing, DailyLoad(warehouse))
        for stamps in split_into_batches(landing.stamps()):
            landing.mark_complete(stamps)
            drain(job)
    versions = warehouse.dimension().select(
        "id", "user_id", "practicing_language", "effective_date", "expiration_date"
    )
    return warehouse.facts().join(versions, "id", "left")


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parseable member records from all result pages.

    Extraction is the most expensive step, and streaming spreads it over the duration of the crawl.
    """
    return _replay_stream(
        dataset.documents(spark, data_dir, "result_pages"), ExtractedRecords
    )


def stream_overlap_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated on-time logins.

    Includes logins that the daily load drops because they arrived in another day's run.
    """
    return _replay_stream(_load_logins(spark, data_dir), DistinctLogins)


def stream_country_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and members per login date and country.

    Reveals missing data for a country while the crawl can still be restarted.
    """
    return _replay_stream(_load_logins(spark, data_dir, "country"), CountryVolume)


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each member's logins into activity sessions.

    Logins at most three days apart share a session; a late-arriving login can merge two sessions.
    """
    return _replay_stream(_load_logins(spark, data_dir), ActivitySpells)


def stream_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing for each member.

    Unlike the dimension, this reflects changes to description, photo and city immediately.
    """
    return _replay_stream(dataset.listings(spark, data_dir), LatestProfiles)


def stream_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of new and updated profiles.

    Search indexes and caches can consume it instead of rereading the dimension.
    """
    return _replay_stream(dataset.listings(spark, data_dir), ProfileChanges)


def stream_new_member_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three partners for each member not yet in the warehouse.

    New members get matches without waiting for the daily load.
    """
    dim = dataset.dimension(spark, data_dir)
    facts = dataset.facts(spark, data_dir)
    return _replay_stream(
        _load_logins(spark, data_dir, *LANGUAGE_FIELDS), NewcomerMatches, dim, facts
    )


def _load_logins(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return dataset.listings(spark, data_dir).select(
        "file_stamp", "user_id", "last_login", *fields
    )


def _replay_stream(df: DataFrame, output_type: type, *args: object) -> DataFrame:
    folder = scratch_folder(df.sparkSession, "stream")
    output = output_type(folder / "output", *args)
    with use_stream_settings(df.sparkSession):
        replay_history(df, folder / "feed", output.job)
    return output.read()
