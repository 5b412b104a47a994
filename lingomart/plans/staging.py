"""Load typed staging tables from landed files and from scraped records."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.functions.dates import stamp_to_business_day
from lingomart.operators.ingest import (
    Rejection,
    cast_scraped,
    validate_records,
    summarize_runs,
)
from lingomart.operators.listings import (
    get_daily_batches,
    get_login_slice,
    collect_stamps,
)
from lingomart.operators.scd import get_daily_profiles
from lingomart.schemas import STAGING_SCHEMA
from lingomart.sources.folders import Folder
from lingomart.sources.landing import Landing
from lingomart.sources.scratch import materialize, scratch_folder
from lingomart.sources.tables import read_partitions, replace_partitions, replace_table

logger = logging.getLogger(__name__)


class StagedRun(NamedTuple):
    listings: DataFrame
    logins: DataFrame


class IngestResult(NamedTuple):
    listings: DataFrame
    rejections: dict[date, Rejection]


class ValidationResult(NamedTuple):
    listings: DataFrame
    rejections: dict[date, Rejection]
    batch_rows: dict[date, int]


def validate(records: DataFrame, staging: Folder) -> ValidationResult:
    """Return the typed listings of valid stamps and the rejection reasons for the others.

    The files are parsed once, into the raw staging table ``listings``. It is partitioned by stamp
    and also records every validation error.
    """
    validated = replace_table(
        validate_records(records), staging, "listings", "file_stamp"
    )
    rejections, batch_rows = summarize_runs(validated)
    accepted = validated.filter(
        (F.col("record_no") > 0) & ~F.col("file_stamp").isin(*rejections)
    )
    return ValidationResult(
        accepted.select(*STAGING_SCHEMA.names), rejections, batch_rows
    )


def stage_batches(listings: DataFrame, staging: Folder) -> DataFrame:
    """Overwrite the staged logins and daily profiles from the given runs; return the profiles."""
    batches = get_daily_batches(listings)
    replace_table(batches.select("user_id", "last_login"), staging, "logins")
    return replace_table(
        get_daily_profiles(batches), staging, "profiles", "changed_date"
    )


def refresh_staging(listings: DataFrame, stamp: date, staging: Folder) -> StagedRun:
    """Overwrite the raw staging table and its login slice with the data of one run."""
    raw = replace_table(
        listings.filter(F.col("file_stamp") == stamp), staging, "listings"
    )
    return StagedRun(
        raw,
        replace_table(
            get_login_slice(raw, stamp_to_business_day(stamp)), staging, "logins"
        ),
    )


def ingest_landing(
    landing: Landing, staging: Folder, stamps: Sequence[date] | None = None
) -> IngestResult:
    """Validate landed files, then stage each valid stamp in its own partition.

    Nothing is staged for a rejected stamp, and any existing partition for it is left unchanged.
    """
    stamps = landing.stamps() if stamps is None else stamps
    temp_folder = scratch_folder(staging.spark, "validation")
    listings, rejections, _ = validate(landing.records(stamps), temp_folder)
    for stamp, rejection in rejections.items():
        logger.warning("Stamp %s is rejected: %s", stamp, rejection)
    valid_stamps = [stamp for stamp in stamps if stamp not in rejections]
    replace_partitions(listings, staging, "file_stamp", valid_stamps)
    return IngestResult(
        read_partitions(staging, STAGING_SCHEMA, "file_stamp", valid_stamps), rejections
    )


def stage_scraped(scraped: DataFrame, staging: Folder, quarantine: Folder) -> DataFrame:
    """Stage valid records and quarantine invalid ones, without rejecting the whole run.

    Returns every record with its validation result from ``cast_scraped``.
    """
    stamps = collect_stamps(scraped)
    validated = materialize(cast_scraped(scraped), "scraped")
    valid_rows = validated.filter(F.col("reason").isNull()).select(
        *STAGING_SCHEMA.names
    )
    raw_cols = {
        "user_id": F.col("user_id_text"),
        "last_login": F.col("last_login_text"),
    }
    invalid_rows = validated.filter(F.col("reason").isNotNull()).withColumns(raw_cols)
    replace_partitions(valid_rows, staging, "file_stamp", stamps)
    replace_partitions(
        invalid_rows.select(*scraped.columns, "reason"),
        quarantine,
        "file_stamp",
        stamps,
    )
    return validated
