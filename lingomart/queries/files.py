"""Queries that export, ingest, inspect, cast and clean landing and staging data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lingomart.functions.casts import format_login_date, parse_login_date
from lingomart.functions.dates import business_day_to_stamp
from lingomart.operators import ingest, listings
from lingomart.plans.staging import ingest_landing, refresh_staging, stage_scraped
from lingomart.queries import dataset
from lingomart.queries.dataset import FIRST_STAGED_DAY, LAST_LOADED_DAY
from lingomart.sources.csv_records import parse_gzip_files, parse_text_files
from lingomart.sources.landing import Landing
from lingomart.sources.scratch import scratch_folder


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV landing files into typed staging, rejecting runs with an invalid record.

    Runs are all-or-nothing because a partial load would look like a low-activity day.
    """
    landing = dataset.restore_landing(
        dataset.documents(spark, data_dir, "landing_files")
    )
    return ingest_landing(landing, scratch_folder(spark, "staging")).listings


def csv_gzip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gzip files into typed staging, rejecting runs with an invalid record or archive.

    A truncated archive is rejected entirely, even if its first records are readable.
    """
    landing = dataset.restore_landing(
        dataset.documents(spark, data_dir, "gzip_files"), gzip=True
    )
    return ingest_landing(landing, scratch_folder(spark, "staging")).listings


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scraped records to CSV landing files and read them back.

    No cleaning is applied; the round trip only loses the distinction between null and empty strings.
    """
    landing = Landing(scratch_folder(spark, "landing"))
    landing.write(dataset.table(spark, data_dir, "scraped_records"))
    return landing.read_text()


def csv_gzip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive typed staging data as gzip landing files and read them back.

    The archive uses the landing format, so it can be re-ingested like any other landing file.
    """
    landing = Landing(scratch_folder(spark, "archive"), gzip=True)
    landing.write_typed(dataset.listings(spark, data_dir))
    return landing.read_text()


def landing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each intact gzip file.

    Useful for spotting misaligned columns or incorrect date formats before loading.
    """
    files = dataset.documents(spark, data_dir, "gzip_files").select("file_id", "body")
    return ingest.preview_files(
        parse_gzip_files(files, n_records=1 + ingest.PREVIEW_RECORDS)
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files would fail to load and why.

    A load reports only the first error in a run; this audit counts all errors per file.
    """
    files = dataset.documents(spark, data_dir, "landing_files")
    return ingest.audit_files(
        parse_text_files(files.select("file_id", "file_stamp", "body"))
    )


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh staging with two runs in sequence and return the final login slice.

    Without a full refresh, stale rows from an earlier run would be loaded as current data.
    """
    staging_dir = scratch_folder(spark, "staging")
    staged_listings = dataset.listings(spark, data_dir)
    refresh_staging(
        staged_listings, business_day_to_stamp(LAST_LOADED_DAY), staging_dir
    )
    return refresh_staging(
        staged_listings, business_day_to_stamp(FIRST_STAGED_DAY), staging_dir
    ).logins


def typed_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid scraped records, quarantine the rest and return each validation result.

    Use this to reject individual rows instead of an entire run.
    """
    output_dir = scratch_folder(spark, "typed")
    scraped_records = dataset.table(spark, data_dir, "scraped_records")
    return stage_scraped(
        scraped_records, output_dir / "staging", output_dir / "quarantine"
    ).select(
        "file_stamp",
        "user_id_text",
        "last_login_text",
        "user_id",
        "last_login",
        "reason",
    )


def clean_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in scraped records.

    Change detection is exact, so a trailing tab would otherwise create a new SCD2 version.
    """
    return ingest.clean_whitespace(dataset.table(spark, data_dir, "scraped_records"))


def login_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped record's login date as raw text, a parsed date and canonical text."""
    login_date = parse_login_date(F.col("last_login"))
    return dataset.table(spark, data_dir, "scraped_records").select(
        "user_id",
        "last_login",
        login_date.alias("login_date"),
        format_login_date(login_date).alias("login_text"),
    )


def business_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each run to rows whose login date matches the run's business day."""
    return listings.get_daily_batches(dataset.listings(spark, data_dir))


def login_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member ID and login date of rows for the first staged day, across all runs."""
    return listings.get_login_slice(dataset.listings(spark, data_dir), FIRST_STAGED_DAY)


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings across crawls to one profile per member and login date.

    Duplicates are expected: crawls overlap by design, and promoted members appear on many pages.
    """
    return listings.dedupe_observations(dataset.listings(spark, data_dir))


def recent_logins_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each country's members by most recent login, 250 per page.

    This reproduces the listing the crawler requests and shows the page depth each search needs.
    """
    return listings.paginate_by_recent_login(dataset.listings(spark, data_dir))
