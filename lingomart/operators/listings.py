"""Filter, deduplicate and paginate typed staging rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.functions.dates import business_day_to_stamp
from lingomart.operators.numbering import number_rows
from lingomart.operators.skew import first_row, keep_first
from lingomart.schemas import LISTING_FIELDS, TEXT_FIELDS

# Page size the crawler requests from the site.
ROWS_PER_PAGE = 250


def collect_stamps(df: DataFrame) -> list[date]:
    """Collect the distinct file stamps, oldest first. There is at most one per calendar day."""
    return sorted(
        row.file_stamp for row in df.select("file_stamp").distinct().collect()
    )


def filter_by_login_date(staging: DataFrame, day: date) -> DataFrame:
    """Keep rows whose last login equals ``day``, dropping earlier, later and null dates."""
    return staging.filter(F.col("last_login") == day)


def get_daily_batch(staging: DataFrame, day: date) -> DataFrame:
    """Return the batch to load for ``day`` from a staging table containing multiple runs."""
    return filter_by_login_date(
        staging.filter(F.col("file_stamp") == business_day_to_stamp(day)), day
    )


def get_daily_batches(staging: DataFrame) -> DataFrame:
    """Return the daily batches of all runs: logins dated the day before their file stamp."""
    return staging.filter(F.col("last_login") == F.date_sub("file_stamp", 1))


def get_login_slice(staging: DataFrame, day: date) -> DataFrame:
    """Return ``user_id`` and ``last_login`` for ``day``, keeping duplicates and null user ids."""
    return filter_by_login_date(staging, day).select("user_id", "last_login")


def drop_null_keys(staging: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``last_login``."""
    return staging.filter(
        F.col("user_id").isNotNull() & F.col("last_login").isNotNull()
    )


def dedupe_observations(staging: DataFrame) -> DataFrame:
    """Keep one profile per member and login date, with the row count and earliest file stamp."""
    groups = drop_null_keys(staging).groupBy("user_id", "last_login")
    deduped = groups.agg(
        first_row(TEXT_FIELDS, by=TEXT_FIELDS).alias("profile"),
        F.count("*").alias("n_rows"),
        F.min("file_stamp").alias("first_stamp"),
    )
    return deduped.select("*", "profile.*").select(
        *LISTING_FIELDS, "n_rows", "first_stamp"
    )


def paginate_by_recent_login(
    staging: DataFrame, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Paginate each country's members by latest login, newest first."""
    logins = drop_null_keys(staging).select(
        "user_id", "country", "last_login", "file_stamp"
    )
    members = keep_first(
        logins, ["user_id"], by=["country"], newest=["last_login", "file_stamp"]
    )
    numbered = number_rows(
        members.drop("file_stamp"),
        [F.desc("last_login"), "user_id"],
        within=["country"],
    )
    index = F.col("row_no") - 1
    return numbered.select(
        "user_id",
        "country",
        "last_login",
        (F.floor(index / rows_per_page) + 1).cast("int").alias("page_no"),
        (index % rows_per_page + 1).cast("int").alias("row_pos"),
    )
