"""Date helpers for the daily crawl, independent of the system clock and session time zone.

A run with date stamp S crawls on S + 1 and loads the logins for business date S - 1.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time zone in which runs are scheduled, and the crawl's lookback window.
CRAWL_TIMEZONE = "Asia/Shanghai"
LOOKBACK_DAYS = 2

ONE_DAY = timedelta(days=1)


def stamp_to_business_day(stamp: date) -> date:
    """Return the business date whose logins are loaded by the run with this stamp."""
    return stamp - ONE_DAY


def business_day_to_stamp(day: date) -> date:
    """Return the stamp of the run that loads this business date."""
    return day + ONE_DAY


def local_date(instant: Column | str, zone: str = CRAWL_TIMEZONE) -> Column:
    """Convert a timestamp to a date in the given time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp).cast("date")


def crawl_cutoff(instant: Column | str) -> Column:
    """Return the earliest login date included in a crawl running at this timestamp."""
    return F.date_sub(local_date(instant), LOOKBACK_DAYS)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per day in the inclusive range, or no rows if either bound is null."""
    return F.explode(F.sequence(start_date, end_date))
