"""Derive run dates and storage locations from the scheduler log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.functions.dates import crawl_cutoff, local_date
from lingomart.functions.urls import parse_storage_uri


def build_run_calendar(runs: DataFrame) -> DataFrame:
    """Derive each run's file stamp, business date and crawl cutoff.

    The cutoff is based on the actual start time, not the scheduled one. A run that is not
    ``on_time`` therefore stops crawling before, or long after, the logins that it has to load.
    """
    business_date = F.date_sub(local_date("interval_start"), 1)
    cutoff = crawl_cutoff("started_at")
    bucket, object_name = parse_storage_uri("export_uri")
    return runs.select(
        "run_id",
        local_date("interval_start", "UTC").alias("file_stamp"),
        business_date.alias("business_date"),
        F.date_sub(business_date, 1).alias("previous_date"),
        cutoff.alias("cutoff"),
        (cutoff == business_date).alias("on_time"),
        bucket.alias("bucket"),
        object_name.alias("object_name"),
    )
