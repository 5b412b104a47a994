"""End-to-end loads, each run against an isolated copy of the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lingomart.functions.dates import ONE_DAY, business_day_to_stamp
from lingomart.plans import crawl, maintenance
from lingomart.plans.daily_load import DailyLoad
from lingomart.queries import dataset
from lingomart.queries.dataset import LAST_LOADED_DAY
from lingomart.sources.landing import Landing
from lingomart.sources.scratch import scratch_folder
from lingomart.sources.warehouse import Warehouse


def crawl_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fetched pages into the warehouse and return each version with fact aggregates.

    This is the job to schedule. Runs load chronologically, each on top of the previous run's output.
    """
    warehouse = dataset.copy_warehouse(spark, data_dir)
    landing = Landing(scratch_folder(spark, "landing"))
    crawl.crawl_to_warehouse(
        dataset.documents(spark, data_dir, "result_pages"), landing, warehouse
    )
    return aggregate_facts_by_version(warehouse, F.max("login_date").alias("last_fact"))


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next business day from landing and return each version with fact aggregates.

    An invalid record or a failed volume check leaves both tables unchanged.
    """
    day = LAST_LOADED_DAY + ONE_DAY
    archive = dataset.documents(spark, data_dir, "landing_files")
    landing = dataset.restore_landing(
        archive.filter(F.col("file_stamp") == business_day_to_stamp(day))
    )
    landing.location(business_day_to_stamp(day)).create()
    warehouse = dataset.copy_warehouse(spark, data_dir)
    DailyLoad(warehouse).load_day(landing, day)
    logged_in = F.max(F.col("login_date") == day).alias("logged_in")
    return aggregate_facts_by_version(warehouse, logged_in).fillna({"logged_in": False})


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending runs in order and return each run's validation and load results.

    Use this to backfill after an outage. A rejected run does not block later runs.
    """
    warehouse = dataset.copy_warehouse(spark, data_dir)
    landing = dataset.restore_landing(
        dataset.documents(spark, data_dir, "landing_files")
    )
    DailyLoad(warehouse).catch_up(landing)
    return warehouse.log.report().drop("detail", "loaded", "finished")


def rerun_loaded_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the last loaded day from a recrawl and return each version with fact aggregates.

    That day's versions and facts are removed if they appear only in the original crawl.
    """
    warehouse = dataset.copy_warehouse(spark, data_dir)
    DailyLoad(warehouse).reload_day(dataset.listings(spark, data_dir), LAST_LOADED_DAY)
    logged_in = F.max(F.col("login_date") == LAST_LOADED_DAY).alias("logged_in")
    return aggregate_facts_by_version(warehouse, logged_in).fillna({"logged_in": False})


def gzip_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from gzip files and return facts joined to their dimension versions.

    Volume checks are disabled because an empty warehouse has no baseline.
    """
    warehouse = dataset.create_warehouse(spark)
    warehouse.create()
    landing = dataset.restore_landing(
        dataset.documents(spark, data_dir, "gzip_files"), gzip=True
    )
    DailyLoad(warehouse, band=None).catch_up(landing)
    return warehouse.dimension().join(warehouse.facts(), "id")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both tables from all staged runs and return facts joined to their versions.

    Produces the same result as daily incremental loads at the cost of a single load.
    """
    warehouse = dataset.create_warehouse(spark)
    maintenance.rebuild(dataset.listings(spark, data_dir), warehouse)
    return warehouse.dimension().join(warehouse.facts(), "id")


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a dimension-only warehouse and return each version with a zero fact count."""
    warehouse = dataset.create_warehouse(spark)
    draft = warehouse.blank_draft()
    draft.write_versions(dataset.dimension(spark, data_dir))
    draft.publish()
    warehouse.create()
    return aggregate_facts_by_version(warehouse)


def aggregate_facts_by_version(warehouse: Warehouse, *aggregates: Column) -> DataFrame:
    """Return each dimension version with ``n_facts`` and any additional fact aggregates."""
    fact_stats = (
        warehouse.facts().groupBy("id").agg(F.count("*").alias("n_facts"), *aggregates)
    )
    return warehouse.dimension().join(fact_stats, "id", "left").fillna({"n_facts": 0})
