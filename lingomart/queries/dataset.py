"""Input table readers and reference dates for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lingomart import schemas
from lingomart.sources.archive import restore_files
from lingomart.sources.folders import Folder
from lingomart.sources.landing import Landing
from lingomart.sources.scratch import scratch_folder
from lingomart.sources.tables import repartition_to_cores
from lingomart.sources.warehouse import Warehouse

# Date range covered by the input dimension and fact tables.
FIRST_LOADED_DAY = date(2022, 3, 28)
LAST_LOADED_DAY = date(2022, 6, 19)
# Business day of the first pending run in ``staged_listings``.
FIRST_STAGED_DAY = date(2022, 6, 27)
# As-of date for point-in-time queries.
AS_OF_DAY = date(2022, 5, 15)

SCHEMAS = {
    "crawl_runs": schemas.RUN_SCHEMA,
    "search_forms": schemas.FORM_SCHEMA,
    "result_pages": schemas.PAGE_SCHEMA,
    "pages": schemas.WEB_PAGE_SCHEMA,
    "scraped_records": schemas.SCRAPED_SCHEMA,
    "landing_files": schemas.TEXT_ARCHIVE_SCHEMA,
    "gzip_files": schemas.GZIP_ARCHIVE_SCHEMA,
    "staged_listings": schemas.STAGING_SCHEMA,
    "dim_members": schemas.DIMENSION_SCHEMA,
    "fct_logins": schemas.FACT_SCHEMA,
    "member_contacts": schemas.CONTACT_SCHEMA,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _table_path(spark, data_dir, name).path
    )


def documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of pages or files, partitioned for parsing across all cores."""
    df = table(spark, data_dir, name)
    return repartition_to_cores(
        df, _table_path(spark, data_dir, name), by=df.columns[0]
    )


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "staged_listings")


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "dim_members")


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "fct_logins")


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(scratch_folder(spark, "warehouse"))


def copy_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with copies of the input dimension and fact tables."""
    warehouse = create_warehouse(spark)
    warehouse.import_tables(dimension(spark, data_dir), facts(spark, data_dir))
    return warehouse


def restore_landing(archive: DataFrame, gzip: bool = False) -> Landing:
    """Restore the files in an archive table to a new landing folder."""
    landing = Landing(scratch_folder(archive.sparkSession, "landing"), gzip)
    restore_files(archive, landing)
    return landing


def _table_path(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, data_dir) / f"{name}.parquet"
