"""Streaming ingestion of fetched pages and landing zone files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lingomart.crawl.results import parse_result_pages, extract_records_and_failures
from lingomart.plans.daily_load import DailyLoad
from lingomart.schemas import LISTING_FIELDS
from lingomart.sources.folders import Folder
from lingomart.sources.landing import Landing
from lingomart.sources.tables import read_table


class ExtractedRecords:
    """Member records extracted from a stream of pages, partitioned by file stamp.

    Malformed rows go to a quarantine partition of the same sink, so pages are parsed once
    and valid and quarantined records are committed atomically.
    """

    def __init__(self, folder: Folder) -> None:
        self._rows = folder / "rows"
        self._checkpoint = folder / "checkpoint"

    def job(self, pages: DataFrame) -> DataStreamWriter:
        records = extract_records_and_failures(parse_result_pages(pages))
        return (
            records.withColumn("quarantined", F.col("reason").isNotNull())
            .writeStream.format("parquet")
            .partitionBy("quarantined", "file_stamp")
            .options(path=self._rows.path, checkpointLocation=self._checkpoint.path)
        )

    def read(self) -> DataFrame:
        return (
            self._stored().filter(~F.col("quarantined")).drop("quarantined", "reason")
        )

    def quarantine(self) -> DataFrame:
        quarantined = self._stored().filter("quarantined")
        return quarantined.select("file_stamp", "page_id", "row_pos", "reason")

    def _stored(self) -> DataFrame:
        schema = StructType.fromDDL("page_id bigint, row_pos int, file_stamp date")
        for name in (*LISTING_FIELDS, "reason"):
            schema.add(name, "string")
        self._rows.create()
        return read_table(self._rows, schema.add("quarantined", "boolean"))


def watch_landing(landing: Landing, loader: DailyLoad) -> DataStreamWriter:
    """Build a job that loads each completed crawl run with ``DailyLoad.load_stamps``.

    A run's files are ignored until it is marked complete, which prevents partial loads.
    """
    writer = landing.stream_records().writeStream.foreachBatch(
        lambda batch, _: loader.load_stamps(batch)
    )
    return writer.option(
        "checkpointLocation", (loader.warehouse.folder / "landing_checkpoint").path
    )
