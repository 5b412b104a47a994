"""Streaming jobs for logins from overlapping crawls. File stamps must arrive oldest first.

A run with file stamp S lists logins from S - 2 to S + 1. Rows outside that range are stale or
have an invalid date, and are dropped before they can advance the watermark.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lingomart.functions.dates import LOOKBACK_DAYS
from lingomart.functions.text import empty_if_null
from lingomart.sources.folders import Folder
from lingomart.sources.tables import read_table
from lingomart.streaming.table import StreamTable

# A crawl runs on the day after its file stamp.
LOOKAHEAD_DAYS = 1
# Maximum lag of an on-time login behind the latest event time seen so far.
MAX_DELAY_DAYS = LOOKBACK_DAYS + LOOKAHEAD_DAYS

_NUM_SALT_BUCKETS = 64


class DistinctLogins:
    """A table of deduplicated logins. The watermark evicts state once a login cannot recur."""

    def __init__(self, folder: Folder) -> None:
        self._rows = folder / "rows"
        self._checkpoint = folder / "checkpoint"

    def job(self, listings: DataFrame) -> DataStreamWriter:
        logins = _deduplicate_with_salt(_select_on_time_logins(listings)).select(
            "user_id", "login_date"
        )
        return logins.writeStream.format("parquet").options(
            path=self._rows.path, checkpointLocation=self._checkpoint.path
        )

    def read(self) -> DataFrame:
        self._rows.create()
        return read_table(
            self._rows, StructType.fromDDL("user_id bigint, login_date date")
        )


class CountryVolume:
    """Running counts of listing rows and distinct members per login date and country."""

    def __init__(self, folder: Folder) -> None:
        schema = "login_date date, country string, n_rows bigint, n_members bigint"
        self._table = StreamTable(folder, StructType.fromDDL(schema))

    def job(self, listings: DataFrame) -> DataStreamWriter:
        logins = _select_on_time_logins(
            listings.withColumn("country", empty_if_null("country")), "country"
        )
        distinct_logins = _deduplicate_with_salt(logins)
        counts = (
            logins.withColumn("is_row", F.lit(True))
            .unionByName(distinct_logins.withColumn("is_row", F.lit(False)))
            .groupBy("login_time", "login_date", "country")
            .agg(
                F.count_if("is_row").alias("n_rows"),
                F.count_if(~F.col("is_row")).alias("n_members"),
            )
        )
        return self._table.maintain(counts.drop("login_time"), self._upsert).outputMode(
            "update"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, updates: DataFrame, batch_id: int) -> DataFrame:
        # Counts increase monotonically, so the maximum is the latest value.
        totals = (
            self._table.live(batch_id)
            .unionByName(updates)
            .groupBy("login_date", "country")
        )
        return totals.agg(
            F.max("n_rows").alias("n_rows"),
            F.max("n_members").alias("n_members"),
            F.lit(False).alias("settled"),
        )


class ActivitySpells:
    """Groups each member's logins into sessions with gaps of at most ``max_gap_days``.

    A session window emits a session only after it closes. This table includes open sessions too.
    """

    def __init__(self, folder: Folder, max_gap_days: int = 3) -> None:
        schema = "user_id bigint, spell_start date, spell_end date, n_days bigint"
        self._table = StreamTable(folder, StructType.fromDDL(schema))
        self._max_gap_days = max_gap_days

    def job(self, listings: DataFrame) -> DataStreamWriter:
        single_day_sessions = _deduplicate_with_salt(
            _select_on_time_logins(listings)
        ).select(
            "user_id",
            F.col("login_date").alias("spell_start"),
            F.col("login_date").alias("spell_end"),
            F.lit(1).alias("n_days"),
        )
        return self._table.maintain(single_day_sessions, self._merge)

    def read(self) -> DataFrame:
        return self._table.read()

    def _merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        open_sessions = self._table.live(batch_id)
        window = Window.partitionBy("user_id").orderBy("spell_start")
        previous_end = F.max("spell_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.datediff("spell_start", previous_end) <= self._max_gap_days
        latest_login = open_sessions.agg(F.max("spell_end")).scalar()
        is_closed = (
            F.datediff(latest_login, "spell_end") > MAX_DELAY_DAYS + self._max_gap_days
        )
        return (
            open_sessions.unionByName(batch)
            .withColumn("opens", ~is_within_gap.eqNullSafe(True))
            .withColumn("spell_no", F.count_if("opens").over(window))
            .groupBy("user_id", "spell_no")
            .agg(
                F.min("spell_start").alias("spell_start"),
                F.max("spell_end").alias("spell_end"),
                F.sum("n_days").alias("n_days"),
            )
            .withColumn("settled", is_closed.eqNullSafe(True))
        )


def _select_on_time_logins(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``user_id``, ``login_date``, watermarked ``login_time`` and ``extra_cols``.

    Rows with a null user id or a login outside the crawl's date range are dropped.
    """
    offset_days = F.datediff("last_login", "file_stamp")
    midnight_utc = F.timestamp_seconds(
        F.unix_date("last_login").cast("bigint") * 86_400
    )
    return (
        listings.filter(
            F.col("user_id").isNotNull()
            & offset_days.between(-LOOKBACK_DAYS, LOOKAHEAD_DAYS)
        )
        .withColumns({"login_date": F.col("last_login"), "login_time": midnight_utc})
        .select("user_id", "login_date", "login_time", *extra_cols)
        # Add a day because rows exactly on the watermark count as late.
        .withWatermark("login_time", f"{MAX_DELAY_DAYS + 1} days")
    )


def _deduplicate_with_salt(rows: DataFrame) -> DataFrame:
    """Deduplicate per salt bucket, then globally. Streaming deduplication has no map-side combine,
    so a hot key such as a promoted member would otherwise send all its rows to a single task.
    """
    salted = rows.withColumn("lane", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted.dropDuplicates().drop("lane").dropDuplicates()
