"""Volume checks that compare a day's login count with a baseline from previous days."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lingomart.functions.dates import ONE_DAY, explode_date_range
from lingomart.functions.text import empty_if_null
from lingomart.operators.listings import get_daily_batches

PASS = "pass"
FAIL = "fail"
NO_BASELINE = "no_baseline"


@dataclass(frozen=True)
class Band:
    """A volume tolerance band, with inclusive bounds given as exact multiples of the baseline."""

    low: Decimal = Decimal("0.9")
    high: Decimal = Decimal("1.1")

    @classmethod
    def of_percent(cls, percent: int) -> "Band":
        tolerance = Decimal(percent) / 100
        return cls(1 - tolerance, 1 + tolerance)

    def bounds(self, baseline: Column) -> tuple[Column, Column]:
        decimal_baseline = baseline.cast("decimal(17,0)")
        return decimal_baseline * F.lit(self.low), decimal_baseline * F.lit(self.high)

    def status(self, count: Column, baseline: Column) -> Column:
        """Return ``no_baseline`` if the baseline is zero, otherwise ``pass`` or ``fail``."""
        within_bounds = count.between(*self.bounds(baseline))
        return (
            F.when(baseline == 0, NO_BASELINE).when(within_bounds, PASS).otherwise(FAIL)
        )

    def verdict(self, count: int, baseline: int) -> str:
        """Compute ``status`` for counts that are already on the driver."""
        if not baseline:
            return NO_BASELINE
        return PASS if baseline * self.low <= count <= baseline * self.high else FAIL


DEFAULT_BAND = Band()


def count_batch_rows(logins: DataFrame) -> DataFrame:
    """Return one row with the count ``batch_rows``, including duplicates and null member ids."""
    return logins.agg(F.count("*").alias("batch_rows"))


def compute_baseline_bounds(
    facts: DataFrame, day: date, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Return one row with the fact count of the day before ``day`` and the bounds derived from it."""
    previous_facts = facts.filter(F.col("login_date") == day - ONE_DAY)
    return _with_bounds(previous_facts.agg(F.count("*").alias("baseline")), band)


def check_volume(
    logins: DataFrame, facts: DataFrame, day: date, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Return one row comparing the staged login count of ``day`` with the previous day's fact count."""
    staged_logins = logins.select(F.lit(True).alias("staged"))
    previous_facts = facts.filter(F.col("login_date") == day - ONE_DAY).select(
        F.lit(False).alias("staged")
    )
    counts = staged_logins.union(previous_facts).agg(
        F.lit(day).alias("business_date"),
        F.count_if("staged").alias("batch_rows"),
        F.count_if(~F.col("staged")).alias("baseline"),
    )
    status = band.status(F.col("batch_rows"), F.col("baseline"))
    return _with_bounds(counts, band).withColumn("status", status)


def replay_volume_checks(
    facts: DataFrame, percents: Sequence[int] = (3, 10, 20)
) -> DataFrame:
    """Replay the volume check for every stored day at each tolerance in ``percents``."""
    daily_counts = facts.groupBy("login_date").agg(F.count("*").alias("n_facts"))
    date_range = daily_counts.agg(
        F.min("login_date").alias("first"), F.max("login_date").alias("last")
    )
    baselines = daily_counts.select(
        F.date_add("login_date", 1).alias("login_date"),
        F.col("n_facts").alias("baseline"),
    )
    band_statuses = [
        F.struct(
            F.lit(percent).alias("band_pct"),
            Band.of_percent(percent)
            .status(F.col("n_facts"), F.col("baseline"))
            .alias("status"),
        )
        for percent in percents
    ]
    return (
        date_range.select(explode_date_range("first", "last").alias("login_date"))
        .join(daily_counts, "login_date", "left")
        .join(baselines, "login_date", "left")
        .fillna(0)
        .select("*", F.inline(F.array(*band_statuses)))
        .select("login_date", "band_pct", "n_facts", "baseline", "status")
    )


def check_country_volume(
    staging: DataFrame, band: Band = DEFAULT_BAND, baseline_days: int = 7
) -> DataFrame:
    """Compare each country's member count per run with its trailing average over previous runs.

    A country that is missing from a run gets a count of zero, which is the main case to detect.
    """
    member_counts = (
        get_daily_batches(staging)
        .filter(F.col("user_id").isNotNull())
        .groupBy("file_stamp", empty_if_null("country").alias("country"))
        .agg(F.count_distinct("user_id").alias("n_members"))
    )
    # There is at most one stamp per calendar day.
    all_stamps = staging.agg(F.collect_set("file_stamp")).scalar()
    counts_by_country = member_counts.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("file_stamp", "n_members"))).alias(
            "by_stamp"
        )
    )
    dense_counts = (
        counts_by_country.withColumn("stamps", all_stamps)
        .withColumn("file_stamp", F.explode("stamps"))
        .withColumn(
            "n_members",
            F.coalesce(F.try_element_at("by_stamp", "file_stamp"), F.lit(0)),
        )
    )
    trailing_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("file_stamp"))
        .rangeBetween(-baseline_days, -1)
    )
    total = F.sum("n_members").over(trailing_window)
    n_runs = F.count("*").over(trailing_window)
    # Scaling the count up instead of dividing the total keeps the comparison exact.
    scaled_count = F.col("n_members") * n_runs
    lower, upper = band.bounds(total)
    status = (
        F.when(F.coalesce(total, F.lit(0)) == 0, NO_BASELINE)
        .when(scaled_count < lower, "low")
        .when(scaled_count > upper, "high")
        .otherwise(PASS)
    )
    return dense_counts.select(
        "file_stamp",
        "country",
        "n_members",
        F.try_divide(total, n_runs).alias("baseline"),
        status.alias("status"),
    )


def _with_bounds(counts: DataFrame, band: Band) -> DataFrame:
    scale = max(0, -band.low.as_tuple().exponent, -band.high.as_tuple().exponent)
    dtype = f"decimal({19 + scale},{scale})"
    lower, upper = band.bounds(F.col("baseline"))
    return counts.withColumns(
        {"lower_bound": lower.cast(dtype), "upper_bound": upper.cast(dtype)}
    )
