"""Reports built on sketches and other summaries with bounded size, regardless of member count."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.functions.dates import explode_date_range
from lingomart.functions.text import empty_if_null
from lingomart.operators.facts import get_member_facts

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14

FREQUENT_VALUE_FIELDS = ("user_id", "name", "city", "image_url", "description")


def build_daily_member_sketches(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Return the fact count and a HyperLogLog sketch of members per day and country."""
    return (
        get_member_facts(facts, dim, "country")
        .groupBy("login_date", empty_if_null("country").alias("country"))
        .agg(
            F.count("*").alias("n_facts"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("members"),
        )
    )


def estimate_rolling_active_members(
    sketches: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate active members in each day's trailing window.

    Expects the output of ``build_daily_member_sketches``.
    """
    window_end = F.least(F.date_add("login_date", window_days - 1), "last_day")
    return (
        sketches.withColumn("last_day", sketches.agg(F.max("login_date")).scalar())
        .withColumn("login_date", explode_date_range("login_date", window_end))
        .groupBy("login_date", "country")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("est_members"),
        )
    )


def build_run_member_sketches(staging: DataFrame) -> DataFrame:
    """Build a theta sketch of members per run. Unlike HyperLogLog, it supports intersection."""
    return (
        staging.filter(F.col("user_id").isNotNull())
        .groupBy("file_stamp")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("members"))
    )


def estimate_run_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the size of the member union and intersection for each pair of runs.

    Expects the output of ``build_run_member_sketches``.
    """
    earlier = sketches.select(
        F.col("file_stamp").alias("stamp_a"),
        F.col("members").alias("a"),
        sketches.agg(F.max("file_stamp")).scalar().alias("last_stamp"),
    )
    later = sketches.select(
        F.col("file_stamp").alias("stamp_b"), F.col("members").alias("b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    overlap_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        earlier.withColumn("stamp_b", explode_date_range("stamp_a", "last_stamp"))
        .filter(F.col("stamp_a") < F.col("stamp_b"))
        .join(later, "stamp_b")
        .select(
            "stamp_a",
            "stamp_b",
            union_size.alias("est_either"),
            overlap_size.alias("est_both"),
        )
        .withColumn("est_both", F.least("est_both", "est_either"))
    )


def find_frequent_values(
    staging: DataFrame,
    fields: Sequence[str] = FREQUENT_VALUE_FIELDS,
    min_support: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Return each field's values that occur in at least ``min_support`` of the rows, with counts.

    Counting every value would shuffle every description, so a first pass counts hash buckets
    instead. A frequent value must hash to a frequent bucket, so only those values are counted.
    """
    n_buckets = int(64 / min_support)
    values = (
        staging.select(*(F.col(name).cast("string") for name in fields))
        .unpivot([], list(fields), "field_name", "field_value")
        .filter(F.col("field_value").isNotNull())
        .withColumn("bucket", F.pmod(F.xxhash64("field_value"), F.lit(n_buckets)))
    )
    n_rows = staging.count()

    def is_frequent(count_col: str) -> Column:
        return (
            F.col(count_col) * min_support.denominator >= n_rows * min_support.numerator
        )

    # At most 1 / min_support buckets per field can be frequent, which bounds the broadcast size.
    frequent_buckets = (
        values.groupBy("field_name", "bucket").count().filter(is_frequent("count"))
    )
    return (
        values.join(
            F.broadcast(frequent_buckets), ["field_name", "bucket"], "left_semi"
        )
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("est_rows"))
        .filter(is_frequent("est_rows"))
    )
