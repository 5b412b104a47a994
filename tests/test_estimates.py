"""Test that estimates are within 5% of the exact values, even when sketches are at capacity."""

from pyspark.sql import functions as F

from lingomart.queries import reports
from lingomart.queries.reports_sql import EXACT_ACTIVE_MEMBERS, EXACT_CRAWL_OVERLAP
from lingomart.reports import estimates
from tests.support.tables import june, to_sorted_tuples


def is_close(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_active_members(spark, tables):
    keys = ("login_date", "country", "n_facts")
    actual = to_sorted_tuples(
        reports.approx_active_members(spark, tables.path), *keys, "est_members"
    )
    exact = to_sorted_tuples(tables.sql(EXACT_ACTIVE_MEMBERS), *keys, "n_members")
    for (*actual_key, estimate), (*key, n_members) in zip(actual, exact, strict=True):
        assert actual_key == key
        assert is_close(estimate, n_members, n_members)


def test_crawl_overlap(spark, tables):
    keys = ("stamp_a", "stamp_b")
    overlap_df = reports.approx_crawl_overlap(spark, tables.path)
    actual = to_sorted_tuples(overlap_df, *keys, "est_either", "est_both")
    exact = to_sorted_tuples(
        tables.sql(EXACT_CRAWL_OVERLAP), *keys, "n_either", "n_both"
    )
    for (*actual_key, est_either, est_both), (*key, n_either, n_both) in zip(
        actual, exact, strict=True
    ):
        assert actual_key == key
        assert is_close(est_either, n_either, n_either) and is_close(
            est_both, n_both, n_either
        )


def test_sketches_at_capacity_have_bounded_size_and_error(spark):
    def make_logins_df(start, end, day):
        return spark.range(start, end).select("id", F.lit(june(day)).alias("day"))

    logins_df = make_logins_df(0, 300_000, 1).union(make_logins_df(200_000, 600_000, 2))
    dim_df = spark.range(600_000).selectExpr("id", "id AS user_id", "'' AS country")
    daily_df = estimates.build_daily_member_sketches(
        logins_df.toDF("id", "login_date"), dim_df
    )
    per_run_df = estimates.build_run_member_sketches(
        logins_df.toDF("user_id", "file_stamp")
    )
    assert all(
        len(row.members) < 300_000 for row in daily_df.collect() + per_run_df.collect()
    )

    (first_day,), (both_days,) = to_sorted_tuples(
        estimates.estimate_rolling_active_members(daily_df), "est_members"
    )
    assert is_close(first_day, 300_000, 300_000) and is_close(
        both_days, 600_000, 600_000
    )
    (overlap,) = estimates.estimate_run_overlaps(per_run_df).collect()
    assert is_close(overlap.est_either, 600_000, 600_000)
    assert is_close(overlap.est_both, 100_000, 600_000)
