"""Tests for physical plan properties that affect cluster performance but not query results."""

import re

import pytest
from pyspark.sql import functions as F

from lingomart.queries import (
    crawl,
    dataset,
    files,
    matching,
    quality,
    reports,
    warehouse,
)
from tests.support.tables import june, get_executed_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 1000})


@pytest.mark.parametrize(
    "query",
    [
        files.dedupe_observations,
        files.recent_logins_paged,
        warehouse.scd2_backfill,
        warehouse.scd2_late_changes,
        warehouse.surrogate_keys,
        warehouse.fact_key_as_of,
        quality.volume_gate,
        quality.volume_gate_history,
        quality.country_volume_check,
        quality.scd2_interval_audit,
        quality.fact_integrity_audit,
        matching.partner_match,
        matching.approx_interest_partners,
        reports.active_members,
        reports.cohort_retention,
        reports.daily_learner_counts,
        reports.approx_crawl_overlap,
    ],
)
def test_plan_has_no_cross_join_global_window_or_python_udf(spark, awkward, query):
    plan = get_executed_plan(query(spark, awkward.path))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Arrow", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_date_filters_are_pushed_down_to_scan(spark, awkward):
    plan = get_executed_plan(quality.volume_gate(spark, awkward.path))
    assert "EqualTo(file_stamp,2022-06-20)" in plan
    assert "EqualTo(login_date,2022-06-18)" in plan
    assert "ReadSchema: struct<file_stamp:date,last_login:date>" in plan


def test_skewed_keys_are_partially_aggregated_before_first_shuffle(spark, awkward):
    first_stage = get_executed_plan(warehouse.scd2_backfill(spark, awkward.path)).split(
        "Exchange"
    )[-1]
    assert "partial_min" in first_stage


@pytest.mark.parametrize("query", [crawl.extract_profiles, crawl.crawl_completeness])
def test_pages_are_parsed_once(spark, awkward, query):
    assert get_executed_plan(query(spark, awkward.path)).count("MapInArrow") == 1


def test_file_stamp_filter_prunes_files(spark, awkward):
    landing = dataset.restore_landing(
        dataset.table(spark, awkward.path, "landing_files")
    )
    records = landing.records().filter(F.col("file_stamp") == june(22))
    records.collect()
    scan = records._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
    assert "Exchange" not in get_executed_plan(records)
