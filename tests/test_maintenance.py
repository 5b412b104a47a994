"""Tests for dimension merges, fact reloads and history repairs on small tables."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from lingomart.operators import scd
from lingomart.operators.audits import audit_facts, audit_intervals
from lingomart.operators.volume import check_volume
from lingomart.plans import maintenance
from lingomart.queries import dataset
from lingomart.schemas import DIMENSION_SCHEMA, OPEN_END
from lingomart.sources.tables import RevisedTable, empty_table
from lingomart.sources.warehouse import Warehouse
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    make_dimension_df,
    make_fact_df,
    make_df,
    june,
    make_listing,
    make_staging_df,
    to_sorted_tuples,
    version,
)


def test_merge_expires_previous_version_and_is_idempotent(spark, folder):
    table = RevisedTable(folder / "dim", DIMENSION_SCHEMA)
    table.replace(
        make_dimension_df(
            spark, version(1, 7, date(2022, 1, 1), practicing_language="A")
        )
    )
    day = date(2022, 4, 1)
    staging_df = make_staging_df(
        spark,
        *[make_listing(7, day, practicing_language="B")] * 2,
        make_listing(None, day)
    )

    merged, n_null_keys = maintenance.merge_day(
        table.read(), staging_df, day, table, folder / "aside"
    )
    assert n_null_keys == spark.read.parquet((folder / "aside").path).count() == 1
    columns = ("practicing_language", "effective_date", "expiration_date", "is_current")
    assert to_sorted_tuples(merged, *columns) == [
        ("A", date(2022, 1, 1), date(2022, 3, 31), False),
        ("B", day, OPEN_END, True),
    ]
    rerun = maintenance.merge_day(
        table.read(), staging_df, day, table, folder / "aside"
    )
    assert_same_rows(rerun.dimension, merged)


def test_backfill_and_merge_support_custom_dimension_spec(spark, folder):
    spec = scd.DimensionSpec(
        "sku", ("colour",), ("price",), "seen", tie_break=("price", "colour")
    )
    observations = [
        ("a", "red", 1, june(1)),
        ("a", "red", 2, june(2)),
        ("a", None, 3, june(3)),
    ]
    schema = StructType.fromDDL("sku string, colour string, price int, seen date")
    source_df = make_df(
        spark, [dict(zip(schema.names, row)) for row in observations], schema
    )
    backfilled = scd.backfill(source_df, spec)
    columns = ("colour", "price", "expiration_date")
    assert to_sorted_tuples(backfilled, *columns) == [
        ("", 3, OPEN_END),
        ("red", 1, june(2)),
    ]

    table = RevisedTable(folder / "products", backfilled.schema)
    dim = empty_table(spark, backfilled.schema)
    for day in (1, 2, 3):
        dim = maintenance.merge_day(
            dim, source_df, june(day), table, folder / "aside", spec
        ).dimension
    assert_same_rows(dim.drop("id"), backfilled.drop("id"))


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 9), st.integers(1, 6), st.sampled_from(["A", "B", "", None])
        ),
        min_size=30,
        max_size=60,
    )
)
def test_rollback_then_merge_matches_full_backfill(spark, observations):
    df = make_staging_df(
        spark, *(make_listing(n, june(day), name=name) for n, day, name in observations)
    )
    full_backfill, cutoff = scd.backfill(df), june(4)
    rolled_back = scd.rollback(full_backfill, cutoff)
    earlier_df = df.filter(df.last_login < cutoff)
    later_df = df.filter(df.last_login >= cutoff)
    assert_same_rows(rolled_back.drop("id"), scd.backfill(earlier_df).drop("id"))
    merged = scd.apply_changes(
        rolled_back, scd.detect_backlog_changes(rolled_back, later_df)
    )
    assert_same_rows(merged.drop("id"), full_backfill.drop("id"))


@pytest.mark.parametrize("null_safe, n_changes", [(True, 0), (False, 1)])
def test_null_equals_empty_string_only_when_null_safe(spark, null_safe, n_changes):
    empty_attributes = dict.fromkeys(scd.MEMBER_SPEC.tracked, "")
    dim = make_dimension_df(spark, version(1, 7, june(1), **empty_attributes))
    staging_df = make_staging_df(
        spark, make_listing(7, june(2), **{**empty_attributes, "name": None})
    )
    assert (
        scd.detect_changes(dim, staging_df, june(2), null_safe=null_safe).count()
        == n_changes
    )


@pytest.mark.parametrize(
    "size, status", [(89, "fail"), (90, "pass"), (110, "pass"), (111, "fail")]
)
def test_volume_check_bounds_are_inclusive(spark, size, status):
    facts = make_fact_df(spark, *((n, june(1)) for n in range(100)), (1, june(2)))
    assert check_volume(spark.range(size), facts, june(2)).first().status == status


def test_reload_with_empty_batch_clears_only_target_day(spark, folder):
    warehouse = Warehouse(folder)
    facts = make_fact_df(spark, (1, june(1)), (1, june(2)), (1, june(3)))
    warehouse.import_tables(make_dimension_df(spark, version(1, 7, june(1))), facts)
    maintenance.reload_facts(warehouse, make_staging_df(spark), june(2))
    warehouse.create()
    assert to_sorted_tuples(warehouse.facts(), "login_date") == [(june(1),), (june(3),)]


def test_late_logins_are_added_once(spark, folder):
    warehouse = Warehouse(folder)
    dim = make_dimension_df(
        spark, version(1, 7, june(1), june(2)), version(2, 7, june(3))
    )
    warehouse.import_tables(dim, make_fact_df(spark, (1, june(1))))
    late_logins = make_staging_df(
        spark, *(make_listing(7, june(day)) for day in (1, 2, 2, 3, 4))
    )
    for _ in range(2):
        maintenance.add_late_logins(warehouse, late_logins, june(3))
        stored = to_sorted_tuples(warehouse.facts(), "id", "login_date")
        assert stored == [(1, june(1)), (1, june(2)), (2, june(3))]


def test_rebuild_with_key_violation_is_not_published(spark, folder, monkeypatch):
    warehouse = Warehouse(folder)
    warehouse.create()
    new_versions = scd.new_versions
    monkeypatch.setattr(
        scd, "new_versions", lambda df: new_versions(df).union(new_versions(df))
    )
    with pytest.raises(maintenance.KeyViolationError):
        maintenance.rebuild(make_staging_df(spark, make_listing(7, june(1))), warehouse)
    assert (warehouse.dimension().count(), warehouse.facts().count()) == (0, 0)


def test_history_repair_passes_audits_and_is_idempotent(spark, awkward):
    warehouse = dataset.copy_warehouse(spark, awkward.path)
    maintenance.repair_history(warehouse.dimension(), warehouse.facts(), warehouse)
    dim = warehouse.dimension()
    facts = warehouse.facts()
    assert audit_intervals(dim).isEmpty()
    assert audit_facts(facts, dim).isEmpty()

    def read_quarantine(name):
        return spark.read.parquet((warehouse.quarantine / name / "revision=1").path)

    invalid_versions = awkward.sql(
        "FROM dim_members WHERE user_id IS NULL OR effective_date IS NULL"
    )
    assert_same_rows(read_quarantine("versions"), invalid_versions)
    assert {row["reason"] for row in to_dicts(read_quarantine("facts"))} == {
        "no_member",
        "no_version",
    }

    maintenance.repair_history(dim, facts, warehouse)
    assert_same_rows(warehouse.dimension(), dim)
    assert_same_rows(warehouse.facts(), facts)
