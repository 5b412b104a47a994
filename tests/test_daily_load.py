"""Tests for daily load idempotency, failure recovery and rejected loads."""

from decimal import Decimal
from itertools import groupby

import pytest

from lingomart.operators.volume import Band
from lingomart.plans import maintenance
from lingomart.plans.daily_load import DailyLoad, StaleDayError
from lingomart.schemas import OPEN_END
from lingomart.sources.folders import Folder
from lingomart.sources.landing import Landing
from lingomart.sources.manifest import Manifest
from lingomart.sources.warehouse import Warehouse, WarehouseDraft
from tests.support.tables import (
    make_dimension_df,
    make_fact_df,
    june,
    make_listing,
    make_staging_df,
    to_sorted_tuples,
    version,
)

ORPHAN_ID = 50_000
IMPOSSIBLE_BAND = Band(Decimal(2), Decimal(3))


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def new_warehouse(spark, folder):
    """Return a factory for warehouses with two members' June 1 logins and one orphan fact."""

    def create(name="warehouse"):
        warehouse = Warehouse(folder / name)
        warehouse.import_tables(
            make_dimension_df(
                spark, *(version(n, n, june(1), name="old") for n in (1, 2))
            ),
            make_fact_df(spark, (1, june(1)), (2, june(1)), (ORPHAN_ID, june(2))),
        )
        return warehouse

    return create


@pytest.fixture
def landing(spark, folder):
    """Land a member update and a new member for June 2, then revert the update on June 3."""
    landing = Landing(folder / "landing")
    rows = [(1, 2, "new"), (3, 2, "old"), (1, 3, "old"), (2, 3, "old")]
    landing.write_typed(
        make_staging_df(
            spark, *(make_listing(n, june(d), name=name) for n, d, name in rows)
        )
    )
    return landing


def contents(warehouse):
    dim_df = warehouse.dimension()
    fact_df = warehouse.facts()
    return to_sorted_tuples(dim_df, *dim_df.columns), to_sorted_tuples(
        fact_df, *fact_df.columns
    )


def test_load_day_is_idempotent(new_warehouse, landing):
    warehouse = new_warehouse()
    outcome = DailyLoad(warehouse).load_day(landing, june(2))
    assert (outcome.status, outcome.batch_rows, outcome.baseline) == ("pass", 2, 2)
    assert to_sorted_tuples(
        warehouse.dimension(), "user_id", "effective_date", "expiration_date"
    ) == [
        (1, june(1), june(1)),
        (1, june(2), OPEN_END),
        (2, june(1), OPEN_END),
        (3, june(2), OPEN_END),
    ]
    assert all(
        key > ORPHAN_ID
        for (key,) in to_sorted_tuples(warehouse.facts_on(june(2)), "id")
    )
    after_first_load = contents(warehouse)
    assert DailyLoad(warehouse).load_day(landing, june(2)) == outcome
    assert contents(warehouse) == after_first_load


def test_catch_up_resumes_after_failure_at_any_step(
    new_warehouse, landing, monkeypatch
):
    expected_warehouse = new_warehouse()
    expected_outcomes = DailyLoad(expected_warehouse).catch_up(landing)
    assert DailyLoad(expected_warehouse).catch_up(landing) == []

    def simulate_failure(*_):
        raise SimulatedFailure

    warehouse = new_warehouse("stopped")
    before = contents(warehouse)
    steps = [
        (WarehouseDraft, "replace_facts"),
        (Manifest, "publish"),
        (DailyLoad, "_finish"),
    ]
    for target_class, method_name in steps:
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(target_class, method_name, simulate_failure)
            DailyLoad(warehouse).catch_up(landing)
        assert (contents(warehouse) == before) == (method_name != "_finish")
    assert (
        DailyLoad(warehouse).catch_up(landing)
        == expected_outcomes
        == warehouse.log.outcomes()
    )
    assert contents(warehouse) == contents(expected_warehouse)


def test_stale_day_is_rejected_until_rollback(new_warehouse, landing):
    warehouse = new_warehouse()
    DailyLoad(warehouse).catch_up(landing)
    expected = contents(warehouse)
    assert not DailyLoad(warehouse, IMPOSSIBLE_BAND).load_day(landing, june(3)).loaded
    with pytest.raises(StaleDayError):
        DailyLoad(warehouse).load_day(landing, june(2))
    assert contents(warehouse) == expected

    maintenance.roll_back(warehouse, june(2))
    assert to_sorted_tuples(warehouse.facts(), "login_date") == [(june(1),), (june(1),)]
    DailyLoad(warehouse).load_day(landing, june(2))
    DailyLoad(warehouse).catch_up(landing)
    assert contents(warehouse) == expected


def test_stale_day_is_rejected_after_rebuild(spark, folder, landing):
    warehouse = Warehouse(folder / "rebuilt")
    maintenance.rebuild(make_staging_df(spark, make_listing(1, june(3))), warehouse)
    with pytest.raises(StaleDayError):
        DailyLoad(warehouse).load_day(landing, june(2))


def test_catch_up_skips_loaded_days_after_repair(new_warehouse, landing):
    warehouse = new_warehouse()
    DailyLoad(warehouse).catch_up(landing)
    maintenance.repair_history(warehouse.dimension(), warehouse.facts(), warehouse)
    assert DailyLoad(warehouse).catch_up(landing) == []


def test_failed_volume_check_leaves_tables_unchanged(new_warehouse, landing):
    warehouse = new_warehouse()
    before = contents(warehouse)
    outcome = DailyLoad(warehouse, IMPOSSIBLE_BAND).load_day(landing, june(2))
    assert (outcome.status, outcome.loaded) == ("fail", False)
    assert contents(warehouse) == before


@pytest.mark.parametrize("strict", [False, True])
def test_initial_load_has_no_baseline(folder, landing, strict):
    outcome = DailyLoad(Warehouse(folder / "new"), strict=strict).load_day(
        landing, june(2)
    )
    assert (outcome.status, outcome.fact_rows) == ("no_baseline", 0 if strict else 2)


def test_reloading_earlier_day_rolls_back_later_days(spark, new_warehouse, landing):
    warehouse = new_warehouse()
    load = DailyLoad(warehouse)
    load.catch_up(landing)
    corrected_df = make_staging_df(
        spark, *(make_listing(n, june(2), name="old") for n in (1, 2))
    )
    load.reload_day(corrected_df, june(2))
    assert to_sorted_tuples(warehouse.dimension(), "id", "is_current") == [
        (1, True),
        (2, True),
    ]
    assert contents(warehouse)[1] == [(n, june(day)) for n in (1, 2) for day in (1, 2)]
    assert [outcome.file_stamp for outcome in load.catch_up(landing)] == [june(4)]


def test_rejected_reload_does_not_write_staging(spark, new_warehouse):
    warehouse = new_warehouse()
    assert not DailyLoad(warehouse).reload_day(make_staging_df(spark), june(2)).loaded
    assert not warehouse.staging.exists()


def test_incremental_load_does_not_read_or_rewrite_history(
    new_warehouse, landing, monkeypatch
):
    warehouse = new_warehouse()
    DailyLoad(warehouse).load_day(landing, june(2))
    before = warehouse.contents()
    read_paths = []
    original_read = WarehouseDraft._read

    def read_spy(draft, table, schema, paths):
        read_paths.extend(paths)
        return original_read(draft, table, schema, paths)

    monkeypatch.setattr(WarehouseDraft, "_read", read_spy)
    outcome = DailyLoad(warehouse).load_day(landing, june(3))
    assert read_paths and all(path.endswith("is_open=true") for path in read_paths)
    after = warehouse.contents()
    assert after.closed_versions[:-1] == before.closed_versions != []
    assert all(after.facts[day] == folders for day, folders in before.facts.items())
    assert (
        (outcome.dim_rows, outcome.fact_rows)
        == tuple(map(len, contents(warehouse)))
        == (5, 6)
    )


def test_dimension_and_facts_are_committed_atomically(
    spark, new_warehouse, monkeypatch
):
    warehouse = new_warehouse()
    original_write_note = Folder.write_note
    overlapping_df = make_dimension_df(
        spark, version(8, 7, june(1)), version(9, 7, june(2))
    )
    jobs = [
        lambda: warehouse.import_tables(
            overlapping_df, make_fact_df(spark, (9, june(2)))
        ),
        lambda: maintenance.repair_history(
            warehouse.dimension(), warehouse.facts(), warehouse
        ),
        lambda: maintenance.rebuild(
            make_staging_df(spark, make_listing(5, june(3))), warehouse
        ),
        lambda: maintenance.roll_back(warehouse, june(3)),
    ]

    def write_note_spy(folder, name, text=""):
        """Snapshot the tables before and after each metadata write, where a job could crash."""
        snapshots.append(contents(warehouse))
        original_write_note(folder, name, text)
        snapshots.append(contents(warehouse))

    monkeypatch.setattr(Folder, "write_note", write_note_spy)
    for job in jobs:
        snapshots = [contents(warehouse)]
        job()
        old, new = (tables for tables, _ in groupby([*snapshots, contents(warehouse)]))
        assert old[0] != new[0] and old[1] != new[1]
