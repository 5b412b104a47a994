"""Streams give the same tables whatever the batch boundaries, and when a batch is replayed."""

import re
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from lingomart.operators.skew import keep_max_by
from lingomart.plans.daily_load import DailyLoad
from lingomart.queries import dataset, streams_sql
from lingomart.schemas import PAGE_SCHEMA, STAGING_SCHEMA
from lingomart.sources.landing import Landing
from lingomart.sources.warehouse import Warehouse
from lingomart.streaming import feeds
from lingomart.streaming.feeds import drain, read_feed, replay_history
from lingomart.streaming.ingest import ExtractedRecords, watch_landing
from lingomart.streaming.keyed_table import KeyedStateTable
from lingomart.streaming.logins import ActivitySpells, CountryVolume, DistinctLogins
from lingomart.streaming.profiles import LatestProfiles, NewcomerMatches, ProfileChanges
from tests.support.markup import landing_file, result_page, result_row
from tests.support.tables import (
    assert_same_rows,
    make_df,
    june,
    make_listing,
    get_executed_plan,
    make_staging_df,
    to_sorted_tuples,
)


def remove_last_commit(checkpoint):
    """Leave a checkpoint as if the job had stopped between storing a batch and committing it."""
    commits = Path(checkpoint.path) / "commits"
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    (commits / str(last)).unlink()


@pytest.mark.parametrize(
    "output_type, statement",
    [
        pytest.param(output_type, statement, id=output_type.__name__)
        for output_type, statement in [
            (DistinctLogins, streams_sql.DISTINCT_LOGINS),
            (CountryVolume, streams_sql.COUNTRY_VOLUME),
            (ActivitySpells, streams_sql.ACTIVITY_SPELLS),
            (LatestProfiles, streams_sql.LATEST_PROFILES),
            (ProfileChanges, streams_sql.PROFILE_CHANGES),
            (NewcomerMatches, streams_sql.NEWCOMER_MATCHES),
        ]
    ],
)
def test_every_batch_may_run_twice(
    spark, awkward, folder, monkeypatch, output_type, statement
):
    def drain_twice(job):
        drain(job)
        remove_last_commit(folder / "output" / "checkpoint")
        drain(job)

    monkeypatch.setattr(feeds, "drain", drain_twice)
    warehouse = (
        dataset.dimension(spark, awkward.path),
        dataset.facts(spark, awkward.path),
    )
    output = output_type(
        folder / "output", *(warehouse if output_type is NewcomerMatches else ())
    )
    replay_history(
        dataset.listings(spark, awkward.path),
        folder / "feed",
        output.job,
        n_deliveries=4,
    )
    assert_same_rows(output.read(), awkward.sql(statement))


def test_a_late_login_joins_two_spells(spark, folder):
    arrivals = [(1, 2), (7, 6), (4, 6)]
    spells = ActivitySpells(folder / "output")
    job = spells.job(read_feed(folder / "feed", STAGING_SCHEMA))
    seen = []
    for day, stamp in arrivals:
        rows = make_staging_df(
            spark, make_listing(1, june(day), file_stamp=june(stamp))
        )
        rows.write.parquet((folder / "feed").path, mode="append")
        drain(job)
        seen.append(
            to_sorted_tuples(spells.read(), "spell_start", "spell_end", "n_days")
        )
    assert seen[1] == [(june(1), june(1), 1), (june(7), june(7), 1)]
    assert seen[2] == [(june(1), june(7), 3)]


def test_old_logins_leave_the_state_with_the_next_batch(spark, folder):
    rows = make_staging_df(spark, *(make_listing(1, june(day)) for day in range(1, 21)))
    logins = DistinctLogins(folder / "output")
    for arrivals in (rows, make_staging_df(spark, make_listing(1, june(20)))):
        replay_history(arrivals, folder / "feed", logins.job, n_deliveries=1)
    state = spark.read.load((folder / "output" / "checkpoint").path, "statestore")
    assert (logins.read().count(), state.count()) == (20, 4)


def test_unreadable_rows_are_quarantined_as_pages_arrive(spark, folder):
    html = result_page([result_row(name=""), result_row("2")])
    pages = make_df(
        spark, [{"page_id": 5, "file_stamp": june(1), "html": html}], PAGE_SCHEMA
    )
    records = ExtractedRecords(folder / "output")
    replay_history(pages, folder / "feed", records.job)
    remove_last_commit(folder / "output" / "checkpoint")
    drain(records.job(read_feed(folder / "feed", PAGE_SCHEMA)))
    assert to_sorted_tuples(records.read(), "row_pos", "user_id") == [(2, "2")]
    assert to_sorted_tuples(records.quarantine(), "page_id", "row_pos", "reason") == [
        (5, 1, "no_name")
    ]


def test_watching_the_landing_folder(folder, tmp_path):
    warehouse = Warehouse(folder / "warehouse")
    warehouse.create()
    landing = Landing(folder / "landing")
    job = watch_landing(landing, DailyLoad(warehouse, band=None))

    def arrive(user_id, day, complete=True, body=None):
        target = tmp_path / "landing" / f"file_stamp={june(day + 1)}" / f"{user_id}.csv"
        target.parent.mkdir(exist_ok=True)
        target.write_text(
            landing_file([make_listing(user_id, june(day))]) if body is None else body
        )
        if complete:
            landing.mark_complete([june(day + 1)] * 2)
        drain(job)
        logins = warehouse.facts().join(warehouse.dimension(), "id")
        return [
            (user_id, day.day)
            for user_id, day in to_sorted_tuples(logins, "user_id", "login_date")
        ]

    assert arrive(1, day=5) == [(1, 5)]
    loaded = [(1, 5), (2, 5)]
    assert arrive(2, day=5) == loaded, "a late file joins its stamp"
    remove_last_commit(warehouse.folder / "landing_checkpoint")
    assert arrive(3, day=4) == loaded, "an older stamp is skipped"
    assert arrive(4, day=6, complete=False) == loaded, "half a run waits"
    assert arrive("bad id", day=6) == loaded, "and is rejected with its other half"
    assert arrive(5, day=7, body="") == loaded, "an empty run is logged too"
    landing.mark_complete([june(9)])
    drain(job)
    assert [
        (outcome.status, outcome.batch_rows) for outcome in warehouse.log.outcomes()
    ] == [
        ("skipped", None),
        ("unchecked", 2),
        ("rejected", None),
        ("unchecked", 0),
        ("unchecked", 0),
    ]


def test_a_batch_neither_shuffles_nor_rewrites_what_is_stored(spark, folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    schema = StructType.fromDDL("user_id bigint, day int")
    table = KeyedStateTable(
        folder, schema, lambda rows: keep_max_by(rows, ["user_id"], ["day"]), 8
    )
    for day in [*range(30), 29]:
        table.add(
            spark.range(day * 50, day * 50 + 100).selectExpr(
                "id user_id", f"{day} day"
            ),
            day,
        )
    assert (table.changes().count(), table.state().count()) == (3000, 1550)

    found = table.look_up(spark.range(49, 51).toDF("user_id"))
    assert not re.search(
        r"Exchange.*\n(.*(Filter|Project).*\n)*.*FileScan", get_executed_plan(found)
    )
    assert (
        get_executed_plan(found).count("FileScan")
        == get_executed_plan(found).count("Bucketed: true")
        <= 8
    )
    assert to_sorted_tuples(found, "user_id", "day") == [(49, 0), (50, 1)]
