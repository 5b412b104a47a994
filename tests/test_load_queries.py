"""Test ingestion, merges and end-to-end loads against pure-Python reference implementations."""

import pytest

from lingomart.queries import files, loads, streams, warehouse, warehouse_sql
from lingomart.queries.dataset import FIRST_STAGED_DAY, LAST_LOADED_DAY
from lingomart.schemas import LISTING_FIELDS
from tests.support import plain_crawl
from tests.support import plain_loads as plain
from tests.support.plain_loads import DAY, ReferenceWarehouse
from tests.support.tables import assert_same_rows, to_dicts

QUERIES = [
    files.csv_ingest,
    files.csv_gzip_ingest,
    files.landing_preview,
    files.landing_file_audit,
    warehouse.scd2_merge_day,
    warehouse.scd2_merge,
    warehouse.scd2_merge_backlog,
    warehouse.scd2_backfill,
    warehouse.scd2_insert,
    loads.warehouse_rebuild,
    loads.gzip_first_load,
    loads.warehouse_init,
    loads.daily_load,
    loads.catch_up_load,
    loads.rerun_loaded_day,
    streams.stream_daily_load,
    loads.crawl_to_warehouse,
]


@pytest.fixture
def model(tables):
    return ReferenceWarehouse(tables.rows("dim_members"), tables.rows("fct_logins"))


def check_and_mask_new_ids(result, model, existing_facts=()):
    """Validate new surrogate keys and return the rows with those keys set to None.

    New keys must map one-to-one to versions and must not collide with ids in ``existing_facts``.
    """
    rows = to_dicts(result)
    stored_ids = {version["id"] for version, _ in model.versions()}
    new_rows = [
        row for row in rows if row["id"] not in stored_ids and row["effective_date"]
    ]
    versions = {(row["id"], row["user_id"], row["effective_date"]) for row in new_rows}
    new_ids = {row["id"] for row in new_rows}
    assert len(versions) == len(new_ids) == len({version[1:] for version in versions})
    assert None not in {row["id"] for row in rows}
    assert new_ids.isdisjoint(fact["id"] for fact in existing_facts)
    for row in new_rows:
        row["id"] = None
    return rows


def expected_version_rows(model, day):
    return [
        {**version, "n_facts": len(days), "logged_in": day in days}
        for version, days in model.versions()
    ]


def expected_fact_rows(model):
    return [
        {**version, "login_date": day}
        for version, days in model.versions()
        for day in days
    ]


@pytest.mark.parametrize(
    "query, table",
    [(files.csv_ingest, "landing_files"), (files.csv_gzip_ingest, "gzip_files")],
)
def test_ingest(results, tables, query, table):
    runs = plain.ingest(tables.rows(table)).values()
    assert_same_rows(results[query], [row for rows in runs for row in rows or []])


def test_landing_preview(results, tables):
    expected = []
    for file in tables.rows("gzip_files"):
        records = plain.read_csv(plain.decode_file(file["body"]) or "")
        for position, (fields, _) in enumerate(records[1:6], start=1):
            values = dict(
                zip(LISTING_FIELDS, [field or None for field in fields] + [None] * 9)
            )
            expected.append({"file_id": file["file_id"], "row_pos": position, **values})
    assert_same_rows(results[files.landing_preview], expected)


def test_landing_file_audit(results, tables):
    expected = []
    for file in tables.rows("landing_files"):
        records = plain.read_csv(file["body"])
        errors = [
            error
            for record in records[1:]
            for error in plain.find_invalid_fields(*record)
        ]
        expected.append(
            {
                "file_id": file["file_id"],
                "file_stamp": file["file_stamp"],
                "header_ok": records[:1] == [(list(LISTING_FIELDS), True)],
                "n_records": len(records[1:]),
                **{
                    f"n_bad_{kind}": errors.count(kind)
                    for kind in ("shape", "id", "date")
                },
                "loadable": not errors,
            }
        )
    assert_same_rows(results[files.landing_file_audit], expected)


@pytest.mark.parametrize(
    "query, day",
    [
        (warehouse.scd2_merge_day, FIRST_STAGED_DAY),
        (warehouse.scd2_merge, LAST_LOADED_DAY),
    ],
)
def test_merge_day(results, tables, model, query, day):
    model.merge(
        day,
        plain.group_listings_by_stamp(tables.rows("staged_listings")).get(
            day + DAY, []
        ),
    )
    actual = check_and_mask_new_ids(results[query], model)
    assert_same_rows(actual, [version for version, _ in model.versions()])


def test_backlog_equals_daily_merges(results, tables, model):
    model.merge(FIRST_STAGED_DAY, [])
    for stamp, rows in plain.group_listings_by_stamp(
        tables.rows("staged_listings")
    ).items():
        if stamp > FIRST_STAGED_DAY:
            model.merge(stamp - DAY, rows)
    actual = check_and_mask_new_ids(results[warehouse.scd2_merge_backlog], model)
    assert_same_rows(actual, [version for version, _ in model.versions()])


@pytest.mark.parametrize(
    "query, statement",
    [
        (warehouse.scd2_backfill, warehouse_sql.SCD2_BACKFILL_WITHOUT_NEW_IDS),
        (warehouse.scd2_insert, warehouse_sql.SCD2_INSERT_WITHOUT_NEW_IDS),
    ],
    ids=["backfill", "insert"],
)
def test_new_versions(results, tables, query, statement):
    actual = check_and_mask_new_ids(results[query], ReferenceWarehouse())
    assert_same_rows(actual, tables.sql(statement))


def test_rebuild_equals_daily_loads(results, tables):
    model = ReferenceWarehouse()
    for stamp, rows in plain.group_listings_by_stamp(
        tables.rows("staged_listings")
    ).items():
        model.load(stamp, rows, checked=False)
    actual = check_and_mask_new_ids(results[loads.warehouse_rebuild], model)
    assert_same_rows(actual, expected_fact_rows(model))


def test_gzip_first_load(results, tables):
    model = ReferenceWarehouse()
    for stamp, rows in plain.ingest(tables.rows("gzip_files")).items():
        model.load(stamp, rows, checked=False)
    actual = check_and_mask_new_ids(results[loads.gzip_first_load], model)
    assert_same_rows(actual, expected_fact_rows(model))


def test_warehouse_init_preserves_existing_table(results, tables):
    expected = [{**version, "n_facts": 0} for version in tables.rows("dim_members")]
    assert_same_rows(results[loads.warehouse_init], expected)


def test_daily_load(results, tables, model):
    day = LAST_LOADED_DAY + DAY
    model.load(day + DAY, plain.ingest(tables.rows("landing_files")).get(day + DAY, []))
    actual = check_and_mask_new_ids(
        results[loads.daily_load], model, tables.rows("fct_logins")
    )
    assert_same_rows(actual, expected_version_rows(model, day))


def test_catch_up_load(results, tables, model):
    expected = [
        model.load(*run) for run in plain.ingest(tables.rows("landing_files")).items()
    ]
    assert_same_rows(results[loads.catch_up_load], expected)


def test_rerun_loaded_day(results, tables, model):
    stamp = LAST_LOADED_DAY + DAY
    rows = plain.group_listings_by_stamp(tables.rows("staged_listings")).get(stamp, [])
    if model.load(stamp, rows)["status"] != "fail":
        model.facts = [fact for fact in model.facts if fact[1] <= LAST_LOADED_DAY]
    result = results[loads.rerun_loaded_day]
    actual = check_and_mask_new_ids(result, model, tables.rows("fct_logins"))
    assert_same_rows(actual, expected_version_rows(model, LAST_LOADED_DAY))


def test_stream_daily_load(results, tables, model):
    for run in plain.ingest(tables.rows("landing_files")).items():
        model.load(*run)
    result = results[streams.stream_daily_load]
    dim_ids = {version["id"] for version in model.dim}
    orphans = [
        {"id": key, "login_date": day} for key, day in model.facts if key not in dim_ids
    ]
    facts = expected_fact_rows(model) + orphans
    expected = [
        {name: fact.get(name) for name in result.column_names} for fact in facts
    ]
    assert_same_rows(
        check_and_mask_new_ids(result, model, tables.rows("fct_logins")), expected
    )


def test_crawl_to_warehouse(results, tables, model):
    pages = tables.rows("result_pages")
    rows_by_stamp = plain.group_rows(plain_crawl.landed(pages), "file_stamp")
    for stamp in sorted({page["file_stamp"] for page in pages}):
        records = [
            ([row[name] for name in LISTING_FIELDS], True)
            for row in rows_by_stamp[(stamp,)]
        ]
        model.load(stamp, plain.parse_run(stamp, records))
    expected = [
        {**version, "n_facts": len(days), "last_fact": max(days, default=None)}
        for version, days in model.versions()
    ]
    result = results[loads.crawl_to_warehouse]
    assert_same_rows(
        check_and_mask_new_ids(result, model, tables.rows("fct_logins")), expected
    )
