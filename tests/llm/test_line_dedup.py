from lingomart.llm import queries, queries_sql
from lingomart.llm.line_dedup import dedupe_batch, dedupe_lines
from lingomart.llm.line_runs import LineRuns
from lingomart.sources.buckets import Bucketing
from tests.llm.support import documents, run_reference_sql, with_conflicting_columns
from tests.support.tables import assert_same_rows, to_sorted_tuples


def test_query_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, "documents", queries_sql.DEDUPLICATED_LINES)
    assert_same_rows(queries.deduplicated_lines(spark, sample.path), expected)


def test_edge_cases_match_hand_computed_results(spark):
    rows = [
        (None, "shared"),
        (1, " \tSHARED\r\nÉclair\ntwice\n🦀🦀🦀\n"),
        (2, "shared\n" * 50_000 + "éclair\n🦀🦀🦀"),
        (3, "twice\nshared\xa0"),
        (3, "twice\nshared\xa0"),
        (4, "Shared\nshared\néclair\n🦀🦀🦀"),
        (5, None),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_lines", "_key", "position", "document"
    )
    deduped_df = dedupe_lines(docs_df, min_length=4, min_documents=3)
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "", 1, 1),
        (1, "Éclair\ntwice\n🦀🦀🦀\n", 5, 1),
        (2, "éclair\n🦀🦀🦀", 50_002, 50_000),
        *[(*rows[3], 2, 0)] * 2,
        (*rows[5], 4, 0),
        (5, None, 1, 0),
        (6, "", 1, 0),
    ]


def test_runs_are_merged_without_shuffle_compacted_and_reopened(
    spark, folder, monkeypatch
):
    plans, create_table = [], Bucketing.create_table

    def record_plan(bucketing, df, target):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        create_table(bucketing, df, target)

    def ingest_batch(batch_name, *rows):
        runs = LineRuns(folder / "line's runs", n_buckets=2, runs_per_level=2)
        deduped_df = dedupe_batch(
            documents(spark, rows), runs, batch_name, min_length=1
        )
        return [
            text for _, text in to_sorted_tuples(deduped_df, "doc_id", "text")
        ], list(map(len, runs.levels))

    monkeypatch.setattr(Bucketing, "create_table", record_plan)
    assert ingest_batch("monday", (1, "a\nb"), (2, "b")) == (["a", "b"], [1])
    assert ingest_batch("tuesday", (3, "a\nc")) == (["c"], [0, 1])
    assert ingest_batch("wednesday", (4, "b\nc\nd")) == (["d"], [1, 1])
    assert ingest_batch("tuesday", (3, "a\nc")) == (["c"], [1, 1])
    merge_plans = [
        plan for plan in plans if "SortMergeJoin" in plan and "LeftAnti" in plan
    ]
    assert len(merge_plans) == 2
    assert not any(
        "Exchange" in plan or "Sort [" in plan for plan in merge_plans
    ), "".join(merge_plans)


def test_empty_table(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()
