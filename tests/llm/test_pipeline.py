import pytest

import corpus_pipeline
from lingomart.llm.pieces import PieceModel
from lingomart.sources.scratch import materialize
from tests.llm.support import documents, with_conflicting_columns
from tests.support.tables import to_dicts, to_sorted_tuples

NOTICE = "The and of the notice that is in this and that of the other."


@pytest.fixture(scope="module")
def kept(spark, sample):
    """Return the pipeline's input rows, followed by the output rows of each stage."""
    rows = to_sorted_tuples(
        sample.rows("documents")[:300], *corpus_pipeline.DOCUMENT_COLUMNS
    )
    rows = [
        (i, f"{text}\n{NOTICE}" if i < 9 else text, *rest) for i, text, *rest in rows
    ]
    long_text = " ".join(
        text.replace("\n", " ") for _, text, lang, *_ in rows if lang == "en"
    )
    rows += [(1000, None), (1001, ""), (1002, "12 34 !?", "en"), rows[20]]
    rows += [(1003, long_text), (1004, long_text + " the")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "lang_pred", "copy"
    )
    results = [to_dicts(docs_df)]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample.path), name)
        results.append(to_dicts(docs_df))
    return results


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_language_filter_drops_only_unidentified_documents(kept):
    assert ids(kept[0]) - ids(kept[1]) == {1000, 1001, 1002}
    assert [row["lang"] for row in kept[1] if row["doc_id"] == 1003] == ["en"]
    assert all(list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS for rows in kept[1:5])


def test_unlabelled_corpus_keeps_documents_containing_letters(spark):
    docs_df = documents(spark, [(1, "word"), (2, "12"), (None, None)])
    assert ids(to_dicts(corpus_pipeline.keep_identified(spark, docs_df, ""))) == {1}


def test_line_dedup_keeps_one_occurrence_of_boilerplate(kept):
    assert len(kept[2]) == len(kept[1])
    assert [row["doc_id"] for row in kept[2] if NOTICE in row["text"].split("\n")] == [
        8
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in kept[2])


def test_keeps_one_document_per_near_duplicate_group(kept):
    assert ids(kept[3]) & {1003, 1004} == {1003}
    assert len({row["text"] for row in kept[3]}) == len(kept[3]) > 250


def test_encodes_output_of_mixing_stage(kept):
    assert ids(kept[4]) < ids(kept[3]) and len(kept[4]) > len(ids(kept[4]))
    decode = PieceModel().processor().decode
    decoded = [
        (row["doc_id"], decode(row["piece_ids"]))
        for row in kept[5]
        if row["sample"] == 1
    ]
    assert sorted(decoded) == to_sorted_tuples(kept[4], "doc_id", "text")


def test_empty_table(spark, folder):
    documents(spark, []).write.parquet((folder / "documents.parquet").path)
    assert corpus_pipeline.run(spark, folder.path).isEmpty()
