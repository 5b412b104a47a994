import zlib
from random import Random

import pytest

from lingomart.llm import queries
from lingomart.llm.language_id import identify_languages, train_language_model
from tests.llm.support import documents, with_conflicting_columns
from tests.support.tables import to_dicts, get_executed_plan, to_sorted_tuples

# The two Scandinavian lists differ in only a few words.
WORDS = {
    "da": "og det er en som på med han ikke hvad noget af mig",
    "nb": "og det er en som på med han ikke hva noe av meg",
    "es": "el la que de los una por con para muy también",
    "pt": "o a que de os uma por com para muito também",
    "xx": "это как что они было только когда",
}


def make_sentence(lang, seed, n_words=40):
    return " ".join(Random(seed).choices(WORDS[lang].split(), k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, make_sentence(lang, i), lang) for i, lang in enumerate([*WORDS] * 60)]
    rows += [
        (900, None, "de"),
        (901, "123", "fr"),
        (902, "unlabelled", None),
        (None, "og", "da"),
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows), "draw", "sign", "order")
    )


def test_language_pairs_are_compared_only_within_a_family(model):
    assert model.families == (("da", "nb"), ("es", "pt"), ("xx",))
    assert len(model.machines) == 3 + 1 + 1
    assert (("da",), ("nb",)) in model.machines and (
        ("da",),
        ("es",),
    ) not in model.machines


def test_distinguishes_similar_languages_on_unseen_texts(model):
    unseen = list(enumerate([*WORDS] * 40, start=1000))
    assert all(
        model.predict(make_sentence(lang, seed))[0] == lang for seed, lang in unseen
    )
    assert (
        model.predict("og det er en som")[1] < model.predict(make_sentence("da", 7))[1]
    )


def test_handles_edge_cases(spark, model):
    long_text = make_sentence("es", 1, 50_000) + " " + make_sentence("xx", 2, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? ½"),
        (4, long_text, "da"),
        (None, "ЭТО КАК"),
        (5, "語"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[-1]]), "score", "_guess"
    )
    actual = to_dicts(identify_languages(docs_df, model))
    predictions = to_sorted_tuples(actual, "doc_id", "lang_pred")
    assert predictions[:5] == [
        (None, "xx"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "xx"),
    ]
    assert predictions[5] == predictions[6] and predictions[5][1] in WORDS
    assert all(0 <= row["score"] <= 1 and row["_guess"] == "mine" for row in actual)


def test_filtering_predictions_does_not_reevaluate_udf(spark, model):
    confident_df = identify_languages(documents(spark, [(1, "og")]), model).filter(
        "score > 0.5"
    )
    assert get_executed_plan(confident_df).count("EvalPython") == 1


def test_trains_on_single_language_and_empty_table(spark):
    single_language_model = train_language_model(documents(spark, [(1, "word", "en")]))
    assert single_language_model.predict("other") == ("en", 1.0)
    empty_model = train_language_model(documents(spark, []))
    assert empty_model.predict("word") == ("und", 0.0)
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in sample.rows("documents")}
    actual = to_dicts(queries.document_languages(spark, sample.path))
    assert len(actual) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in actual
    )
    correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in actual if row["held_out"]
    ]
    assert sum(correct) >= 0.98 * len(correct)
