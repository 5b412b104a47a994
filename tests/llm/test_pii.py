"""All people, addresses, numbers and credentials in this file are synthetic test data."""

import re

import pyarrow as pa
import pytest

from lingomart.llm import queries
from lingomart.llm.entities import EntityFinder, iban_remainder, luhn_remainder
from lingomart.llm.names import FEMALE, GIVEN_NAMES, MALE
from lingomart.llm.pii import assign_surrogates, replace_personal_data
from lingomart.llm.surrogates import SurrogateGenerator, format_like_mention
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import to_dicts, to_sorted_tuples

KEY = b"test key"


def mentions(text):
    return EntityFinder(GIVEN_NAMES).mentions(pa.array([text]))[0]


def generate_surrogates(text, key=KEY):
    for start, end, kind, value, gender in mentions(text):
        yield format_like_mention(
            text[start:end],
            kind,
            SurrogateGenerator(key).propose(kind, value, gender, 0),
        )


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize(
    ("before", "entity", "after", "kind"),
    [
        ("to ", "Jo.doe7@mail.example.com", ".", "email"),
        ("+1 ", "(555) 555-0142", "!!", "phone"),
        ("+44 ", "20 7946 0958", " or", "phone"),
        ("", "4111 1111 1111 1111", "$$$", "card"),
        ("at ", "192.0.2.17", ".", "ipv4"),
        ("[", "2001:db8::8a2e:370", "]", "ipv6"),
        ("", "GB82 WEST 1234 5698 7654 32", " is", "iban"),
        ("", "000-12-3456", "", "ssn"),
        ('TOKEN = "', "0123ABCDEF456789", '"', "secret"),
        ("password=", "correct-horse9", ", then", "secret"),
        ("AKIA", "EXAMPLE234567XYZ", "", "secret"),
    ],
)
def test_detects_pii_and_generates_format_preserving_surrogates(
    before, entity, after, kind
):
    text = before + entity + after
    assert [(text[m.start : m.end], m.kind) for m in mentions(text)] == [(entity, kind)]
    (surrogate,) = generate_surrogates(text)
    assert surrogate != entity and shape(surrogate) == shape(entity)
    assert [m.kind for m in mentions(before + surrogate + after)] == [kind]
    assert [surrogate] != list(generate_surrogates(text, b"another key"))


def test_check_digits():
    assert luhn_remainder("79927398713") == 0 != luhn_remainder("79927398710")
    assert iban_remainder("GB82WEST12345698765432") == 1


def test_no_false_positives_on_text_resembling_pii():
    text = "Version 2.0.1 of 2024-05-01, order 4111111111111112, 999.1.1.1, a token: something. "
    assert (
        mentions(text + "Maria said so. General Public License. Paul Paul Paul @home")
        == []
    )


def test_surrogates_preserve_gender_and_script():
    female_name, _, male_name, _ = generate_surrogates(
        "Emma Quill met Herr Ottokar Zett"
    )
    assert (GIVEN_NAMES[female_name], GIVEN_NAMES[male_name]) == (FEMALE, MALE)
    female_name, female_surname, _, male_surname = generate_surrogates(
        "Ольга Тестова и Павел Пробин"
    )
    assert GIVEN_NAMES[female_name] == FEMALE and re.fullmatch(
        "[А-Я][а-я]+", female_name
    )
    assert female_surname.endswith("ова") and male_surname.endswith("ов")
    (email,) = generate_surrogates("почта@пример.рф")
    assert re.fullmatch(r"[Ѐ-ѿ]{5}@[Ѐ-ѿ]{6}\.рф", email)


def test_coreference_and_edge_cases(spark):
    pii_text = "Emma Quill (e.quill@example.com) met Peter Quill. Ms. Quill or EMMA rang 555-555-0142."
    long_text = "🦀 filler " * 100_000 + "E.QUILL@EXAMPLE.COM +1 (555) 555-0142"
    rows = [
        (1, pii_text),
        (1, pii_text),
        (None, pii_text),
        (2, long_text),
        (3, None),
        (4, ""),
        (5, "clean"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kind", "_row", "surrogate_spans"
    )
    actual = to_dicts(replace_personal_data(docs_df, KEY))
    texts = [text for _, text in to_sorted_tuples(actual, "doc_id", "text")]
    assert texts[0] == texts[1] == texts[2] and texts[4:] == [None, "", "clean"]

    pattern = (
        r"(\w+) (\w+) \((\S+)\) met (\w+) \2\. Ms\. \2 or (\w+) rang (\d+)-(\S+)\."
    )
    given_name, _, email, other_name, uppercase_name, area_code, number = re.fullmatch(
        pattern, texts[0]
    ).groups()
    assert given_name.upper() == uppercase_name and given_name != other_name
    assert not re.search("(?i)emma|peter|quill|0142", texts[0])
    assert (
        texts[3]
        == "🦀 filler " * 100_000 + f"{email.upper()} +1 ({area_code}) {number}"
    )
    (spans,) = (row["surrogate_spans"] for row in actual if row["doc_id"] == 2)
    assert texts[3][spans[0]["start"] : spans[0]["end"]] == email.upper()
    assert all(row["kind"] == row["_row"] == "mine" for row in actual)


def test_surrogates_do_not_collide_when_value_space_is_exhausted(spark):
    values = [f"{n:02}" for n in range(60)]
    rows = [("secret", value) for value in values]
    entities_df = table(spark, "kind string, value string, gender string", rows)
    surrogate_by_value = dict(
        to_sorted_tuples(assign_surrogates(entities_df, KEY), "value", "surrogate")
    )
    assert list(surrogate_by_value) == values
    assert len(set(surrogate_by_value.values()) - set(values)) == 60
    assert sum(len(surrogate) == 2 for surrogate in surrogate_by_value.values()) > 30


def test_query_replaces_only_injected_pii(spark, sample):
    pii_pattern = r'(?i)\d{16}|\S+@[\w.]+|(?:\d+\.){3}\d+|\d+\) \d+-\d+|"\w{40}"|password=\w+|AKIA\w+'
    actual = dict(
        to_sorted_tuples(
            queries.pseudonymised_documents(spark, sample.path), "doc_id", "text"
        )
    )
    for row in sample.rows("documents"):
        candidates, text = (
            set(re.findall(pii_pattern, row["text"])),
            actual[row["doc_id"]],
        )
        non_card_numbers = {
            number
            for number in candidates
            if number.isdigit() and luhn_remainder(number)
        }
        entities = candidates - non_card_numbers
        assert all(number in text for number in non_card_numbers)
        assert (text != row["text"]) == bool(entities) and shape(text) == shape(
            row["text"]
        )
        assert not any(entity in text for entity in entities)


def test_empty_table(spark):
    assert replace_personal_data(documents(spark, []), KEY).isEmpty()
