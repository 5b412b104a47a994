import math
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lingomart.llm import piece_lattice, queries
from lingomart.llm.piece_lattice import Lattice
from lingomart.llm.pieces import PieceModel, decode_pieces, sample_segmentations
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import to_dicts, to_sorted_tuples


@pytest.fixture(scope="module")
def model():
    return PieceModel()


def all_segmentations(model, text, alpha):
    """Map each segmentation to its probability. Every character must be in the vocabulary."""
    processor = model.processor()

    def segment(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:length]):
                yield from ((piece_id, *tail) for tail in segment(suffix[length:]))

    scores = alpha * model.log_probabilities
    weights = {
        ids: math.exp(scores[list(ids)].sum())
        for ids in segment(text.replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw(model, text, alpha, k, n_seeds):
    lattice = Lattice(
        [text.encode()] * n_seeds, model.trie, alpha * model.log_probabilities
    )
    for samples in lattice.sample(range(n_seeds), k):
        yield [
            (tuple(ids.tolist()), log_prob, log_inclusion)
            for ids, log_prob, log_inclusion in samples
        ]


def test_returns_each_segmentation_once_when_k_exceeds_total(model):
    expected = all_segmentations(model, " été  on.", alpha=1.0)
    (samples,) = draw(model, " été  on.", 1.0, k=len(expected) + 5, n_seeds=1)
    assert len(samples) == len(expected) > 20
    assert {ids: math.exp(log_prob) for ids, log_prob, _ in samples} == pytest.approx(
        expected
    )
    assert {log_inclusion for *_, log_inclusion in samples} == {0.0}


@pytest.mark.parametrize("steps_per_look", [1, 32])
def test_samples_without_replacement_and_inclusion_weighting_is_unbiased(
    model, monkeypatch, steps_per_look
):
    monkeypatch.setattr(piece_lattice, "_STEPS_PER_LOOK", steps_per_look)
    probs = all_segmentations(model, " to a", alpha=0.1)
    n_seeds = 6000
    draws = list(draw(model, " to a", 0.1, 2, n_seeds))
    pair_counts = Counter((first[0], second[0]) for first, second in draws)
    assert all(first != second for first, second in pair_counts)
    expected = {
        (a, b): n_seeds * probs[a] * probs[b] / (1 - probs[a])
        for a, b in permutations(probs, 2)
    }
    chi_square = sum((pair_counts[pair] - n) ** 2 / n for pair, n in expected.items())
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))

    weighted_lengths = (
        len(ids) * math.exp(log_p - log_q)
        for samples in draws
        for ids, log_p, log_q in samples
    )
    mean_length = sum(len(ids) * prob for ids, prob in probs.items())
    assert sum(weighted_lengths) / n_seeds == pytest.approx(mean_length, rel=0.04)


def test_query_encodes_all_documents_without_truncation(spark, sample, model):
    texts = {row["doc_id"]: row["text"] for row in sample.rows("documents")}
    rows = to_dicts(queries.sampled_pieces(spark, sample.path))
    processor = model.processor()
    assert (
        len({(row["doc_id"], *row["piece_ids"]) for row in rows})
        == len(rows)
        == 3 * len(texts)
    )
    assert all(
        processor.decode(row["piece_ids"]) == texts[row["doc_id"]] for row in rows
    )
    assert all(row["decodes_back"] and row["log_inclusion"] <= 0 for row in rows)


def test_edge_cases_round_trip_and_samples_are_independent_of_partitioning(
    spark, model
):
    texts = [
        None,
        "",
        " ",
        "  a\tb\r\n",
        "\x00🦀 𓀀 語ﬁ",
        "<s> <0x41>",
        "a" * 5000,
        "ab c " * 150_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "no key"),
        (20, "thsheron " * 30),
        (21, "thsheron " * 30),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "seed", "key", "sample")
    encoded_df = sample_segmentations(docs_df.coalesce(1), model)
    actual = to_dicts(
        encoded_df.withColumn("decoded", decode_pieces(F.col("piece_ids"), model))
    )
    assert set(to_sorted_tuples(actual, "doc_id", "decoded")) == {
        (i, text or "") for i, text in rows
    }
    assert all(row["decodes_back"] for row in actual)

    samples = to_sorted_tuples(actual, "doc_id", "sample", "piece_ids", "log_inclusion")
    assert [row for row in samples if row[0] in (0, 1)] == [
        (0, 1, [], 0.0),
        (1, 1, [], 0.0),
    ]
    assert len({tuple(row[2]) for row in samples if row[0] in (20, 21)}) > 3
    duplicated_df = sample_segmentations(
        docs_df.union(docs_df).repartition(3), model, lattice_bytes=100
    )
    assert (
        to_sorted_tuples(
            duplicated_df, "doc_id", "sample", "piece_ids", "log_inclusion"
        )[::2]
        == samples
    )


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(spark, model):
    processor = model.processor()
    valid = [[], [1, *processor.encode("Hello  🦀\n"), 2], [0, 272], [3 + 0xFF]]
    invalid = [None, [32000], [-1], [5, None]]
    df = table(spark, "n int, ids array<int>", enumerate(valid + invalid))
    decoded_df = df.withColumn("text", decode_pieces(F.col("ids"), model))
    expected = [*map(processor.decode, valid), None, None, None, None]
    assert [text for _, text in to_sorted_tuples(decoded_df, "n", "text")] == expected


def test_empty_table_and_only_empty_texts(spark, model):
    assert sample_segmentations(documents(spark, []), model).isEmpty()
    assert list(draw(model, "", 1.0, 3, 2)) == [[((), 0.0, 0.0)]] * 2
