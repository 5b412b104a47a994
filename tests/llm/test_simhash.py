import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from lingomart.llm import queries
from lingomart.llm.gray_index import find_candidate_page_pairs, link_fingerprints
from lingomart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import get_executed_plan, to_sorted_tuples

MASK_64_BITS = 2**64 - 1


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(hashes, max_distance):
    pairs = combinations(hashes, 2)
    return (
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) & MASK_64_BITS).bit_count() <= max_distance
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "É É\x0bB\x1cc\xa0d",
        "a b c d e",
        "x y " * 40_000 + "🦀",
    ]
    hashed_df = documents(spark, enumerate(texts)).withColumn(
        "hash", fingerprint("text")
    )
    actual = [
        value & MASK_64_BITS
        for _, value in to_sorted_tuples(hashed_df, "doc_id", "hash")
    ]
    assert actual == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(("max_distance", "page_size"), [(4, 5), (2, 2048)])
def test_index_connected_components_match_brute_force(spark, max_distance, page_size):
    rng = Random(5)
    values = [0, MASK_64_BITS, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    for n in range(1200):
        base_value = values[3] if n % 3 == 0 else rng.choice(values)
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        values.append(base_value ^ sum(1 << bit for bit in flipped_bits))
    signed = {value - (value >> 63 << 64): value for value in values}
    df = table(spark, "fingerprint long", zip(signed))
    edges = to_sorted_tuples(
        link_fingerprints(df, max_distance, page_size), "one", "other"
    )
    assert reference_components(signed, edges) == reference_components(
        signed, find_close_pairs(signed, max_distance)
    )


def test_page_pairs_are_pruned_by_shared_bits(spark):
    patterns = [(0, 0b1), (0b11110, 0b11111), (0b111110, 0b111111), (1 << 60, 1 << 60)]
    rows = [(0, node, *pattern) for node, pattern in enumerate(patterns)]
    pages_df = table(spark, "turn int, node long, all_set long, any_set long", rows)
    actual = to_sorted_tuples(
        find_candidate_page_pairs(pages_df, n_pages=4, max_distance=4), "a", "b"
    )
    assert actual == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (3, 3)]


def test_query_matches_brute_force(spark, sample):
    hashes = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in sample.rows("documents")
    }
    roots = reference_components(hashes, find_close_pairs(hashes, 4))
    result_df = queries.simhash_components(spark, sample.path)
    assert to_sorted_tuples(result_df, *result_df.columns) == sorted(
        (i, f"{hashes[i]:016x}", roots[i]) for i in hashes
    )


def test_keeps_one_row_per_near_duplicate_group(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    text = " ".join(f"word{n}" for n in range(3000))
    rows = [(7, text), (3, text + " more"), (3, text + " more"), (None, text.upper())]
    rows += [(5, None), (4, ""), (None, "all by itself")]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint", "_key")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert (
        get_executed_plan(deduped_df).count("Exchange") == 2
    ), "one for the texts and one for the leaders"
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "all by itself"),
        (3, text + " more"),
        (4, ""),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
