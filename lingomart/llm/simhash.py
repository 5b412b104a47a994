"""Group near-duplicate documents by the SimHash of their word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.llm.columns import document_key, unique_column_name
from lingomart.llm.gray_index import link_fingerprints
from lingomart.operators.graphs import connected_components
from lingomart.operators.skew import join_salted
from lingomart.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_STEP = 65_535


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a full text by strict bitwise majority of its shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Each window of ``shingle_words``
    words is joined with spaces and hashed with XXH64. Shorter texts form a single shingle, and null
    or blank texts hash to zero.
    """

    def hash_text(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(data.as_py()) for data in texts], pa.int64())

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    minimum id in the connected component. Fingerprints are deduplicated before the search, so a
    large group of exact duplicates costs no more than one document.

    Null and empty texts have fingerprint zero and are linked as usual. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null. Other columns are
    ignored, and empty input returns no rows.
    """
    hashed_docs, representatives = _find_group_representatives(
        docs, shingle_words, max_distance
    )
    return join_salted(
        hashed_docs, representatives, ["fingerprint"], spread_by="document"
    ).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum id is kept. If several rows share its id and text, only one is kept.
    """
    join_key = unique_column_name(docs, "key")
    _, representatives = _find_group_representatives(docs, shingle_words, max_distance)
    keys_to_keep = materialize(
        representatives.select(F.col("leader").alias(join_key)).distinct(), "leaders"
    )
    # Match the join key types exactly so that dropDuplicates can reuse the join's shuffle.
    keyed_docs = docs.withColumn(
        join_key, document_key().cast(keys_to_keep.schema[join_key].dataType)
    )
    return (
        keyed_docs.join(keys_to_keep, join_key)
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document`` and ``fingerprint``, and a fingerprint-to-``leader`` lookup."""
    hash_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select(document_key().alias("document"), hash_col), "fingerprints"
    )
    nulls_last = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    distinct = hashed_docs.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    distinct = materialize(distinct, "distinct-fingerprints")

    components = connected_components(link_fingerprints(distinct, max_distance))
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    groups = members.groupBy("root").agg(F.min("first")["document"].alias("leader"))
    representatives = join_salted(members, groups, ["root"], spread_by="fingerprint")
    return hashed_docs, representatives.select("fingerprint", "leader")
