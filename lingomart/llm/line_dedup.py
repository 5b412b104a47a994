"""Deduplicate lines across documents by merging batches against sorted runs of line hashes."""

import string
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.llm.columns import document_key, unique_column_name
from lingomart.llm.line_runs import LINE_HASH_COLUMNS, LineRuns
from lingomart.operators.skew import join_salted
from lingomart.sources.buckets import MAX_BUCKETS
from lingomart.sources.scratch import materialize, scratch_folder

LINES_PER_BUCKET = 4_000_000

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def dedupe_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, n_batches: int = 4
) -> DataFrame:
    """Keep each frequent line only in the document with the highest ``doc_id`` that contains it.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing
    ASCII letters. A normalized line is frequent if it has at least ``min_length`` code points and
    occurs in at least ``min_documents`` documents.

    The corpus is added to a ``LineRuns`` index in ``n_batches`` descending id ranges, so the first
    batch containing a line also contains its owner. Occurrences in other documents are duplicates.
    They are counted across all batches before any is dropped, so the result does not depend on
    ``n_batches``.

    Returns every row of ``docs`` with the remaining ``text``, ``n_lines`` (the original count) and
    ``n_dropped``; existing columns with these names are replaced. Null or empty text counts as one
    empty line and is left unchanged, and long texts are not truncated. Duplicate rows count as one
    document and get the same result. Null ids rank lowest. Empty input gives an empty result.
    """
    lines = materialize(hash_lines(docs, min_length), "lines")
    quantiles = [i / n_batches for i in range(n_batches)]
    n_lines, id_bounds = lines.agg(
        F.count("*"), F.percentile_approx("document.doc_id", quantiles)
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(max(parallelism, n_lines // LINES_PER_BUCKET), MAX_BUCKETS)
    runs = LineRuns(scratch_folder(docs.sparkSession, "line-runs"), n_buckets)

    batches = _iter_descending_batches(lines, (id_bounds or [])[1:])
    batch_owners = [
        runs.add_batch(str(batch_id), batch) for batch_id, batch in enumerate(batches)
    ]
    duplicates = materialize(
        _find_duplicate_lines(lines, reduce(DataFrame.union, batch_owners)),
        "repeated-lines",
    )
    counts = duplicates.groupBy(*LINE_HASH_COLUMNS).agg(
        F.count_distinct("document").alias("n_others")
    )
    frequent_lines = counts.filter(F.col("n_others") + 1 >= min_documents)
    return _remove_lines(
        docs,
        join_salted(
            duplicates, frequent_lines, LINE_HASH_COLUMNS, "document", "left_semi"
        ),
    )


def dedupe_batch(
    docs: DataFrame, runs: LineRuns, batch_name: str, min_length: int = 40
) -> DataFrame:
    """Deduplicate an incremental batch by dropping every line owned by another document.

    A line is kept in the first batch that contains it, in the matching document with the highest
    ``doc_id``. Rerunning a batch with the same ``batch_name`` is idempotent. See ``dedupe_lines``
    for all other behaviour.
    """
    lines = materialize(hash_lines(docs, min_length), "lines")
    return _remove_lines(
        docs, _find_duplicate_lines(lines, runs.add_batch(batch_name, lines))
    )


def hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash, ``document`` and 0-based ``position`` of each line meeting ``min_length``."""
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", F.posexplode(_split_lines()).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    normalized = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    keyed_lines = lines.filter(F.length(stripped) >= min_length).withColumn(
        "key", normalized
    )
    hash_columns = (
        F.xxhash64(F.lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS
    )
    return keyed_lines.select(*hash_columns, "document", "position")


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _iter_descending_batches(
    lines: DataFrame, lower_bounds: list[int]
) -> Iterator[DataFrame]:
    doc_id = F.col("document.doc_id")
    remaining = lines
    for lower_bound in sorted(set(lower_bounds), reverse=True):
        yield remaining.filter(doc_id >= lower_bound)
        remaining = lines.filter((doc_id < lower_bound) | doc_id.isNull())
    yield remaining


def _find_duplicate_lines(lines: DataFrame, line_owners: DataFrame) -> DataFrame:
    return lines.join(line_owners, [*LINE_HASH_COLUMNS, "document"], "left_anti")


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    key_col, dropped_col, lines_col = (
        unique_column_name(docs, name) for name in ("key", "dropped", "lines")
    )
    removals = lines_to_drop.groupBy(F.col("document").alias(key_col))
    removals = materialize(
        removals.agg(F.collect_set("position").alias(dropped_col)), "dropped-lines"
    )
    joined = docs.withColumn(key_col, document_key()).join(removals, key_col, "left")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get(lines_col, position)), "\n"
    )
    output_columns = {
        "text": F.when(
            F.isnull(dropped_col) | F.isnull("text"), F.col("text")
        ).otherwise(cleaned_text),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("bigint"),
    }
    return (
        joined.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(key_col, dropped_col, lines_col)
    )
