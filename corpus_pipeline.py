"""Corpus pipeline from raw documents to token ids: language ID, deduplication, mixing, tokenisation.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return ``DOCUMENT_COLUMNS``; any other column is dropped, regardless of its name. Texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lingomart.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from lingomart.llm.line_dedup import dedupe_lines
from lingomart.llm.mixing import mix_sources
from lingomart.llm.pieces import PieceModel, sample_segmentations
from lingomart.llm.queries import table
from lingomart.llm.simhash import drop_near_duplicates
from lingomart.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A random guess at both the language family and the language within it scores 0.25.
MIN_LANGUAGE_SCORE = 0.3

_ARROW_BATCH_BYTES_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
# Earlier stages fill the executor heaps, which leaves less memory for Python workers.
_LATTICE_BYTES = 2**19


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill in missing language labels.

    The model is trained on the labels in ``docs``. Texts that are null or contain no letters are
    always dropped. If there are no labels to train on, all other rows are kept. Duplicates are kept.
    """
    _limit_arrow_batch_size(spark)
    model = train_language_model(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    predictions = identify_languages(docs, model)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    identified = predictions.filter(is_identified).withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return identified.select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines across documents and recompute ``n_chars``.

    Each such line is kept in the highest-id document that contains it. No rows are dropped, even
    if all their lines are removed. Null texts stay null, and duplicate rows are counted once.
    """
    deduplicated = dedupe_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return deduplicated.select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates.

    Null and empty texts form a single group, and exact duplicate rows are also deduplicated.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch using temperature-scaled source weights.

    Upsampled copies keep the original document id. A null source is treated as a separate source,
    a null text counts as one character, and duplicate rows each get the same number of copies.
    """
    return mix_sources(docs).select(DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct encodings per row, seeded by the document id, which may be null.

    Copies of a document get the same encodings. A null or empty text gets one empty encoding.
    """
    _limit_arrow_batch_size(spark)
    return sample_segmentations(docs, PieceModel(), lattice_bytes=_LATTICE_BYTES)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to bound Python worker memory, unless a limit is already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONFIG, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONFIG, _BATCH_BYTES)
