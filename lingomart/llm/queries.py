"""Queries that run each corpus operator on its full table. Each takes ``(spark, data_dir)``."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lingomart.llm.chat import format_chats
from lingomart.llm.exact_search import find_top_inner_products
from lingomart.llm.graph_search import find_nearest_neighbours
from lingomart.llm.language_id import identify_languages, train_language_model
from lingomart.llm.line_dedup import dedupe_lines
from lingomart.llm.mixing import mix_sources
from lingomart.llm.pieces import PieceModel, sample_segmentations
from lingomart.llm.pii import replace_personal_data
from lingomart.llm.simhash import find_near_duplicate_groups
from lingomart.llm.warc import archive_pages, list_pages
from lingomart.sources.folders import Folder
from lingomart.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.lingomart.surrogate.secret"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").path)


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by integer inner product for every 50th vector."""
    vectors = table(spark, data_dir, "embeddings")
    return find_top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours for every 100th vector, using graph search."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list their contents."""
    archive_dir = scratch_folder(spark, "warc")
    archive_pages(table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    return list_pages(archive_dir)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document, each with a round-trip check."""
    return sample_segmentations(table(spark, data_dir, "documents"), PieceModel())


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can recompute the surrogates.",
            SURROGATE_KEY_SETTING,
        )
        key = "public trial key"
    pseudonymised = replace_personal_data(
        table(spark, data_dir, "documents"), key.encode()
    )
    return pseudonymised.select("doc_id", "text", "surrogate_spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding a 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of another."""
    return format_chats(table(spark, data_dir, "conversations"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frequent lines; return per-document counts and a hash of the remaining text."""
    deduped = dedupe_lines(table(spark, data_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduped.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
