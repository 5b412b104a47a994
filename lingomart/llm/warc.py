"""Archive web pages as WARC with payload deduplication, and read archives back."""

import string
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lingomart.llm.warc_source import COLUMNS, PARTITION_BYTES, WarcSource, build_schema
from lingomart.operators.skew import join_salted
from lingomart.sources.folders import Folder
from lingomart.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"

# The WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source and enable Python filter pushdown in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    archives: Folder,
    columns: Iterable[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a WARC file, or recursively from a folder; see ``WarcSource``.

    Predicates in ``where`` that compare a header column with a literal are pushed down and
    evaluated before a block is read. Blocks are read only if ``columns`` requires them. A corrupt
    file fails the read with an error that includes its path.
    """
    spark = archives.spark
    register_warc(spark)
    bytes_per_task = archives.size() // spark.sparkContext.defaultParallelism
    reader = spark.read.format("warc").schema(build_schema(columns))
    records = reader.load(
        archives.uri(),
        partitionBytes=min(bytes_per_task, PARTITION_BYTES),
        pushDown=True,
    )
    # Spark cannot push later filters past a non-deterministic one, so only ``where`` is pushed.
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, archives: Folder, gzip: bool = True) -> None:
    """Append rows with the ``read_warc`` schema to a folder as new WARC files."""
    register_warc(archives.spark)
    writer = records.write.format("warc").mode("append")
    writer.save(archives.uri(), compression="gzip" if gzip else "none")


def archive_pages(
    pages: DataFrame,
    archives: Folder,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Identical html of at least ``min_revisit_bytes`` is deduplicated: the lowest ``page_id`` is
    written as a response, and the others as revisit records that reference it and have no payload.

    Null html is written as an empty payload, and a null URL falls back to the record id. Duplicate
    rows produce identical records. A page with a null id is always a response. Other columns are
    ignored, and empty input produces an empty folder.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", html.alias("html"), F.sha2(html, 256).alias("content")
    )
    keys = hashed.filter(F.length("html") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    keys = materialize(keys.distinct(), "contents")
    originals = keys.groupBy("content").agg(F.min("page_id").alias("original"))
    duplicates = join_salted(keys, originals, ["content"], "page_id").filter(
        "page_id != original"
    )
    joined = hashed.join(
        materialize(duplicates, "revisits"), ["page_id", "content"], "left"
    )

    is_revisit = F.col("original").isNotNull()
    headers = F.create_map(
        *(F.lit(PAGE_ID_FIELD), F.col("page_id").cast("string")),
        *(F.lit("WARC-Profile"), F.when(is_revisit, _REVISIT_PROFILE)),
    )
    records = joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", F.btrim(_record_id("page_id"), F.lit("<>"))).alias(
            "target_uri"
        ),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), sha1_base32("html")).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        headers.alias("headers"),
        F.format_string(_HTTP_HEADERS, F.length("html")).alias("http_headers"),
        F.when(is_revisit, None).otherwise(F.col("html")).alias("payload"),
    )
    write_warc(records, archives)


def list_pages(archives: Folder) -> DataFrame:
    """List the pages written by ``archive_pages``, resolving each revisit to its response.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (both computed from the stored
    payload), ``record_type`` and, for a revisit, the original page's id in ``refers_to``.
    """
    page_id = F.try_element_at("headers", F.lit(PAGE_ID_FIELD.lower())).try_cast("long")
    base_columns = ["record_type", "record_id", "headers"]
    responses = read_warc(
        archives, [*base_columns, "payload"], "record_type = 'response'"
    ).select(
        "record_id",
        page_id.alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32("payload").alias("payload_digest"),
        "record_type",
    )
    responses = materialize(responses, "responses")
    revisits = read_warc(
        archives, [*base_columns, "refers_to"], "record_type = 'revisit'"
    ).select(
        F.col("refers_to").alias("record_id"), page_id.alias("page_id"), "record_type"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = materialize(revisits, "revisits")
    resolved = join_salted(revisits, originals, ["record_id"], "page_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def sha1_base32(data: Column | str) -> Column:
    """Return the Base32 SHA-1 digest used by WARC. Ten hex digits map to eight Base32 digits."""
    groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda x: F.lpad(F.conv(x, 16, 32), 8, "0")), ""
    )
    letters = string.ascii_uppercase
    return F.translate(digits, string.digits + letters[:22], letters + "234567")


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retries keep it."""
    digest = F.md5(F.concat_ws(" ", F.col(id_column).cast("string"), "content"))
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
