"""Parse landing files into one row per CSV record, without repairing malformed records.

Every reader returns the columns that identify the file, followed by:

- ``record_no``: the position in the file. The header is 0; an empty file yields one row with null.
- the fields as strings, mapped by position. These default to the nine listing fields.
- ``fault``: ``damaged_file``, ``unclosed_quote``, ``field_count`` or null. A corrupt file yields
  a single row with no record data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.functions.csv import (
    field_value,
    quote_parity,
    split_fields,
    split_records,
)
from lingomart.schemas import LISTING_FIELDS
from lingomart.sources.csv_chunks import (
    CHUNK_BYTES,
    chunk_gzip_files,
    chunk_whole_files,
)

DAMAGED_FILE = "damaged_file"
UNCLOSED_QUOTE = "unclosed_quote"
FIELD_COUNT = "field_count"


def parse_text_files(files: DataFrame) -> DataFrame:
    """Parse uncompressed files. ``body`` holds a file's content; the other columns identify it."""
    return parse_chunks(chunk_whole_files(files))


def parse_gzip_files(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES, n_records: int | None = None
) -> DataFrame:
    """Like ``parse_text_files`` for gzip. ``n_records`` limits parsing, not the integrity check."""
    return parse_chunks(chunk_gzip_files(files, chunk_bytes, n_records))


def parse_chunks(
    chunks: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Parse the chunks produced by ``csv_chunks`` into records."""
    id_cols = chunks.drop("first_record", "text").columns
    # Project first so that the chunk text is not copied into every exploded row.
    split_chunks = chunks.select(
        *id_cols,
        "first_record",
        F.col("text").isNull().alias("damaged"),
        split_records("text").alias("records"),
    )
    records = split_chunks.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    )
    fault = (
        F.when(F.col("damaged"), DAMAGED_FILE)
        .when(quote_parity(F.element_at("fields", -1)) == 1, UNCLOSED_QUOTE)
        .when(F.array_size("fields") != len(fields), FIELD_COUNT)
    )
    return records.withColumn("fields", split_fields("record")).select(
        *id_cols,
        (F.col("first_record") + F.col("position")).alias("record_no"),
        *(field_value(F.get("fields", i)).alias(name) for i, name in enumerate(fields)),
        fault.alias("fault"),
    )
