"""Convert raw text records to typed staging rows: validation, casting, cleaning and previews."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.functions.casts import parse_id, parse_login_date
from lingomart.functions.text import collapse_spaces, null_if_empty, strip
from lingomart.schemas import LISTING_FIELDS, STAGING_SCHEMA
from lingomart.sources.csv_records import UNCLOSED_QUOTE

PREVIEW_RECORDS = 5


@dataclass(frozen=True)
class Rejection:
    """A rejected file stamp, with its error count and the location and cause of its first error."""

    file_stamp: date
    n_faults: int
    file: str
    record_no: int | None
    reason: str

    def __str__(self) -> str:
        location = f", record {self.record_no}" if self.record_no else ""
        return f"{self.n_faults} fault(s), first {self.reason} in {self.file}{location}"


def validate_records(records: DataFrame) -> DataFrame:
    """Cast CSV records and set ``reason`` on each record or file that would fail a load.

    Headers are only checked for an unclosed quote, which would consume the file's data records.
    """
    typed = _cast_fields(records)
    reason = (
        F.when(_is_malformed() | (F.col("fault") == UNCLOSED_QUOTE), F.col("fault"))
        .when(_is_unparseable("user_id"), "bad_id")
        .when(_is_unparseable("last_login"), "bad_date")
    )
    return typed.select(
        "file", "record_no", *STAGING_SCHEMA.names, reason.alias("reason")
    )


def summarize_runs(
    validated: DataFrame,
) -> tuple[dict[date, Rejection], dict[date, int]]:
    """Return the stamps rejected by ``validate_records`` and the batch row count of every stamp.

    A single validation error rejects the entire stamp.
    """
    is_invalid = F.col("reason").isNotNull()
    in_batch = (F.col("record_no") > 0) & (
        F.col("last_login") == F.date_sub("file_stamp", 1)
    )
    first_error = F.min(F.when(is_invalid, F.struct("file", "record_no", "reason")))
    per_stamp = validated.groupBy("file_stamp")
    runs = per_stamp.agg(
        F.count_if(in_batch), F.count_if(is_invalid), first_error
    ).collect()
    rejections = {
        stamp: Rejection(stamp, n, *error) for stamp, _, n, error in runs if n
    }
    return rejections, {stamp: batch_rows for stamp, batch_rows, *_ in runs}


def audit_files(records: DataFrame) -> DataFrame:
    """Count the records in each file that would fail a load, by cause."""
    file_columns = records.drop("record_no", "fault", *LISTING_FIELDS).columns
    is_valid_header = (
        (F.col("record_no") == 0)
        & F.col("fault").isNull()
        & (F.array(*LISTING_FIELDS) == F.lit(list(LISTING_FIELDS)))
    )
    per_file = _cast_fields(records.withColumn("header_ok", is_valid_header)).groupBy(
        *file_columns
    )
    counts = per_file.agg(
        (F.count_if("header_ok") > 0).alias("header_ok"),
        F.count_if(F.col("record_no") > 0).alias("n_records"),
        F.count_if(_is_malformed()).alias("n_bad_shape"),
        F.count_if(_is_unparseable("user_id")).alias("n_bad_id"),
        F.count_if(_is_unparseable("last_login")).alias("n_bad_date"),
    )
    return counts.withColumn(
        "loadable", F.greatest("n_bad_shape", "n_bad_id", "n_bad_date") == 0
    )


def preview_files(records: DataFrame, n: int = PREVIEW_RECORDS) -> DataFrame:
    """Return each file's first ``n`` records as unvalidated text, with null for empty fields."""
    file_columns = records.drop("record_no", "fault", *LISTING_FIELDS).columns
    return records.filter(F.col("record_no").between(1, n)).select(
        *file_columns,
        F.col("record_no").cast("int").alias("row_pos"),
        *(null_if_empty(name).alias(name) for name in LISTING_FIELDS),
    )


def cast_scraped(scraped: DataFrame) -> DataFrame:
    """Cast the id and login date of scraped records, and set ``reason`` where parsing fails.

    Raw values are kept in ``user_id_text`` and ``last_login_text``. Missing values are not errors.
    """
    bad_id = (F.col("user_id_text") != "") & F.col("user_id").isNull()
    bad_date = (F.col("last_login_text") != "") & F.col("last_login").isNull()
    reason = (
        F.when(bad_id & bad_date, "bad_both")
        .when(bad_id, "bad_id")
        .when(bad_date, "bad_date")
    )
    return _cast_fields(scraped).withColumn("reason", reason)


def clean_whitespace(listings: DataFrame) -> DataFrame:
    """Normalize whitespace as extraction does, so spacing alone is not detected as a change."""
    stripped = {name: strip(name) for name in ("name", "country", "city")}
    return listings.withColumns(
        {**stripped, "description": collapse_spaces("description")}
    )


def _cast_fields(listings: DataFrame) -> DataFrame:
    user_id = F.col("user_id")
    last_login = F.col("last_login")
    return listings.withColumns(
        {
            "user_id": parse_id(user_id),
            "last_login": parse_login_date(last_login),
            "user_id_text": user_id,
            "last_login_text": last_login,
        }
    )


def _is_malformed() -> Column:
    return F.col("fault").isNotNull() & ~F.col("record_no").eqNullSafe(0)


def _is_unparseable(field: str) -> Column:
    is_well_formed = (F.col("record_no") > 0) & F.col("fault").isNull()
    return is_well_formed & F.col(f"{field}_text").isNotNull() & F.col(field).isNull()
