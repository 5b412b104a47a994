"""Column lists and schemas for all tables, from fetched pages to the warehouse."""

from datetime import date

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine fields of a member listing, in landing file column order.
LISTING_FIELDS = (
    "city",
    "country",
    "description",
    "image_url",
    "last_login",
    "name",
    "native_language",
    "practicing_language",
    "user_id",
)
TEXT_FIELDS = tuple(
    name for name in LISTING_FIELDS if name not in ("last_login", "user_id")
)

# A change to a tracked field creates a new SCD Type 2 version; a change to a carried one does not.
TRACKED_FIELDS = ("name", "country", "native_language", "practicing_language")
CARRIED_FIELDS = ("description", "image_url")

# Sentinel expiration date for versions that have not been superseded.
OPEN_END = date(9999, 12, 31)

_NON_TEXT_TYPES = {
    **dict.fromkeys(
        ("id", "user_id", "page_id", "search_id", "form_id", "file_id", "run_id"),
        LongType(),
    ),
    **dict.fromkeys(
        ("file_stamp", "last_login", "login_date", "effective_date", "expiration_date"),
        DateType(),
    ),
    **dict.fromkeys(
        ("fetched_at", "landed_at", "interval_start", "started_at"), TimestampType()
    ),
    **dict.fromkeys(("contact_id", "sender_id", "receiver_id"), LongType()),
    **dict.fromkeys(("is_current", "answered"), BooleanType()),
    "attempt": IntegerType(),
    "sent_date": DateType(),
}


def _schema(*names: str, **overrides: DataType) -> StructType:
    types = {**_NON_TEXT_TYPES, **overrides}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


# Inputs from the scheduler and the fetcher.
RUN_SCHEMA = _schema("run_id", "interval_start", "attempt", "started_at", "export_uri")
FORM_SCHEMA = _schema("form_id", "file_stamp", "url", "fetched_at", "html")
PAGE_SCHEMA = _schema("page_id", "file_stamp", "search_id", "url", "fetched_at", "html")
WEB_PAGE_SCHEMA = _schema("page_id", "url", "html")

# Archive tables, with one row per landing file.
_ARCHIVE_COLUMNS = ("file_id", "file_stamp", "uri", "landed_at", "body")
TEXT_ARCHIVE_SCHEMA = _schema(*_ARCHIVE_COLUMNS)
GZIP_ARCHIVE_SCHEMA = _schema(*_ARCHIVE_COLUMNS, body=BinaryType())

# Listings before and after type casting.
SCRAPED_SCHEMA = _schema(
    "file_stamp", *LISTING_FIELDS, last_login=StringType(), user_id=StringType()
)
STAGING_SCHEMA = _schema("file_stamp", *LISTING_FIELDS)

# Practice requests sent between members.
CONTACT_SCHEMA = _schema(
    "contact_id", "sender_id", "receiver_id", "sent_date", "answered"
)

# Warehouse dimension and fact tables.
DIMENSION_SCHEMA = _schema(
    "id",
    "user_id",
    *TRACKED_FIELDS,
    *CARRIED_FIELDS,
    "is_current",
    "effective_date",
    "expiration_date",
)
FACT_SCHEMA = _schema("id", "login_date")
