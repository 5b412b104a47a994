"""Strict conversions between listing text and typed values.

Invalid text becomes null. Input is validated by regex first because Spark's casts accept values
that are not valid in a listing, such as a bare year or a number with a leading tab.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The site's login date format.
LOGIN_DATE_FORMAT = "MMMM dd, yyyy"

_MONTH = (
    "jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?"
)
_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = rf"\A *{_YEAR}-[0-9]{{2}}-[0-9]{{2}} *\z"
# Captures the month's first three letters, the day and the year.
_ENGLISH_DATE = rf"(?i)\A *(?=(...))(?:{_MONTH}) +([0-9]{{1,2}}) *, +({_YEAR}) *\z"


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, with an optional sign and surrounding spaces."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def parse_code(text: Column) -> Column:
    """Parse a country code or page number consisting only of one to nine ASCII digits."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def parse_login_date(text: Column) -> Column:
    """Parse a valid calendar date such as ``2022-06-05``, ``June 5, 2022`` or ``JUN  05, 2022``."""
    normalized = F.regexp_replace(text, _ENGLISH_DATE, "$1 $2 $3")
    english_date = F.when(
        text.rlike(_ENGLISH_DATE), F.try_to_date(normalized, "MMM d yyyy")
    )
    return english_date.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def format_login_date(day: Column | str) -> Column:
    """Format a date in the site's login date format, such as ``June 05, 2022``."""
    return F.date_format(day, LOGIN_DATE_FORMAT)
