"""Helpers for normalizing whitespace and parsing page text into listing fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder used in a listing when the member provided no city.
MISSING_CITY = "not provided"

_SPACE = r"\p{IsWhite_Space}"
# The lookbehind stops the match from restarting inside a long run of interior whitespace.
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def collapse_spaces(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs, CRs and LFs into one space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string, the dimension table's convention for missing text."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null, the staging convention for missing text."""
    return F.nullif(text, F.lit(""))


def id_from_link(href: Column | str) -> Column:
    """Extract the member id, which follows the last ``=`` in a profile link."""
    return F.substring_index(href, "=", -1)


def split_location(lines: Column | str) -> tuple[Column, Column]:
    """Extract the country and city from the lines of a location cell."""
    country = strip(F.get(lines, 0))
    city = F.coalesce(strip(F.get(lines, 1)), F.lit(MISSING_CITY))
    return country, city
