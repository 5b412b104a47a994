"""Helpers for parsing URLs and storage URIs.

These use string operations because ``parse_url`` rejects an entire URL over one illegal character
and returns the first occurrence of a parameter even when it is empty.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lingomart.functions.text import null_if_empty


def strip_query(url: Column | str) -> Column:
    """Return the part of a URL before the first ``?``."""
    return F.substring_index(url, "?", 1)


def get_query_parameter(url: Column | str, name: str) -> Column:
    """Return a query parameter's first non-empty value, form-decoded, or null if there is none."""
    value = F.regexp_extract(
        url, rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]+)", 1
    )
    escaped_value = F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")
    return null_if_empty(F.url_decode(escaped_value))


def parse_storage_uri(uri: Column | str) -> tuple[Column, Column]:
    """Split a URI into bucket (``''`` for plain paths) and object name. ``#`` is literal."""
    pattern = r"(?s)\A(?:.*?://([^/]*))?(.*)\z"
    location = strip_query(uri)
    return F.regexp_extract(location, pattern, 1), F.regexp_extract(
        location, pattern, 2
    )
