"""Helpers for language lists stored as comma-separated strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lingomart.functions.text import empty_if_null, strip


def join_languages(lines: Column | str) -> Column:
    """Strip and comma-join a language cell's lines, preserving order, duplicates and blanks."""
    return F.array_join(F.transform(lines, strip), ",")


def language_set(text: Column | str) -> Column:
    """Parse a list into sorted, distinct, non-blank languages. Null becomes an empty array."""
    languages = F.regexp_extract_all(
        empty_if_null(text), F.lit("[^, ](?:[^,]*[^, ])?"), 0
    )
    return F.sort_array(F.array_distinct(languages))
