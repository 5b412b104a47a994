"""Column helpers for operators that pass input columns through to their output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Build a document key that handles null or duplicate ids and sorts by id, nulls first.

    Duplicate rows share a key. The struct itself is never null, so it is safe as a join key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
