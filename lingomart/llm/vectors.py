"""Shared helpers for exact and graph-based vector search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy(F.col("vec_id").cast("long")).agg(
        F.min("embedding").alias("embedding")
    )


def as_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padded to the longest vector in any column."""
    lengths = [np.asarray(pc.list_value_length(column)) for column in columns]
    width = max(length.max(initial=1) for length in lengths)
    matrices = []
    for column, length in zip(columns, lengths):
        values = np.asarray(pc.list_flatten(column))
        matrix = np.zeros((len(column), width), values.dtype)
        matrix[np.arange(width) < length[:, None]] = values
        matrices.append(matrix)
    return matrices
