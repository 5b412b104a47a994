"""Range join helpers that match date spans to dates without exploding spans into daily rows.

Spans are split into aligned blocks of 1, 2, 4, ... days, and a date falls in one block per size.
An equi-join on ``level`` and ``block`` matches exactly once if the span covers the date, and
yields no match otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_KEY = ("level", "block")


def split_spans_into_blocks(spans: DataFrame) -> DataFrame:
    """Split each half-open range of day numbers ``[start, stop)`` into the fewest blocks."""
    level = F.col("level")
    first_block = -_shift_right(-F.col("start"), level)
    last_block = _shift_right(F.col("stop"), level) - 1
    # Skip a boundary block if its sibling is also in range, since a larger block covers both.
    boundary_blocks = F.array(
        F.when(first_block.bitwiseAND(1) == 1, first_block),
        F.when(last_block.bitwiseAND(1) == 0, last_block),
    )
    return (
        spans.withColumn("level", _explode_levels(F.col("stop") - F.col("start")))
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(boundary_blocks))
        .filter(F.col("block").isNotNull())
    )


def expand_days_to_blocks(df: DataFrame, day: str, max_span_days: Column) -> DataFrame:
    """Explode each row into the blocks containing its ``day``, up to size ``max_span_days``."""
    with_levels = df.withColumn("level", _explode_levels(max_span_days))
    return with_levels.withColumn(
        "block", _shift_right(F.unix_date(day), F.col("level"))
    )


def _explode_levels(n_days: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(n_days)) - 1))


def _shift_right(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number, bits)
