"""Deterministic ids and row numbers without a database sequence or a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lingomart.operators.skew import join_lookup
from lingomart.sources.scratch import materialize

# Fixed so that ids do not depend on cluster size.
ID_BUCKETS = 8192

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition id above.
_PARTITION_SHIFT = 33


def assign_ids(
    df: DataFrame, keys: Sequence[str], after: int | Column = 0
) -> DataFrame:
    """Add a unique ``id`` greater than ``after``. The same set of keys always gets the same ids.

    Rows are hashed into buckets, and each bucket assigns ids with a stride of ``ID_BUCKETS``. This
    needs one evenly distributed shuffle and no coordination, but leaves gaps between ids.
    """
    bucketed = df.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(ID_BUCKETS)))
    row_index = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint")
        - 1
    )
    return bucketed.withColumn(
        "id", row_index * ID_BUCKETS + F.col("_lane") + 1 + after
    ).drop("_lane")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` per ``within`` group, in the total order ``order_by``.

    Rows are sorted in evenly sized range partitions, so a large group spans many tasks. The sorted
    rows are materialized because the range boundaries are sampled and could differ on a retry.
    """
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    materialized = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id()), "ranges"
    )
    partition_id = F.shiftright("_serial", _PARTITION_SHIFT).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_start = F.get(
        F.from_json(F.lit(str(list(starts))), "array<bigint>"), partition_id
    )
    numbered = materialized.withColumn(
        "row_no", partition_start + F.col("_serial") % 2**_PARTITION_SHIFT
    )
    if not within:
        return numbered.drop("_serial")

    # Wrap the group columns in a struct to make the join null-safe.
    grouped = numbered.withColumn("_group", F.struct(*within))
    offsets = grouped.groupBy("_group").agg((F.min("row_no") - 1).alias("_offset"))
    return join_lookup(grouped, offsets, ["_group"], spread_by="row_no").select(
        *df.columns, (F.col("row_no") - F.col("_offset")).alias("row_no")
    )
