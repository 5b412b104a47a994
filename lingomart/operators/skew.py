"""Joins and aggregations that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lingomart.sources.scratch import scratch_folder
from lingomart.sources.tables import create_table

# Maximum size of a broadcast lookup table, in bytes of Parquet.
BROADCAST_BYTES = 10 * 2**20
# Limits for replicating a larger lookup table: the replica count and their total size.
MAX_COPIES = 256
MAX_COPIED_BYTES = 32 * 2**30
# A key with more than this fraction of the rows is salted.
HOT_KEY_THRESHOLD = 0.005

_ALL_PARTITIONS = 2**24


class Lookup:
    """A lookup table for joining to a much larger table on skewed keys, such as language or country.

    It is materialized and measured once. A small table is broadcast to avoid a shuffle. A large one
    is replicated once per salt, and the rows of each key are distributed across the replicas. When
    the limits allow few replicas, adaptive query execution (AQE) handles the remaining skew.
    """

    def __init__(self, table: DataFrame) -> None:
        folder = scratch_folder(table.sparkSession, "lookup")
        self._table = create_table(table, folder)
        self._n_bytes = folder.size()

    def join(
        self, rows: DataFrame, on: Sequence[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``rows`` to the lookup. For salting, ``spread_by`` must vary within a key."""
        if self._n_bytes <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self._table), list(on), how)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_salts = max(
            1, min(parallelism, MAX_COPIES, MAX_COPIED_BYTES // self._n_bytes)
        )
        salts = F.sequence(F.lit(0), F.lit(n_salts - 1))
        salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(n_salts)))
        replicated = self._table.withColumn("_salt", F.explode(salts))
        return salted.join(disable_broadcast(replicated), [*on, "_salt"], how).drop(
            "_salt"
        )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that neither of two growing tables is broadcast via the driver.

    The planner estimates a table's size from its compressed files, even after an explode, and so
    can mistake millions of rows for a small table.
    """
    return df.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a ``Lookup`` that is needed only once."""
    return Lookup(lookup).join(rows, on, spread_by, how)


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate that has one row per key and may be just as large.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A join on an
    aggregate's grouping keys would skip that shuffle, so a no-op ``coalesce`` hides the
    aggregate's partitioning from the planner.
    """
    return rows.join(aggregate.coalesce(_ALL_PARTITIONS), list(on), how)


def join_salted(
    rows: DataFrame,
    aggregate: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``join_aggregate``, but salt every key with over ``HOT_KEY_THRESHOLD`` of the rows.

    One pass over ``rows`` finds the hot keys, of which there can only be a few. Their rows are
    salted by the column ``spread_by``, and only their rows in ``aggregate`` are replicated.
    """
    salted, replicated = salt_hot_keys(rows, aggregate, on, spread_by)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def salt_hot_keys(
    rows: DataFrame, aggregate: DataFrame, on: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of ``join_salted``, each with ``_salt`` as an additional join key."""
    key_hash = F.xxhash64(*on)
    (hot_keys,) = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_THRESHOLD).first()
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_salts = F.when(key_hash.isin(hot_keys), parallelism).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts))
    replicated = aggregate.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted, replicated


def first_row(
    columns: Sequence[str], by: Sequence[str], newest: Sequence[str] = ()
) -> Column:
    """Aggregate to a struct with the ``columns`` of the group's first row.

    Rows are ordered by the dates in ``newest``, descending, then by the columns in ``by`` with
    nulls last. Partial aggregation reduces a skewed group within each task before the shuffle.
    """
    sort_keys = [(-F.unix_date(name)).alias(f"_newest_{name}") for name in newest]
    for name in by:
        sort_keys += [F.isnull(name).alias(f"_null_{name}"), name]
    return F.min(F.struct(*sort_keys, *(name for name in columns if name not in by)))


def keep_first(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], newest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the order defined by ``first_row``."""
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        first_row(value_cols, by, newest).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def keep_max_by(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the ``by`` columns."""
    value_cols = [name for name in rows.columns if name not in (*keys, *by)]
    deduplicated = rows.groupBy(*keys).agg(
        F.max(F.struct(*by, *value_cols)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def keep_top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
    distinct: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in the column ``rank``.

    With ``distinct``, rows that tie on ``order_by`` are deduplicated. Spark applies the limit
    before the shuffle, so each task sends at most ``k`` rows per key, plus their duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    row_number = F.row_number().over(window)
    if not distinct:
        return rows.withColumn(rank, row_number).filter(F.col(rank) <= k)
    is_duplicate = row_number > F.rank().over(window)
    ranked = rows.withColumns(
        {rank: F.dense_rank().over(window), "_repeat": is_duplicate}
    )
    return ranked.filter((F.col(rank) <= k) & ~F.col("_repeat")).drop("_repeat")
