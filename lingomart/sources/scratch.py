"""Intermediate tables in the cluster's shared checkpoint folder.

Unlike cached data they survive executor loss, and unlike ``checkpoint()`` they give the
optimizer accurate size statistics and allow column pruning downstream.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lingomart.session import is_local
from lingomart.sources.folders import Folder
from lingomart.sources.tables import create_table, repartition_to_cores

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique folder under the current Spark application's scratch folder."""
    app_folder = (
        Folder(spark, _get_scratch_root(spark)) / spark.sparkContext.applicationId
    )
    return app_folder / f"{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, spread_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate their lineage.

    If the next step fans out rows, pass a high-cardinality ``spread_by`` column to repartition on.
    """
    folder = scratch_folder(rows.sparkSession, label)
    materialized = create_table(rows, folder)
    return (
        repartition_to_cores(materialized, folder, spread_by)
        if spread_by
        else materialized
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Unlike ``materialize``, this leaves no files."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lingomart-"))
    return sc.getCheckpointDir()
