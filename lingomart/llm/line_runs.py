"""An LSM-style index of seen lines: levels of sorted hash runs that batches are merged against."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.session import lent_settings
from lingomart.sources.buckets import Bucketing
from lingomart.sources.folders import Folder
from lingomart.sources.manifest import Manifest

# The two halves of a line's 128-bit hash.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_SCHEMA = (
    "hash_high long, hash_low long, document struct<doc_id: long, text_hash: long>"
)
# Lets a merge join rely on the order within bucket files instead of sorting them again.
_SORTED_BUCKET_SCAN_CONFIG = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


class LineRuns:
    """Maps every line hash to the ``document`` that owns it. Each hash is in exactly one run.

    A run is a Parquet table, bucketed and sorted by hash, so it needs no shuffle or sort when
    joined with a batch. A level that reaches ``runs_per_level`` runs is compacted into one run
    of the next level, which keeps the number of runs logarithmic in the number of batches.

    Reopening an existing folder keeps its original ``n_buckets``. A batch is committed only once
    it is recorded in the manifest. Cleanup of superseded runs is left to storage lifecycle rules.
    """

    def __init__(self, folder: Folder, n_buckets: int, runs_per_level: int = 3) -> None:
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs.")
        self._folder = folder
        self._runs_per_level = runs_per_level
        self._manifest = Manifest(folder / "manifest")
        self._state = self._manifest.read() or {
            "n_buckets": n_buckets,
            "levels": [],
            "batches": {},
        }
        self._bucketing = Bucketing(tuple(LINE_HASH_COLUMNS), self._state["n_buckets"])

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs, from the newest level to the oldest."""
        return [list(level) for level in self._state["levels"]]

    def add_batch(self, batch_name: str, lines: DataFrame) -> DataFrame:
        """Insert the hashes in ``lines`` that are not yet indexed and return them with their owners.

        The owner is the batch's highest ``document`` with that hash. The call is idempotent:
        reusing a ``batch_name`` changes nothing and returns the original result.
        """
        if batch_name not in self._state["batches"]:
            candidate_owners = lines.groupBy(*LINE_HASH_COLUMNS).agg(
                F.max("document").alias("document")
            )
            run = self._without_known_hashes(self._write(candidate_owners))
            batches = self._state["batches"] | {batch_name: run}
            state = self._state | {"levels": self._levels_with(run), "batches": batches}
            self._manifest.publish(state)
            self._state = state
        return self._rows([self._state["batches"][batch_name]])

    def _without_known_hashes(self, run: str) -> str:
        existing_runs = [
            existing_run for level in self.levels for existing_run in level
        ]
        if not existing_runs:
            return run
        new_hashes = self._buckets(run)
        for existing_run in existing_runs:
            new_hashes = new_hashes.join(
                self._buckets(existing_run).hint("merge"),
                LINE_HASH_COLUMNS,
                "left_anti",
            )
        return self._write(new_hashes)

    def _levels_with(self, run: str) -> list[list[str]]:
        levels = self.levels
        for level in levels:
            level.append(run)
            if len(level) < self._runs_per_level:
                return levels
            run = self._write(self._rows(level))
            level.clear()
        return [*levels, [run]]

    def _write(self, df: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with lent_settings(self._folder.spark, _SORTED_BUCKET_SCAN_CONFIG):
            self._bucketing.create_table(df, self._folder / run)
        return run

    def _rows(self, runs: list[str]) -> DataFrame:
        reader = self._folder.spark.read.schema(_RUN_SCHEMA)
        return reader.parquet(*((self._folder / run).path for run in runs))

    def _buckets(self, run: str) -> DataFrame:
        return self._bucketing.read_table(self._folder / run, _RUN_SCHEMA)
