"""Warehouse storage: the member dimension, the login fact table, staging and the load log."""

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lingomart.functions.dates import ONE_DAY, business_day_to_stamp
from lingomart.schemas import DIMENSION_SCHEMA, FACT_SCHEMA, OPEN_END
from lingomart.sources.folders import Folder
from lingomart.sources.load_log import LoadLog
from lingomart.sources.manifest import Manifest
from lingomart.sources.tables import empty_table

_DIMENSION_TABLE = "dim_members"
_FACT_TABLE = "fct_logins"


@dataclass(frozen=True)
class VersionFolderStats:
    """Statistics that let a load skip scanning a folder of SCD2 versions. Dates are ISO strings."""

    path: str
    n_rows: int
    n_current: int
    highest_id: int
    last_start: str
    last_end: str
    # Versions dropped or reopened by rolling back this day are excluded from reads and statistics.
    undone_from: str | None = None


@dataclass
class WarehouseSnapshot:
    """The manifest contents. Data folders are immutable, so this is a point-in-time snapshot."""

    open_versions: list[VersionFolderStats] = field(default_factory=list)
    closed_versions: list[VersionFolderStats] = field(default_factory=list)
    # Fact row counts by login date and folder path.
    facts: dict[str, dict[str, int]] = field(default_factory=dict)
    loaded_stamps: list[str] = field(default_factory=list)
    # Maximum id in the imported facts. New surrogate keys must not match orphaned facts.
    reserved_id: int = 0

    def n_facts_on(self, day: date) -> int:
        return sum(self.facts.get(str(day), {}).values())

    def newest_stamp(self) -> date:
        return max(map(date.fromisoformat, self.loaded_stamps), default=date.min)

    def row_counts(self) -> dict[str, int]:
        return {
            "dim_rows": sum(
                stats.n_rows for stats in self.open_versions + self.closed_versions
            ),
            "current_rows": sum(stats.n_current for stats in self.open_versions),
            "fact_rows": sum(
                sum(folder_counts.values()) for folder_counts in self.facts.values()
            ),
        }


class Warehouse:
    """The dimension and fact tables, committed atomically through a shared manifest.

    Changes are made through a ``WarehouseDraft``. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.manifest = Manifest(folder / "manifest")
        self.staging = folder / "staging"
        self.quarantine = folder / "quarantine"
        self.log = LoadLog(folder / "load_log")

    def create(self) -> None:
        """Initialize the warehouse with empty tables if it does not exist yet."""
        if self.manifest.read() is None:
            self.blank_draft().publish()

    def import_tables(self, dim: DataFrame, facts: DataFrame) -> None:
        """Bootstrap the warehouse by copying an existing dimension and fact table."""
        draft = self.blank_draft()
        write_versions = inheritable_thread_target(self.folder.spark)(
            draft.write_versions
        )
        with ThreadPoolExecutor(max_workers=1) as pool:
            dim_future = pool.submit(write_versions, dim)
            draft.contents.reserved_id = draft.add_facts(facts)
            dim_future.result()
        draft.publish()
        self.log.undo_from(date.min)

    def contents(self) -> WarehouseSnapshot:
        manifest = self.manifest.read()
        if manifest is None:
            raise FileNotFoundError(f"{self.folder.path} holds no warehouse.")
        for key in ("open_versions", "closed_versions"):
            manifest[key] = [VersionFolderStats(**stats) for stats in manifest[key]]
        return WarehouseSnapshot(**manifest)

    def draft(self) -> "WarehouseDraft":
        return WarehouseDraft(self, self.contents())

    def blank_draft(self) -> "WarehouseDraft":
        return WarehouseDraft(self, WarehouseSnapshot())

    def dimension(self) -> DataFrame:
        return self.draft().dimension()

    def facts(self) -> DataFrame:
        return self.draft().facts()

    def facts_on(self, day: date) -> DataFrame:
        """Read the facts for one day without listing the files of other partitions."""
        return self.draft().facts([day])


class WarehouseDraft:
    """Uncommitted changes to both tables, invisible to readers until published.

    Closed versions and other days' facts are not rewritten, so the cost of a daily load scales
    with the number of members rather than the length of their history.
    """

    def __init__(self, warehouse: Warehouse, snapshot: WarehouseSnapshot) -> None:
        self._warehouse = warehouse
        self.contents = snapshot

    def dimension(self) -> DataFrame:
        return self._read_versions(
            self.contents.open_versions + self.contents.closed_versions
        )

    def open_versions(self) -> DataFrame:
        """Return the versions that are current or open-ended."""
        return self._read_versions(self.contents.open_versions)

    def facts(self, days: Iterable[date] | None = None) -> DataFrame:
        selected_days = self.contents.facts if days is None else map(str, days)
        paths = [
            path for day in selected_days for path in self.contents.facts.get(day, ())
        ]
        return self._read(_FACT_TABLE, FACT_SCHEMA, paths)

    def check_out(self, day: date) -> tuple[DataFrame, int]:
        """Return the versions a rollback or load of ``day`` can change, and the max retained id.

        The versions are removed from the draft and must be written back with ``write_versions``.
        Closed versions are read only if the day was already loaded.
        """
        candidates = self.open_versions()
        closed_stats = self.contents.closed_versions
        open_stats, self.contents.open_versions = self.contents.open_versions, []
        needs_rollback = any(stats.last_start >= str(day) for stats in open_stats)
        for index, stats in enumerate(closed_stats):
            if stats.last_start >= str(day) or stats.last_end >= str(day - ONE_DAY):
                versions = self._read_versions([stats])
                needs_rollback = True
                candidates = candidates.union(
                    versions.filter(_is_affected_by_rollback(day))
                )
                metrics = versions.agg(
                    *_build_stats_aggregates(~_is_affected_by_rollback(day))
                ).first()
                closed_stats[index] = VersionFolderStats(
                    stats.path, *metrics, undone_from=str(day)
                )
        max_ids = [stats.highest_id for stats in open_stats]
        if needs_rollback:
            retained = candidates.filter(
                ~(F.col("effective_date") >= day).eqNullSafe(True)
            )
            max_ids = [retained.agg(F.max("id")).first()[0] or 0]
        return candidates, max(
            [self.contents.reserved_id, *max_ids, *(s.highest_id for s in closed_stats)]
        )

    def write_versions(self, versions: DataFrame) -> None:
        """Append versions, partitioned into open and closed. Closed ones are never rewritten."""
        is_open = (
            F.col("is_current") | (F.col("expiration_date") == OPEN_END)
        ).eqNullSafe(True)
        folder_name = _generate_folder_name()
        observation = Observation()
        predicates = {"true": is_open, "false": ~is_open}
        metrics = (
            F.struct(*_build_stats_aggregates(predicate)).alias(key)
            for key, predicate in predicates.items()
        )
        rows = versions.select(*DIMENSION_SCHEMA.names, is_open.alias("is_open"))
        writer = rows.observe(observation, *metrics).write.partitionBy("is_open")
        writer.parquet((self._warehouse.folder / _DIMENSION_TABLE / folder_name).path)
        for key, folder_stats in zip(
            predicates, (self.contents.open_versions, self.contents.closed_versions)
        ):
            stats = VersionFolderStats(
                f"{folder_name}/is_open={key}", *observation.get[key]
            )
            folder_stats += [stats] if stats.n_rows else []

    def add_facts(self, facts: DataFrame) -> int:
        """Append facts for any number of days and return their maximum id."""
        spark = facts.sparkSession
        folder_name = _generate_folder_name()
        # Range partitioning limits the days (and files) per task and splits peak days across tasks.
        n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = max(spark.sparkContext.defaultParallelism, n_shuffle_partitions)
        partitioned = facts.select(*FACT_SCHEMA.names).repartitionByRange(
            n_tasks, "login_date", "id"
        )
        writer = partitioned.write.partitionBy("login_date")
        writer.parquet((self._warehouse.folder / _FACT_TABLE / folder_name).path)
        facts_by_day = self._read(_FACT_TABLE, FACT_SCHEMA, [folder_name]).groupBy(
            "login_date"
        )
        daily_stats = facts_by_day.agg(
            F.count("*"), F.zeroifnull(F.max("id"))
        ).collect()
        for day, n_rows, _ in daily_stats:
            self.contents.facts.setdefault(str(day), {})[
                f"{folder_name}/login_date={day}"
            ] = n_rows
        return max((max_id for *_, max_id in daily_stats), default=0)

    def replace_facts(self, facts: DataFrame, day: date) -> None:
        """Overwrite the partition for ``day`` with the ids in ``facts``, even if there are none."""
        path = f"{_generate_folder_name()}/login_date={day}"
        observation = Observation()
        ids = facts.select("id").observe(observation, F.count("*").alias("n_rows"))
        ids.write.parquet((self._warehouse.folder / _FACT_TABLE / path).path)
        self.contents.facts[str(day)] = {path: observation.get["n_rows"]}

    def drop_days_from(self, day: date) -> None:
        """Remove the fact partitions and loaded stamps for ``day`` onwards from the snapshot."""
        snapshot = self.contents
        first_stamp = str(business_day_to_stamp(day))
        snapshot.facts = {
            login_date: paths
            for login_date, paths in snapshot.facts.items()
            if login_date < str(day)
        }
        snapshot.loaded_stamps = [
            stamp for stamp in snapshot.loaded_stamps if stamp < first_stamp
        ]

    def mark_loaded(self, day: date) -> None:
        self.contents.loaded_stamps = sorted(
            {*self.contents.loaded_stamps, str(business_day_to_stamp(day))}
        )

    def publish(self) -> None:
        self._warehouse.manifest.publish(asdict(self.contents))

    def _read_versions(self, folder_stats: list[VersionFolderStats]) -> DataFrame:
        unfiltered_paths = [
            stats.path for stats in folder_stats if not stats.undone_from
        ]
        rows = self._read(_DIMENSION_TABLE, DIMENSION_SCHEMA, unfiltered_paths)
        for stats in folder_stats:
            if stats.undone_from and stats.n_rows:
                is_retained = ~_is_affected_by_rollback(
                    date.fromisoformat(stats.undone_from)
                )
                rows = rows.union(
                    self._read(_DIMENSION_TABLE, DIMENSION_SCHEMA, [stats.path]).filter(
                        is_retained
                    )
                )
        return rows

    def _read(self, table: str, schema: StructType, paths: list[str]) -> DataFrame:
        root = self._warehouse.folder / table
        if not paths:
            return empty_table(root.spark, schema)
        reader = root.spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*((root / path).path for path in paths)).select(
            *schema.names
        )


def _generate_folder_name() -> str:
    return f"write=w{uuid.uuid4().hex}"


def _is_affected_by_rollback(day: date) -> Column:
    """Return a predicate for versions that rolling back ``day`` drops or reopens."""
    is_affected = (F.col("effective_date") >= day) | (
        F.col("expiration_date") >= day - ONE_DAY
    )
    return is_affected.eqNullSafe(True)


def _build_stats_aggregates(predicate: Column) -> list[Column]:
    """Build the ``VersionFolderStats`` aggregates, ``n_rows`` to ``last_end``, for matching rows."""
    max_id, *max_dates = (
        F.max(F.when(predicate, F.col(name)))
        for name in ("id", "effective_date", "expiration_date")
    )
    counts = [F.count_if(predicate), F.count_if(predicate & F.col("is_current"))]
    return [*counts, F.zeroifnull(max_id), *(F.concat_ws("", day) for day in max_dates)]
