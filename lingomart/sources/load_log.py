"""Audit log of the validation results and row counts of each daily load."""

import json
from dataclasses import asdict, dataclass, fields
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.sources.folders import Folder

# Load statuses in addition to the three volume check results.
REJECTED = "rejected"
UNCHECKED = "unchecked"
SKIPPED = "skipped"
UNDONE = "undone"
REBUILT = "rebuilt"

_SCHEMA = """
    entry_no bigint, file_stamp date, status string, batch_rows bigint, baseline bigint,
    dim_rows bigint, current_rows bigint, fact_rows bigint, detail string, loaded boolean,
    finished boolean
"""


@dataclass(frozen=True)
class Outcome:
    """The result of loading one file stamp.

    ``loaded`` means the load changed the tables; ``finished`` means the stamp is no longer pending.
    Outcomes are logged after publishing, and the three table row counts reflect that state.
    """

    file_stamp: date
    status: str
    batch_rows: int | None = None
    baseline: int | None = None
    dim_rows: int | None = None
    current_rows: int | None = None
    fact_rows: int | None = None
    detail: str | None = None
    loaded: bool = False
    finished: bool = False


@dataclass(frozen=True)
class LoadLog:
    """An append-only JSON table with a few entries per day."""

    folder: Folder

    def append(self, outcome: Outcome) -> None:
        entry_no = max(self._entry_numbers(), default=0) + 1
        entry = json.dumps({"entry_no": entry_no, **asdict(outcome)}, default=str)
        self.folder.write_note(f"{entry_no:08}.json", entry)

    def undo_from(self, file_stamp: date) -> None:
        """Mark ``file_stamp`` and all later stamps as rolled back and pending reload."""
        for outcome in self.outcomes():
            if outcome.file_stamp >= file_stamp and outcome.status != UNDONE:
                self.append(Outcome(outcome.file_stamp, UNDONE))

    def entries(self) -> DataFrame:
        """Return all log entries, dropping any truncated by an interrupted write."""
        self.folder.create()
        return self.folder.spark.read.json(
            self.folder.path, _SCHEMA, mode="DROPMALFORMED"
        )

    def report(self) -> DataFrame:
        """Return the latest outcome per file stamp, preferring any other status over skipped."""
        precedence = F.struct(F.col("status") != SKIPPED, "entry_no")
        outcome = F.struct(*(field.name for field in fields(Outcome)))
        latest = (
            self.entries()
            .groupBy("file_stamp")
            .agg(F.max_by(outcome, precedence).alias("it"))
        )
        return latest.select("it.*")

    def outcomes(self) -> list[Outcome]:
        """Collect the rows of ``report`` in ascending file stamp order."""
        if not self._entry_numbers():
            return []
        return [Outcome(*row) for row in sorted(self.report().collect())]

    def _entry_numbers(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self.folder.names("*.json")]
