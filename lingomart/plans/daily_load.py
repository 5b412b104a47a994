"""The daily load: validate a run's files, stage them, check their volume, then load the warehouse."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.functions.dates import (
    ONE_DAY,
    stamp_to_business_day,
    business_day_to_stamp,
)
from lingomart.operators import scd
from lingomart.operators.facts import lookup_current_keys
from lingomart.operators.listings import get_daily_batch
from lingomart.operators.volume import DEFAULT_BAND, NO_BASELINE, PASS, Band
from lingomart.plans.staging import stage_batches, validate
from lingomart.sources.landing import Landing
from lingomart.sources.load_log import REJECTED, SKIPPED, UNCHECKED, Outcome
from lingomart.sources.tables import replace_table
from lingomart.sources.warehouse import Warehouse, WarehouseDraft

logger = logging.getLogger(__name__)


class StaleDayError(ValueError):
    """Raised when loading a day would silently roll back the versions of later days."""


@dataclass(frozen=True)
class DailyLoad:
    """Loads runs into a warehouse, creating its tables if they do not exist.

    Loads are idempotent: each first rolls back its own day and assigns ids deterministically, so a
    rerun after a success or an interruption at any step produces the same tables. Loading a new day
    reads neither expired versions nor facts, and its versions and facts are published together.

    Attributes:
        band: The volume tolerance relative to the previous day; ``None`` disables the check.
        strict: Whether to reject a day when the previous day has no facts to use as a baseline.
    """

    warehouse: Warehouse
    band: Band | None = DEFAULT_BAND
    strict: bool = False

    def load_day(self, landing: Landing, day: date) -> Outcome:
        """Load one business day. It may be the last loaded day, but not an older one."""
        stamp = business_day_to_stamp(day)
        landing.location(stamp).require()
        latest_stamp = self._newest_stamp()
        if stamp < latest_stamp:
            raise StaleDayError(
                f"Cannot load {day}: {stamp_to_business_day(latest_stamp)} is already loaded."
            )
        return self.load_stamps(landing.records([stamp]), [stamp])[0]

    def catch_up(self, landing: Landing) -> list[Outcome]:
        """Load every landed stamp that has not been fully processed yet."""
        landing.folder.require()
        latest_stamp = self._newest_stamp()
        finished = (entry for entry in self.warehouse.log.outcomes() if entry.finished)
        # The log lags behind the tables if a job was interrupted right after a rollback.
        processed = {
            entry.file_stamp
            for entry in finished
            if entry.file_stamp <= latest_stamp or not entry.loaded
        }
        pending = [stamp for stamp in landing.stamps() if stamp not in processed]
        return self.load_stamps(landing.records(pending), pending) if pending else []

    def load_stamps(
        self, records: DataFrame, stamps: Iterable[date] = ()
    ) -> list[Outcome]:
        """Load the stamps in ``Landing.records``, plus any ``stamps`` without records, oldest first.

        A stamp that is rejected, fails the volume check or is older than the last loaded one
        changes neither the dimension nor the fact table and does not block the others.
        """
        latest_stamp = self._newest_stamp()
        listings, rejections, batch_rows = validate(records, self.warehouse.staging)
        profiles = stage_batches(listings, self.warehouse.staging)
        outcomes = []
        for stamp in sorted({*stamps, *batch_rows}):
            draft = self.warehouse.draft()
            if stamp < latest_stamp:
                outcome = Outcome(
                    stamp, SKIPPED, detail=f"stamp {latest_stamp} is already loaded"
                )
            elif stamp in rejections:
                outcome = Outcome(stamp, REJECTED, detail=str(rejections[stamp]))
            else:
                outcome = self._check_volume(draft, stamp, batch_rows.get(stamp, 0))
            if outcome.loaded:
                self._store(draft, profiles, stamp_to_business_day(stamp))
            outcomes.append(self._finish(outcome, draft))
        return outcomes

    def reload_day(self, listings: DataFrame, day: date) -> Outcome:
        """Reload any day from corrected staging rows.

        Nothing is written, not even staging, unless the volume check passes. All later days are
        then rolled back as well and must be reloaded.
        """
        draft = self.warehouse.draft()
        stamp = business_day_to_stamp(day)
        staging = self.warehouse.staging
        outcome = self._check_volume(
            draft, stamp, get_daily_batch(listings, day).count()
        )
        if outcome.loaded:
            run_listings = replace_table(
                listings.filter(F.col("file_stamp") == stamp), staging, "listings"
            )
            draft.drop_days_from(day)
            self._store(draft, stage_batches(run_listings, staging), day)
            self.warehouse.log.undo_from(stamp + ONE_DAY)
        return self._finish(outcome, draft)

    def _newest_stamp(self) -> date:
        self.warehouse.create()
        return self.warehouse.contents().newest_stamp()

    def _check_volume(
        self, draft: WarehouseDraft, stamp: date, batch_rows: int
    ) -> Outcome:
        if self.band is None:
            return Outcome(stamp, UNCHECKED, batch_rows, loaded=True)
        baseline = draft.contents.n_facts_on(stamp_to_business_day(stamp) - ONE_DAY)
        status = self.band.verdict(batch_rows, baseline)
        should_load = status == PASS or (status == NO_BASELINE and not self.strict)
        return Outcome(stamp, status, batch_rows, baseline, loaded=should_load)

    def _store(self, draft: WarehouseDraft, profiles: DataFrame, day: date) -> None:
        day_profiles = profiles.filter(F.col("changed_date") == day)
        mutable_versions, max_id = draft.check_out(day)
        rolled_back = scd.rollback(mutable_versions, day)
        changes = scd.find_unmatched_profiles(rolled_back, day_profiles)
        changes = replace_table(changes, self.warehouse.staging, "changes")
        draft.write_versions(scd.apply_daily_changes(rolled_back, changes, max_id))
        logins = day_profiles.select(
            "user_id", F.col("changed_date").alias("login_date")
        )
        draft.replace_facts(lookup_current_keys(logins, draft.open_versions()), day)
        draft.mark_loaded(day)
        draft.publish()

    def _finish(self, outcome: Outcome, draft: WarehouseDraft) -> Outcome:
        final_outcome = replace(outcome, finished=True, **draft.contents.row_counts())
        self.warehouse.log.append(final_outcome)
        logger.log(
            logging.INFO if final_outcome.loaded else logging.WARNING,
            "%s",
            final_outcome,
        )
        return final_outcome
