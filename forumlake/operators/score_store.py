"""Append-only score table that batch and streaming jobs write to and resume from.

Each batch window or micro-batch is a numbered run. A run that rescores stored days records them
in ``score_revisions``, and readers filter out the superseded rows in the affected months.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumlake.functions.times import (
    ONE_DAY,
    last_day_before,
    start_of_day,
    timestamp_ntz_lit,
    in_time_range,
)
from forumlake.operators.activity import (
    DEFAULT_SCORING_RULES,
    ScoringRules,
    build_scored_events,
)
from forumlake.operators.frames import Tables, union_all
from forumlake.operators.joins import join_hot_keys, join_lookup
from forumlake.operators.scoring import (
    IDLE_ACTION,
    SCORE_SCHEMA,
    USER_DAY_KEY,
    Ledger,
    OpeningBalances,
    get_date_range,
    add_activity_day,
)
from forumlake.sources.scratch import stage, stage_with_ids
from forumlake.sources.store import ChangeSet, Merge, Store, TableMetadata

SCORES_TABLE = "scores"
BACKFILL_TABLE = "score_backfill"
REVISIONS_TABLE = "score_revisions"

CalendarMode = Literal["observed", "window"]

_LATEST_REVISION_MERGE = Merge(
    ["user_id", "from_day"], {"to_day": "max(to_day)", "run": "max(run)"}
)


class RunWindow(NamedTuple):
    """A run's window start, and the first and last day of its calendar."""

    start: date
    first_day: date
    last_day: date

    def overlaps(self, first_day: date, last_day: date) -> bool:
        return max(self.first_day, first_day) <= min(self.last_day, last_day)


class ScoreStore:
    """Score table partitioned by month. Each run's rows are published atomically."""

    def __init__(
        self, store: Store, rules: ScoringRules = DEFAULT_SCORING_RULES
    ) -> None:
        self.store = store
        self.rules = rules

    def update(
        self,
        tables: Tables,
        start: datetime,
        end: datetime,
        calendar: CalendarMode = "observed",
    ) -> None:
        """Score ``[start, end)``, resuming from each user's last prior row, and append new user-days.

        With the ``observed`` calendar, idle days are generated between the first and last day
        with an event from any user, and answers are evaluated against posts created since the
        earliest stored row. With the ``window`` calendar, idle days cover the whole window, and
        the lookback extends to the start of the first window. ``rwn`` restarts at 1 in every window.
        """
        window_range = last_day_before(start) + ONE_DAY, last_day_before(end)
        if start > end:
            raise ValueError("a window can't end before it starts")
        if calendar not in ("observed", "window"):
            raise ValueError(f"unknown calendar {calendar!r}")
        lookback_start = (
            self.first_start(start)
            if calendar == "window"
            else self.earliest_time() or start
        )
        events = stage_with_ids(
            build_scored_events(tables, start, end, lookback_start, self.rules)
        )
        date_range = get_date_range(events) if calendar == "observed" else window_range

        changes = ChangeSet(
            {}, {SCORES_TABLE: self._table()}, {"score_runs": self._next_run}
        )
        if date_range is not None:
            first_day, last_day = date_range
            opening_balances = replace(self.seeds(start), day=first_day - ONE_DAY)
            ledger = Ledger.of(events, last_day, opening_balances, self.rules)
            new_rows = self._new_days(ledger, events, start)
            changes = self.write_run(
                new_rows, RunWindow(start.date(), first_day, last_day)
            )
        self.store.publish(changes.tables(self.store), changes.properties)

    def write_run(
        self,
        df: DataFrame,
        window: RunWindow,
        extend_window: bool = False,
        revisions: DataFrame | None = None,
    ) -> ChangeSet:
        """Write score rows as the next run and return the changes to publish.

        Streaming runs set ``extend_window`` to extend the window of their earlier micro-batches.
        ``revisions`` holds each ``user_id`` and the ``from_day`` from which the new rows supersede
        stored ones.
        """
        windows = self._spans()
        if extend_window and any(
            w.start != window.start and w.overlaps(*window[1:]) for w in windows
        ):
            raise ValueError(
                "another run has already stored days that this stream is to score"
            )
        run_no = F.lit(self._next_run)
        df = df.withColumns(
            {"run_no": run_no, "month": _truncate_to_month(F.col("creationdate"))}
        )
        sorted_df = df.sortWithinPartitions("month", "creationdate")
        written = {SCORES_TABLE: self.store.write(SCORES_TABLE, sorted_df, ["month"])}
        revised_months = set(self._revised_months)
        if revisions is not None:
            revised_ranges = revisions.withColumns(
                {"to_day": F.lit(window.last_day), "run": run_no}
            )
            table = self.store.write(REVISIONS_TABLE, revised_ranges)
            written[REVISIONS_TABLE] = replace(table, merge=_LATEST_REVISION_MERGE)
            first_month = (
                revisions.agg(_truncate_to_month(F.min("from_day"))).first()[0]
                or date.max
            )
            candidate_months = (
                m for m in self._table().values("month") if m >= first_month.isoformat()
            )
            revised_months.update(
                month
                for month in candidate_months
                if month <= window.last_day.isoformat()
            )

        # Update an extended window in place: list order records which runs resumed from which.
        matching_indices = (
            i
            for i, w in enumerate(windows)
            if extend_window and w.start == window.start
        )
        index = next(matching_indices, len(windows))
        windows[index : index + 1] = [window]
        properties = {
            "score_runs": self._next_run,
            "score_spans": [[day.isoformat() for day in w] for w in windows],
            "score_revised_months": sorted(revised_months),
        }
        return ChangeSet(written, properties=properties)

    def current_rows(self, table: TableMetadata) -> DataFrame:
        """Read a subset of the score table, excluding rows superseded by a later run."""
        revised_partitions = table.only("month", *self._revised_months)
        if not revised_partitions.folders:
            return self.store.read(table)
        is_superseded = _is_within_date_range(F.col("activity_day")) & (
            F.col("run_no") < F.col("run")
        )
        df = add_activity_day(self.store.read(revised_partitions))
        revisions = self.store.read(REVISIONS_TABLE)
        current_df = _exclude_date_ranges(df, revisions, is_superseded, source=df).drop(
            "activity_day"
        )
        return self.store.read(
            table.without("month", *self._revised_months)
        ).unionByName(current_df)

    def has_days(self, start: datetime, end: datetime) -> bool:
        """Return whether any run's calendar overlaps ``[start, end)``."""
        return any(
            window.overlaps(start.date(), last_day_before(end))
            for window in self._spans()
        )

    def first_start(self, start: datetime) -> datetime:
        """Return the earliest of ``start``, the backfill start and the stored window starts."""
        backfill_start = (
            self.earliest_time() if BACKFILL_TABLE in self.store.tables else None
        )
        return min(
            backfill_start or start,
            start,
            *(start_of_day(window.start) for window in self._spans()),
        )

    def backfill(self, ledger: Ledger) -> DataFrame:
        """Save and return a ledger's standings, which later windows resume from like score rows."""
        ordering_columns = {
            "creationdate": timestamp_ntz_lit(start_of_day(ledger.last_day)),
            "rwn": F.lit(0),
        }
        stored_df = self.store.save(
            BACKFILL_TABLE, ledger.standings().withColumns(ordering_columns)
        )
        return stored_df.drop("creationdate")

    def rows(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the stored event and idle rows in ``[start, end)``."""
        return self._read(start, end).drop("run_no", "month")

    def stored_days(self) -> DataFrame:
        """Return the run number, row count and idle flag of each stored user-day."""
        return (
            add_activity_day(self._read(None, None))
            .groupBy(*USER_DAY_KEY, "run_no")
            .agg(
                F.count("*").alias("row_count"),
                F.bool_or(F.col("action") == IDLE_ACTION).alias("is_idle"),
            )
        )

    def tail(self, cutoff: datetime) -> DataFrame:
        """Return each user's latest ``tot`` and ``tot_idle_score`` before a midnight ``cutoff``."""
        latest_row = F.max(F.struct("creationdate", "rwn", "tot", "tot_idle_score"))
        history_df = self._read(self._tail_start(cutoff.date()), cutoff)
        if BACKFILL_TABLE in self.store.tables:
            backfill_df = self.store.read(BACKFILL_TABLE).where(
                in_time_range("creationdate", None, cutoff)
            )
            history_df = union_all([history_df, backfill_df])
        return (
            history_df.groupBy("user_id")
            .agg(latest_row.alias("last"))
            .select("user_id", "last.*")
        )

    def seeds(self, start: datetime) -> OpeningBalances:
        """Return a window's opening balances: the ``tail`` before ``start``, with ``rwn`` reset."""
        standings = self.tail(start).withColumn("rwn", F.lit(0).cast("bigint"))
        return OpeningBalances(standings, last_day_before(start))

    def earliest_time(self) -> datetime | None:
        """Return the time of the earliest backfilled event, or else of the earliest stored row."""
        if BACKFILL_TABLE in self.store.tables:
            return self.store.read(BACKFILL_TABLE).agg(F.min("first_seen")).first()[0]
        table = self._table()
        if not table.folders:
            return None
        first_month_df = self.store.read(table.only("month", table.values("month")[0]))
        return first_month_df.agg(F.min("creationdate")).first()[0]

    def _tail_start(self, cutoff: date) -> datetime:
        """Return the lower bound of the scan for each user's last row before ``cutoff``.

        The scan usually covers a single day. A run has a row for each of its users on every day
        through its last day, and includes the users of every run that was already stored and had
        ended before it started.
        """
        last_days: list[date] = []
        for window in self._spans():
            if window.overlaps(date.min, cutoff - ONE_DAY):
                last_days = [day for day in last_days if day >= window.start]
                last_days.append(min(window.last_day, cutoff - ONE_DAY))
        return start_of_day(min(last_days, default=cutoff))

    def _new_days(
        self, ledger: Ledger, events: DataFrame, start: datetime
    ) -> DataFrame:
        """Return the score rows for user-days that have no stored rows yet.

        After a run, a user has no missing days between the first and last day that it stored.
        Comparing date ranges is therefore enough, and ledger rows that fall entirely within a
        stored range are never expanded into daily rows.
        """
        end = start_of_day(ledger.last_day + ONE_DAY)
        if not self.has_days(start, end):
            return ledger.staged().score_rows(events)
        stored_ranges = stage(
            add_activity_day(self._read(start, end))
            .groupBy("user_id", "run_no")
            .agg(
                F.min("activity_day").alias("from_day"),
                F.max("activity_day").alias("to_day"),
            )
        )
        is_fully_stored = _is_within_date_range(F.date_add("activity_day", "gap"))
        ledger_df = join_lookup(
            ledger.lines, stored_ranges, ["user_id"], "left_anti", where=is_fully_stored
        )
        scores_df = add_activity_day(
            replace(ledger, lines=ledger_df).staged().score_rows(events)
        )
        is_stored = _is_within_date_range(F.col("activity_day"))
        return _exclude_date_ranges(
            scores_df, stored_ranges, is_stored, source=events
        ).drop("activity_day")

    def _read(self, start: datetime | None, end: datetime | None) -> DataFrame:
        min_date = start.date().replace(day=1) if start else date.min
        max_date = end.date() if end else date.max
        partitions = self._table().where(
            "month", lambda m: min_date <= date.fromisoformat(m) <= max_date
        )
        return self.current_rows(partitions).where(
            in_time_range("creationdate", start, end)
        )

    def _table(self) -> TableMetadata:
        schema = StructType.fromDDL(f"{SCORE_SCHEMA}, run_no int, month date")
        return self.store.tables.get(SCORES_TABLE) or TableMetadata(schema, ("month",))

    def _spans(self) -> list[RunWindow]:
        saved_windows = self.store.properties.get("score_spans", [])
        return [RunWindow(*map(date.fromisoformat, window)) for window in saved_windows]

    @property
    def _next_run(self) -> int:
        return self.store.properties.get("score_runs", 0) + 1

    @property
    def _revised_months(self) -> list[str]:
        return self.store.properties.get("score_revised_months", [])


def _truncate_to_month(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def _is_within_date_range(last_day: Column) -> Column:
    return (F.col("activity_day") >= F.col("from_day")) & (last_day <= F.col("to_day"))


def _exclude_date_ranges(
    df: DataFrame, date_ranges: DataFrame, condition: Column, source: DataFrame
) -> DataFrame:
    """Anti-join score rows against their user's date ranges, handling skew from very active users."""
    return join_hot_keys(
        df,
        date_ranges,
        ["user_id"],
        "left_anti",
        where=condition,
        unique_by=["rwn"],
        source=source,
    )
