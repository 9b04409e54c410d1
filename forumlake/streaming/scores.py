"""Streaming user scoring with two late-data policies: recompute, or route to a separate table.

Both jobs write to the score store in the same way as batch windows. They resume from the totals
stored before their window, and later windows resume from theirs.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import (
    ONE_DAY,
    last_day_before,
    start_of_day,
    in_time_range,
)
from forumlake.operators.activity import (
    ANSWERED,
    DEFAULT_SCORING_RULES,
    ScoringRules,
    get_accepted_answers,
    extract_user_actions,
    score_actions,
)
from forumlake.operators.frames import Tables, union_all
from forumlake.operators.joins import join_hot_keys, filter_by_bloom
from forumlake.operators.score_store import SCORES_TABLE, ScoreStore, RunWindow
from forumlake.operators.scoring import Ledger, OpeningBalances, add_activity_day
from forumlake.sources.scratch import stage, stage_with_ids
from forumlake.sources.store import ChangeSet, Merge, Store, TableMetadata
from forumlake.streaming.job import StreamJob, stage_rows_for_keys

ACTIONS_TABLE = "actions"
ACCEPTED_ANSWERS_TABLE = "accepted_answers"
OPENING_STANDINGS_TABLE = "opening_standings"
STANDINGS_TABLE = "standings"
PENDING_EVENTS_TABLE = "pending_events"
LATE_EVENTS_TABLE = "late_events"

# Timestamps past the window's end and more than this far ahead of all others are deemed invalid.
MAX_EVENT_TIME_JUMP = timedelta(days=90)

_STANDING_COLUMNS = ["user_id", "tot", "tot_idle_score", "rwn"]
_LATEST_STANDING_MERGE = Merge(
    ["user_id"],
    {
        name: f"max_by({name}, revision)"
        for name in [*_STANDING_COLUMNS[1:], "revision"]
    },
)


class _ScoreStream(StreamJob):
    """Appends to the score store and maintains per-user ``standings`` as of ``scored_through``."""

    def __init__(self, store: Store, name: str, rules: ScoringRules) -> None:
        super().__init__(store, name)
        self.rules = rules
        self.scores = ScoreStore(store, rules)

    def open_window(
        self, start: datetime, end: datetime, prior_scores: ScoreStore | None = None
    ) -> None:
        """Initialize ``[start, end)`` from the totals in ``prior_scores`` (default: this store).

        A store supports one streaming window, which must not overlap days that are already scored.
        Opening the same window again resumes it.
        """
        stream_config = [self.name, start.isoformat(), end.isoformat()]
        if saved_config := self.store.properties.get("score_stream"):
            if saved_config != stream_config:
                raise ValueError(f"the store already holds the stream {saved_config}")
            return
        if last_day_before(start) > last_day_before(end) or self.scores.has_days(
            start, end
        ):
            raise ValueError(
                "a stream must run forwards, over days that aren't scored yet"
            )
        prior_scores = prior_scores or self.scores
        opening_balances = prior_scores.seeds(start)
        opening_df = opening_balances.standings.select(_STANDING_COLUMNS).withColumn(
            "revision", F.lit(0)
        )
        opening_write = self.store.write(STANDINGS_TABLE, opening_df)
        properties = {
            "score_stream": stream_config,
            "score_horizon": prior_scores.first_start(start).isoformat(),
            "scored_through": opening_balances.day.isoformat(),
        }
        self.store.publish(
            {OPENING_STANDINGS_TABLE: opening_write, STANDINGS_TABLE: opening_write},
            properties,
        )

    @property
    def window(self) -> tuple[datetime, datetime]:
        _, start, end = self.store.properties["score_stream"]
        return datetime.fromisoformat(start), datetime.fromisoformat(end)

    @property
    def scored_through(self) -> date:
        return date.fromisoformat(self.store.properties["scored_through"])

    def arrivals(self, streams: Tables) -> DataFrame:
        """Union user actions and accepted answers (rows with a null ``action``) into one stream."""
        horizon = datetime.fromisoformat(self.store.properties["score_horizon"])
        return union_all(
            [self._actions(streams), get_accepted_answers(streams["posts"], horizon)]
        )

    def rows(self) -> DataFrame:
        """Return the current event and idle rows for the window."""
        return self.scores.rows(*self.window)

    def standings(self) -> DataFrame:
        """Return each user's current total, idle counter and row count."""
        return self.store.read(STANDINGS_TABLE).select(_STANDING_COLUMNS)

    def rows_to_fold(self, name: str, writes: TableMetadata) -> DataFrame:
        return (
            self.scores.current_rows(writes)
            if name == SCORES_TABLE
            else self.store.read(writes)
        )

    def _actions(self, streams: Tables) -> DataFrame:
        return extract_user_actions(streams, *self.window)

    def _receive(self, batch_df: DataFrame) -> tuple[DataFrame, TableMetadata]:
        """Split a batch into its actions and an uncommitted write of newly accepted answers."""
        batch_df = stage(batch_df)
        is_action = F.col("action").isNotNull()
        accepted_df = batch_df.where(~is_action).select("postid")
        newly_accepted_df = self.first_arrivals(
            accepted_df, "postid", ACCEPTED_ANSWERS_TABLE
        )
        return batch_df.where(is_action), self.store.write(
            ACCEPTED_ANSWERS_TABLE, newly_accepted_df
        )

    def _events(
        self, actions_df: DataFrame, accepted_write: TableMetadata
    ) -> DataFrame:
        accepted_df = self.store.read(
            self.store.appended(ACCEPTED_ANSWERS_TABLE, accepted_write)
        )
        return stage_with_ids(score_actions(actions_df, accepted_df, self.rules))

    def _write_scores(
        self, scores_df: DataFrame, last_day: date, revised_users_df: DataFrame | None
    ) -> ChangeSet:
        first_day = self.window[0].date()
        changes = self.scores.write_run(
            scores_df, RunWindow(first_day, first_day, last_day), True, revised_users_df
        )
        return changes | ChangeSet(
            {}, properties={"scored_through": last_day.isoformat()}
        )


class RecomputingScoreStream(_ScoreStream):
    """Keeps scores equal to a batch run over all data received so far, in any arrival order.

    Only users with a new event or a newly accepted answer are recomputed, and only their rows
    from the affected day onward are written, as a new revision. All other users are carried
    forward from their standings, with one idle row for each elapsed day.
    """

    def __init__(
        self, store: Store, rules: ScoringRules = DEFAULT_SCORING_RULES
    ) -> None:
        super().__init__(store, "revising_scores", rules)

    def apply(self, batch_df: DataFrame) -> ChangeSet:
        new_actions_df, accepted_write = self._receive(batch_df)
        sorted_df = new_actions_df.sortWithinPartitions("action", "user_id")
        actions_write = self.store.write(ACTIONS_TABLE, sorted_df)
        input_changes = ChangeSet(
            {ACTIONS_TABLE: actions_write, ACCEPTED_ANSWERS_TABLE: accepted_write}
        )
        max_event_day = new_actions_df.agg(F.max("creationdate").cast("date")).first()[
            0
        ]
        last_day = max(self.scored_through, max_event_day or date.min)
        if last_day < self.window[0].date():
            return input_changes

        changed_users_df, actions_df = self._changed_users(
            new_actions_df, accepted_write
        )
        events_df = self._events(actions_df, accepted_write)
        ledger = Ledger.of(
            events_df, last_day, self._seeds(changed_users_df, last_day), self.rules
        )
        first_stale_day = F.least("from_day", F.lit(self.scored_through + ONE_DAY))
        ledger_df = ledger.lines.join(changed_users_df, "user_id", "left")
        ledger_df = ledger_df.where(
            F.date_add("activity_day", "gap") >= first_stale_day
        )
        ledger = replace(ledger, lines=ledger_df).staged()

        scores_df = ledger.score_rows(
            events_df.where("is_stale"), idle_from=first_stale_day
        )
        revised_users_df = changed_users_df.where(
            F.col("from_day") <= self.scored_through
        )
        score_changes = self._write_scores(scores_df, last_day, revised_users_df)
        revision = F.lit(score_changes.properties["score_runs"])
        standings_df = (
            ledger.standings()
            .select(_STANDING_COLUMNS)
            .withColumn("revision", revision)
        )
        standings_write = replace(
            self.store.write(STANDINGS_TABLE, standings_df),
            merge=_LATEST_STANDING_MERGE,
        )
        return (
            input_changes
            | score_changes
            | ChangeSet({STANDINGS_TABLE: standings_write})
        )

    def _changed_users(
        self, new_actions_df: DataFrame, accepted_write: TableMetadata
    ) -> tuple[DataFrame, DataFrame]:
        """Return the affected users with their ``from_day``, and all their actions.

        Actions on or after the user's ``from_day`` are flagged with ``is_stale``.
        """
        from_day = F.min("creationdate").cast("date").alias("from_day")
        if ACTIONS_TABLE not in self.store.tables:
            changed_users_df = stage(new_actions_df.groupBy("user_id").agg(from_day))
            return changed_users_df, new_actions_df.withColumn("is_stale", F.lit(True))

        history_df = self.store.read(ACTIONS_TABLE)
        newly_accepted_df = self.store.read(accepted_write)
        answers_df = stage_rows_for_keys(
            newly_accepted_df, history_df.where(F.col("action") == ANSWERED), "postid"
        )
        accepted_answers_df = answers_df.join(newly_accepted_df, "postid", "left_semi")
        changed_users_df = stage(
            new_actions_df.unionByName(accepted_answers_df)
            .groupBy("user_id")
            .agg(from_day)
        )
        user_history_df = stage(
            filter_by_bloom(history_df, "user_id", changed_users_df.select("user_id"))
        )
        actions_df = new_actions_df.unionByName(user_history_df)
        actions_df = join_hot_keys(
            actions_df, changed_users_df, ["user_id"], "inner", unique_by=()
        )
        return changed_users_df, actions_df.withColumn(
            "is_stale", F.col("creationdate") >= F.col("from_day")
        )

    def _seeds(self, changed_users_df: DataFrame, last_day: date) -> OpeningBalances:
        """Seed changed users from the opening standings and all others from their current ones."""
        opening_df = self.store.read(OPENING_STANDINGS_TABLE).join(
            changed_users_df, "user_id", "left_semi"
        )
        balance_dfs = [
            opening_df.withColumn("seeded_on", F.lit(last_day_before(self.window[0])))
        ]
        if last_day > self.scored_through:
            unchanged_df = self.standings().join(
                changed_users_df, "user_id", "left_anti"
            )
            balance_dfs.append(
                unchanged_df.withColumn("seeded_on", F.lit(self.scored_through))
            )
        return OpeningBalances(union_all(balance_dfs), F.col("seeded_on"))


class WatermarkedScoreStream(_ScoreStream):
    """Finalizes a day once the maximum event time is ``lateness`` past the end of that day.

    Events are buffered in ``pending_events`` until their day is finalized, and answer acceptance
    is based on the posts seen by then. Events for a finalized day go to ``late_events``. Events
    after the window are not scored, but advance the watermark to finalize its last days. Scores
    are never revised, so the state is one row per user plus the events of open days. Each batch
    must include all available files: with rate-limited sources, the smallest would advance the
    watermark ahead of the others and make their events late.
    """

    def __init__(
        self,
        store: Store,
        lateness: timedelta,
        rules: ScoringRules = DEFAULT_SCORING_RULES,
    ) -> None:
        if lateness < timedelta(0):
            raise ValueError("lateness can't be negative")
        super().__init__(store, "closing_scores", rules)
        self.lateness = lateness

    def apply(self, batch_df: DataFrame) -> ChangeSet:
        new_actions_df, accepted_write = self._receive(batch_df)
        finalized_through, (_, end), max_event_time = (
            self.scored_through,
            self.window,
            self._clock(new_actions_df),
        )
        late_cutoff = start_of_day(finalized_through + ONE_DAY)
        late_write = self.store.write(
            LATE_EVENTS_TABLE,
            new_actions_df.where(in_time_range("creationdate", None, late_cutoff)),
        )
        properties = {"clock": max_event_time.isoformat()}
        input_changes = ChangeSet(
            {LATE_EVENTS_TABLE: late_write, ACCEPTED_ANSWERS_TABLE: accepted_write},
            properties=properties,
        )
        pending_df = new_actions_df.where(
            in_time_range("creationdate", late_cutoff, end)
        )

        last_complete_day = min(max_event_time - self.lateness, end).date() - ONE_DAY
        if last_complete_day <= finalized_through:
            return input_changes | ChangeSet(
                {
                    PENDING_EVENTS_TABLE: self.store.write(
                        PENDING_EVENTS_TABLE, pending_df
                    )
                }
            )

        if PENDING_EVENTS_TABLE in self.store.tables:
            pending_df = pending_df.unionByName(self.store.read(PENDING_EVENTS_TABLE))
        is_still_pending = in_time_range(
            "creationdate", start_of_day(last_complete_day + ONE_DAY), None
        )
        events_df = self._events(pending_df.where(~is_still_pending), accepted_write)
        ledger = Ledger.of(
            events_df,
            last_complete_day,
            OpeningBalances(self.standings(), finalized_through),
            self.rules,
        ).staged()
        score_changes = self._write_scores(
            ledger.score_rows(events_df), last_complete_day, None
        )
        standings_df = ledger.standings().select(_STANDING_COLUMNS)
        state_tables = {
            STANDINGS_TABLE: standings_df,
            PENDING_EVENTS_TABLE: pending_df.where(is_still_pending),
        }
        return (
            input_changes
            | score_changes
            | ChangeSet({}, self.store.write_all(state_tables))
        )

    def outcomes(self) -> DataFrame:
        """Return score rows and unscored events, tagged ``scored``, ``pending`` or ``late``."""
        pending_df = self.store.read(PENDING_EVENTS_TABLE)
        late_df = self.store.read(LATE_EVENTS_TABLE)
        dfs_by_status = {"scored": self.rows(), "pending": pending_df, "late": late_df}
        return union_all(
            df.withColumn("status", F.lit(status))
            for status, df in dfs_by_status.items()
        )

    def _actions(self, streams: Tables) -> DataFrame:
        return extract_user_actions(streams, self.window[0], None)

    def _clock(self, new_actions_df: DataFrame) -> datetime:
        """Return the maximum event time seen so far, ignoring far-future outliers."""
        start, end = self.window
        max_event_time = datetime.fromisoformat(
            self.store.properties.get("clock", start.isoformat())
        )
        daily_max_df = (
            add_activity_day(new_actions_df)
            .groupBy("activity_day")
            .agg(F.max("creationdate"))
        )
        for _, daily_max in sorted(daily_max_df.collect()):
            if daily_max < end or daily_max - max_event_time <= MAX_EVENT_TIME_JUMP:
                max_event_time = max(max_event_time, daily_max)
        return max_event_time
