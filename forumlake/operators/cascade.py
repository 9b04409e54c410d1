"""Cascading deletes: remove rows and everything that depends on them through foreign keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import Tables, create_literal_df, union_with_label
from forumlake.operators.integrity import join_keys, require_unreferenced
from forumlake.operators.joins import (
    HotKeys,
    fits_broadcast,
    hot_keys,
    join_few_matches,
    join_hot_keys,
)
from forumlake.operators.key_graph import compute_table_depths
from forumlake.session import map_concurrently, run_concurrently
from forumlake.sources.scratch import stage
from forumlake.sources.specs import ForeignKey
from forumlake.sources.store import Store, TableMetadata

REMOVED_BY = "removed_by_step"
REMOVAL_REPORT_TABLE = "removal_report"

_IS_REMOVED = "_is_removed"
_REPORT_SCHEMA = "step int, hops int, table_name string, via string, removed bigint, remaining bigint"


@dataclass(frozen=True)
class DeleteStep:
    """Deletes the rows of ``table`` matched through ``key``, or the selected rows if it is None."""

    number: int
    hops: int
    table: str
    via: str
    key: ForeignKey | None


def step_level(hops: Column) -> Column:
    """Return a step's erasure report level: 1 for the subject, 3 for children, 4 for theirs."""
    return F.when(hops == 0, 1).otherwise(hops + 2)


def derive_delete_steps(
    keys: Sequence[ForeignKey], root: str, via: str, declared_order: bool = False
) -> list[DeleteStep]:
    """Return a step per foreign key leading to ``root``, then one for ``root`` labeled ``via``.

    Steps are ordered deepest first, then by table and column, or in the order given if
    ``declared_order`` is set.
    """
    depths = compute_table_depths(root, keys)
    keys = [key for key in keys if key.parent in depths]
    if not declared_order:
        keys.sort(key=lambda key: (key.table, key.via))
    keys.sort(key=lambda key: -depths[key.parent])
    steps = [
        DeleteStep(number, depths[key.parent] + 1, key.table, key.via, key)
        for number, key in enumerate(keys, 1)
    ]
    return [*steps, DeleteStep(len(steps) + 1, 0, root, via, None)]


class CascadeDelete:
    """A cascading delete of the ``selected`` rows of table ``root`` and all their dependents.

    ``selected`` is a filter condition or a DataFrame of key values using the root's column names.
    A row is attributed to the first step that matches it. Null and dangling foreign keys never
    match.

    If all of a table's deleted parent keys can be broadcast, the table is filtered without a
    shuffle. Otherwise only its key columns are joined, once, and its deleted rows are staged.
    The report is computed from the staged rows, and they are removed by a single anti join that
    most remaining rows bypass, so any number of rows can be selected. ``dry_run`` disables staging.

    ``owned_only`` maps a table to a column referencing the root's ``via`` key: its rows are deleted
    only if that root row is also selected. Writing fails if a row retained this way would be
    orphaned, unless ``spared_may_dangle`` is set. ``carry`` lists extra columns to keep in the
    output of ``removed``.
    """

    def __init__(
        self,
        tables: Tables,
        keys: Sequence[ForeignKey],
        root: str,
        selected: Column | DataFrame,
        via: str = "id",
        *,
        declared_order: bool = False,
        owned_only: Mapping[str, str] | None = None,
        spared_may_dangle: bool = False,
        carry: Sequence[str] = (),
        dry_run: bool = False,
    ) -> None:
        self.steps = derive_delete_steps(keys, root, via, declared_order)
        self.marked: dict[str, DataFrame] = {}
        self._tables = tables
        self._spark = tables[root].sparkSession
        self._keys = [step.key for step in self.steps if step.key]
        self._owners = {
            t: ForeignKey(t, (c,), root, (via,)) for t, c in (owned_only or {}).items()
        }
        self._spared_may_dangle = spared_may_dangle
        self._carry = carry
        self._dry_run = dry_run
        self._staged: dict[str, DataFrame] = {}
        self._removed_keys: dict[str, DataFrame] = {}
        self._find_hot: dict[str, Callable[[], HotKeys]] = {}

        depths = compute_table_depths(root, keys)
        self._levels = [
            [t for t in depths if depths[t] == n] for n in sorted(set(depths.values()))
        ]
        self.marked[root] = self._mark_roots(tables[root], selected)
        self._note_removed_keys(root)
        for level in self._levels[1:]:
            map_concurrently(self._spark, self._follow_keys, level)

    def mark(self, table: str, df: DataFrame) -> DataFrame:
        """Add each row's delete step, or null. ``df`` has the schema of the dependent ``table``."""
        return self._mark(table, df, self._one_sample(table, df))

    def including(self, table: str, df: DataFrame) -> CascadeDelete:
        """Return a copy whose ``mark`` also cascades through ``df``.

        ``df`` holds additional rows of ``table``, a dependent table that is itself a parent.
        """
        existing_keys = self._removed_keys[table]
        new_keys = (
            self.mark(table, df)
            .where(F.col(REMOVED_BY).isNotNull())
            .select(existing_keys.columns)
        )
        extended = copy(self)
        extended._removed_keys = {
            **self._removed_keys,
            table: stage(existing_keys.union(new_keys).distinct()),
        }
        return extended

    def survivors(self, table: str) -> DataFrame:
        if table not in self._staged:
            return self.marked[table].where(F.col(REMOVED_BY).isNull()).drop(REMOVED_BY)
        key_columns = self._identity(table)
        return join_few_matches(
            self._tables[table],
            self._staged[table].select(key_columns),
            key_columns,
            "left_anti",
            unique_by=(),
            find_hot=self._find_hot[table],
            nulls_equal=True,
        )

    def removed(self, table: str) -> DataFrame:
        """Return a table's deleted rows, with at least the step, key and ``carry`` columns."""
        if table in self._staged:
            return self._staged[table]
        return self.marked[table].where(F.col(REMOVED_BY).isNotNull())

    def report(self) -> DataFrame:
        """Return deleted and remaining row counts per step, including steps that delete nothing."""
        return create_literal_df(self._spark, self._report_lines(), _REPORT_SCHEMA)

    def write_survivors(self, store: Store) -> dict[str, TableMetadata]:
        """Write and validate the remaining rows, children before parents, without publishing.

        Each level is validated while its parent level is being written.
        """

        def write_level(level: Sequence[str]) -> dict[str, TableMetadata]:
            return map_concurrently(
                self._spark, lambda n: store.write(n, self.survivors(n)), level
            )

        written: dict[str, TableMetadata] = {}
        unvalidated: dict[str, TableMetadata] = {}
        for level in reversed(self._levels):
            validate = partial(self._check_written, store, unvalidated)
            unvalidated, _ = run_concurrently(
                self._spark, partial(write_level, level), validate
            )
            written |= unvalidated
        self._check_written(store, unvalidated)
        return written

    def apply(
        self, store: Store, beside: Mapping[str, TableMetadata] | None = None
    ) -> DataFrame:
        """Atomically publish the remaining rows, the report and any extra tables in ``beside``.

        The files of the replaced tables are then deleted. Returns ``removal_report``.
        """
        written, report = run_concurrently(
            self._spark, lambda: self.write_survivors(store), self.report
        )
        store.publish(
            {
                **written,
                **(beside or {}),
                REMOVAL_REPORT_TABLE: store.write(REMOVAL_REPORT_TABLE, report),
            }
        )
        store.finish_removal()
        return report

    def _check_written(
        self, store: Store, written: Mapping[str, TableMetadata]
    ) -> None:
        exempt = self._owners if self._spared_may_dangle else {}
        enforced_keys = (
            key for key in self._keys if key.via == exempt.get(key.table, key).via
        )
        if keys := [key for key in enforced_keys if key.table in written]:
            written_dfs = {name: store.read(table) for name, table in written.items()}
            require_unreferenced(written_dfs, keys, self._removed_keys)

    def _follow_keys(self, table: str) -> None:
        df = self._tables[table]
        self._find_hot[table] = self._one_sample(table, df)
        self.marked[table] = self._mark(table, df, self._find_hot[table])
        parent_keys = (self._removed_keys[key.parent] for key in self._outgoing(table))
        if not self._dry_run and not all(map(fits_broadcast, parent_keys)):
            required_columns = {
                *self._identity(table),
                *self._named_by_children(table),
                *self._carry,
            }
            columns = [name for name in df.columns if name in required_columns]
            self._staged[table] = stage(
                self.removed(table).select(*columns, REMOVED_BY)
            )
        self._note_removed_keys(table)

    def _note_removed_keys(self, table: str) -> None:
        if referenced_columns := self._named_by_children(table):
            removed_keys = self.removed(table).select(referenced_columns).distinct()
            self._removed_keys[table] = (
                removed_keys if self._dry_run else stage(removed_keys)
            )

    def _outgoing(self, table: str) -> list[ForeignKey]:
        return [
            key for key in (*self._keys, *self._owners.values()) if key.table == table
        ]

    def _named_by_children(self, table: str) -> list[str]:
        return sorted(
            {c for key in self._keys if key.parent == table for c in key.parent_columns}
        )

    def _identity(self, table: str) -> list[str]:
        """Return the columns that determine if a row is deleted; ``id`` is only to reduce skew."""
        key_columns = [
            "id",
            *(column for key in self._outgoing(table) for column in key.columns),
        ]
        return [
            name
            for name in dict.fromkeys(key_columns)
            if name in self._tables[table].columns
        ]

    def _one_sample(self, table: str, df: DataFrame) -> Callable[[], HotKeys]:
        keys = [*map(join_keys, self._outgoing(table)), self._identity(table)]
        return cache(lambda: hot_keys(df, *keys))

    def _mark_roots(self, df: DataFrame, selected: Column | DataFrame) -> DataFrame:
        last_step = F.lit(len(self.steps))
        if isinstance(selected, Column):
            return df.withColumn(REMOVED_BY, F.when(selected, last_step))
        selected_keys = selected.distinct().withColumn(REMOVED_BY, last_step)
        return df.join(selected_keys, selected.columns, "left").select(
            *df.columns, REMOVED_BY
        )

    def _mark(
        self, table: str, df: DataFrame, find_hot_keys: Callable[[], HotKeys]
    ) -> DataFrame:
        def join_removed_parents(
            marked: DataFrame, key: ForeignKey, step_expr: Column
        ) -> DataFrame:
            removed_keys = self._removed_keys[key.parent]
            parent_keys = removed_keys.select(*key.parent_columns)
            if len(parent_keys.columns) < len(removed_keys.columns):
                parent_keys = parent_keys.distinct()
            joined = join_hot_keys(
                marked,
                parent_keys.withColumn(_IS_REMOVED, F.lit(True)),
                join_keys(key),
                "left",
                unique_by=["id"] if "id" in df.columns else (),
                find_hot=find_hot_keys,
            )
            return joined.withColumn(REMOVED_BY, step_expr).drop(_IS_REMOVED)

        marked = df.withColumn(REMOVED_BY, F.lit(None).cast("int"))
        for step in self.steps:
            if step.table == table:
                first_step = F.coalesce(
                    REMOVED_BY, F.when(F.col(_IS_REMOVED), step.number)
                )
                marked = join_removed_parents(marked, step.key, first_step)
        if table in self._owners:
            step_if_owned = F.when(F.col(_IS_REMOVED), F.col(REMOVED_BY))
            marked = join_removed_parents(marked, self._owners[table], step_if_owned)
        return marked

    def _report_lines(self) -> list[tuple]:
        def select_step_numbers(table: str) -> DataFrame:
            all_rows = self._tables[table].select(F.lit(0))
            return self.removed(table).select(REMOVED_BY).union(all_rows)

        steps_df = union_with_label(
            {table: select_step_numbers(table) for table in self.marked}
        )
        count_rows = steps_df.groupBy(steps_df.columns).count().collect()
        counts = Counter({(table, step): count for table, step, count in count_rows})
        report_rows = []
        for step in self.steps:
            removed = counts[step.table, step.number]
            counts[step.table, 0] -= removed
            remaining = counts[step.table, 0]
            report_rows.append(
                (step.number, step.hops, step.table, step.via, removed, remaining)
            )
        return report_rows
