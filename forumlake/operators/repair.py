"""Restore referential integrity by removing orphan rows and, transitively, their dependents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.ancestry import find_descendants
from forumlake.operators.frames import Tables, union_with_label
from forumlake.operators.integrity import join_keys, get_parent_key
from forumlake.operators.joins import join_hot_keys
from forumlake.operators.key_graph import sort_tables_topologically
from forumlake.sources.scratch import stage
from forumlake.sources.specs import ForeignKey
from forumlake.sources.store import QUARANTINE_SUFFIX, Store

_VIOLATION = "_break"


def flag_orphan_rows(
    tables: Tables, keys: Sequence[ForeignKey]
) -> dict[str, DataFrame]:
    """Add ``round_no`` and ``via`` columns, set on the rows a repair removes and null otherwise.

    The result is equivalent to repeatedly deleting all rows with a missing parent. ``round_no``
    is the round that deletes a row, and ``via`` is the alphabetically first foreign key violated
    in that round. The rounds are not actually run: a row is deleted one round after its earliest
    deleted parent, so each table is processed once, in topological order.
    Each table must have a unique ``id`` and at most one self-referencing foreign key.
    """
    cross_table_keys = [key for key in keys if key.table != key.parent]
    self_keys = {key.table: key for key in keys if key.table == key.parent}
    if len(self_keys) + len(cross_table_keys) < len(keys):
        raise ValueError("a table can have only one foreign key to itself")

    flagged: dict[str, DataFrame] = {}
    violations: dict[str, DataFrame] = {}
    for name in dict.fromkeys([*sort_tables_topologically(cross_table_keys), *tables]):
        table = tables[name]
        df = violations[name] = _init_violation_column(table)
        outgoing_keys = [key for key in cross_table_keys if key.table == name]
        for key in outgoing_keys:
            df = _propagate_violations(df, table, key, violations[key.parent])
        if name in self_keys:
            violations[name] = stage(
                _propagate_self_reference_violations(df, table, self_keys[name])
            )
            df = table.join(
                stage(violations[name].dropna(subset=_VIOLATION)), "id", "left"
            )
        elif outgoing_keys and any(key.parent == name for key in cross_table_keys):
            violations[name] = stage(df.select("id", _VIOLATION))
        flagged[name] = df.select(*table.columns, f"{_VIOLATION}.*")
    return flagged


def repair_tables(
    store: Store, tables: Tables, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Publish each table's valid rows, and quarantine the rest in ``<table>_quarantine``.

    Returns the removed rows: ``table_name``, ``id``, ``round_no``, ``via``.
    """
    flagged = {
        name: df.withColumn("is_sound", F.col("round_no").isNull())
        for name, df in flag_orphan_rows(tables, keys).items()
    }
    repaired = {}
    for name, written in store.write_all(flagged, ["is_sound"]).items():
        repaired[name] = written.only("is_sound", "true").select(*tables[name].columns)
        repaired[name + QUARANTINE_SUFFIX] = written.only("is_sound", "false")
    store.publish(repaired)
    removed = {name: store.read(name + QUARANTINE_SUFFIX) for name in tables}
    return union_with_label(
        {n: df.select("id", "round_no", "via") for n, df in removed.items()}
    )


def _build_violation(round_no: Column, via: str) -> Column:
    """Build a ``(round_no, via)`` struct, or null. A row's smallest violation takes precedence."""
    return F.when(
        round_no.isNotNull(),
        F.struct(round_no.alias("round_no"), F.lit(via).alias("via")),
    )


def _init_violation_column(table: DataFrame) -> DataFrame:
    return table.withColumn(_VIOLATION, _build_violation(F.lit(None).cast("int"), ""))


def _propagate_violations(
    df: DataFrame, table: DataFrame, key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Flag the rows whose parent is missing from ``parent_df`` or has a violation itself."""
    # Valid parents get round 0 to distinguish them from missing parents after the left join.
    parent_rounds = parent_df.select(
        "id", F.zeroifnull(F.col(_VIOLATION).round_no).alias("_sweep")
    )
    is_orphan = get_parent_key(key).isNotNull() & F.col("_sweep").isNull()
    round_no = F.when(is_orphan, 1).when(F.col("_sweep") > 0, F.col("_sweep") + 1)
    return (
        join_hot_keys(df, parent_rounds, join_keys(key), "left", source=table)
        .withColumn(
            _VIOLATION, F.least(_VIOLATION, _build_violation(round_no, key.via))
        )
        .drop("_sweep")
    )


def _propagate_self_reference_violations(
    df: DataFrame, table: DataFrame, key: ForeignKey
) -> DataFrame:
    """Return each row's ``id`` and violation after cascading along a self-referencing key."""
    df = _propagate_violations(df, table, key, _init_violation_column(table))
    direct_violations = stage(
        df.select("id", get_parent_key(key).alias("parent_id"), _VIOLATION)
    )
    round_no = F.col(_VIOLATION).round_no
    violations = direct_violations.select("id", _VIOLATION)
    for seed_round in range(
        1, (direct_violations.agg(F.max(round_no)).first()[0] or 0) + 1
    ):
        seeded_df = direct_violations.withColumn(
            "seed", F.when(round_no == seed_round, True)
        )
        descendants = find_descendants(seeded_df).where(F.col("depth") > 0)
        violations = violations.join(descendants, "id", "left").select(
            "id",
            F.least(
                _VIOLATION, _build_violation(F.col("depth") + seed_round, key.via)
            ).alias(_VIOLATION),
        )
    return violations
