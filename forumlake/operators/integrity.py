"""Bulk primary key validation, foreign key validation and ID assignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import Tables, union_all, union_with_label
from forumlake.operators.joins import fits_broadcast, join_hot_keys
from forumlake.operators.ordering import add_row_numbers
from forumlake.sources.specs import ForeignKey


class IntegrityError(Exception):
    """Raised when rows violate a constraint that must hold before publishing."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``IntegrityError``, with a count and an example, if there are any violations."""
    if count := violations.count():
        raise IntegrityError(
            f"{message}: {count} found, such as {violations.first().asDict()}"
        )


def join_keys(key: ForeignKey) -> dict[str, Column]:
    """Map each parent key column to the corresponding join expression on the child table."""
    child_exprs = (
        F.when(c > 0, c) if key.positive_only else c for c in map(F.col, key.columns)
    )
    return dict(zip(key.parent_columns, child_exprs, strict=True))


def get_parent_key(key: ForeignKey) -> Column:
    """Return the parent key that a row references, or null if it has no reference."""
    return _combine_key_columns(list(join_keys(key).values()))


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``key`` values that are duplicated or contain a null, with their row count ``cnt``."""
    has_null = reduce(or_, (F.col(column).isNull() for column in key))
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("cnt"))
        .where((F.col("cnt") > 1) | has_null)
    )


def require_unique_keys(tables: Tables, key: Sequence[str] = ("id",)) -> None:
    """Raise ``IntegrityError`` if ``key`` has duplicate or null values in any of the tables."""
    violations = {name: find_key_violations(df, key) for name, df in tables.items()}
    require_no_violations(union_with_label(violations), "null or repeated keys")


def get_references(
    tables: Tables, foreign_keys: Iterable[ForeignKey], carry: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per non-null foreign key reference.

    Output columns: ``table_name``, the ``carry`` columns, ``via``, ``parent_table``, ``parent_id``.
    This long format lets a single join resolve all foreign keys to the same parent.
    """
    return union_all(
        tables[fk.table].select(
            F.lit(fk.table).alias("table_name"),
            *carry,
            F.lit(fk.via).alias("via"),
            F.lit(fk.parent).alias("parent_table"),
            get_parent_key(fk).alias("parent_id"),
        )
        for fk in foreign_keys
    ).where(F.col("parent_id").isNotNull())


def find_orphan_rows(tables: Tables, foreign_keys: Iterable[ForeignKey]) -> DataFrame:
    """Return the references whose parent row does not exist."""
    return _join_parents(tables, foreign_keys, tables, "left_anti")


def find_references_to(
    tables: Tables, foreign_keys: Iterable[ForeignKey], parents: Tables
) -> DataFrame:
    """Return the references to any of the rows in ``parents``."""
    return _join_parents(tables, foreign_keys, parents, "left_semi")


def require_unreferenced(
    tables: Tables, foreign_keys: Iterable[ForeignKey], removed: Tables
) -> None:
    """Raise ``IntegrityError`` if any row references one of the ``removed`` parent rows."""
    dangling_dfs = []
    for fk_group, parent_ids in _group_keys_by_parent(foreign_keys, removed):
        references = get_references(tables, fk_group, carry=())
        if not fits_broadcast(parent_ids):
            references = references.distinct()
        dangling_dfs.append(
            references.join(parent_ids, "parent_id", "left_semi").drop("parent_id")
        )
    require_no_violations(
        union_all(dangling_dfs), "surviving rows point at removed rows"
    )


def find_delete_blockers(
    tables: Tables, foreign_keys: Iterable[ForeignKey], candidates: Tables
) -> DataFrame:
    """Return the count and lowest ID of the referencing rows per candidate row and foreign key."""
    return (
        find_references_to(tables, foreign_keys, candidates)
        .groupBy("parent_table", "parent_id", "table_name", "via")
        .agg(F.count("*").alias("blocking_rows"), F.min("id").alias("first_id"))
    )


def assign_ids(
    df: DataFrame, used_ids: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a sequential ``new_id`` after the highest used ID. ``order_by`` must be unique."""
    max_id = used_ids.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return add_row_numbers(df, order_by, "new_id").withColumn(
        "new_id", F.col("new_id") + max_id
    )


def _join_parents(
    tables: Tables, foreign_keys: Iterable[ForeignKey], parents: Tables, how: str
) -> DataFrame:
    return union_all(
        join_hot_keys(
            get_references(tables, fk_group),
            parent_ids,
            ["parent_id"],
            how,
            unique_by=(),
        )
        for fk_group, parent_ids in _group_keys_by_parent(foreign_keys, parents)
    )


def _combine_key_columns(columns: Sequence[Column]) -> Column:
    """Combine a single or composite key into one value, which is null if any column is null."""
    if len(columns) == 1:
        return columns[0]
    all_non_null = reduce(and_, (column.isNotNull() for column in columns))
    return F.when(
        all_non_null,
        F.struct(*(column.alias(f"part{i}") for i, column in enumerate(columns))),
    )


def _group_keys_by_parent(
    foreign_keys: Iterable[ForeignKey], parents: Tables
) -> list[tuple[list[ForeignKey], DataFrame]]:
    """Group foreign keys by referenced table and columns, each with its ``parent_id`` values."""
    fk_groups: dict[tuple[str, tuple[str, ...]], list[ForeignKey]] = {}
    for fk in foreign_keys:
        fk_groups.setdefault((fk.parent, fk.parent_columns), []).append(fk)
    return [
        (
            fk_group,
            parents[parent].select(
                _combine_key_columns([*map(F.col, columns)]).alias("parent_id")
            ),
        )
        for (parent, columns), fk_group in fk_groups.items()
    ]
